"""Hamming distance similarity join on 64-bit fingerprints, using a hierarchical index in Gray code order.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce", 2015. Neighbours in Gray code order share many bits. Each index node covers a range of
that order and stores the bits set in all of its codes (`ones`) or in none (`zeros`). Mismatches on those bits
accumulate down the tree into a lower bound on the distance; once it exceeds the threshold, the subtree is pruned.

Upper nodes are DataFrame rows, traversed with joins. The leaves are *pages* of bounded size, each indexed
further within a task. A large cluster of similar fingerprints simply spans more pages.

Random fingerprints share only their leading bits, too few to prune a large corpus effectively. The bits are
therefore split into blocks and the index is built for several block permutations, identified by the
`arrangement` column (Manku, Jain and Das Sarma, 2007). Two similar fingerprints have an identical prefix in
at least one permutation, so any prefix mismatch can be pruned.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from candlelake.llm.workers import configure_arrow_batch_size
from candlelake.operators.ordering import with_global_row_number
from candlelake.workspace import write_and_reload

PAGE_SIZE = 2048
_UPPER_FAN_OUT = 32
_PAGE_FAN_OUT = 4
_MAX_LEADING_BLOCKS = 3
_SEARCH_BATCH_SIZE = 512


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    Vertices are the distinct `fingerprint` values. Each task reduces its matches to a spanning forest to avoid
    emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16")
    n_fingerprints = fingerprints.count()
    n_leading, cell_bits = _leading_blocks(n_fingerprints / page_size, max_distance)
    codes = _block_permutations(col("fingerprint"), max_distance + n_leading, n_leading)
    pages = write_and_reload(
        _build_index_pages(fingerprints, codes, cell_bits, page_size), "index-pages"
    )
    pairs = _find_candidate_page_pairs(
        pages, n_fingerprints * len(codes) // page_size, max_distance
    )
    for side in "ab":
        page_data = pages.select("arrangement", "node", "codes", "fingerprints")
        page_data = page_data.toDF(
            "arrangement", side, f"codes_{side}", f"fingerprints_{side}"
        )
        pairs = pairs.join(page_data, ["arrangement", side])
    configure_arrow_batch_size(fingerprints.sparkSession)
    find_edges = partial(
        _find_page_pair_edges, max_distance=max_distance, cell_bits=cell_bits
    )
    return pairs.mapInArrow(find_edges, "a long, b long")


def _leading_blocks(n_pages: float, max_distance: int) -> tuple[int, int]:
    """Return the shortest prefix length, in blocks and bits, at which random codes sharing a prefix fit in a page."""
    for n_leading in range(1, _MAX_LEADING_BLOCKS + 1):
        cell_bits = n_leading * (64 // (max_distance + n_leading))
        if n_pages <= 2**cell_bits:
            break
    return n_leading, cell_bits


def _block_permutations(
    fingerprint: Column, n_blocks: int, n_leading: int
) -> list[Column]:
    """Return one permuted fingerprint for each combination of `n_leading` blocks moved to the front."""
    blocks = list(pairwise(64 * i // n_blocks for i in range(n_blocks + 1)))

    def append_block(code: Column, block: tuple[int, int]) -> Column:
        start, end = block
        bits = shiftrightunsigned(shiftleft(fingerprint, start), 64 - (end - start))
        return shiftleft(code, end - start).bitwiseOR(bits)

    permutations = (
        [*prefix, *(b for b in blocks if b not in prefix)]
        for prefix in combinations(blocks, n_leading)
    )
    return [
        reduce(append_block, permutation, lit(0).cast("long"))
        for permutation in permutations
    ]


def _build_index_pages(
    fingerprints: DataFrame, codes: list[Column], cell_bits: int, page_size: int
) -> DataFrame:
    """Sort each permutation by Gray code rank and split it into pages. A *cell* is one value of the prefix bits."""
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*codes)).alias("arrangement", "code")
    )
    entries = entries.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    # Spark longs are signed, so flip the sign bit to sort them in unsigned order.
    entries = entries.withColumn("rank", col("rank").bitwiseXOR(lit(-(2**63))))
    numbered = with_global_row_number(entries, ["arrangement", "rank"], "place")
    pages = numbered.groupBy(
        "arrangement", expr(f"(place - 1) div {page_size} AS node")
    ).agg(
        sort_array(collect_list(struct("rank", "code", "fingerprint"))).alias(
            "entries"
        ),
        bit_and("code").alias("ones"),
        bitwise_not(bit_or("code")).alias("zeros"),
        shiftright(F.min("rank"), 64 - cell_bits).alias("first_cell"),
        shiftright(F.max("rank"), 64 - cell_bits).alias("last_cell"),
    )
    page_columns = {
        "codes": col("entries.code"),
        "fingerprints": col("entries.fingerprint"),
    }
    return pages.withColumns(page_columns).drop("entries")


def _find_candidate_page_pairs(
    pages: DataFrame, max_page_id: int, max_distance: int
) -> DataFrame:
    """Traverse each permutation's index from the root and return the page pairs `a` <= `b` that are not pruned."""
    spans = [1]
    while spans[-1] * _UPPER_FAN_OUT <= max_page_id:
        spans.append(spans[-1] * _UPPER_FAN_OUT)
    pairs = pages.selectExpr("arrangement", "0L AS a", "0L AS b").distinct()
    for span in reversed(spans):
        nodes = pages.groupBy("arrangement", expr(f"node div {span} AS id")).agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            F.min("first_cell").alias("first_cell"),
            F.max("last_cell").alias("last_cell"),
        )
        children = nodes.selectExpr(
            "arrangement", f"id div {_UPPER_FAN_OUT}", "struct(*)"
        )
        pairs = (
            pairs.join(children.toDF("arrangement", "a", "x"), ["arrangement", "a"])
            .join(children.toDF("arrangement", "b", "y"), ["arrangement", "b"])
            .filter("x.id <= y.id AND x.last_cell >= y.first_cell")
            .filter(
                f"bit_count((x.ones & y.zeros) | (x.zeros & y.ones)) <= {max_distance}"
            )
            .selectExpr("arrangement", "x.id AS a", "y.id AS b")
        )
    return pairs


def _find_page_pair_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, cell_bits: int
) -> Iterator[pa.RecordBatch]:
    """Query page `b` with the codes of page `a` and yield a spanning forest of the matches."""
    cell_mask = np.uint64(2**64 - 2 ** (64 - cell_bits))
    for batch in batches:
        for row in zip(
            *batch.select(
                ["codes_a", "codes_b", "fingerprints_a", "fingerprints_b"]
            ).columns
        ):
            query_codes, indexed_codes, *page_fingerprints = (
                page.values.to_numpy() for page in row
            )
            fingerprints, vertex_ids = np.unique(
                np.concatenate(page_fingerprints), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            levels = _build_page_levels(indexed_codes.view(np.uint64))
            for start in range(0, len(query_codes), _SEARCH_BATCH_SIZE):
                codes = query_codes[start : start + _SEARCH_BATCH_SIZE].view(np.uint64)
                query_idx, match_idx = _search_page(
                    levels, codes, max_distance, cell_mask
                )
                roots = _union_components(
                    roots,
                    vertex_ids[start + query_idx],
                    vertex_ids[len(query_codes) + match_idx],
                )
            non_root_mask = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {
                    "a": fingerprints[non_root_mask],
                    "b": fingerprints[roots][non_root_mask],
                }
            )


def _build_page_levels(codes: np.ndarray) -> list[np.ndarray]:
    """Build a page's index levels, root first. Each node stores only the `ones` and `zeros` bits its parent lacks."""
    levels, nodes = [], np.stack([codes, ~codes])
    while (n_nodes := nodes.shape[1]) > 1:
        parents = np.bitwise_and.reduceat(
            nodes, np.arange(0, n_nodes, _PAGE_FAN_OUT), axis=1
        )
        levels.append(nodes ^ parents[:, np.arange(n_nodes) // _PAGE_FAN_OUT])
        nodes = parents
    return [nodes, *reversed(levels)]


def _search_page(
    levels: list[np.ndarray], codes: np.ndarray, max_distance: int, cell_mask: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into `codes` and into the page for all pairs in the same cell and within `max_distance`."""
    query_idx = np.arange(len(codes))
    nodes = np.zeros_like(query_idx)
    distances = np.zeros(len(codes), np.uint8)
    for ones, zeros in levels:
        children = nodes[:, None] * _PAGE_FAN_OUT + np.arange(_PAGE_FAN_OUT)
        code = codes[query_idx, None]
        diff_bits = ~code & ones.take(children, mode="clip") | code & zeros.take(
            children, mode="clip"
        )
        lower_bounds = distances[:, None] + np.bitwise_count(diff_bits)
        candidates = np.nonzero(
            (children < len(ones))
            & (lower_bounds <= max_distance)
            & (diff_bits & cell_mask == 0)
        )
        query_idx = query_idx[candidates[0]]
        nodes = children[candidates]
        distances = lower_bounds[candidates]
    return query_idx, nodes


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorised union-find over the edges (`a`, `b`) and return the root of each vertex."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
