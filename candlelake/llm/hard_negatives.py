"""Mine (anchor, positive, hard negative) triplets for training embedding models.

The search is exact. Each vector is stored with its segment statistics. Anchors and candidates are split into tiles,
each pair of tiles is a bounded unit of work, and only the top-k matches that `segment_search` finds in it are emitted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from candlelake.llm import segment_search
from candlelake.llm.columns import long_array
from candlelake.llm.segment_search import MAX_SCORE, Vectors
from candlelake.llm.workers import apply_batch_udf
from candlelake.operators.ordering import top_n_per_group
from candlelake.workspace import write_and_reload

TILE_ROWS = 16_384
# Labels are hashed into pools, and the search for positives only scans the anchor's pool.
_LABEL_POOLS = 64
_MATCH_COLUMNS = ("anchor_id", "band", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each anchor's top `n_positives` positives and the top `n_negatives` negatives in each one's score band.

    Input rows have an integer `vec_id`, a `label` and an `embedding`. Each component x is quantised to
    floor(scale * x). The score is the inner product with the anchor, with ties broken by the smaller id. Positives
    are other rows with the anchor's label. Negatives have a different label and a score within `band_percent`
    (inclusive) of the positive's, since closer ones are likely mislabelled. Returns `anchor_id`, `positive_id`,
    `rank`, `negative_id`, `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the first by label and vector. Shorter vectors, including empty ones, are zero-padded. The job
    fails if a score could overflow a long. Other columns are ignored, and empty input produces empty output.
    """
    index = _Index.build(_quantise_embeddings(embeddings, is_anchor, scale), tile_rows)
    anchors = index.rows.filter("is_anchor")
    positive_queries = anchors.withColumns(
        {"lows": long_array([-MAX_SCORE]), "highs": long_array([MAX_SCORE])}
    )
    nearest = index.search(positive_queries, n_positives, same_label=True)
    pairs = write_and_reload(
        nearest.selectExpr(
            "anchor_id",
            "place - 1L AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
        ),
        "positives",
    )

    def band_bounds(round_fn: str, percent: int) -> Column:
        return expr(
            f"transform(scores, score -> bigint({round_fn}(cast(score AS decimal(20)) * {percent} / 100)))"
        )

    positive_scores = pairs.groupBy(col("anchor_id").alias("vec_id")).agg(
        sort_array(collect_list("positive_score"), asc=False).alias("scores")
    )
    negative_queries = anchors.join(positive_scores, "vec_id").withColumns(
        {
            "lows": band_bounds("ceil", band_percent[0]),
            "highs": band_bounds("floor", band_percent[1]),
        }
    )
    return (
        index.search(negative_queries, n_negatives, same_label=False)
        .join(pairs, ["anchor_id", "band"])
        .selectExpr(
            "anchor_id",
            "positive_id",
            "place AS rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)"
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).select(
        col("vec_id").cast("long"),
        "label",
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    return top_n_per_group(
        valid_rows, ["vec_id"], ["label", "vector", "is_anchor"], 1
    ).drop("place")


@dataclass(frozen=True)
class _Index:
    """Materialised vectors with their segment statistics, plus row and anchor counts per label pool."""

    rows: DataFrame
    width: int
    pool_sizes: np.ndarray
    tile_rows: int

    @classmethod
    def build(cls, vectors: DataFrame, tile_rows: int) -> "_Index":
        pooled = vectors.withColumn(
            "pool", pmod(xxhash64("label"), lit(_LABEL_POOLS)).cast("int")
        )
        sizes = np.zeros((_LABEL_POOLS, 2), int)
        max_length = 0
        pool_stats = pooled.groupBy("pool").agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        )
        for pool, n_rows, n_anchors, length in pool_stats.collect():
            sizes[pool], max_length = (n_rows, n_anchors), max(max_length, length)
        width = segment_search.padded_width(max_length)

        def compute_stats(batch: pa.Array) -> list[bytes]:
            return [
                stats.tobytes()
                for stats in segment_search.compute_segment_stats(
                    _to_padded_matrix(batch, width)
                )
            ]

        with_stats = pooled.withColumn(
            "summary", apply_batch_udf(compute_stats, "binary", col("vector"))
        )
        return cls(write_and_reload(with_stats, "vectors"), width, sizes, tile_rows)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` matches per query and score band, ranked by `place`.

        Queries are rows of the index with their band bounds in `lows` and `highs`.
        """
        sizes = (
            self.pool_sizes
            if same_label
            else self.pool_sizes.sum(axis=0, keepdims=True)
        )
        pool = col("pool") if same_label else lit(0)
        n_tiles = -(-sizes // self.tile_rows)
        n_cells = n_tiles.prod(axis=1)
        n_row_tiles, n_query_tiles, first_cell = (
            long_array(x)[pool] for x in (*n_tiles.T, np.cumsum(n_cells) - n_cells)
        )
        # Cells (tile pairs) are small but compute-heavy, so Spark would coalesce them into too few partitions.
        n_partitions = max(
            1,
            min(
                int(n_cells.sum()),
                math.ceil(sizes[:, 0] @ n_tiles[:, 1] / self.tile_rows),
            ),
        )

        def group_by_cell(
            df: DataFrame,
            n_own_tiles: Column,
            n_other_tiles: Column,
            cell_expr: str,
            *extra_cols: str,
        ) -> GroupedData:
            """Replicate rows per tile of the other side and group by cell. Aliases avoid ambiguous cogroup columns."""
            columns = [
                col(name).alias(name)
                for name in ("vec_id", "label", "vector", "summary", *extra_cols)
            ]
            replicated = df.filter(n_other_tiles > 0).select(
                *columns,
                first_cell.alias("first"),
                n_query_tiles.alias("down"),
                pmod(xxhash64("vec_id"), n_own_tiles).alias("own"),
                explode(sequence(lit(0), n_other_tiles - 1)).alias("other"),
            )
            cell_rows = replicated.select(
                expr(f"int(first + {cell_expr}) AS cell"), *columns
            )
            return cell_rows.repartitionById(n_partitions, "cell").groupBy("cell")

        query_groups = group_by_cell(
            queries, n_query_tiles, n_row_tiles, "other * down + own", "lows", "highs"
        )
        candidate_groups = group_by_cell(
            self.rows, n_row_tiles, n_query_tiles, "own * down + other"
        )
        width = self.width
        tile_matches = query_groups.cogroup(candidate_groups).applyInArrow(
            lambda anchors, rows: _search_tile(anchors, rows, width, k, same_label),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        return top_n_per_group(
            tile_matches, ["anchor_id", "band"], [desc("score"), "vec_id"], k
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    if not (len(anchors) and len(rows)):
        return pa.table(dict.fromkeys(_MATCH_COLUMNS, np.empty(0, np.int64)))
    labels = pc.unique(anchors["label"])

    def to_vectors(table: pa.Table) -> Vectors:
        segment_stats = np.frombuffer(
            b"".join(table["summary"].to_pylist()), np.float32
        ).reshape(len(table), -1)
        label_ids = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        return Vectors(
            table["vec_id"].to_numpy(),
            label_ids,
            _to_padded_matrix(table["vector"], width),
            segment_stats,
        )

    queries = to_vectors(anchors)
    candidates = to_vectors(rows.sort_by("vec_id"))
    n_bands = pc.max(pc.list_value_length(anchors["lows"])).as_py()
    lows = _to_padded_matrix(anchors["lows"], n_bands, MAX_SCORE)
    highs = _to_padded_matrix(anchors["highs"], n_bands)
    top_k = segment_search.find_top_k_per_band(
        queries, lows, highs, candidates, k, same_label
    )
    return pa.table(
        [
            queries.ids[top_k.queries],
            top_k.bands,
            candidates.ids[top_k.rows],
            top_k.scores,
        ],
        list(_MATCH_COLUMNS),
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
