"""Bottom-k sketches for estimating document overlap and shingle cardinality (Broder, 1997).

A sketch is the sorted array of the `k` smallest distinct hashes of a text's word shingles. With fewer than `k`
hashes it holds the full set and estimates are exact; otherwise their error is at most about `1 / sqrt(k)`.
Sketches must be built with the same `k` and shingle length to be compared or merged.

Except for `merge_sketches_by_group`, these are row-wise column functions, so ids, duplicate rows, other columns
and empty tables need no special handling. A null sketch is treated as empty.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    isnull,
    lit,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from candlelake.llm.columns import let
from candlelake.llm.shingles import shingle_hashes
from candlelake.llm.workers import byte_strings, apply_batch_udf, apply_text_udf, utf8
from candlelake.operators.skew import unique_column_name

K = 128
SHINGLE_WORDS = 5
# Hashes are truncated to 63 bits so they are never negative.
_HASH_RANGE = 2.0**63


def sketch(
    text: Column | str, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text. The sketch is empty if the text is null or has no words."""
    return apply_text_udf(
        partial(_bottom_k_hashes, k=k, shingle_words=shingle_words), "array<long>", text
    )


def compute_sketches(
    *texts: Column | str, k: int = K, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return an array with one sketch per text column. Duplicate texts within a batch are sketched only once."""

    def sketch_batch(*columns: pa.Array) -> list[list[np.ndarray]]:
        cached_bottom_k = cache(
            partial(_bottom_k_hashes, k=k, shingle_words=shingle_words)
        )
        return [
            list(map(cached_bottom_k, row)) for row in zip(*map(byte_strings, columns))
        ]

    return apply_batch_udf(sketch_batch, "array<array<long>>", *map(utf8, texts))


def merge(*sketches: Column | str, k: int = K) -> Column:
    """Merge sketches into the sketch of the union of their shingles.

    Merging the sketches of a text's chunks gives the full text's sketch if they overlap by `shingle_words - 1` words.
    """
    return F.slice(
        sort_array(array_distinct(concat(*map(_hashes_or_empty, sketches)))), 1, k
    )


def merge_sketches_by_group(
    df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch", k: int = K
) -> DataFrame:
    """Group by `group_cols`, including null keys, and merge each group's sketches in `sketch_col`.

    Each task emits only its `k` smallest hashes per group, so groups can be arbitrarily large.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "place")
    hashes = df.select(
        *group_cols, explode_outer(sketch_col).alias(hash_col)
    ).distinct()
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(asc_nulls_last(hash_col))
    )
    bottom_k = hashes.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    return bottom_k.groupBy(*group_cols).agg(
        sort_array(collect_list(hash_col)).alias(sketch_col)
    )


def jaccard_similarity(a: Column | str, b: Column | str, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Returns 1 if both are empty."""
    return _overlap_ratio(
        merge(a, b, k=k),
        array_intersect(_hashes_or_empty(a), _hashes_or_empty(b)),
        lit(1.0),
    )


def containment(query: Column | str, reference: Column | str, k: int = K) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`. Returns 1 if `query` is empty.

    If `reference` holds `k` hashes, only hashes up to its largest can be compared. The result is null if `query`
    is too small to have any in that range.
    """
    kth_hash = get(_hashes_or_empty(reference), k - 1)
    sample = let(
        kth_hash,
        lambda cutoff: F.filter(
            _hashes_or_empty(query), lambda x: isnull(cutoff) | (x <= cutoff)
        ),
    )
    return _overlap_ratio(
        sample,
        _hashes_or_empty(reference),
        when(size(_hashes_or_empty(query)) == 0, 1.0),
    )


def estimate_distinct_shingles(sketch_col: Column | str, k: int = K) -> Column:
    """Return an unbiased estimate of the distinct shingle count, based on the `k`-th smallest hash."""
    hashes = _hashes_or_empty(sketch_col)
    return coalesce(
        try_divide(lit((k - 1) * _HASH_RANGE), get(hashes, k - 1)), size(hashes)
    )


def sketch_to_hex(sketch_col: Column | str) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    hex_hashes = transform(
        _hashes_or_empty(sketch_col), lambda x: lpad(F.hex(x), 16, "0")
    )
    return array_join(hex_hashes, "")


def _bottom_k_hashes(text: bytes, k: int, shingle_words: int) -> np.ndarray:
    bottom_k = np.empty(0, np.int64)
    for hashes in shingle_hashes(text, shingle_words):
        sorted_hashes = np.sort(
            np.concatenate([[-1], bottom_k, (hashes >> 1).view(np.int64)])
        )
        bottom_k = sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]][:k]
    return bottom_k


def _hashes_or_empty(sketch_col: Column | str) -> Column:
    return coalesce(sketch_col, array())


def _overlap_ratio(sample: Column, reference: Column, if_empty: Column) -> Column:
    ratio = let(
        sample,
        lambda hashes: try_divide(
            size(array_intersect(hashes, reference)), size(hashes)
        ),
    )
    return coalesce(ratio, if_empty)
