"""Z-order clustering, so that each file covers a narrow range of values in several columns.

Each value is mapped to its quantile rank within its column, which handles skew and works for any orderable type.
The rank bits are interleaved, and the resulting Z-values are split into files by quantile. Quantiles are computed
from a sample of each group and looked up by binary search in column expressions, so rows are shuffled only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from candlelake.workspace import broadcast_if_small

# Extra bits of rank precision beyond the minimum needed to distinguish the files.
_EXTRA_BITS = 5


def with_zorder_position(
    df: DataFrame, sample_df: DataFrame, columns: Sequence[str], max_files: int
) -> DataFrame:
    """Add `_place`, the Z-order sort key within each `_group`, and `_file`, the zero-based target file index.

    Both inputs need a unique `_lot` per row as a tiebreaker, so equal rows can be split across files. `sample_df`
    also needs `_files`, the group's file count, which must not exceed `max_files`. Nulls rank first.
    """
    num_bits = min(
        math.ceil(math.log2(max_files) / len(columns)) + _EXTRA_BITS, 62 // len(columns)
    )
    quantile_exprs = (
        _quantile_boundaries(col(name), lit(2**num_bits)).alias(f"_steps_{name}")
        for name in columns
    )
    quantiles_df = broadcast_if_small(sample_df.groupBy("_group").agg(*quantile_exprs))

    def with_sort_key(input_df: DataFrame) -> DataFrame:
        ranked_df = input_df.join(quantiles_df, "_group", "left")
        for name in columns:
            ranked_df = _with_rank(
                ranked_df, f"_rank_{name}", name, f"_steps_{name}", num_bits
            )
        sort_key = struct(
            interleave_bits([f"_rank_{name}" for name in columns], num_bits).alias("z"),
            "_lot",
        )
        return ranked_df.select(*input_df.columns, sort_key.alias("_place"))

    file_bounds_df = (
        with_sort_key(sample_df)
        .groupBy("_group")
        .agg(_quantile_boundaries(col("_place"), F.max("_files")).alias("_cuts"))
    )
    joined_df = with_sort_key(df).join(
        broadcast_if_small(file_bounds_df), "_group", "left"
    )
    return _with_rank(
        joined_df, "_file", "_place", "_cuts", max_files.bit_length()
    ).drop("_cuts")


def interleave_bits(rank_cols: Sequence[str], num_bits: int) -> Column:
    """Interleave the lowest `num_bits` bits of each rank column into one long, most significant bit first."""
    terms = (
        f"shiftleft(bigint(getbit({rank_col}, {bit})), {bit * len(rank_cols) + offset})"
        for offset, rank_col in enumerate(reversed(rank_cols))
        for bit in range(num_bits)
    )
    return expr(" + ".join(terms))


def estimate_files_scanned(
    df: DataFrame, probes_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Estimate, per column, the average number of files in a `_group` scanned when filtering on a probe value.

    A `data_file` can be skipped if the value is outside its min/max range.
    """
    min_max_exprs = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in columns
    )
    file_stats_df = df.groupBy("_group", "data_file").agg(
        struct(*min_max_exprs).alias("ends")
    )
    group_stats_df = broadcast_if_small(
        file_stats_df.groupBy("_group").agg(collect_list("ends").alias("_ends"))
    )
    avg_scan_exprs = (
        f"avg(if({name} IS NULL, null, size(filter(_ends, f -> {name} >= f.{name}.low AND {name} <= f.{name}.high))))"
        for name in columns
    )
    return dict(
        zip(
            columns,
            probes_df.join(group_stats_df, "_group")
            .selectExpr(*avg_scan_exprs)
            .first(),
        )
    )


def _quantile_boundaries(value: Column, num_buckets: Column) -> Column:
    """Aggregate `value` into the sorted lower bounds of `num_buckets` equal-sized buckets, omitting the first."""

    def get_boundaries(sorted_values: Column) -> Column:
        indices = F.slice(
            sequence(lit(1), num_buckets.cast("long")), 1, (num_buckets - 1).cast("int")
        )
        return transform(
            indices,
            lambda i: get(
                sorted_values, (i * size(sorted_values) / num_buckets).cast("int")
            ),
        )

    return transform(array(sort_array(collect_list(value))), get_boundaries)[0]


def _with_rank(
    df: DataFrame, name: str, value_col: str, boundaries_col: str, num_bits: int
) -> DataFrame:
    """Add column `name` counting the entries <= `value_col` in the sorted `boundaries_col`, by binary search."""
    df = df.withColumn(name, lit(0))
    for step in (2**bit for bit in reversed(range(num_bits))):
        should_advance = f"get({boundaries_col}, {name} + {step - 1}) <= {value_col}"
        df = df.withColumn(name, expr(f"{name} + if({should_advance}, {step}, 0)"))
    return df
