"""Top-N, deduplication and row numbering that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from candlelake.workspace import broadcast_if_small, materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_OFFSET_BITS = 33


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `recency_columns`."""
    return top_n_per_group(
        df, keys, [desc(column) for column in recency_columns], 1
    ).drop("place")


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows overall, with their 1-based rank in `place`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def max_subquery(df: DataFrame, column: str) -> Column:
    """Return the maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a gapless, 1-based row number. Rows that tie on `order_by` get consecutive numbers.

    The rows are range-partitioned and materialized, so each row's offset within its partition is stable even
    if executors are lost later. Only the row counts, one per shuffle partition, go through a single task.
    """
    partitioned = materialize(
        # Break ties by input partition ID so that a heavily repeated sort key can span several partitions.
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", shiftright("_id", _OFFSET_BITS))
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_earlier"))
    )
    row_number = col("_earlier") + col("_id") % (1 << _OFFSET_BITS) + 1
    return partitioned.join(broadcast_if_small(offsets), "_range").select(
        *df.columns, row_number.alias(name)
    )
