"""Inventory reports for the lake's tables, by date and storage tier."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from candlelake.layouts import TableLayout

# Size estimation assumptions, and the file count above which a table should be compacted.
BYTES_PER_ROW = 500
TARGET_FILE_SIZE_MB = 256
MAX_TABLE_FILES = 100


@dataclass(frozen=True)
class DatedTable:
    """A table's data, the date column that determines row age, and its storage policy."""

    name: str
    rows: DataFrame
    date: Column
    layout: TableLayout

    def tier(self, today: date) -> Column:
        """Classify each row as `expired`, `cold` or `hot` by its age in days. Rows with a null date are hot."""
        tier = when(
            self.date < today - timedelta(self.layout.retention_days), "expired"
        )
        if self.layout.cold_after_days is not None:
            tier = tier.when(
                self.date < today - timedelta(self.layout.cold_after_days), "cold"
            )
        return tier.otherwise("hot")


def summarise_tiers(tables: Sequence[DatedTable], today: date) -> DataFrame:
    """Return the row count and date range per table and storage tier."""
    tiers_df = _union(
        t.rows.select(
            lit(t.name).alias("table_name"),
            t.tier(today).alias("tier"),
            t.date.alias("day"),
        )
        for t in tables
    )
    return tiers_df.groupBy("table_name", "tier").agg(
        *_count_and_date_range_aggs(col("day"))
    )


def profile_partitions(tables: Sequence[DatedTable]) -> DataFrame:
    """Return the row count, estimated size and recommended file count per table and day, with table totals."""
    dates_df = _union(
        t.rows.select(lit(t.name).alias("table_name"), t.date.alias("data_date"))
        for t in tables
    )
    size_mb = f"row_count * {BYTES_PER_ROW} / {2**20}"
    return (
        dates_df.groupBy("table_name", "data_date")
        .agg(count("*").alias("row_count"))
        .withColumn("size_mb", expr(size_mb))
        .withColumn(
            "advised_files",
            expr(f"greatest(floor(size_mb / {TARGET_FILE_SIZE_MB}), 1)"),
        )
        .selectExpr(
            "*",
            "sum(row_count) OVER (PARTITION BY table_name) AS table_rows",
            "sum(advised_files) OVER (PARTITION BY table_name) AS table_files",
        )
        .withColumn("needs_compaction", col("table_files") > MAX_TABLE_FILES)
    )


def _count_and_date_range_aggs(date_col: Column) -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    ]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
