"""Queries for table updates, time travel, maintenance and statistics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlelake import layouts, market
from candlelake.functions import times
from candlelake.functions.prices import source_rank
from candlelake.operators import inventory
from candlelake.operators.history import ChangeLog
from candlelake.plans import catalogue, edits, ingestion, maintenance, versions
from candlelake.queries.lake import RUN_TIME
from candlelake.schemas import BAR_VALUES
from candlelake.sources.buckets import BucketedTable
from candlelake.sources.landing import load
from candlelake.sources.revisions import RevisionedTable
from candlelake.sources.tables import Table
from candlelake.workspace import new_temp_path

logger = logging.getLogger(__name__)

_PRICE_KEY = ("symbol", "trade_date")
_HIGH_LOW_SWAP = {"high_price": "low_price", "low_price": "high_price"}
_HIGH_LOW_FIX_ASSIGNMENTS = _HIGH_LOW_SWAP | {"data_quality_score": "0.50"}


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor bars into the daily prices table, preferring the highest-priority vendor."""
    table = _create_prices_table(spark, data_dir)
    _merge_vendor_bars(table, data_dir)
    return table.read_with_actions().selectExpr(
        *_PRICE_KEY, *BAR_VALUES, "data_source", "action AS merge_action"
    )


def bucketed_upsert(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 6)
) -> DataFrame:
    """Bucket the daily prices by key, then upsert vendor bars an hour after `start` without shuffling the target."""
    prices = _load_prices_with_audit_columns(spark, data_dir, start)
    table_options = {
        "bucket_by": _PRICE_KEY,
        "buckets": max(len(prices.inputFiles()), 2),
        "commit_time": start,
    }
    table = BucketedTable(
        spark,
        new_temp_path(spark, "daily-prices"),
        prices.schema,
        layouts.MONTHLY_PARTITION_COLUMNS,
        **table_options,
    )
    table.append(table.gathered(prices))
    _merge_vendor_bars(table, data_dir, start + timedelta(hours=1))
    return table.read().drop(*table.partition_by)


def stored_table_changes(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 1, 6)
) -> DataFrame:
    """Load, upsert, update, delete and roll back daily prices in hourly commits and return the change feed."""
    prices = _load_prices_with_audit_columns(spark, data_dir, start)
    hour = timedelta(hours=1)
    table = RevisionedTable(
        spark,
        new_temp_path(spark, "daily-prices"),
        prices.schema,
        layouts.MONTHLY_PARTITION_COLUMNS,
    )
    replace(table, commit_time=start).append(table.gathered(prices))
    _merge_vendor_bars(table, data_dir, start + hour)
    edits.update_where(
        table, "high_price < low_price", _HIGH_LOW_SWAP, start + 2 * hour
    )
    edits.delete_where(table, "close_price <= 0", start + 3 * hour)
    latest_version = versions.roll_back(table, start + hour / 2, start + 4 * hour)
    return versions.read_change_feed(table, 1, latest_version, _PRICE_KEY).drop(
        *table.partition_by
    )


def zorder_table(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = layouts.BRONZE.cluster_by,
    max_files: int = 10,
) -> DataFrame:
    """Write market points partitioned by day, Z-order the table and return each row with its `data_file`."""
    points = load(spark, data_dir, "market_points")
    dated_points = points.withColumns(times.date_parts("data_timestamp"))
    table = RevisionedTable(
        spark,
        new_temp_path(spark, "points"),
        dated_points.schema,
        layouts.DAILY_PARTITION_COLUMNS,
    )
    table.append(table.gathered(dated_points))
    maintenance.zorder(table, columns, max_files)
    return table.read().selectExpr(*points.columns, "_metadata.file_path AS data_file")


def delete_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = "close_price <= 0 OR data_quality_score < 0.5",
) -> DataFrame:
    """Delete daily prices matching `condition` (by default invalid or low-quality rows) and return the rest."""
    table = _create_prices_table(spark, data_dir)
    edits.delete_where(table, condition)
    return table.read().drop(*table.partition_by)


def update_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = "high_price < low_price",
    assignments: Mapping[str, str] = _HIGH_LOW_FIX_ASSIGNMENTS,
) -> DataFrame:
    """Update daily prices matching `condition` and return the table. The defaults fix inverted highs and lows."""
    table = _create_prices_table(spark, data_dir)
    edits.update_where(table, condition, assignments)
    return table.read().drop(*table.partition_by)


def snapshot_at_version(
    spark: SparkSession, data_dir: str, version: int = 20
) -> DataFrame:
    """Return a snapshot of the versioned price table as of `version`."""
    return _load_price_change_log(spark, data_dir).at_version(version)


def snapshot_at_time(
    spark: SparkSession,
    data_dir: str,
    timestamp: datetime = datetime(2024, 12, 12, 17, 50, 0, 900_000),
) -> DataFrame:
    """Return a snapshot of the versioned price table as of `timestamp`, truncated to the second."""
    return _load_price_change_log(spark, data_dir).at_time(timestamp)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 50 commits of the versioned price table with their row metrics."""
    return _load_price_change_log(spark, data_dir).versions()


def restore_version(
    spark: SparkSession, data_dir: str, target: int | datetime = 20
) -> DataFrame:
    """Restore a copy of the versioned price table to `target` and return the restore commit."""
    commits = load(spark, data_dir, "price_commits")
    history_table = Table(spark, new_temp_path(spark, "price-commits"), commits.schema)
    history_table.append(commits)
    return edits.restore(history_table, target, RUN_TIME)


def compare_versions(
    spark: SparkSession,
    data_dir: str,
    first_version: int = 10,
    second_version: int = 30,
) -> DataFrame:
    """Compare two versions of the price table by size and changed rows."""
    change_log = _load_price_change_log(spark, data_dir)
    logger.info(
        "versions %d and %d have the same schema, that of their log: %s",
        first_version,
        second_version,
        change_log.commits.dtypes,
    )
    return change_log.compare(first_version, second_version)


def change_feed(
    spark: SparkSession, data_dir: str, start_version: int = 10, end_version: int = 30
) -> DataFrame:
    """Return the row-level changes to the price table over a range of versions."""
    return _load_price_change_log(spark, data_dir).changes(start_version, end_version)


def apply_retention(
    spark: SparkSession, data_dir: str, today: date = RUN_TIME.date()
) -> DataFrame:
    """Split four tables into live and archived rows, drop expired rows and return a summary of each tier."""
    output_dir = new_temp_path(spark, "retention")
    tables = _load_dated_tables(spark, data_dir)
    for table in tables:
        live_path, archive_path = (
            f"{output_dir}/{subdir}/{table.name}" for subdir in ("live", "archive")
        )
        maintenance.apply_retention(table, today, live_path, archive_path)
    return inventory.summarise_tiers(tables, today)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, estimated size and recommended file count per day for the three ingestion tables."""
    tables = [
        table
        for table in _load_dated_tables(spark, data_dir)
        if table.name != "daily_prices"
    ]
    for table in tables:
        logger.info(
            "%s has %s, partitioned by %s",
            table.name,
            table.rows.columns,
            table.layout.partition_by,
        )
    return inventory.profile_partitions(tables)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze and daily prices tables and read their size, schema and latest version from storage."""
    paths = {
        "bronze": new_temp_path(spark, "bronze"),
        "daily_prices": _create_prices_table(spark, data_dir).path,
    }
    ingestion.ingest_points(load(spark, data_dir, "market_points"), paths["bronze"])
    return (
        catalogue.describe_versions(spark, paths)
        .filter("is_latest")
        .selectExpr(
            "table_name",
            "row_count",
            "file_count",
            "fields",
            "partition_columns",
            "table_version AS latest_version",
            "committed_at",
        )
    )


def _load_price_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    return ChangeLog(load(spark, data_dir, "price_commits"))


def _create_prices_table(spark: SparkSession, data_dir: str) -> RevisionedTable:
    prices = (
        load(spark, data_dir, "daily_prices")
        .withColumns(times.date_parts("trade_date"))
        .drop("day")
    )
    table = RevisionedTable(
        spark,
        new_temp_path(spark, "daily-prices"),
        prices.schema,
        layouts.MONTHLY_PARTITION_COLUMNS,
    )
    table.append(table.gathered(prices))
    return table


def _load_prices_with_audit_columns(
    spark: SparkSession, data_dir: str, updated_at: datetime
) -> DataFrame:
    extra_columns = {
        edits.UPDATED_AT: times.timestamp_ntz_literal(updated_at),
        **times.date_parts("trade_date"),
    }
    return (
        load(spark, data_dir, "daily_prices")
        .withColumns(extra_columns)
        .drop("data_quality_score", "day")
    )


def _merge_vendor_bars(
    table: RevisionedTable, data_dir: str, run_time: datetime | None = None
) -> None:
    vendor_bars = load(table.spark, data_dir, "source_bars").withColumns(
        {
            "data_source": col("source"),
            "data_quality_score": lit(None),
            **times.date_parts("trade_date"),
        }
    )
    edits.merge(
        table,
        vendor_bars,
        _PRICE_KEY,
        [-source_rank(market.VENDOR_PRIORITY), "bar_id"],
        run_time,
    )


def _load_dated_tables(
    spark: SparkSession, data_dir: str
) -> list[inventory.DatedTable]:
    table_specs = {
        "market_points": (col("data_timestamp"), layouts.BRONZE),
        "daily_prices": (
            col("trade_date"),
            replace(layouts.SILVER, partition_by=layouts.MONTHLY_PARTITION_COLUMNS),
        ),
        "trading_signals": (col("signal_time"), layouts.SIGNALS),
        "risk_events": (times.read_time(col("event_time")), layouts.RISK_EVENTS),
    }
    return [
        inventory.DatedTable(
            name, load(spark, data_dir, name), time_column.cast("date"), layout
        )
        for name, (time_column, layout) in table_specs.items()
    ]
