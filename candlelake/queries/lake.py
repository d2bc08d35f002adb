"""Queries that populate or report on the bronze, silver and gold tables."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from candlelake import layouts, schemas
from candlelake.functions.times import (
    date_parts,
    date_range_filter,
    timestamp_ntz_literal,
)
from candlelake.operators import bronze, cleansing, gold, reports, silver
from candlelake.operators.conformance import conform_to_schema
from candlelake.operators.differences import with_last_change
from candlelake.operators.silver import CompanyReferenceData
from candlelake.plans import gold_upkeep, ingestion, refinement, restatement
from candlelake.queries import load_duckdb_sql
from candlelake.schemas import BAR_VALUES, PRICES
from candlelake.sources.landing import load
from candlelake.sources.tables import Table
from candlelake.sources.vendor_companies import dividends, parse_share_counts
from candlelake.workspace import new_temp_path

# Queries use a fixed run timestamp so that results are comparable across runs.
RUN_TIME = datetime(2025, 1, 1)

CHANGE_COLUMNS = (
    "price_change",
    "price_change_pct",
    "price_limit_up",
    "price_limit_down",
)
_VALIDATION_COLUMNS = ("source", "year", "month", "day", "missing_fields", "accepted")

# Start dates of the second and third deliveries in `silver_restatement`, followed by the equivalent DuckDB
# SQL, which runs a full backfill on the data received up to each delivery and diffs the three results.
DELIVERY_CUTOFF_DATES = (date(2024, 12, 3), date(2024, 12, 17))
_RESTATED_COLUMNS = (
    "close_price",
    "volume",
    "price_change",
    "price_limit_up",
    "adj_close",
    "adj_volume",
    "trades_count",
    "turnover_ratio",
)
_BACKFILLS_SQL = " UNION ALL ".join(
    f"""(
    WITH market_points AS (FROM main.market_points WHERE ingestion_timestamp < '{cutoff}'),
         feed_payloads AS (FROM main.feed_payloads WHERE received_at < '{cutoff}')
    SELECT symbol, data_timestamp, {", ".join(_RESTATED_COLUMNS)}, {run} AS run, [{", ".join(_RESTATED_COLUMNS)}] AS numbers
    FROM ({load_duckdb_sql("bronze_to_silver")})
    JOIN ({load_duckdb_sql("enrich_silver")}) USING (symbol, data_timestamp, close_price, volume))"""
    for run, cutoff in enumerate([*DELIVERY_CUTOFF_DATES, "infinity"], start=1)
)
RESTATED_SILVER_SQL = f"""
WITH runs AS (
    SELECT *, lag(numbers) OVER (PARTITION BY symbol, data_timestamp ORDER BY run) AS earlier FROM ({_BACKFILLS_SQL})
), changes AS (
    SELECT symbol, data_timestamp, min(run) AS first_run, max(run) AS changed_run
    FROM (SELECT *, unnest(numbers) AS a, unnest(earlier) AS b FROM runs)
    WHERE a IS DISTINCT FROM b AND (abs(a - b) < 1e-9 * abs(a)) IS NOT TRUE
    GROUP BY ALL
)
SELECT * EXCLUDE (run, numbers, earlier) FROM runs JOIN changes USING (symbol, data_timestamp) WHERE run = 3
"""


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest points into bronze through the quality gate, and return each batch's validation result."""
    return ingestion.ingest_points(
        load(spark, data_dir, "market_points"), new_temp_path(spark, "bronze")
    )


def bronze_json_folders(
    spark: SparkSession, data_dir: str, market_type: str = "EQUITY"
) -> DataFrame:
    """Write all points as bronze JSON records partitioned by day, and read them back."""
    table = Table(
        spark,
        new_temp_path(spark, "bronze-json"),
        schemas.BRONZE,
        layouts.DAILY_PARTITION_COLUMNS,
        file_format="json",
    )
    points = load(spark, data_dir, "market_points").withColumns(
        date_parts("data_timestamp")
    )
    table.append(bronze.to_bronze(table.gathered(points), market_type=market_type))
    return table.read().selectExpr(
        "sequence_id AS point_id",
        "source",
        "symbol",
        "exchange",
        "market_type",
        "data_timestamp",
        *BAR_VALUES,
        "trading_session",
        "raw_data",
        *table.partition_by,
    )


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points grouped by their missing required bronze fields."""
    records = bronze.to_bronze(
        load(spark, data_dir, "market_points"), default_source=None
    )
    conformed_records = conform_to_schema(records, schemas.BRONZE)
    return conformed_records.groupBy("missing_fields", "accepted").agg(
        count("*").alias("records")
    )


def ingest_signals(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest signals, quarantine incomplete records, and return each record's validation result."""
    output_dir = new_temp_path(spark, "signals")
    signals = load(spark, data_dir, "trading_signals")
    result = ingestion.ingest_signals(
        signals, f"{output_dir}/table", f"{output_dir}/rejects", run_time
    )
    return result.ledger().select(
        "signal_id",
        "symbol",
        "signal_time",
        "strategy_name",
        "signal_type",
        "confidence",
        *_VALIDATION_COLUMNS,
    )


def ingest_risk_events(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest risk events, quarantine incomplete records, and return each record's validation result."""
    output_dir = new_temp_path(spark, "risk-events")
    events = load(spark, data_dir, "risk_events")
    result = ingestion.ingest_risk_events(
        events, f"{output_dir}/table", f"{output_dir}/rejects", run_time
    )
    return result.ledger().select(
        "event_id",
        "event_timestamp",
        "event_type",
        "severity",
        "symbol",
        "description",
        *_VALIDATION_COLUMNS,
    )


def scan_bronze_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Write all points to bronze, and read the valid points from one day's partition (the latest by default)."""
    table = layouts.BRONZE.at(spark, new_temp_path(spark, "bronze"))
    table.append(
        table.gathered(bronze.to_bronze(load(spark, data_dir, "market_points")))
    )
    return refinement.get_valid_points(
        table.read(), day or refinement.get_latest_stored_date(table, "is_valid")
    ).select(
        "sequence_id",
        "source",
        "symbol",
        "data_timestamp",
        "trading_session",
        *BAR_VALUES,
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill silver from all points, and return its main columns."""
    points = load(spark, data_dir, "market_points")
    listings = load(spark, data_dir, "listings")
    run = refinement.backfill_silver(
        points, CompanyReferenceData(listings), new_temp_path(spark, "silver"), run_time
    )
    return run.table.read().selectExpr(
        "symbol",
        "timestamp AS data_timestamp",
        "exchange",
        "sector",
        "market_cap_category",
        "is_vn30",
        *PRICES,
        "volume",
        *CHANGE_COLUMNS,
        "vwap",
        "bid_ask_spread",
        "data_accuracy_score",
        "source_reliability_score",
    )


def enrich_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill silver with vendor dividends and share counts, and return adjusted prices and trading activity."""
    reference_data = replace(
        _load_company_facts(spark, data_dir),
        dividends=dividends(load(spark, data_dir, "feed_payloads")),
    )
    points = load(spark, data_dir, "market_points")
    return (
        refinement.backfill_silver(
            points, reference_data, new_temp_path(spark, "silver"), run_time
        )
        .table.read()
        .selectExpr(
            "symbol",
            "timestamp AS data_timestamp",
            "close_price",
            "volume",
            "adj_open",
            "adj_high",
            "adj_low",
            "adj_close",
            "adj_volume",
            "trades_count",
            "avg_trade_size",
            "turnover_ratio",
        )
    )


def silver_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = DELIVERY_CUTOFF_DATES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update silver in batches split by arrival time, and return each row with the runs that added and last changed it."""
    root = new_temp_path(spark, "lake")
    listings = load(spark, data_dir, "listings")
    snapshots = []
    for points, payloads in _split_deliveries(spark, data_dir, cutoff_dates):
        restatement.apply_delivery(points, payloads, listings, root, run_time)
        silver_df = layouts.SILVER.at(spark, f"{root}/silver").read()
        snapshots.append(
            silver_df.selectExpr(
                "symbol", "timestamp AS data_timestamp", *_RESTATED_COLUMNS
            )
        )
    history = with_last_change(snapshots, ["symbol", "data_timestamp"])
    return history.withColumnsRenamed(
        {"first_seen": "first_run", "last_changed": "changed_run"}
    )


def gold_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = DELIVERY_CUTOFF_DATES[1:],
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update silver and daily gold in batches split by arrival time, and return the final gold table's main columns."""
    root = new_temp_path(spark, "lake")
    listings = load(spark, data_dir, "listings")
    for points, payloads in _split_deliveries(spark, data_dir, cutoff_dates):
        restatement.apply_delivery(points, payloads, listings, root, run_time)
        gold_upkeep.refresh_gold(spark, root)
    return (
        layouts.GOLD.at(spark, f"{root}/gold")
        .read()
        .selectExpr(
            "symbol",
            "date(date) AS trade_date",
            "close",
            "volume",
            "returns_1d",
            "returns_21d",
            "sma_20",
            "on_balance_volume",
            "beta_60d",
            "sector_relative_strength",
            "market_cap",
            "vn30_weight",
        )
    )


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return cleaned daily bars in a date range, by default the one-year gold lookback from the latest trading day."""
    bars = _build_daily_silver(spark, data_dir)
    end_date = end_date or refinement.get_latest_trade_date(
        load(spark, data_dir, "daily_prices")
    )
    in_range = date_range_filter(
        "timestamp", start_date or end_date - refinement.GOLD_LOOKBACK, end_date
    )
    return bars.filter(in_range).select("symbol", "trade_date", "sector", *BAR_VALUES)


def silver_to_gold(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Write one day's gold rows (the latest by default) from the daily bars, and return their main columns."""
    bars = _build_daily_silver(spark, data_dir)
    shares = parse_share_counts(load(spark, data_dir, "feed_payloads"))
    day = day or refinement.get_latest_trade_date(load(spark, data_dir, "daily_prices"))
    run = refinement.build_gold(bars, new_temp_path(spark, "gold"), day, shares=shares)
    return run.table.read().selectExpr(
        "symbol",
        "date(date) AS trade_date",
        "close",
        "returns_1d",
        "returns_21d",
        "returns_252d",
        "sma_20",
        "sma_200",
        "macd",
        "macd_signal",
        "rsi_14",
        "volatility_30d",
        "on_balance_volume",
    )


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all gold columns for each daily bar, using the symbol's full history."""
    shares = parse_share_counts(load(spark, data_dir, "feed_payloads"))
    return gold.build_daily_gold(_build_daily_silver(spark, data_dir), shares=shares)


def lake_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the medallion pipeline on the intraday points, and return the latest day's main indicators."""
    points = load(spark, data_dir, "market_points")
    reference_data = _load_company_facts(spark, data_dir)
    runs = refinement.run_medallion_pipeline(
        points, reference_data, new_temp_path(spark, "lake"), run_time, intraday=True
    )
    return (
        runs["gold"]
        .table.read()
        .selectExpr(
            "symbol",
            "timestamp AS data_timestamp",
            "close",
            "returns_1d",
            "returns_21d",
            "sma_20",
            "sma_200",
            "macd",
            "on_balance_volume",
            "quality_score",
        )
    )


def intraday_market_standing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute index weight, sector strength, beta and correlation for each cleaned point, as of its timestamp."""
    points = load(spark, data_dir, "market_points")
    reference_data = _load_company_facts(spark, data_dir)
    silver_df = silver.points_to_silver(points, reference_data.listings, run_time)
    return gold.build_intraday_gold(silver_df, shares=reference_data.shares).selectExpr(
        "symbol",
        "timestamp AS data_timestamp",
        "vn30_weight",
        "sector_relative_strength",
        "beta_60d",
        "beta_252d",
        "vn_index_correlation_30d",
    )


def lake_daily_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the medallion pipeline from intraday points to daily gold, and return its market-wide metrics."""
    points = load(spark, data_dir, "market_points")
    reference_data = _load_company_facts(spark, data_dir)
    return (
        refinement.run_medallion_pipeline(
            points, reference_data, new_temp_path(spark, "lake"), run_time
        )["gold"]
        .table.read()
        .selectExpr(
            "symbol",
            "date(date) AS trade_date",
            "open",
            "high",
            "low",
            "close",
            "volume",
            "quality_score",
            "returns_1d",
            "returns_21d",
            "volatility_30d",
            "beta_60d",
            "beta_252d",
            "vn_index_correlation_30d",
            "sector_relative_strength",
            "market_cap",
            "vn30_weight",
        )
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range and mean quality scores of the cleaned points."""
    points = cleansing.clean_points(load(spark, data_dir, "market_points"))
    return reports.silver_quality(points, "data_timestamp")


def silver_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by point count after cleansing."""
    usable_points = cleansing.filter_usable_points(
        load(spark, data_dir, "market_points")
    )
    return reports.busiest_symbols(
        usable_points.select("symbol", "data_timestamp").distinct()
    )


def _split_deliveries(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield batches of points and vendor payloads, split by arrival time at `cutoff_dates`."""

    def load_batch(table_name: str, arrival_column: str, batch_index: int) -> DataFrame:
        row_batch_index = sum(
            (
                (col(arrival_column) >= timestamp_ntz_literal(cutoff)).cast("int")
                for cutoff in cutoff_dates
            ),
            lit(0),
        )
        return load(spark, data_dir, table_name).filter(row_batch_index == batch_index)

    for batch_index in range(len(cutoff_dates) + 1):
        yield load_batch(
            "market_points", "ingestion_timestamp", batch_index
        ), load_batch("feed_payloads", "received_at", batch_index)


def _load_company_facts(spark: SparkSession, data_dir: str) -> CompanyReferenceData:
    return CompanyReferenceData(
        load(spark, data_dir, "listings"),
        shares=parse_share_counts(load(spark, data_dir, "feed_payloads")),
    )


def _build_daily_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = load(spark, data_dir, "daily_prices")
    listings = load(spark, data_dir, "listings")
    return silver.build_daily_silver(prices, listings)
