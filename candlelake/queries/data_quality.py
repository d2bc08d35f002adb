"""Data quality suites, audits and market surveillance checks for the landing tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlelake.functions.prices import typical_price
from candlelake.functions.rolling import DAILY, with_steps
from candlelake.operators import (
    audits,
    gold,
    quality,
    quality_rules,
    surveillance,
    vendors,
)
from candlelake.operators.cleansing import clean_bars
from candlelake.operators.ordering import max_subquery
from candlelake.plans import extraction, inspection
from candlelake.sources.landing import load
from candlelake.workspace import new_temp_path


def dq_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bronze rules and weighted score on all points, as of the latest ingestion time."""
    report = inspection.inspect_table(
        _load_bronze_rows(spark, data_dir), quality_rules.bronze_rules()
    )
    return report.rules.drop("rule_type")


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the silver rules and weighted score on the uncleaned daily prices."""
    report = inspection.inspect_table(
        _load_silver_rows(spark, data_dir), quality_rules.silver_rules()
    )
    return report.rules.drop("rule_type")


def dq_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gold rules and quality score on each day's analytics rows."""
    daily_results = inspection.inspect_groups(
        _load_gold_rows(spark, data_dir), quality_rules.gold_rules(), ["trade_date"]
    )
    return daily_results.selectExpr(
        "trade_date",
        "total_records",
        "offences.symbol_format AS bad_symbols",
        "offences.returns_1d_completeness AS null_returns",
        "offences.volatility_30d_completeness AS null_volatilities",
        "failed_rules",
        "quality_score",
    )


def dq_strict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's failures and score, including checks on price bands, vendor consensus and derived values."""
    prices = load(spark, data_dir, "daily_prices")
    join_keys = ["symbol", "trade_date"]
    points = surveillance.with_price_band(_load_bronze_rows(spark, data_dir), prices)
    consensus = vendors.reconcile_bars(load(spark, data_dir, "source_bars")).select(
        *join_keys, "source_consensus"
    )
    suites = {
        "bronze": (points, quality_rules.bronze_rules),
        "silver": (
            _load_silver_rows(spark, data_dir).join(consensus, join_keys, "left"),
            quality_rules.silver_rules,
        ),
        "gold": (_load_gold_rows(spark, data_dir), quality_rules.gold_rules),
    }
    summaries = (
        quality.summary(quality.evaluate_rules(df, build_rules(strict=True))).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, (df, build_rules) in suites.items()
    )
    return reduce(DataFrame.union, summaries)


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issues and a score for each vendor and symbol."""
    return audits.score_series_quality(load(spark, data_dir, "source_bars"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, coverage and basic validity of the daily prices."""
    return audits.dataset_profile(load(spark, data_dir, "daily_prices"))


def csv_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily prices to CSV, read them back, and audit the result per symbol."""
    return extraction.export_csv(
        load(spark, data_dir, "daily_prices"), new_temp_path(spark, "csv")
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each constraint of the relational database."""
    table_names = (
        "source_bars",
        "trading_signals",
        "risk_events",
        "listings",
        "strategy_definitions",
    )
    return audits.audit_relational_constraints(
        *(load(spark, data_dir, name) for name in table_names)
    )


def price_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points outside the daily price band around the previous close."""
    points = load(spark, data_dir, "market_points")
    prices = load(spark, data_dir, "daily_prices")
    return surveillance.price_limit_breaches(points, prices)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars with a price jump, very low volume or a volume spike."""
    return surveillance.detect_anomalies(
        clean_bars(load(spark, data_dir, "daily_prices"))
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing from each symbol's history."""
    return surveillance.find_calendar_gaps(load(spark, data_dir, "daily_prices"))


def _load_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    points = load(spark, data_dir, "market_points")
    return points.withColumn("checked_at", max_subquery(points, "ingestion_timestamp"))


def _load_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    exchanges = load(spark, data_dir, "listings").select("symbol", "exchange")
    prices = load(spark, data_dir, "daily_prices").join(exchanges, "symbol", "left")
    return prices.withColumns({"timestamp": col("trade_date"), "vwap": typical_price()})


def _load_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = with_steps(
        clean_bars(load(spark, data_dir, "daily_prices")),
        *gold.windowed_formulas(DAILY)
    )
    return bars.withColumns({"date": col("trade_date"), "close": col("close_price")})
