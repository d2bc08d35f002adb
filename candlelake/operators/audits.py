"""Data quality audits of raw bars and records, before any cleansing."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
)

from candlelake import market
from candlelake.functions.prices import differs_by_more_than, is_ohlc_range_invalid
from candlelake.functions.times import weekdays_between
from candlelake.schemas import BAR_VALUES, PRICES

EXTREME_MOVE_PERCENT = 10
PLAUSIBLE_PRICE_RANGE = (1_000, 1_000_000)

# Score multiplier for each kind of quality issue, and the score a series must exceed to be valid.
_SERIES_PENALTIES = {
    "null_values > 0": 0.9,
    "range_errors > 0": 0.8,
    "zero_volumes * 100 > record_count * 10": 0.9,
    "record_count * 100 < weekdays * 90": 0.8,
    "extreme_moves * 100 > record_count * 5": 0.95,
}
_VALID_SCORE_THRESHOLD = 0.7


def score_series_quality(
    source_bars: DataFrame, ids_per_bucket: int = 100_000
) -> DataFrame:
    """Score each (vendor, symbol) series for nulls, invalid OHLC ranges, zero volumes, gaps and extreme moves.

    A date may have been fetched any number of times, so the date range does not bound a series' row count. Bars
    are first pre-aggregated into buckets by date and bar ID range, then compared across bucket boundaries.
    """
    series_keys = ["symbol", "source"]
    bucket_keys = ["trade_date", "id_range"]
    bucket_window = Window.partitionBy(*series_keys, *bucket_keys).orderBy("bar_id")
    bars = (
        source_bars.filter("trade_date IS NOT NULL")
        .withColumn("id_range", expr(f"bar_id div {ids_per_bucket}"))
        .withColumn("previous", lag("close_price").over(bucket_window))
    )
    is_extreme_move = differs_by_more_than(
        col("close_price"), col("previous"), EXTREME_MOVE_PERCENT
    )
    issue_counts = {
        "null_values": count_if(col("value").isNull()),
        "range_errors": count_if(is_ohlc_range_invalid()),
        "zero_volumes": count_if(col("volume") == 0),
    }
    bucket_stats = bars.groupBy(*series_keys, *bucket_keys).agg(
        *(count.alias(name) for name, count in issue_counts.items()),
        F.count("*").alias("record_count"),
        count_if(is_extreme_move).alias("inner_moves"),
        min_by("close_price", "bar_id").alias("close_price"),
        max_by("close_price", "bar_id").alias("last_close"),
    )
    bucket_boundaries = bucket_stats.withColumn(
        "previous",
        lag("last_close").over(Window.partitionBy(*series_keys).orderBy(*bucket_keys)),
    )
    first_date = F.min("trade_date")
    last_date = F.max("trade_date")
    series_stats = bucket_boundaries.groupBy("source", "symbol").agg(
        F.sum("record_count").alias("record_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        *(F.sum(name).alias(name) for name in issue_counts),
        weekdays_between(first_date, last_date).alias("weekdays"),
        (F.sum("inner_moves") + count_if(is_extreme_move)).alias("extreme_moves"),
    )
    score = " * ".join(
        f"if({condition}, {factor}D, 1D)"
        for condition, factor in _SERIES_PENALTIES.items()
    )
    status = f"if({score} > {_VALID_SCORE_THRESHOLD}, 'valid', 'poor_quality')"
    return series_stats.selectExpr(
        "*", f"{score} AS quality_score", f"{status} AS status"
    )


def dataset_profile(daily_prices: DataFrame) -> DataFrame:
    """Return a one-row profile of size, coverage, null cells and failed checks. A null check result is a failure."""
    return daily_prices.agg(
        F.count("*").alias("total_records"),
        count_distinct("symbol").alias("symbols"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        expr(" + ".join(f"count_if({name} IS NULL)" for name in BAR_VALUES)).alias(
            "null_cells"
        ),
        count_if(coalesce(is_ohlc_range_invalid(), lit(True))).alias(
            "inconsistent_rows"
        ),
        expr("count_if((volume > 0) IS NOT TRUE) AS bad_volume_rows"),
        expr("count_if((value > 0) IS NOT TRUE) AS bad_value_rows"),
    ).selectExpr(
        "*",
        "inconsistent_rows = 0 AS prices_consistent",
        "bad_volume_rows = 0 AS volumes_positive",
        "bad_value_rows = 0 AS values_positive",
    )


def audit_exported_bars(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Return summary statistics, quality issue flags and an overall `passed` flag per symbol or file."""
    min_price = least(*PRICES)
    max_price = greatest(*PRICES)
    issue_conditions = {
        "has_nulls": expr(
            " OR ".join(
                f"{name} IS NULL" for name in ("symbol", "timestamp", *BAR_VALUES)
            )
        ),
        "price_inconsistent": is_ohlc_range_invalid(),
        "bad_volume": col("volume") <= 0,
        "bad_value": col("value") <= 0,
        "unusual_prices": (min_price < PLAUSIBLE_PRICE_RANGE[0])
        | (max_price > PLAUSIBLE_PRICE_RANGE[1]),
    }
    summary = bars.groupBy(by).agg(
        F.count("*").alias("records"),
        expr("date(min(timestamp)) AS first_date"),
        expr("date(max(timestamp)) AS last_date"),
        F.min(min_price).cast("double").alias("min_price"),
        F.max(max_price).cast("double").alias("max_price"),
        avg("volume").alias("avg_volume"),
        expr("double(coalesce(sum(value), 0)) AS total_value"),
        *(
            (count_if(condition) > 0).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    return summary.withColumn("passed", expr(f"NOT ({' OR '.join(issue_conditions)})"))


def count_constraint_violations(
    table_name: str,
    df: DataFrame,
    unique_key: Sequence[str],
    foreign_keys: Mapping[str, tuple[str, DataFrame]],
    checks: Mapping[str, str],
) -> DataFrame:
    """Count the rows of a table that violate each constraint. As in SQL, nulls are not violations.

    Args:
        unique_key: Key columns. Every row after the first with the same key counts as a `duplicate_key`.
        foreign_keys: Maps constraint name to a column and a single-column DataFrame of its distinct allowed values.
        checks: Maps constraint name to a SQL condition that must not evaluate to false.
    """
    key_sql = ", ".join(unique_key)
    # Pre-aggregate by the foreign key columns so hot keys cannot skew the joins.
    groups = df.groupBy(*(column for column, _ in foreign_keys.values())).agg(
        F.count("*").alias("size"),
        expr(f"count({key_sql}) AS keyed"),
        *(
            expr(f"count_if(NOT ({condition})) AS _{name}")
            for name, condition in checks.items()
        ),
    )
    for name, (column, allowed_values) in foreign_keys.items():
        lookup = allowed_values.toDF(column).withColumn("known", lit(True))
        orphan_count = expr(f"if({column} IS NOT NULL AND known IS NULL, size, 0)")
        groups = (
            groups.join(lookup, column, "left")
            .withColumn(f"_{name}", orphan_count)
            .drop("known")
        )
    totals = groups.selectExpr(
        "coalesce(sum(size), 0) AS total_rows",
        "coalesce(sum(keyed), 0) AS keyed",
        *(f"coalesce(sum(_{name}), 0) AS {name}" for name in (*foreign_keys, *checks)),
    )
    distinct_key_count = df.selectExpr(f"count(DISTINCT {key_sql})").scalar()
    counts = totals.withColumn(
        "duplicate_key", col("keyed") - distinct_key_count
    ).unpivot(
        "total_rows",
        ["duplicate_key", *foreign_keys, *checks],
        "check_name",
        "violations",
    )
    return counts.select(
        lit(table_name).alias("table_name"), "check_name", "total_rows", "violations"
    )


def audit_relational_constraints(
    source_bars: DataFrame,
    signals: DataFrame,
    risk_events: DataFrame,
    listings: DataFrame,
    strategies: DataFrame,
) -> DataFrame:
    """Count the violations that loading bars, signals and risk events into the relational store would cause."""
    symbol_fk = {"unknown_symbol": ("symbol", listings.select("symbol"))}
    strategy_names = strategies.select("strategy_name")
    audits = [
        count_constraint_violations(
            "source_bars",
            source_bars,
            ["source", "symbol", "trade_date"],
            symbol_fk,
            {},
        ),
        count_constraint_violations(
            "trading_signals",
            signals,
            ["signal_id"],
            {**symbol_fk, "unknown_strategy": ("strategy_name", strategy_names)},
            {
                "signal_type": f"signal_type IN {market.SIGNAL_TYPES}",
                "confidence": "confidence BETWEEN 0 AND 1",
            },
        ),
        count_constraint_violations(
            "risk_events",
            risk_events,
            ["event_id"],
            {**symbol_fk, "unknown_strategy": ("strategy", strategy_names)},
            {"severity": f"severity IN {market.SEVERITIES}"},
        ),
    ]
    return reduce(DataFrame.unionByName, audits)
