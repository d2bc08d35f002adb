"""Aggregation of clean intraday ticks into OHLCV bars and daily trading activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, make_date, max_by, min_by

from candlelake import schemas
from candlelake.functions import indicators, times
from candlelake.functions.performance import price_return_sql
from candlelake.functions.rolling import SeriesSpec, with_steps


def resample(ticks: DataFrame, length: timedelta) -> DataFrame:
    """Build one bar per symbol and non-empty, clock-aligned tumbling window from the ticks' close prices."""
    window_start = times.floor_time("data_timestamp", length).alias("window_start")
    return ticks.groupBy("symbol", window_start).agg(*_bar_aggs("data_timestamp"))


def daily_bars(silver: DataFrame) -> DataFrame:
    """Build one bar per symbol and day from intraday silver close prices, with the columns the gold layer needs.

    The date parts are grouping keys, so filters on them still prune the silver table's partitions.
    """
    bars = silver.groupBy("symbol", "year", "month", "day", "sector", "is_vn30").agg(
        *_bar_aggs("timestamp"),
        F.sum("value").alias("value"),
        F.min("timestamp").alias("first_timestamp"),
        *(avg(name).alias(name) for name in schemas.ROW_SCORES),
    )
    return bars.withColumns(
        {
            "timestamp": make_date("year", "month", "day").cast("timestamp_ntz"),
            "vwap": expr("coalesce(try_divide(traded_value, volume), close_price)"),
        }
    )


def with_intraday_indicators(bars: DataFrame) -> DataFrame:
    """Add `bar_return` and `sma_20`, which span day boundaries, and `day_vwap`, which resets daily."""
    series = SeriesSpec(order="window_start")
    day_to_date_window = SeriesSpec(
        ("symbol", "date(window_start)"), "window_start"
    ).so_far
    bars_with_indicators = with_steps(
        bars,
        [{"bar_return": price_return_sql(series, 1)}],
        indicators.moving_averages(series, [20]),
    )
    vwap_sql = f"try_divide(sum(traded_value) {day_to_date_window}, sum(volume) {day_to_date_window})"
    return bars_with_indicators.withColumn("day_vwap", expr(vwap_sql))


def compute_daily_activity(ticks: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute trade count, volume, average trade size and share turnover ratio per symbol and day."""
    daily_totals = ticks.groupBy(
        "symbol", col("data_timestamp").cast("date").alias("trade_date")
    ).agg(count("*").alias("trades_count"), F.sum("volume").alias("volume"))
    return daily_totals.join(shares, "symbol", "left").selectExpr(
        *daily_totals.columns,
        "volume / trades_count AS avg_trade_size",
        "volume / shares AS turnover_ratio",
    )


def _bar_aggs(time_column: str) -> list[Column]:
    return [
        min_by("close_price", time_column).alias("open_price"),
        F.max("close_price").alias("high_price"),
        F.min("close_price").alias("low_price"),
        max_by("close_price", time_column).alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("tick_count"),
        expr("sum(close_price * volume) AS traded_value"),
    ]
