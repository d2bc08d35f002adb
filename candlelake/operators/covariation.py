"""Intraday beta and correlation from asynchronously observed prices.

Covariance uses the Hayashi-Yoshida (2005) estimator: the sum of return products over all overlapping intervals. No
pairwise join is needed. The member returns overlapping an interval are those that start before its end, minus those
that have ended by its start. Both are cumulative sums over the day's timeline, which is partitioned into fixed time
buckets so that heavily traded symbols do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from candlelake import schemas
from candlelake.functions import times
from candlelake.operators.tick_series import TickSeries
from candlelake.workspace import broadcast_if_small, write_and_reload

# Variances at or below this threshold are treated as zero.
MIN_VARIANCE = 1e-12
SLICE_LENGTH = timedelta(seconds=10)

_MOMENTS = ("realized_variance", "market_covariance", "market_variance")


def build_return_intervals(points: DataFrame, series: TickSeries) -> DataFrame:
    """Return `start`, `end` and the log return `move` of consecutive clean points per symbol and `trade_date`."""
    prices = points.select("symbol", "data_timestamp", "close_price")
    lagged = series.with_previous(
        prices, "previous", struct("data_timestamp", "close_price")
    )
    return lagged.filter(
        "date(previous.data_timestamp) = date(data_timestamp)"
    ).selectExpr(
        "symbol",
        "date(data_timestamp) AS trade_date",
        "previous.data_timestamp AS start",
        "data_timestamp AS end",
        "ln(close_price / previous.close_price) AS move",
    )


def compute_intraday_beta(
    intervals: DataFrame, members: DataFrame, slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Compute `intervals`, `realized_variance`, `market_covariance`, `beta` and `correlation` per symbol and day.

    The market is the equal-weighted mean of the `members` with intervals that day. Intervals that share only an
    endpoint do not overlap. The estimator is not positive semidefinite, so correlations may fall outside [-1, 1].
    """
    flagged = intervals.join(
        broadcast_if_small(members.select("symbol", lit(True).alias("is_member"))),
        "symbol",
        "left",
    )
    symbol_variance, covariance, market_variance = map(col, _MOMENTS)
    ratios = {
        "beta": _beta(covariance, market_variance),
        "correlation": _correlation(symbol_variance, covariance, market_variance),
    }
    return (
        _compute_daily_moments(flagged, slice_length)
        .withColumns(ratios)
        .drop("market_variance")
    )


def compute_covariations(
    silver: DataFrame, series: TickSeries | None = None
) -> DataFrame:
    """Compute `schemas.COVARIATIONS` rows from complete days of silver, using each day's own index membership."""
    series = replace(
        series or TickSeries.measure(silver, "timestamp"), time="data_timestamp"
    )
    intervals = build_return_intervals(
        silver.withColumnRenamed("timestamp", "data_timestamp"), series
    )
    members = silver.filter("is_vn30").selectExpr(
        "symbol", "date(timestamp) AS trade_date", "true AS is_member"
    )
    flagged = intervals.join(
        broadcast_if_small(members.distinct()), ["symbol", "trade_date"], "left"
    )
    daily_moments = _compute_daily_moments(flagged, SLICE_LENGTH).withColumns(
        times.date_parts("trade_date")
    )
    return daily_moments.select(*schemas.COVARIATIONS.names)


def compute_opening_sensitivity(
    symbol_days: DataFrame,
    covariations: DataFrame,
    beta_periods: Sequence[int] = (60, 252),
    correlation_period: int = 30,
) -> DataFrame:
    """Compute `beta_Nd` and `vn_index_correlation_Nd` as of the open for each row of `symbol_days`.

    Both pool the `covariations` of the last N prior days on which the symbol and the market had intervals.
    The current day is excluded to avoid look-ahead bias. Correlations are clipped to [-1, 1].
    """
    daily_moments = covariations.filter("market_covariance IS NOT NULL").selectExpr(
        "symbol",
        "make_date(year, month, day) AS trade_date",
        "true AS is_close",
        *_MOMENTS,
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date", "is_close")

    def sum_trailing_moments(period: int) -> list[Column]:
        return [
            F.sum(name).over(symbol_window.rowsBetween(1 - period, 0))
            for name in _MOMENTS
        ]

    correlation = _correlation(*sum_trailing_moments(correlation_period))
    correlation = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    ratios = struct(
        *(
            _beta(*sum_trailing_moments(period)[1:]).alias(f"beta_{period}d")
            for period in beta_periods
        ),
        correlation.alias(f"vn_index_correlation_{correlation_period}d"),
    )
    closing_ratios = daily_moments.select(
        "symbol", "trade_date", "is_close", ratios.alias("ratios")
    )
    timeline = closing_ratios.unionByName(
        symbol_days.selectExpr("symbol", "trade_date", "false AS is_close"), True
    )
    forward_filled = timeline.withColumn(
        "ratios", last("ratios", True).over(symbol_window)
    )
    return forward_filled.filter("NOT is_close").select(
        "symbol", "trade_date", "ratios.*"
    )


def _beta(covariance: Column, market_variance: Column) -> Column:
    return when(market_variance > MIN_VARIANCE, covariance / market_variance)


def _correlation(
    symbol_variance: Column, covariance: Column, market_variance: Column
) -> Column:
    return when(
        (market_variance > MIN_VARIANCE) & (symbol_variance > MIN_VARIANCE),
        covariance / sqrt(market_variance * symbol_variance),
    )


def _compute_daily_moments(intervals: DataFrame, slice_length: timedelta) -> DataFrame:
    """Compute the interval count and the three moments per symbol and day. Requires an `is_member` column."""
    events = _with_member_sums(write_and_reload(intervals, "intervals"), slice_length)
    daily_stats = events.groupBy("symbol", "trade_date", "is_member").agg(
        count_if("is_start").alias("intervals"),
        expr("sum(move * move) FILTER (WHERE is_start) AS realized_variance"),
        expr("sum(move * if(is_start, -ended, started)) AS covariation"),
    )
    daily_stats = write_and_reload(daily_stats, "covariations")
    market_stats = (
        daily_stats.filter("is_member")
        .groupBy("trade_date")
        .agg(
            count("*").alias("members"),
            expr("avg(covariation) / count(*) AS market_variance"),
        )
    )
    joined = daily_stats.join(broadcast_if_small(market_stats), "trade_date", "left")
    joined = joined.withColumn("market_covariance", expr("covariation / members"))
    return joined.select("symbol", "trade_date", "intervals", *_MOMENTS)


def _with_member_sums(intervals: DataFrame, slice_length: timedelta) -> DataFrame:
    """Expand intervals into start and end events, with daily running sums of `started` and `ended` member returns.

    End events sort before start events at the same timestamp, so adjacent intervals do not count as overlapping.
    """
    events = intervals.selectExpr(
        "symbol",
        "trade_date",
        "is_member",
        "move",
        "stack(2, true, start, false, end) AS (is_start, moment)",
    ).withColumn("slice", times.floor_time("moment", slice_length))
    terms = {
        "started": expr("if(is_member AND is_start, move, 0)"),
        "ended": expr("if(is_member AND NOT is_start, move, 0)"),
    }
    # A day has a bounded number of time slices, so their totals fit in a single task.
    prior_slices_window = (
        Window.partitionBy("trade_date")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = events.groupBy("trade_date", "slice").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(prior_slices_window)).alias(name)
            for name in terms
        )
    ).alias("carried")
    slice_window = Window.partitionBy("trade_date", "slice").orderBy(
        "moment", "is_start"
    )
    slice_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumns(
            {name: F.sum(term).over(slice_window) for name, term in terms.items()}
        )
        .join(
            broadcast_if_small(slice_totals.select("trade_date", "slice", offsets)),
            ["trade_date", "slice"],
        )
        .withColumns({name: col(name) + col("carried")[name] for name in terms})
    )
