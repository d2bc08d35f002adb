"""Streaming jobs that monitor the feeds and raise alerts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from candlelake import market
from candlelake.functions.prices import differs_by_more_than
from candlelake.functions.rolling import SeriesSpec
from candlelake.operators import messages as topics
from candlelake.operators.vendors import TOLERANCE_PERCENT
from candlelake.streaming import aggregates, sinks
from candlelake.streaming.aggregates import WindowedAggregate
from candlelake.streaming.runtime import StreamJob, StreamSettings

_MINUTE_KEY = ["symbol", "window_start"]


def start_feed_monitor(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain per-minute health metrics for each topic, including the minute in progress."""
    health = aggregates.feed_health(topics.parse_messages(messages))
    return sinks.write_aggregate(
        health.summary(), "monitoring/feed_health", settings, "date"
    )


def start_volume_spikes(
    messages: DataFrame, settings: StreamSettings, multiple: float = 5, period: int = 20
) -> StreamJob:
    """Alert when a symbol's one-minute volume exceeds `multiple` times the mean of its previous `period` windows."""
    ticks = topics.parse_ticks(messages).select("symbol", "event_time", "volume")
    minute_volumes = WindowedAggregate(
        ticks, ["symbol"], "1 minute", {"volume": F.sum("volume")}
    )
    detect_spikes = partial(judge_volumes, multiple=multiple, period=period)
    evaluator = sinks.WindowEvaluator(
        detect_spikes, reach=period, select=partial(_reconcile_alerts, keys=_MINUTE_KEY)
    )
    return sinks.evaluate_windows(
        minute_volumes, evaluator, "monitoring/volume_spikes", settings
    )


def judge_volumes(minutes: DataFrame, multiple: float, period: int) -> DataFrame:
    """Add each minute's trailing mean `usual_volume`, its `volume_ratio` to that mean, and the spike flag `is_active`."""
    trailing_window = SeriesSpec(order="window_start").before(period)
    sum_expr = f"sum(double(volume)) {trailing_window}"
    count_expr = f"count(*) {trailing_window}"
    metrics = {
        "usual_volume": expr(f"try_divide({sum_expr}, {count_expr})"),
        "volume_ratio": expr(f"try_divide(double(volume) * {count_expr}, {sum_expr})"),
    }
    return minutes.withColumns(metrics).withColumn(
        "is_active", expr(f"(volume_ratio > {multiple}) IS TRUE")
    )


def start_source_mismatches(
    messages: DataFrame,
    settings: StreamSettings,
    vendors: Sequence[str] = market.VENDOR_PRIORITY,
) -> StreamJob:
    """Alert when a vendor's last price in a minute deviates from that of the highest-priority vendor with a quote."""
    ticks = topics.parse_ticks(messages).filter(col("source").isin(*vendors))
    # The sort key comes first in the struct, so max() returns the vendor's latest quote.
    quote = struct(*topics.MARKET_ORDER, "source", col("close_price").alias("price"))
    quotes = array(*(when(col("source") == vendor, quote) for vendor in vendors)).alias(
        "quotes"
    )
    last_quotes = array(*(F.max(col("quotes")[index]) for index in range(len(vendors))))
    minute_quotes = WindowedAggregate(
        ticks.select("symbol", "event_time", quotes),
        ["symbol"],
        "1 minute",
        {"quotes": last_quotes},
    )
    evaluator = sinks.WindowEvaluator(
        _detect_quote_divergence,
        select=partial(_reconcile_alerts, keys=[*_MINUTE_KEY, "other_source"]),
    )
    return sinks.evaluate_windows(
        minute_quotes, evaluator, "monitoring/source_mismatches", settings
    )


def filter_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have not been retracted."""
    return alerts.filter("is_active").drop("is_active", "date")


def _detect_quote_divergence(minutes: DataFrame) -> DataFrame:
    quote_pairs = minutes.selectExpr(
        "*",
        "array_compact(quotes)[0] AS base",
        "explode(array_compact(quotes)) AS other",
    )
    exceeds_tolerance = differs_by_more_than(
        col("other.price"), col("base.price"), TOLERANCE_PERCENT["close_price"]
    )
    return quote_pairs.withColumn("is_active", exceeds_tolerance).selectExpr(
        *_MINUTE_KEY,
        "base.source AS base_source",
        "other.source AS other_source",
        "base.price AS base_price",
        "other.price AS other_price",
        "other.price / base.price - 1 AS deviation",
        "is_active",
        "date",
    )


def _reconcile_alerts(
    results_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return active alerts and retracted ones, which are kept as inactive because someone may have acted on them."""
    previously_raised = existing_df.select(*keys, lit(True).alias("was_raised"))
    return results_df.join(previously_raised, keys, "left").filter(
        "is_active OR was_raised"
    )
