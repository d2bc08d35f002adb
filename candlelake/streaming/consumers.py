"""Streaming jobs that route messages to handlers and persist each handler's current state in a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from candlelake.operators import messages as topics
from candlelake.streaming import sinks
from candlelake.streaming.aggregates import aggregate_latest_by_arrival
from candlelake.streaming.runtime import StreamJob, StreamSettings

DEAD_LETTERS = "dead_letters"


def start_routing(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Write valid messages to the `outlet=<route>` partition and all others to `outlet=dead_letters`.

    A single sink writes all partitions, so each message is parsed once and written to exactly one of them.
    """
    routed_df = topics.parse_messages(messages).withColumn("route", topics.route())
    outlet = when(col("is_sound"), col("route")).otherwise(DEAD_LETTERS)
    output_df = routed_df.select(
        *messages.columns, "route", "is_sound", outlet.alias("outlet")
    )
    return sinks.append_rows(output_df, "routed", settings, "outlet")


def start_record_stream(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Append every signal and risk message, with its full decoded payload in the `signal` or `risk` column."""
    return sinks.append_rows(
        topics.decode_records(messages), "records", settings, "topic"
    )


def start_latest_prices(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain the latest price, total volume and tick count for each symbol."""
    ticks = topics.parse_ticks_with_defaults(messages).withColumnRenamed(
        "close_price", "latest_price"
    )
    prices = aggregate_latest_by_arrival(
        ticks, ["symbol"], ["latest_price"], total_volume="volume", tick_count="1L"
    )
    return sinks.write_aggregate(prices, "state/latest_prices", settings)


def start_active_signals(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain the latest signal for each symbol. Signals do not expire."""
    columns = [
        "event_time",
        "source",
        "action",
        "confidence",
        "price",
        "quantity",
        "strategy",
    ]
    signals = aggregate_latest_by_arrival(
        topics.parse_signals_with_defaults(messages), ["symbol"], columns
    )
    return sinks.write_aggregate(signals, "state/active_signals", settings)


def start_portfolio_metrics(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain the latest value of each portfolio-level risk metric."""
    updates = topics.parse_portfolio_metric_updates(messages)
    metrics = aggregate_latest_by_arrival(
        updates, ["metric"], ["metric_value", "event_time"], updates="1L"
    )
    return sinks.write_aggregate(metrics, "state/portfolio_metrics", settings)
