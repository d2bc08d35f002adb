"""Streaming jobs that populate the bronze, silver and gold layers from the tick, signal and risk topics.

Each takes a message stream in the landing schema, from `landing.load_stream` or from Kafka.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlelake.functions import times
from candlelake.operators import messages as topics
from candlelake.sources.vendor_quotes import socket_ticks
from candlelake.streaming import aggregates, sinks
from candlelake.streaming.runtime import StreamJob, StreamSettings
from candlelake.workspace import materialize

# Columns in which aggregate tables store the number of source messages per row.
_MESSAGE_COUNT_COLUMNS = ("tick_count", "signal_count", "event_count")


def start_ticks(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Append every valid tick to bronze."""
    return _append_by_arrival(
        topics.parse_ticks(messages), "bronze/market_ticks", "ingestion_time", settings
    )


def start_bars(messages: DataFrame, settings: StreamSettings, length: str) -> StreamJob:
    """Write bars of interval `length`, such as "1 minute" or "1 hour", to a silver table named after the interval."""
    return sinks.write_windows(
        aggregates.aggregate_tick_bars(topics.parse_ticks(messages), length),
        _get_bar_table_name(length),
        settings,
    )


def start_bar_rollups(
    messages: DataFrame, settings: StreamSettings, lengths: Sequence[str]
) -> list[StreamJob]:
    """Like `start_bars`, for several whole-minute intervals. A backlog is parsed once and rolled up from minute bars."""
    if settings.lateness:
        return [start_bars(messages, settings, length) for length in lengths]
    minute_aggregate = aggregates.aggregate_tick_bars(
        topics.parse_ticks(messages), "1 minute"
    ).summary()
    rollups = [
        aggregates.aggregate_tick_bars(topics.parse_ticks(messages), length)
        for length in lengths
    ]
    tables = [
        sinks.get_aggregate_table(
            rollup.summary(), _get_bar_table_name(rollup.length), settings, "date"
        )
        for rollup in rollups
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute_bars = materialize(minute_aggregate.combine(batch_df))
        for rollup, table in zip(rollups, tables):
            table.fold(
                replace(rollup, parts=minute_bars, time_column="window_start")
                .summary()
                .parts,
                batch_id,
            )

    job = sinks.for_each_batch(minute_aggregate.parts, tables, settings, write_batch)
    return [replace(job, table=table, conclude=table.compact) for table in tables]


def start_daily_summary(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Maintain one gold row per symbol and day. Ticks are included no matter how late they arrive."""
    bars = aggregates.to_single_tick_bars(topics.parse_timestamped_ticks(messages))
    dated_bars = bars.withColumn("trading_date", col("event_time").cast("date"))
    summary = aggregates.MergeableAggregate(
        dated_bars, ["symbol", "trading_date"], aggregates.bar_merge_exprs()
    )
    return sinks.write_aggregate(
        summary, "gold/daily_summary", settings, "trading_date"
    )


def start_corrected_ticks(
    messages: DataFrame, settings: StreamSettings, slot_minutes: int = 60
) -> StreamJob:
    """Deduplicate ticks by symbol and event time, keeping the last to arrive and counting all versions in `reports`."""
    ticks = topics.parse_timestamped_ticks(messages).selectExpr(
        "*",
        "date(event_time) AS date",
        f"int((hour(event_time) * 60 + minute(event_time)) / {slot_minutes}) AS slot",
    )
    keys = ["event_time", "symbol", "date", "slot"]
    value_columns = ["source", "close_price", "volume", "value"]
    latest_ticks = aggregates.aggregate_latest_by_arrival(
        ticks, keys, value_columns, reports="1L"
    )
    return sinks.write_aggregate(
        latest_ticks, "silver/corrected_ticks", settings, "date", "slot"
    )


def start_socket_ticks(
    payloads: DataFrame, listings: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Append the ticks of listed symbols from a stream of landed socket frames."""
    ticks = socket_ticks(payloads, listings).withColumn(
        "date", col("received_at").cast("date")
    )
    return sinks.append_rows(ticks, "bronze/socket_ticks", settings, "date")


def start_signals(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Append every trading signal to gold."""
    return _append_by_arrival(
        topics.signals(messages), "gold/trading_signals", "processing_time", settings
    )


def start_signal_summary(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Write an hourly signal summary per strategy to gold."""
    return sinks.write_windows(
        aggregates.signal_summary(topics.signals(messages)),
        "gold/signal_summary",
        settings,
    )


def start_risk_events(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Append every risk event to gold."""
    return _append_by_arrival(
        topics.risk_events(messages), "gold/risk_events", "processing_time", settings
    )


def start_risk_summary(messages: DataFrame, settings: StreamSettings) -> StreamJob:
    """Write a 15-minute risk summary per severity to gold."""
    return sinks.write_windows(
        aggregates.risk_summary(topics.risk_events(messages)),
        "gold/risk_summary",
        settings,
    )


def start_all(messages: DataFrame, settings: StreamSettings) -> dict[str, StreamJob]:
    """Start or resume the eight standard streams. If one fails to start, stop those already started."""
    job_factories = {
        "market_ticks": start_ticks,
        "bars_1m": partial(start_bars, length="1 minute"),
        "bars_5m": partial(start_bars, length="5 minutes"),
        "daily_summary": start_daily_summary,
        "trading_signals": start_signals,
        "signal_summary": start_signal_summary,
        "risk_events": start_risk_events,
        "risk_summary": start_risk_summary,
    }
    jobs = {}
    with ExitStack() as cleanup_stack:
        for name, start_job in job_factories.items():
            jobs[name] = start_job(messages, settings)
            cleanup_stack.callback(jobs[name].query.stop)
        cleanup_stack.pop_all()
    return jobs


def count_rows_and_messages(jobs: Mapping[str, StreamJob]) -> DataFrame:
    """Return the row count and source message count of each job's output table."""

    def get_table_counts(name: str, df: DataFrame) -> DataFrame:
        count_expr = next(
            (column for column in _MESSAGE_COUNT_COLUMNS if column in df.columns), "1"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({count_expr}), 0) AS message_count",
        )

    return reduce(
        DataFrame.union,
        (get_table_counts(name, job.table.read()) for name, job in jobs.items()),
    )


def _append_by_arrival(
    df: DataFrame, name: str, timestamp_column: str, settings: StreamSettings
) -> StreamJob:
    """Append rows partitioned by arrival date, so late data does not spread a batch across old partitions."""
    df = df.withColumns(
        {
            timestamp_column: times.now(),
            "arrival_date": col("kafka_timestamp").cast("date"),
        }
    )
    return sinks.append_rows(df, name, settings, "arrival_date")


def _get_bar_table_name(length: str) -> str:
    return f"silver/bars_{length.replace(' ', '_')}"
