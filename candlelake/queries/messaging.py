"""Queries that publish messages or run batch checks on the stored message log."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import encoding, message_checks, message_reports, messages
from candlelake.plans import publishing
from candlelake.sources.landing import load
from candlelake.sources.tables import Table
from candlelake.sources.topics import read_topics_stream, get_topics_table
from candlelake.sources.vendor_quotes import parse_index_snapshots
from candlelake.streaming.consumers import start_record_stream
from candlelake.streaming.runtime import StreamSettings
from candlelake.workspace import new_temp_path


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish market points as ticks with sequence IDs and return the messages read back from the topic."""
    topics = _create_topics_table(spark)
    publishing.publish(
        load(spark, data_dir, "market_points"), encoding.tick_messages, topics
    )
    return _read_messages(topics).select(
        "sequence_id",
        "topic",
        "message_key",
        "payload",
        "source",
        "event_time",
        "data.close_price",
        "data.volume",
        "data.value",
    )


def publish_bars_signals_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily bars, signals and risk events and return the messages read back from their topics."""
    topics = _create_topics_table(spark)
    publishing.publish(
        load(spark, data_dir, "daily_prices"), encoding.bar_messages, topics
    )
    publishing.publish(
        load(spark, data_dir, "trading_signals"), encoding.signal_messages, topics
    )
    publishing.publish(
        load(spark, data_dir, "risk_events"), encoding.risk_messages, topics
    )
    return _read_messages(topics).select(
        "topic",
        "message_key",
        "message_type",
        "source",
        "symbol",
        "event_time",
        "payload",
    )


def signal_risk_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish full signal and risk records and return them as read back by a streaming consumer."""
    topics = _create_topics_table(spark)
    publishing.publish(
        load(spark, data_dir, "trading_signals"), encoding.signal_messages, topics
    )
    publishing.publish(
        load(spark, data_dir, "risk_events"), encoding.risk_messages, topics
    )
    job = start_record_stream(
        read_topics_stream(topics),
        StreamSettings.for_backlog(new_temp_path(spark, "streams")),
    )
    return job.finish().selectExpr(
        "topic",
        "symbol",
        "event_time",
        "coalesce(signal.signal_id, risk.event_id) AS record_id",
        "coalesce(signal.strategy_name, risk.strategy) AS strategy",
        "signal.signal_type AS action",
        "signal.confidence",
        "signal.market_price AS price",
        *(f"signal.{name}" for name in ("stop_loss", "take_profit", "expires_at")),
        *(
            f"risk.{name}"
            for name in (
                "event_type",
                "severity",
                "risk_metric",
                "current_value",
                "threshold_value",
            )
        ),
        "risk.description",
        "risk.is_resolved",
        "payload",
    )


def publish_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish vendor index snapshots and return the messages read back from the topic."""
    topics = _create_topics_table(spark)
    snapshots = parse_index_snapshots(load(spark, data_dir, "feed_payloads"))
    publishing.publish(snapshots, encoding.index_messages, topics)
    return _read_messages(topics).select(
        "topic",
        "message_key",
        "message_type",
        "source",
        "event_time",
        "data.close_price",
        "data.volume",
    )


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last 30 days of bars for listed symbols as ticks and return the published messages."""
    topics = _create_topics_table(spark)
    listed_symbols = load(spark, data_dir, "listings").select("symbol")
    publishing.replay_history(
        load(spark, data_dir, "source_bars"), listed_symbols, topics
    )
    return _read_messages(topics).select(
        "topic",
        "message_key",
        "source",
        "event_time",
        "sequence_id",
        "data.close_price",
        "data.volume",
        "payload",
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message for top-level keys that are missing or have the wrong type."""
    return message_checks.validate_envelopes(load(spark, data_dir, "market_messages"))


def validate_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against its topic's full schema and report the first violation."""
    return message_checks.validate_full_schema(load(spark, data_dir, "market_messages"))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late ticks that streaming one-minute bars would drop with a two-minute watermark."""
    return message_reports.late_ticks(
        messages.parse_timestamped_ticks(load(spark, data_dir, "market_messages"))
    )


def recent_signals_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 signals and 50 risk alerts, numbered oldest first within each kind."""
    message_log = load(spark, data_dir, "market_messages")
    envelope_columns = ("symbol", "source", "event_time")
    signals = messages.parse_signals_with_defaults(message_log)
    alerts = messages.parse_alerts_with_defaults(message_log)
    signals = message_reports.get_latest_messages(
        signals, 100, *envelope_columns, "action", "confidence"
    )
    alerts = message_reports.get_latest_messages(
        alerts, 50, *envelope_columns, "event_type", "severity"
    )
    return signals.selectExpr("'signal' AS kind", "*").unionByName(
        alerts.selectExpr("'risk' AS kind", "*"), allowMissingColumns=True
    )


def _create_topics_table(spark: SparkSession) -> Table:
    return get_topics_table(spark, new_temp_path(spark, "topics"))


def _read_messages(topics: Table) -> DataFrame:
    return messages.parse_messages(
        topics.read(), data_fields=messages.PRICE_DATA_SCHEMA
    )
