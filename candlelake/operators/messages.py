"""Parse Kafka messages into typed rows. Every function accepts a batch or streaming DataFrame.

A field of the wrong JSON type is parsed as null without affecting the others. A payload that is not a single
complete JSON object yields all nulls. Malformed payloads never raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from candlelake import market, schemas
from candlelake.functions import json_fields, times
from candlelake.functions.json_fields import text, with_json_object

# Schemas for the envelope and each message type's `data`. Free text is declared as variant, because
# Spark would otherwise coerce non-string JSON values to strings.
ENVELOPE_SCHEMA = "source variant, symbol variant, timestamp string, message_type variant, sequence_id variant"
PRICE_DATA_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume long, value double"
SIGNAL_DATA_SCHEMA = (
    "action variant, confidence double, price double, quantity long, strategy variant"
)
RISK_DATA_SCHEMA = (
    "event_type variant, severity variant, details variant, metrics variant"
)

# Signal columns serialized under a different key, and risk columns serialized outside `details`.
SIGNAL_FIELD_MAPPING = {
    "signal_type": "action",
    "market_price": "price",
    "strategy_name": "strategy",
}
RISK_SUMMARY_FIELDS = ("event_type", "severity")

KAFKA_POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *KAFKA_POSITION_COLUMNS)
MARKET_ORDER = ("event_time", "sequence_id", "kafka_partition", "kafka_offset")

VALID_TICK_CONDITION = "message_type = 'tick' AND symbol IS NOT NULL AND data.close_price > 0 AND data.volume >= 0"

# Maps each topic to its handler.
ROUTES = {
    **dict.fromkeys(market.MARKET_TOPICS, "market_data"),
    market.SIGNAL_TOPIC: "trading_signals",
    market.RISK_TOPIC: "risk_events",
}


def parse_messages(
    messages_df: DataFrame, topics: Sequence[str] | None = None, data_fields: str = ""
) -> DataFrame:
    """Add the envelope fields, the `data` struct, and an `is_sound` flag marking complete envelopes."""
    if topics:
        messages_df = messages_df.filter(col("topic").isin(*topics))
    parsed_df = with_json_object(
        messages_df, "body", "payload", f"{ENVELOPE_SCHEMA}, data struct<{data_fields}>"
    )
    flattened_df = parsed_df.withColumns(
        {
            **{
                name: text(col(f"body.{name}"))
                for name in ("source", "symbol", "message_type")
            },
            "event_time": times.read_time(col("body.timestamp")),
            "sequence_id": json_fields.integer(col("body.sequence_id")),
            "data": col("body.data"),
        }
    )
    not_null_checks = (
        f"{name} IS NOT NULL"
        for name in ("source", "symbol", "message_type", "event_time", "data")
    )
    sequence_id_check = "(sequence_id IS NOT NULL OR string(body.sequence_id) IS NULL)"
    return flattened_df.withColumn(
        "is_sound", expr(" AND ".join([*not_null_checks, sequence_id_check]))
    ).drop("body")


def route() -> Column:
    """Return the handler name for the row's topic, or `none` for an unknown topic."""
    handlers = create_map(*(lit(name) for pair in ROUTES.items() for name in pair))
    return coalesce(handlers[col("topic")], lit("none"))


def parse_ticks(messages_df: DataFrame) -> DataFrame:
    """Parse ticks that have a symbol, a positive close and a non-negative volume. `event_time` may be null."""
    valid_df = parse_messages(
        messages_df, [market.TICK_TOPIC], PRICE_DATA_SCHEMA
    ).filter(VALID_TICK_CONDITION)
    return valid_df.select(
        *ARRIVAL_ORDER, "symbol", "event_time", "source", "sequence_id", "data.*"
    )


def parse_timestamped_ticks(messages_df: DataFrame) -> DataFrame:
    """Return the rows from `parse_ticks` with a non-null `event_time`."""
    return parse_ticks(messages_df).filter("event_time IS NOT NULL")


def signals(messages_df: DataFrame) -> DataFrame:
    """Parse all messages on the signal topic, using the envelope's source as `strategy`."""
    return parse_messages(
        messages_df, [market.SIGNAL_TOPIC], SIGNAL_DATA_SCHEMA
    ).select(
        *ARRIVAL_ORDER,
        "symbol",
        "event_time",
        col("source").alias("strategy"),
        text(col("data.action")).alias("action"),
        "data.confidence",
        col("data.price").alias("signal_price"),
        "data.quantity",
    )


def risk_events(messages_df: DataFrame) -> DataFrame:
    """Parse all messages on the risk topic, with `details` as a JSON string."""
    details = col("data.details")
    return parse_messages(messages_df, [market.RISK_TOPIC], RISK_DATA_SCHEMA).select(
        *ARRIVAL_ORDER,
        "symbol",
        "event_time",
        "source",
        text(col("data.event_type")).alias("event_type"),
        text(col("data.severity")).alias("severity"),
        when(json_fields.is_object(details), to_json(details)).alias("details"),
    )


def decode_records(messages_df: DataFrame) -> DataFrame:
    """Decode signal and risk messages into their landing records (`signal` or `risk`), reversing `encoding`."""
    signal_fields = schemas.LANDING_SCHEMAS["trading_signals"]
    risk_fields = schemas.LANDING_SCHEMAS["risk_events"]
    json_keys = {
        field.name: SIGNAL_FIELD_MAPPING.get(field.name, field.name)
        for field in signal_fields
    }
    details_ddl = ", ".join(
        f"{field.name} {_wire_type(field)}" for field in risk_fields
    )
    field_ddls = [
        f"{json_keys[field.name]} {_wire_type(field)}" for field in signal_fields
    ]
    field_ddls += [
        "indicators string",
        f"details struct<{details_ddl}>",
        *(f"{key} string" for key in RISK_SUMMARY_FIELDS),
    ]
    data, topic = col("data"), col("topic")
    signal = struct(
        *(
            _cast_to_field_type(data[json_keys[field.name]], field)
            for field in signal_fields
        )
    )
    signal = signal.withField(
        "signal_features", coalesce(data["indicators"], data["signal_features"])
    )
    parents = (
        data if field.name in RISK_SUMMARY_FIELDS else data["details"]
        for field in risk_fields
    )
    risk = struct(
        *(
            _cast_to_field_type(parent[field.name], field)
            for field, parent in zip(risk_fields, parents)
        )
    )
    return parse_messages(
        messages_df, [market.SIGNAL_TOPIC, market.RISK_TOPIC], ", ".join(field_ddls)
    ).select(
        "topic",
        "symbol",
        "event_time",
        "payload",
        when(topic == market.SIGNAL_TOPIC, signal).alias("signal"),
        when(topic == market.RISK_TOPIC, risk).alias("risk"),
    )


def parse_ticks_with_defaults(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed ticks on all market topics for the price handler. A missing close or volume defaults to 0."""
    return _parse_valid_messages(
        messages_df, market.MARKET_TOPICS, "tick", "close_price double, volume long"
    ).withColumns(
        {name: zeroifnull(f"data.{name}") for name in ("close_price", "volume")}
    )


def parse_signals_with_defaults(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed signals, filling missing fields with the signal handler's defaults."""
    return _parse_valid_messages(
        messages_df, [market.SIGNAL_TOPIC], "signal", SIGNAL_DATA_SCHEMA
    ).withColumns(
        {
            "action": _text_or_default("action", "HOLD"),
            **{
                name: zeroifnull(f"data.{name}")
                for name in ("confidence", "price", "quantity")
            },
            "strategy": _text_or_default("strategy", "unknown"),
        }
    )


def parse_alerts_with_defaults(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed risk events, filling missing fields with the risk handler's defaults."""
    return _parse_valid_messages(
        messages_df, [market.RISK_TOPIC], "risk", RISK_DATA_SCHEMA
    ).withColumns(
        {
            "event_type": _text_or_default("event_type", "unknown"),
            "severity": _text_or_default("severity", "INFO"),
        }
    )


def parse_portfolio_metric_updates(messages_df: DataFrame) -> DataFrame:
    """Explode portfolio-level risk events into one row per `metric`. `metric_value` is numeric or null."""
    metrics = col("data.metrics").try_cast("map<string, variant>")
    updates_df = parse_alerts_with_defaults(messages_df).filter(
        col("symbol") == market.PORTFOLIO_SYMBOL
    )
    exploded_df = updates_df.select(
        *ARRIVAL_ORDER, "event_time", explode(metrics).alias("metric", "metric_value")
    )
    return exploded_df.withColumn(
        "metric_value", json_fields.number(col("metric_value"))
    )


def _wire_type(field: StructField) -> str:
    """Return the type used to parse a field. Doubles are read as strings because JSON encodes infinity as text."""
    return (
        "string" if field.dataType == schemas.DOUBLE else field.dataType.simpleString()
    )


def _cast_to_field_type(value: Column, field: StructField) -> Column:
    return value.try_cast(field.dataType).alias(field.name)


def _parse_valid_messages(
    messages_df: DataFrame, topics: Sequence[str], message_type: str, data_fields: str
) -> DataFrame:
    return parse_messages(messages_df, topics, data_fields).filter(
        f"is_sound AND message_type = '{message_type}'"
    )


def _text_or_default(field: str, default: str) -> Column:
    return coalesce(text(col(f"data.{field}")), lit(default))
