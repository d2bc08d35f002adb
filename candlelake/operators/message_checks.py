"""Validation of messages against their topic's schema."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    forall,
    isnotnull,
    json_object_keys,
    lit,
    when,
)

from candlelake import market
from candlelake.functions import times
from candlelake.functions.json_fields import (
    integer,
    is_object,
    get_json_field,
    number,
    text,
    with_json_object,
)
from candlelake.operators.messages import KAFKA_POSITION_COLUMNS
from candlelake.schemas import BAR_VALUES

Check = Callable[[Column], Column]


def _is_text(field: Column) -> Column:
    return text(field).isNotNull()


def _is_non_negative_number(field: Column) -> Column:
    return number(field) >= 0


def _is_non_negative_integer(field: Column) -> Column:
    return integer(field) >= 0


def _one_of(allowed_values: Sequence[str]) -> Check:
    return lambda field: text(field).isin(*allowed_values)


def _all(conditions: Iterable[Column]) -> Column:
    return coalesce(reduce(and_, conditions), lit(False))


def _make_data_check(
    required: Mapping[str, Check], optional: Mapping[str, Check]
) -> Check:
    def check_data(data: Column) -> Column:
        required_conditions = (check(data[key]) for key, check in required.items())
        optional_conditions = (
            data[key].isNull() | check(data[key]) for key, check in optional.items()
        )
        return _all([*required_conditions, *optional_conditions])

    return check_data


def _is_valid_metrics(field: Column) -> Column:
    metric_values = (get_json_field(field, key) for key in market.RISK_METRICS)
    return _all(
        [
            is_object(field),
            *(value.isNull() | number(value).isNotNull() for value in metric_values),
        ]
    )


_ENVELOPE_CHECKS: dict[str, Check] = {
    "source": _is_text,
    "symbol": _is_text,
    "timestamp": _is_text,
    "message_type": _is_text,
    "data": isnotnull,
    "sequence_id": lambda field: field.isNull() | integer(field).isNotNull(),
}
_DATA_KEYS = (
    *BAR_VALUES,
    "timeframe",
    "action",
    "confidence",
    "price",
    "quantity",
    "strategy",
    "indicators",
    "event_type",
    "severity",
    "details",
    "metrics",
)
_MARKET_DATA_CHECK = _make_data_check(
    required={
        "close_price": _is_non_negative_number,
        "volume": _is_non_negative_integer,
    },
    optional=dict.fromkeys(
        ("open_price", "high_price", "low_price", "value"), _is_non_negative_number
    ),
)
_BAR_EXTRAS_CHECK = _make_data_check(required={}, optional={"timeframe": _is_text})
_SIGNAL_DATA_CHECK = _make_data_check(
    required={
        "action": _one_of(market.SIGNAL_TYPES),
        "confidence": lambda field: number(field).between(0, 1),
    },
    optional={
        "price": _is_non_negative_number,
        "quantity": _is_non_negative_integer,
        "strategy": _is_text,
        "indicators": is_object,
    },
)
_RISK_DATA_CHECK = _make_data_check(
    required={
        "event_type": _one_of(market.RISK_EVENT_TYPES),
        "severity": _one_of(market.SEVERITIES),
    },
    optional={"details": is_object, "metrics": _is_valid_metrics},
)


def _with_parsed_body(
    messages_df: DataFrame, data_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse the payload into `body`. `data` is read as a struct because a variant rejects duplicate keys."""
    data_fields = ", ".join(f"{key} variant" for key in data_keys)
    field_types = dict.fromkeys(_ENVELOPE_CHECKS, "variant") | {
        "data": f"struct<{data_fields}>"
    }
    return with_json_object(
        messages_df,
        "body",
        "payload",
        ", ".join(f"{key} {dtype}" for key, dtype in field_types.items()),
    )


def validate_envelopes(messages_df: DataFrame) -> DataFrame:
    """Validate each envelope, listing top-level keys that are missing or have the wrong JSON type in `errors`.

    An unknown topic yields the single error `topic`, and a payload that is not a JSON object yields `json`.
    """
    invalid_keys = (
        when(~check(col(f"body.{key}")), key) for key, check in _ENVELOPE_CHECKS.items()
    )
    errors = (
        when(~col("topic").isin(*market.TOPICS), "topic")
        .when(col("body").isNull(), "json")
        .otherwise(concat_ws(",", *invalid_keys))
    )
    validated_df = _with_parsed_body(messages_df).withColumn("errors", errors)
    return validated_df.selectExpr(
        *KAFKA_POSITION_COLUMNS, "errors = '' AS is_valid", "errors"
    )


def validate_full_schema(messages_df: DataFrame) -> DataFrame:
    """Validate messages on known topics against their full schema. `error` is the first failing check, if any.

    The checks are `envelope` (expected keys and types, no extra keys), `symbol` (index names and risk scopes
    are exempt), `type` (must match the topic) and `data` (required fields, allowed values and ranges).
    """
    topic, body = col("topic"), col("body")
    is_signal_topic = topic == market.SIGNAL_TOPIC
    is_risk_topic = topic == market.RISK_TOPIC
    symbol = text(body["symbol"])
    message_type = text(body["message_type"])
    data = body["data"]
    checks = {
        "envelope": [
            *(check(body[key]) for key, check in _ENVELOPE_CHECKS.items()),
            times.read_time(text(body["timestamp"])).isNotNull(),
            body["sequence_id"].isNull()
            | _is_non_negative_integer(body["sequence_id"]),
            forall(
                json_object_keys("payload"), lambda key: key.isin(*_ENVELOPE_CHECKS)
            ),
        ],
        "symbol": [
            is_risk_topic
            | (topic == market.INDEX_TOPIC)
            | symbol.rlike(market.SYMBOL_PATTERN)
        ],
        "type": [
            when(is_signal_topic, message_type == "signal")
            .when(
                is_risk_topic,
                (message_type == "risk") & (text(body["source"]) == market.RISK_SOURCE),
            )
            .otherwise(message_type.isin(*market.MESSAGE_TYPES))
        ],
        "data": [
            when(is_signal_topic, _SIGNAL_DATA_CHECK(data))
            .when(is_risk_topic, _RISK_DATA_CHECK(data))
            .otherwise(_MARKET_DATA_CHECK(data)),
            (topic != market.BAR_TOPIC) | _BAR_EXTRAS_CHECK(data),
        ],
    }
    error = coalesce(
        *(when(~_all(conditions), name) for name, conditions in checks.items())
    )
    validated_df = _with_parsed_body(
        messages_df.filter(topic.isin(*market.TOPICS)), _DATA_KEYS
    ).withColumn("error", error)
    return validated_df.selectExpr(
        *KAFKA_POSITION_COLUMNS, "error IS NULL AS is_valid", "error"
    )
