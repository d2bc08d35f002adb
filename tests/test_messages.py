"""Tests for message encoding and validation. Payloads are synthetic, and many are intentionally malformed."""

import json
import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlelake import market, schemas
from candlelake.operators import encoding, message_checks, messages
from candlelake.plans.publishing import PublishResult, publish
from candlelake.sources.topics import from_kafka_records, get_topics_table
from candlelake.sources.vendor_quotes import parse_index_snapshots
from tests.comparison import assert_same_rows
from tests.samples import (
    at,
    bars,
    envelope,
    message,
    make_market_point,
    response,
    values,
)

PRICE_FIELDS = {"close_price": 10, "volume": 1}
SIGNAL_FIELDS = {"action": "BUY", "confidence": 1}
RISK_FIELDS = {"event_type": "DRAWDOWN_ALERT", "severity": "LOW"}


def risk(data: dict, source: str = market.RISK_SOURCE) -> dict:
    return message(
        envelope(data, "risk", source=source, symbol="PORTFOLIO"), market.RISK_TOPIC
    )


def test_envelope_and_full_schema_validation_report_expected_errors(landing):
    cases = [
        # (message, expected envelope errors, expected full-schema error)
        (message(envelope(PRICE_FIELDS, sequence_id=0)), "", None),
        (message('{"source": "SSI", "data": {"value": 3.'), "json", "envelope"),
        (message(json.dumps(envelope(PRICE_FIELDS)) + ',"junk":1'), "json", "envelope"),
        (
            message(
                json.dumps(envelope(PRICE_FIELDS)).replace(
                    '"volume"', '"volume": 1, "volume"'
                )
            ),
            "",
            None,
        ),
        (
            message(envelope("none", source=7, sequence_id=None)),
            "source,data,sequence_id",
            "envelope",
        ),
        (message(envelope(PRICE_FIELDS, timestamp="noon")), "", "envelope"),
        (message(envelope(PRICE_FIELDS, sequence_id=-1)), "", "envelope"),
        (message(envelope(PRICE_FIELDS, trace="t-1")), "", "envelope"),
        (message(envelope(PRICE_FIELDS, symbol="VN30")), "", "symbol"),
        (
            message(envelope(PRICE_FIELDS, "index", symbol="VN30"), market.INDEX_TOPIC),
            "",
            None,
        ),
        (message(envelope(PRICE_FIELDS, "Tick")), "", "type"),
        (message(envelope(PRICE_FIELDS | {"volume": 1.5})), "", "data"),
        (message(envelope(PRICE_FIELDS | {"value": None})), "", "data"),
        (
            message(envelope(PRICE_FIELDS | {"timeframe": 5}, "bar"), market.BAR_TOPIC),
            "",
            "data",
        ),
        (message(envelope(SIGNAL_FIELDS, "signal"), market.SIGNAL_TOPIC), "", None),
        (
            message(
                envelope(SIGNAL_FIELDS | {"confidence": 7}, "signal"),
                market.SIGNAL_TOPIC,
            ),
            "",
            "data",
        ),
        (risk(RISK_FIELDS | {"metrics": {"beta": -1, "mood": "grim"}}), "", None),
        (risk(RISK_FIELDS | {"metrics": {"beta": "1"}}), "", "data"),
        (risk(RISK_FIELDS, source="desk"), "", "type"),
    ]
    messages_df = landing.add("market_messages", [case[0] for case in cases])

    envelope_errors = values(
        message_checks.validate_envelopes(messages_df), "kafka_offset", "errors"
    )
    schema_errors = values(
        message_checks.validate_full_schema(messages_df), "kafka_offset", "error"
    )

    assert [
        (a[1], b[1]) for a, b in zip(envelope_errors, schema_errors, strict=True)
    ] == [case[1:] for case in cases]


def test_type_mismatch_does_not_affect_other_fields(landing):
    payload = envelope(
        {"open_price": "9", **PRICE_FIELDS, "value": [1]},
        source=7,
        timestamp=5,
        sequence_id="x",
    )
    ticks_df = messages.parse_ticks(landing.add("market_messages", [message(payload)]))
    assert values(
        ticks_df, "symbol", "source", "event_time", "sequence_id", *schemas.BAR_VALUES
    ) == [("AAA", None, None, None, None, None, None, 10, 1, None)]


def test_published_ticks_pass_full_schema_validation(spark, landing, tmp_path):
    points = [
        make_market_point(time=at(0.000001), value=1e10),
        make_market_point(value=0.0),
        make_market_point(volume=None),
    ]
    points = landing.add("market_points", points)
    topics_table = get_topics_table(spark, str(tmp_path / "topics"))

    assert publish(points, encoding.tick_messages, topics_table) == PublishResult(
        sent=2, unsendable=1
    )

    messages_df = topics_table.read().withColumns(
        {"kafka_partition": lit(0), "kafka_offset": lit(0)}
    )
    assert values(message_checks.validate_full_schema(messages_df), "is_valid") == [
        True,
        True,
    ]
    assert values(
        messages.parse_messages(messages_df), "sequence_id", "event_time"
    ) == [(1, at()), (2, at(0.000001))]


def test_encoded_messages_pass_full_schema_validation_and_round_trip(landing):
    prices_df = landing.add("daily_prices", bars("AAA", [10], value=1))
    payloads_df = landing.add(
        "feed_payloads",
        [response("TCBS", "index", {"data": {"close": 9, "volume": 1}}, "VN30")],
    )
    signal = {
        "symbol": "AAA",
        "signal_time": at(0.000001),
        "signal_type": "BUY",
        "confidence": 0.5,
        "strategy_name": "s",
        "signal_features": '{"rsi":30}',
        "expires_at": at(1.234567),
        "market_volume": 2**60,
        "is_active": False,
    }
    signals_df = landing.add(
        "trading_signals",
        [signal, signal | {"signal_features": '{"rsi": 30} and more'}],
    )
    event = RISK_FIELDS | {
        "event_time": "2024-03-04",
        "risk_metric": "beta",
        "current_value": 1e-7,
        "description": 'a\n"b"',
    }
    events_df = landing.add(
        "risk_events", [event, event | {"risk_metric": None, "symbol": ""}]
    )
    encoded_dfs = [
        encoding.bar_messages(prices_df),
        encoding.replayed_messages(prices_df),
        encoding.signal_messages(signals_df),
        encoding.index_messages(parse_index_snapshots(payloads_df)),
        encoding.risk_messages(events_df),
    ]

    messages_df = reduce(DataFrame.union, encoded_dfs).selectExpr(
        "*", "0 AS kafka_partition", "0 AS kafka_offset"
    )

    assert (
        values(message_checks.validate_full_schema(messages_df), "error") == [None] * 7
    )
    assert values(messages.parse_signals_with_defaults(messages_df), "strategy") == [
        "s",
        "s",
    ]
    for record_type, expected_df in (("signal", signals_df), ("risk", events_df)):
        decoded_df = (
            messages.decode_records(messages_df)
            .dropna(subset=record_type)
            .select(f"{record_type}.*")
        )
        assert_same_rows(decoded_df.collect(), expected_df.collect())


def test_round_trip_preserves_infinite_values_and_duplicate_keys(landing):
    signal = {
        "symbol": "AAA",
        "signal_time": at(),
        "take_profit": math.inf,
        "signal_features": '{"a":1,"a":2}',
    }
    signals_df = landing.add("trading_signals", [signal])
    events_df = landing.add(
        "risk_events",
        [RISK_FIELDS | {"event_time": "2024-03-04", "current_value": -math.inf}],
    )

    decoded_df = messages.decode_records(
        encoding.signal_messages(signals_df).union(encoding.risk_messages(events_df))
    )

    signal_row, risk_row = decoded_df.collect()
    assert json.loads(signal_row.payload)["data"]["indicators"] == {"a": 2}
    assert (signal_row.signal, risk_row.risk) == (signals_df.first(), events_df.first())


def test_converts_kafka_records_to_landing_schema_in_exchange_timezone(spark):
    kafka_df = spark.range(1).selectExpr(
        "binary('k') AS key",
        "binary('{}') AS value",
        "'t' AS topic",
        "1 AS partition",
        "2L AS offset",
        "TIMESTAMP '2024-03-04 02:00:00Z' AS timestamp",
    )
    messages_df = from_kafka_records(kafka_df)
    assert (
        messages_df.schema.simpleString()
        == schemas.LANDING_SCHEMAS["market_messages"].simpleString()
    )
    assert tuple(messages_df.first()) == ("t", 1, 2, datetime(2024, 3, 4, 9), "k", "{}")
