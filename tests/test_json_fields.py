"""Tests for strict JSON parsing. Payloads are synthetic, and many are intentionally malformed."""

import json

import pytest
from pyspark.sql.functions import col

from candlelake.functions import json_fields
from candlelake.operators.messages import ENVELOPE_SCHEMA, PRICE_DATA_SCHEMA
from tests.samples import envelope


def is_whole_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("data_type", ["variant", f"struct<{PRICE_DATA_SCHEMA}>"])
def test_parses_only_well_formed_json_objects(spark, data_type):
    valid_json = json.dumps(
        envelope(
            {"open_price": "n/a", "close_price": 10.5, "volume": 3, "extra": [1, {}]}
        )
    )
    payloads = {
        "[]",
        f"[{valid_json}]",
        "null",
        "{}",
        "{'source': 'SSI'}",
        valid_json + valid_json,
        f" {valid_json}\n",
    }
    suffixes = [
        ',"junk":1',
        ',"end":true} more',
        ",{}",
        '],"content":[{}',
        '],"x":[1',
        ',{"frame_seal":0}]} more',
    ]
    payloads.update(valid_json + suffix for suffix in suffixes)
    payloads.update(
        [
            "",
            '{"data":{"close":1}},"x":1',
            valid_json.replace('"volume"', '"volume": 2, "volume"'),
        ]
    )
    for split_index in range(len(valid_json) + 1):
        head, tail = valid_json[:split_index], valid_json[split_index:]
        payloads.update(
            [
                head,
                tail,
                head + "}",
                head + tail[1:],
                *(head + char + tail for char in '{}[]",:x'),
            ]
        )
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")

    parsed_df = json_fields.with_json_object(
        df, "body", "payload", f"{ENVELOPE_SCHEMA}, data {data_type}"
    )

    accepted = {
        row.payload
        for row in parsed_df.filter("body IS NOT NULL").select("payload").collect()
    }
    assert accepted == set(filter(is_whole_object, payloads))


def test_extracts_fields_by_json_type(spark):
    expected = {
        # JSON value: text, integer, number, lenient_number, lenient_count, is_object
        "12": (None, 12, 12.0, 12.0, 12, False),
        "-12.7": (None, None, -12.7, -12.7, -12, False),
        "1e3": (None, None, 1000.0, 1000.0, 1000, False),
        "9007199254740993": (None, 2**53 + 1, 2.0**53, 2.0**53, 2**53 + 1, False),
        '"12.7"': ("12.7", None, None, 12.7, 12, False),
        '"NaN"': ("NaN", None, None, None, None, False),
        '"12d"': ("12d", None, None, None, None, False),
        '"Đồng "': ("Đồng ", None, None, None, None, False),
        '""': ("", None, None, None, None, False),
        "true": (None, None, None, None, None, False),
        "null": (None, None, None, None, None, False),
        "[1]": (None, None, None, None, None, False),
        "{}": (None, None, None, None, None, True),
    }
    documents = [(value, f'{{"a": {value}, "b": {value}}}') for value in expected]
    df = spark.createDataFrame(documents, "value string, json string")
    variant_col = col("body.a")
    string_col = col("body.b")

    parsed_rows = (
        json_fields.with_json_object(df, "body", "json", "a variant, b string")
        .select(
            "value",
            json_fields.text(variant_col),
            json_fields.integer(variant_col),
            json_fields.number(variant_col),
            json_fields.lenient_number(string_col),
            json_fields.lenient_count(string_col),
            json_fields.is_object(variant_col),
        )
        .collect()
    )

    assert {row[0]: row[1:] for row in parsed_rows} == expected
