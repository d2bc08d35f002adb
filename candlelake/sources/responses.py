"""Shared parsing for vendor responses, which all have a JSON body with the result under `data`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, sort_array, struct, transform

from candlelake.functions.json_fields import evaluate_once, with_json_object

_LINEAGE_COLUMNS = ("source", "payload_id", "request_id", "received_at")
_HEADER_SCHEMA = "code variant, status long, channel string"


def _parse_responses(
    payloads: DataFrame, source: str, endpoint: str, data_type: str
) -> DataFrame:
    responses = payloads.filter(
        (col("source") == source) & (col("endpoint") == endpoint)
    )
    parsed_df = with_json_object(
        responses, "response", "body", f"{_HEADER_SCHEMA}, data {data_type}"
    )
    return parsed_df.selectExpr(
        *_LINEAGE_COLUMNS, "upper(symbol) AS symbol", "response.*"
    ).filter("data IS NOT NULL")


def parse_object_responses(
    payloads: DataFrame, source: str, endpoint: str
) -> DataFrame:
    """Parse an endpoint's responses whose `data` is an object, and uppercase the symbol.

    `data` is parsed as a string map because vendors quote numbers inconsistently. Unlike a struct, a map
    distinguishes a null value from a missing key.
    """
    return _parse_responses(payloads, source, endpoint, "map<string, string>")


def parse_list_responses(
    payloads: DataFrame, source: str, endpoint: str, element_schema: str
) -> DataFrame:
    """Parse an endpoint's responses whose `data` is a list, converting each element to an `element_schema` struct.

    Elements are parsed individually so that a non-object element does not invalidate the rest.
    """
    elements = transform("data", lambda element: from_json(element, element_schema))
    return _parse_responses(payloads, source, endpoint, "array<string>").withColumn(
        "data", evaluate_once(elements)
    )


def explode_timestamped_items(
    df: DataFrame, get_time: Callable[[Column], Column], first_only: bool
) -> DataFrame:
    """Explode `data` into rows of `item`, `item_time` and `item_index`, dropping elements without a timestamp.

    With `first_only`, deduplicate by timestamp within each response, keeping the first occurrence.
    """
    entries = transform(
        "data",
        lambda item, index: struct(get_time(item).alias("time"), index.alias("index")),
    )
    dedup_clause = (
        " AND NOT entry.time <=> get(timeline, place - 1).time" if first_only else ""
    )
    filter_sql = (
        f"filter(timeline, (entry, place) -> entry.time IS NOT NULL{dedup_clause})"
    )
    item_sql = "struct(data[entry.index] AS item, entry.time AS item_time, entry.index AS item_index)"
    return df.withColumn("timeline", sort_array(entries)).selectExpr(
        *_LINEAGE_COLUMNS,
        "symbol",
        f"inline(transform({filter_sql}, entry -> {item_sql}))",
    )
