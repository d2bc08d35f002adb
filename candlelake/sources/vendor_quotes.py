"""Parse live prices and index levels from raw vendor responses and socket frames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_contains_key, struct, when

from candlelake.functions import json_fields
from candlelake.schemas import BAR_VALUES
from candlelake.sources.responses import parse_object_responses

# Mappings from output columns to each vendor's JSON keys.
_SOCKET_KEYS = dict(zip(BAR_VALUES, ("op", "hp", "lp", "cp", "vol", "val")))
_QUOTE_KEYS = dict(zip(BAR_VALUES, ("open", "high", "low", "close", "volume", "value")))
_INDEX_COLUMNS = (
    "index_level",
    "index_change",
    "change_percent",
    "volume",
    "traded_value",
)
_TCBS_INDEX_KEYS = dict(
    zip(_INDEX_COLUMNS, ("close", "change", "changePercent", "volume"))
)
_VNDIRECT_INDEX_KEYS = dict(
    zip(
        _INDEX_COLUMNS,
        ("indexValue", "change", "changePercent", "totalVolume", "totalValue"),
    )
)

_PRICE_COLUMNS = (
    "source",
    "request_id",
    "payload_id",
    "symbol",
    "received_at",
    *BAR_VALUES,
)


def socket_ticks(payloads: DataFrame, listings: DataFrame) -> DataFrame:
    """Parse ticks for listed symbols from SSI socket frames. `payloads` may be a streaming DataFrame."""
    frames = parse_object_responses(payloads, "SSI", "socket")
    trades = frames.filter("channel = 'securities'").withColumn(
        "symbol", col("data.sym")
    )
    ticks = _parse_numeric_fields(trades, _SOCKET_KEYS)
    return ticks.join(listings.select("symbol"), "symbol", "left_semi").select(
        *_PRICE_COLUMNS
    )


def parse_tcbs_quotes(payloads: DataFrame) -> DataFrame:
    """Parse price snapshots from TCBS quote responses into the same schema as `socket_ticks`."""
    non_empty_df = parse_object_responses(payloads, "TCBS", "quote").filter(
        "size(data) > 0"
    )
    return _parse_numeric_fields(non_empty_df, _QUOTE_KEYS).select(*_PRICE_COLUMNS)


def parse_index_snapshots(payloads: DataFrame) -> DataFrame:
    """Parse TCBS and VNDirect index levels into a common schema. Only VNDirect reports the traded value."""
    with_symbol_df = payloads.filter(col("symbol").isNotNull())
    tcbs_df = _parse_numeric_fields(
        parse_object_responses(with_symbol_df, "TCBS", "index"), _TCBS_INDEX_KEYS
    )
    vndirect_df = (
        parse_object_responses(with_symbol_df, "VNDirect", "index")
        .filter(json_fields.text(col("code")) == "200")
        .withColumns(
            {name: _number(name, key) for name, key in _VNDIRECT_INDEX_KEYS.items()}
        )
    )
    snapshots = tcbs_df.unionByName(vndirect_df, allowMissingColumns=True)
    return snapshots.selectExpr(
        "payload_id", "source", "symbol AS index_name", "received_at", *_INDEX_COLUMNS
    )


def _number(column: str, key: str) -> Column:
    parse = (
        json_fields.lenient_count if column == "volume" else json_fields.lenient_number
    )
    return parse(col(f"data.{key}"))


def _parse_numeric_fields(responses: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Parse `keys` into numeric columns, dropping responses where any value is null or non-numeric.

    Missing keys default to 0 because vendors omit zero values.
    """
    numeric_columns = (
        when(map_contains_key("data", key), _number(name, key)).otherwise(0).alias(name)
        for name, key in keys.items()
    )
    parsed_df = responses.withColumn(
        "numbers", json_fields.evaluate_once(struct(*numeric_columns))
    )
    return parsed_df.select(*responses.columns, "numbers.*").dropna(subset=list(keys))
