"""Parse typed price bars from raw vendor price history responses.

Each response is processed within its own row, so no shuffle is needed. Failed and malformed responses produce no
rows. All three vendors share one output schema: `source`, `payload_id`, `item_index` (the bar's position in
the response), `symbol`, `bar_time`, the OHLC prices, `volume` and `value`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, zeroifnull

from candlelake.functions import json_fields, times
from candlelake.schemas import PRICES
from candlelake.sources.responses import explode_timestamped_items, parse_list_responses

_PRICE_KEYS = ("open", "high", "low", "close")
# A null volume means 0, while a missing one may invalidate the response. Only a variant distinguishes the two.
_BAR_FIELDS = (
    "open string, high string, low string, close string, volume variant, value string"
)


def vndirect_bars(payloads: DataFrame) -> DataFrame:
    """Parse bars from successful VNDirect responses, keeping duplicate dates within a response."""
    responses = parse_list_responses(
        payloads, "VNDirect", "bars", f"date string, {_BAR_FIELDS}"
    )
    valid_df = responses.filter(
        (json_fields.text(col("code")) == "200") & _has_all_keys("date")
    )
    return _parse_bars(valid_df, "date", times.read_time, first_only=False)


def ssi_bars(payloads: DataFrame) -> DataFrame:
    """Parse daily and intraday bars from each successful SSI response, keeping the first bar per timestamp."""
    responses = parse_list_responses(
        payloads, "SSI", "bars", f"tradingDate string, {_BAR_FIELDS}"
    )
    valid_df = responses.filter("status = 200")
    return _parse_bars(
        valid_df, "tradingDate", times.read_day_first_time, first_only=True
    )


def tcbs_bars(payloads: DataFrame) -> DataFrame:
    """Parse bars from each TCBS response, keeping the first bar per timestamp. Dates are epoch seconds or strings."""
    responses = parse_list_responses(
        payloads, "TCBS", "bars", f"tradingDate string, {_BAR_FIELDS}"
    )
    valid_df = responses.filter(_has_all_keys("tradingDate"))
    return _parse_bars(
        valid_df, "tradingDate", times.read_epoch_or_time, first_only=True
    )


def parse_all_vendor_bars(payloads: DataFrame) -> DataFrame:
    """Parse and union the bars from all vendors. To support a new vendor, add its parser here."""
    return reduce(
        DataFrame.unionByName,
        (parse(payloads) for parse in (vndirect_bars, ssi_bars, tcbs_bars)),
    )


def _has_all_keys(date_key: str) -> Column:
    """Check that each required key appears in at least one element.

    A key missing from every element indicates a vendor schema change, so the response cannot be trusted.
    """
    required_keys = (date_key, *_PRICE_KEYS, "volume")
    return expr(
        " AND ".join(
            f"exists(data, item -> item.{key} IS NOT NULL)" for key in required_keys
        )
    )


def _parse_bars(
    responses: DataFrame,
    date_key: str,
    parse_time: Callable[[Column], Column],
    first_only: bool,
) -> DataFrame:
    items = explode_timestamped_items(
        responses, lambda item: parse_time(item[date_key]), first_only
    )
    item = col("item")
    bar_struct = struct(
        *(
            json_fields.lenient_number(item[key]).alias(name)
            for key, name in zip(_PRICE_KEYS, PRICES)
        ),
        zeroifnull(json_fields.lenient_count(item["volume"].cast("string"))).alias(
            "volume"
        ),
        json_fields.lenient_number(item["value"]).alias("value"),
    )
    bars = items.withColumn("bar", json_fields.evaluate_once(bar_struct)).selectExpr(
        "source", "payload_id", "item_index", "symbol", "item_time AS bar_time", "bar.*"
    )
    return bars.dropna(subset=PRICES)
