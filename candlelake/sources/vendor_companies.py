"""Parse company profiles, financial ratios and dividends from raw TCBS responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_contains_key, when

from candlelake import market
from candlelake.functions import times
from candlelake.functions.json_fields import lenient_count, lenient_number
from candlelake.operators.ordering import latest_per_key
from candlelake.sources.responses import (
    explode_timestamped_items,
    parse_list_responses,
    parse_object_responses,
)

# Maps each ratio column to the vendor's JSON key.
_RATIO_KEYS = {
    "pe_ratio": "pe",
    "pb_ratio": "pb",
    "roe": "roe",
    "roa": "roa",
    "debt_to_equity": "debtToEquity",
    "current_ratio": "currentRatio",
    "quick_ratio": "quickRatio",
}


def parse_companies(payloads: DataFrame) -> DataFrame:
    """Return each symbol's company name, classification and size from its latest parseable response."""
    has_exchange = map_contains_key("data", "exchange")
    return _get_latest_per_symbol(
        parse_object_responses(payloads, "TCBS", "company"),
        _get_data_field("companyName").alias("company_name"),
        _get_data_field("industry").alias("industry"),
        _get_data_field("sector").alias("sector"),
        when(has_exchange, _get_data_field("exchange"))
        .otherwise(market.MAIN_EXCHANGE)
        .alias("exchange"),
        lenient_number(_get_data_field("marketCap")).alias("market_cap"),
        lenient_count(_get_data_field("sharesOutstanding")).alias("shares_outstanding"),
    )


def parse_financial_ratios(payloads: DataFrame) -> DataFrame:
    """Return the latest reported financial ratios for each symbol."""
    ratios = (
        lenient_number(_get_data_field(key)).alias(name)
        for name, key in _RATIO_KEYS.items()
    )
    return _get_latest_per_symbol(
        parse_object_responses(payloads, "TCBS", "ratios"), *ratios
    )


def parse_share_counts(payloads: DataFrame) -> DataFrame:
    """Return each symbol's `shares` outstanding from the latest response with a positive count."""
    shares = lenient_number(_get_data_field("sharesOutstanding"))
    valid_df = parse_object_responses(payloads, "TCBS", "company").filter(shares > 0)
    return _get_latest_per_symbol(valid_df, shares.alias("shares"))


def dividends(payloads: DataFrame) -> DataFrame:
    """Return one row per symbol and `ex_date` from the symbol's latest response, which contains its full history.

    `cash_dividend` is cash per share and `share_dividend` is new shares per share. Unparseable values are null.
    """
    schema = "exDate string, recordDate string, paymentDate string, cashDividend string, stockDividend string"
    responses = parse_list_responses(
        payloads.filter(col("symbol").isNotNull()), "TCBS", "dividends", schema
    )
    latest_df = latest_per_key(responses, ["symbol"], ["received_at", "payload_id"])
    item = col("item")
    return explode_timestamped_items(
        latest_df, lambda event: _parse_date(event["exDate"]), first_only=True
    ).select(
        "symbol",
        col("item_time").alias("ex_date"),
        _parse_date(item["recordDate"]).alias("record_date"),
        _parse_date(item["paymentDate"]).alias("payment_date"),
        lenient_number(item["cashDividend"]).alias("cash_dividend"),
        lenient_number(item["stockDividend"]).alias("share_dividend"),
    )


def _get_data_field(key: str) -> Column:
    return col(f"data.{key}")


def _parse_date(value: Column) -> Column:
    return times.read_time(value).cast("date")


def _get_latest_per_symbol(responses: DataFrame, *columns: Column) -> DataFrame:
    order_columns = ["received_at", "payload_id"]
    selected_df = responses.filter(col("symbol").isNotNull()).select(
        "symbol", *order_columns, *columns
    )
    return latest_per_key(selected_df, ["symbol"], order_columns).drop(*order_columns)
