"""Queries over vendor feeds: raw responses, socket frames and fetched bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlelake import market
from candlelake.operators import vendors
from candlelake.operators.dividends import adjust_for_dividends
from candlelake.plans import extraction
from candlelake.schemas import BAR_VALUES
from candlelake.sources import vendor_bars, vendor_companies, vendor_quotes
from candlelake.sources.landing import load
from candlelake.workspace import materialize, new_temp_path


def normalize_vndirect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse VNDirect history responses into typed bars."""
    return vendor_bars.vndirect_bars(_load_payloads(spark, data_dir)).drop("source")


def normalize_ssi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse SSI history responses into typed bars, one per response and timestamp."""
    return vendor_bars.ssi_bars(_load_payloads(spark, data_dir)).drop(
        "source", "item_index"
    )


def normalize_tcbs_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse TCBS history responses into typed bars, one per response and timestamp."""
    return vendor_bars.tcbs_bars(_load_payloads(spark, data_dir)).drop(
        "source", "item_index"
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed bars of all vendors, tagged by source and not reconciled."""
    return vendor_bars.parse_all_vendor_bars(_load_payloads(spark, data_dir))


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's history from the highest-priority vendor with data, and read it back."""
    return extraction.extract_history(
        _load_payloads(spark, data_dir), new_temp_path(spark, "history")
    ).bars


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse TCBS quote responses into typed price snapshots."""
    quotes = vendor_quotes.parse_tcbs_quotes(_load_payloads(spark, data_dir))
    return quotes.selectExpr(
        "payload_id", "symbol", "received_at AS quote_time", *BAR_VALUES
    )


def failover_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live request's quotes, all from the highest-priority vendor with a valid response."""
    payloads = _load_payloads(spark, data_dir)
    ticks = vendor_quotes.socket_ticks(payloads, load(spark, data_dir, "listings"))
    quotes = ticks.unionByName(vendor_quotes.parse_tcbs_quotes(payloads)).select(
        "request_id",
        "payload_id",
        "source",
        "symbol",
        "received_at",
        "close_price",
        "volume",
    )
    return vendors.select_preferred_source(
        materialize(quotes), "request_id", market.VENDOR_PRIORITY
    )


def company_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest company profile and financial ratios."""
    payloads = _load_payloads(spark, data_dir)
    ratios = vendor_companies.parse_financial_ratios(payloads)
    return vendor_companies.parse_companies(payloads).join(ratios, "symbol", "full")


def normalize_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's cash and stock dividends with their dates."""
    return vendor_companies.dividends(_load_payloads(spark, data_dir))


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust daily prices and volumes for subsequent dividends."""
    return adjust_for_dividends(
        load(spark, data_dir, "daily_prices"), normalize_dividends(spark, data_dir)
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all index snapshots in a common schema, flagging the latest per vendor and index."""
    return vendors.mark_latest_snapshots(
        vendor_quotes.parse_index_snapshots(_load_payloads(spark, data_dir))
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's bars from the vendor with the most complete history, scored by vendor consensus."""
    return vendors.reconcile_bars(load(spark, data_dir, "source_bars"))


def failover_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's fetched bars from the highest-priority vendor with data."""
    return vendors.history(load(spark, data_dir, "source_bars"))


def index_member_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return each index member's bars in a date range from the most trusted vendor with data."""
    bars = load(spark, data_dir, "source_bars")
    listings = load(spark, data_dir, "listings")
    return extraction.extract_member_history(bars, listings, start_date, end_date).bars


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing bars and bars that conflict with other vendors, per vendor and day."""
    return vendors.build_vendor_scorecard(load(spark, data_dir, "source_bars"))


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors cover each symbol in the market points."""
    tables = (
        load(spark, data_dir, name)
        for name in ("market_points", "listings", "source_bars")
    )
    return vendors.validate_symbols(*tables)


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest VNDirect bar since yesterday, as a proxy for that vendor's live quote."""
    return vendors.get_latest_bars(load(spark, data_dir, "source_bars"), "VNDirect")


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_payloads")
