"""Extract price history from vendor data and export it to CSV."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, zeroifnull

from candlelake import market
from candlelake.operators import vendors
from candlelake.operators.audits import audit_exported_bars
from candlelake.operators.ordering import latest_per_key
from candlelake.operators.silver import get_index_members
from candlelake.plans.errors import VerificationError
from candlelake.schemas import BAR_VALUES
from candlelake.sources import csv_bars
from candlelake.sources.revisions import RevisionedTable
from candlelake.sources.tables import with_key_bucket
from candlelake.sources.vendor_bars import parse_all_vendor_bars
from candlelake.workspace import materialize

logger = logging.getLogger(__name__)

_MAX_LOGGED_SYMBOLS = 20


@dataclass(frozen=True)
class ExtractionResult:
    """Extracted bars and the requested symbols that no vendor has data for."""

    bars: DataFrame
    unserved: DataFrame


def extract_history(
    payloads: DataFrame, history_path: str, buckets: int = 8
) -> ExtractionResult:
    """Store each symbol's bars from the highest-priority vendor with data, keeping the latest version of each bar.

    The table is fully overwritten and partitioned into `buckets` symbol buckets, so pass all landed responses.
    """
    bar_payloads = payloads.filter("endpoint = 'bars' AND symbol IS NOT NULL")
    vendor_bars = materialize(parse_all_vendor_bars(bar_payloads))
    preferred_bars = vendors.select_preferred_source(
        vendor_bars, "symbol", market.HISTORY_FALLBACK
    )
    bars = latest_per_key(
        preferred_bars, ["symbol", "bar_time"], ["payload_id", "item_index"]
    )
    rows = with_key_bucket(
        bars.select("symbol", "bar_time", "source", *BAR_VALUES), "symbol", buckets
    )
    table = RevisionedTable(
        payloads.sparkSession, history_path, rows.schema, ("key_bucket",)
    )
    table.replace_all(table.gathered(rows))
    stored_bars = table.read().drop("key_bucket")
    return ExtractionResult(
        stored_bars,
        report_missing_symbols(
            bar_payloads.select(upper("symbol").alias("symbol")), stored_bars
        ),
    )


def extract_member_history(
    source_bars: DataFrame, listings: DataFrame, start_date: date, end_date: date
) -> ExtractionResult:
    """Extract each index member's bars for a date range from the highest-priority vendor with data."""
    members = get_index_members(listings)
    bars = materialize(
        vendors.history(
            source_bars, market.VENDOR_PRIORITY, members, start_date, end_date
        )
    )
    return ExtractionResult(bars, report_missing_symbols(members, bars))


def report_missing_symbols(requested_symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Return all requested symbols that have no bars, and log the first few as a warning."""
    missing_symbols = vendors.unserved(requested_symbols, bars)
    if examples := [
        row.symbol
        for row in missing_symbols.orderBy("symbol").take(_MAX_LOGGED_SYMBOLS)
    ]:
        logger.warning(
            "no vendor has bars for some symbols, starting with %s", examples
        )
    return missing_symbols


def export_csv(daily_prices: DataFrame, folder: str) -> DataFrame:
    """Export bars to new `by_symbol` and `combined` folders, then read them back and audit the output."""
    spark = daily_prices.sparkSession
    bars = daily_prices.withColumn("timestamp", col("trade_date").cast("timestamp_ntz"))
    csv_bars.write_per_symbol(bars, f"{folder}/by_symbol")
    csv_bars.write_combined(bars, f"{folder}/combined")

    audit = materialize(
        audit_exported_bars(csv_bars.read(spark, f"{folder}/by_symbol"))
    )
    by_symbol_count = audit.agg(zeroifnull(F.sum("records"))).first()[0]
    combined_count = csv_bars.read(spark, f"{folder}/combined").count()
    if by_symbol_count != combined_count:
        raise VerificationError(
            f"{folder} has {combined_count} combined rows, but {by_symbol_count} by symbol"
        )
    logger.info("exported %d bars to %s", combined_count, folder)
    return audit
