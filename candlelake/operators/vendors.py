"""Vendor selection and cross-vendor data reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    upper,
    when,
)

from candlelake import market
from candlelake.functions.prices import differs_by_more_than, source_rank
from candlelake.operators.ordering import max_subquery, latest_per_key
from candlelake.operators.silver import get_index_members
from candlelake.schemas import BAR_VALUES
from candlelake.workspace import broadcast_if_small

# Maximum difference between vendors' bar values, and maximum share of missing bars per vendor, in percent.
TOLERANCE_PERCENT = {"close_price": 2, "volume": 5}
MAX_MISSING_PERCENT = 2
# The consensus score is multiplied by this factor for each conflicting vendor.
CONFLICT_PENALTY_FACTOR = 0.8


def select_preferred_source(
    df: DataFrame, group_col: str, priority: Sequence[str]
) -> DataFrame:
    """Return each group's rows from its highest-priority available source, without filling gaps from others."""
    ranked_df = df.filter(col("source").isin(*priority)).withColumn(
        "_rank", source_rank(priority)
    )
    best_rank_df = broadcast_if_small(
        ranked_df.groupBy(group_col).agg(F.min("_rank").alias("_rank"))
    )
    return ranked_df.join(best_rank_df, [group_col, "_rank"], "left_semi").select(
        *df.columns
    )


def history(
    source_bars: DataFrame,
    priority: Sequence[str] = market.HISTORY_FALLBACK,
    symbols: DataFrame | None = None,
    first_day: date | Column | None = None,
    last_day: date | Column | None = None,
) -> DataFrame:
    """Return each symbol's last fetched bars in a date range, from the highest-priority vendor with data in it."""
    filtered_df = source_bars.filter(col("trade_date").isNotNull())
    if first_day is not None:
        filtered_df = filtered_df.filter(col("trade_date") >= first_day)
    if last_day is not None:
        filtered_df = filtered_df.filter(col("trade_date") <= last_day)
    if symbols is not None:
        filtered_df = filtered_df.join(symbols, "symbol", "left_semi")
    latest_df = latest_per_key(
        select_preferred_source(filtered_df, "symbol", priority),
        ["symbol", "trade_date"],
        ["bar_id"],
    )
    return latest_df.select("symbol", "trade_date", "source", *BAR_VALUES)


def unserved(requested_df: DataFrame, available_df: DataFrame) -> DataFrame:
    """Return the distinct requested symbols that are missing from `available_df`."""
    symbols_df = requested_df.select("symbol").filter("symbol IS NOT NULL").distinct()
    return symbols_df.join(
        available_df.select("symbol").distinct(), "symbol", "left_anti"
    )


def get_latest_bars(
    source_bars: DataFrame, source: str, max_age_days: int = 1
) -> DataFrame:
    """Return each symbol's latest bar from `source`, if within `max_age_days` of the latest date overall."""
    cutoff = date_sub(max_subquery(source_bars, "trade_date"), max_age_days)
    recent_df = source_bars.filter(
        (col("source") == source) & (col("trade_date") >= cutoff)
    )
    latest_df = latest_per_key(recent_df, ["symbol"], ["trade_date", "bar_id"])
    return latest_df.select("symbol", "trade_date", *BAR_VALUES)


def mark_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add `is_latest`, true for each vendor's latest snapshot of each index."""
    latest_df = latest_per_key(
        snapshots, ["source", "index_name"], ["received_at", "payload_id"]
    )
    flags_df = latest_df.select("payload_id", lit(True).alias("is_latest"))
    return snapshots.join(flags_df, "payload_id", "left").fillna({"is_latest": False})


def reconcile_bars(
    source_bars: DataFrame, vendors: Sequence[str] = market.HISTORY_FALLBACK
) -> DataFrame:
    """Return each symbol's bars from the vendor with the most bars, with a consensus score for each close.

    Ties are broken by the order of `vendors`. Symbols covered by only one vendor are excluded.
    """
    # Each symbol has one row per date here, so the window size is bounded by the number of dates.
    symbol_window = Window.partitionBy("symbol")
    bar_counts = array(
        *(
            count(col("bars")[index]).over(symbol_window)
            for index in range(len(vendors))
        )
    )
    base_df = (
        _pivot_by_vendor(source_bars, vendors, BAR_VALUES)
        .withColumn("sizes", bar_counts)
        .withColumns(
            {
                "base": expr("bars[int(array_position(sizes, array_max(sizes))) - 1]"),
                "total_sources_available": expr(
                    "bigint(size(array_remove(sizes, 0L)))"
                ),
            }
        )
    )
    return base_df.filter("base IS NOT NULL AND total_sources_available > 1").select(
        "symbol",
        "trade_date",
        col("base.source").alias("base_source"),
        *(f"base.{name}" for name in BAR_VALUES),
        expr("bigint(size(array_compact(bars)))").alias("data_sources"),
        "total_sources_available",
        F.pow(
            lit(CONFLICT_PENALTY_FACTOR), _count_conflicts(col("base"), "close_price")
        ).alias("source_consensus"),
    )


def build_vendor_scorecard(
    source_bars: DataFrame, vendors: Sequence[str] = market.VENDOR_PRIORITY
) -> DataFrame:
    """Report missing and conflicting bars per vendor and day. A bar is expected if any vendor has it."""
    exploded_df = _pivot_by_vendor(
        source_bars, vendors, ("close_price", "volume")
    ).select("*", posexplode(lit(list(vendors))).alias("seat", "source"))
    vendor_bar = col("bars")[col("seat")]
    counts_df = exploded_df.groupBy("source", "trade_date").agg(
        count("*").alias("expected_bars"),
        count(vendor_bar).alias("own_bars"),
        count_if(_count_conflicts(vendor_bar, "close_price") > 0).alias(
            "price_conflicts"
        ),
        count_if(_count_conflicts(vendor_bar, "volume") > 0).alias("volume_conflicts"),
    )
    return counts_df.selectExpr(
        "source",
        "trade_date",
        "expected_bars",
        "own_bars AS bars",
        "(expected_bars - own_bars) / expected_bars AS missing_share",
        f"(expected_bars - own_bars) * 100 > expected_bars * {MAX_MISSING_PERCENT} AS too_sparse",
        "price_conflicts",
        "volume_conflicts",
    )


def validate_symbols(
    df: DataFrame, listings: DataFrame, source_bars: DataFrame, recent_days: int = 5
) -> DataFrame:
    """Check whether each vendor recognises the upper-case form of each distinct symbol in `df`.

    Index members are always valid for VNDirect and TCBS. Otherwise the vendor must have supplied bars for
    the symbol, and for VNDirect they must be recent.
    """
    cutoff = date_sub(max_subquery(source_bars, "trade_date"), recent_days)
    coverage_df = source_bars.groupBy(col("symbol").alias("normalized")).agg(
        expr("max(if(source = 'VNDirect', trade_date, null)) AS vndirect_date"),
        expr("bool_or(source = 'TCBS') AS at_tcbs"),
        expr("bool_or(source = 'SSI') AS at_ssi"),
    )
    members_df = get_index_members(listings).selectExpr(
        "symbol AS normalized", "true AS on_list"
    )
    symbols_df = (
        df.select("symbol")
        .dropna()
        .distinct()
        .withColumn("normalized", upper("symbol"))
    )
    joined_df = symbols_df.join(members_df, "normalized", "left").join(
        coverage_df, "normalized", "left"
    )
    return joined_df.select(
        "symbol",
        "normalized",
        "on_list",
        (col("on_list") | (col("vndirect_date") >= cutoff)).alias("vndirect_valid"),
        expr("on_list OR at_tcbs AS tcbs_valid"),
        col("at_ssi").alias("ssi_valid"),
    ).fillna(False)


def _pivot_by_vendor(
    source_bars: DataFrame, vendors: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per symbol and date, with each vendor's last fetched bar (or null) in the `bars` array."""
    bar = struct("source", *value_cols)
    latest_bars = (
        max_by(bar, when(col("source") == vendor, col("bar_id"))) for vendor in vendors
    )
    filtered_df = source_bars.filter(
        col("trade_date").isNotNull() & col("source").isin(*vendors)
    )
    return filtered_df.groupBy("symbol", "trade_date").agg(
        array(*latest_bars).alias("bars")
    )


def _count_conflicts(bar: Column, field: str) -> Column:
    """Count the entries in `bars` whose `field` differs from that of `bar` by more than the tolerance."""
    tolerance = TOLERANCE_PERCENT[field]
    return size(
        F.filter(
            "bars",
            lambda other: differs_by_more_than(other[field], bar[field], tolerance),
        )
    )
