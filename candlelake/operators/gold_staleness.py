"""Find and recompute the daily gold rows invalidated by changes to bars or share counts.

A gold row depends on its symbol's bars up to that day, the index constituents' bars up to that day, and its
sector's rows on that day. Staleness is therefore tracked per (sector, day). A changed bar invalidates every
sector-day containing its symbol from that date onward. A constituent's bar invalidates all sectors from that date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from candlelake import schemas
from candlelake.operators import cross_section, gold
from candlelake.sources.revisions import ACTION_COLUMN
from candlelake.workspace import broadcast_if_small

ROW_KEY = ["symbol", "timestamp"]
SECTOR_TIME_KEY = ["sector", "timestamp"]
# Summation order across symbols is nondeterministic, so runs on the same bars may differ by floating-point error.
TOLERANCE = 1e-10


def select_gold_inputs(bars_df: DataFrame, shares: DataFrame | None) -> DataFrame:
    """Select the gold input columns from daily bars and share counts. Dividends are not included."""
    return cross_section.with_market_cap(bars_df, shares).select(
        *schemas.GOLD_BASIS.names
    )


def stale_bars(current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the current gold inputs in sector-days affected by `changes_df`, which holds pre- and post-images."""
    first_changes_df = changes_df.groupBy("symbol").agg(
        F.min("timestamp").alias("onset")
    )
    affected_df = current_df.join(
        broadcast_if_small(first_changes_df), "symbol"
    ).filter("timestamp >= onset")
    stale_keys_df = affected_df.select(*SECTOR_TIME_KEY).union(
        changes_df.select(*SECTOR_TIME_KEY)
    )
    first_index_change = (
        changes_df.filter("is_vn30")
        .agg(F.min(col("timestamp").cast("date")))
        .first()[0]
    )
    if first_index_change:
        stale_keys_df = stale_keys_df.union(
            current_df.filter(
                col("timestamp").cast("date") >= first_index_change
            ).select(*SECTOR_TIME_KEY)
        )
    return current_df.join(
        broadcast_if_small(stale_keys_df.distinct()), SECTOR_TIME_KEY, "left_semi"
    )


def recompute_stale_rows(
    bars_df: DataFrame, stale_df: DataFrame, since: date, shares: DataFrame | None
) -> DataFrame:
    """Recompute gold for stale bars from `since` onward, shuffling only their symbols and the index constituents."""
    symbols_df = (
        stale_df.select("symbol")
        .union(bars_df.filter("is_vn30").select("symbol"))
        .distinct()
    )
    gold_df = gold.build_daily_gold(
        bars_df.join(broadcast_if_small(symbols_df), "symbol", "left_semi"),
        since,
        shares,
    )
    return gold_df.join(stale_df, ROW_KEY, "left_semi")


def classify_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Label each row of either input as inserted, updated, deleted or kept. Kept rows retain their old values."""

    def to_row_images(df: DataFrame, name: str) -> DataFrame:
        fields = (
            col(field.name).cast(field.dataType).alias(field.name)
            for field in schemas.GOLD
        )
        return df.select(*ROW_KEY, struct(*fields).alias(name))

    field_matches = (
        _values_match(field.name, field.dataType == schemas.DOUBLE)
        for field in schemas.GOLD
    )
    action = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "deleted")
        .when(array_min(array(*field_matches)), "kept")
        .otherwise("updated")
    )
    joined_df = (
        to_row_images(old_df, "before")
        .join(to_row_images(new_df, "after"), ROW_KEY, "full")
        .withColumn(ACTION_COLUMN, action)
    )
    row_image = when(
        col(ACTION_COLUMN).isin("kept", "deleted"), col("before")
    ).otherwise(col("after"))
    return joined_df.select(row_image.alias("row"), ACTION_COLUMN).select(
        "row.*", ACTION_COLUMN
    )


def _values_match(name: str, use_tolerance: bool) -> Column:
    before = col("before")[name]
    after = col("after")[name]
    if not use_tolerance:
        return before.eqNullSafe(after)
    scale = greatest(least(F.abs(before), F.abs(after)), lit(1))
    return before.eqNullSafe(after) | (
        F.abs(after - before) <= TOLERANCE * scale
    ).eqNullSafe(True)
