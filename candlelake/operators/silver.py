"""The silver layer: clean prices enriched with listing attributes, price changes, price limits and spreads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from candlelake import market, schemas
from candlelake.functions import prices, times
from candlelake.operators import cleansing
from candlelake.operators.bronze import UNKNOWN
from candlelake.operators.tick_series import TickSeries
from candlelake.workspace import broadcast_if_small, write_and_reload

# Columns carried over from each bronze tick to silver, in addition to its timestamp.
_REPORTED_COLUMNS = ("symbol", "source", *schemas.BAR_VALUES, "bid_price", "ask_price")


@dataclass(frozen=True)
class CompanyReferenceData:
    """Reference data for the symbols: listings and, optionally, dividends and share counts."""

    listings: DataFrame
    dividends: DataFrame | None = None
    shares: DataFrame | None = None

    @property
    def enrich(self) -> bool:
        """Whether dividends or share counts are available to populate adjusted prices and trading activity."""
        return self.dividends is not None or self.shares is not None


def with_listing_attributes(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add sector, industry, market cap category, index membership and foreign ownership limit.

    Symbols missing from `listings` get default values.
    """
    defaults = {
        "sector": f"'{market.DEFAULT_SECTOR}'",
        "industry": f"sector, '{market.DEFAULT_SECTOR}'",
        "market_cap_category": f"'{market.DEFAULT_SIZE}'",
        "is_vn30": "false",
        "foreign_ownership_limit": f"{market.DEFAULT_FOREIGN_LIMIT_PERCENT}D",
    }
    return df.join(listings.select("symbol", *defaults), "symbol", "left").withColumns(
        {
            name: expr(f"coalesce({name}, {default})")
            for name, default in defaults.items()
        }
    )


def get_index_members(listings: DataFrame) -> DataFrame:
    """Return the symbols in the VN30 index."""
    return listings.filter("is_vn30").select("symbol")


def get_daily_closes(bronze: DataFrame) -> DataFrame:
    """Return the last `close_price` and its `timestamp` per symbol and day, consistent with the cleansing rules."""
    recency = struct("data_timestamp", *cleansing.get_recency_columns(bronze))
    return (
        cleansing.filter_usable_points(bronze)
        .groupBy("symbol", "year", "month", "day")
        .agg(
            F.max("data_timestamp").alias("timestamp"),
            max_by("close_price", recency).alias("close_price"),
        )
    )


def points_to_silver(
    bronze: DataFrame,
    listings: DataFrame,
    run_time: datetime,
    series: TickSeries | None = None,
) -> DataFrame:
    """Build silver rows from the given bronze ticks alone. `day_context` adds values that depend on other data.

    The ticks are shuffled once and written out with only their source columns and previous close. All other
    columns are derived on read, so the result can be reused without being materialized again.
    """
    series = series or TickSeries.measure(bronze, "data_timestamp")
    usable_ticks = cleansing.filter_usable_points(bronze)
    recency_columns = cleansing.get_recency_columns(bronze)
    deduplicated = series.latest_with_previous(
        usable_ticks, recency_columns, "previous_close", col("close_price")
    )
    ticks = write_and_reload(
        deduplicated.selectExpr(
            *_REPORTED_COLUMNS, "data_timestamp AS timestamp", "previous_close"
        ),
        "points",
    )
    scored = cleansing.with_row_scores(cleansing.repair_prices(ticks), col("source"))
    return _select_silver_columns(scored, broadcast_if_small(listings), run_time)


def price_change_exprs(previous_close: str) -> dict[str, str]:
    """Return SQL expressions for the silver columns that depend on `previous_close`."""
    band = market.PRICE_BAND_PERCENT / 100
    return {
        "price_change": f"close_price - {previous_close}",
        "price_change_pct": f"coalesce((close_price - {previous_close}) / {previous_close}, 0)",
        "price_limit_up": f"{previous_close} * (1 + {band})",
        "price_limit_down": f"{previous_close} * (1 - {band})",
    }


def build_daily_silver(daily_prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Build clean daily bars, timestamped at midnight, with the silver columns the gold layer needs.

    None of these columns depends on another bar, so date filters are still pushed down to the scan.
    """
    midnight = col("trade_date").cast("timestamp_ntz")
    return _described(
        cleansing.clean_bars(daily_prices).withColumn("timestamp", midnight), listings
    )


def _described(df: DataFrame, listings: DataFrame) -> DataFrame:
    trade_date = col("timestamp").cast("date")
    return with_listing_attributes(df, listings).withColumns(
        {
            "date": trade_date.cast("string"),
            "vwap": prices.estimated_vwap(),
            **times.date_parts(trade_date),
        }
    )


def _select_silver_columns(
    df: DataFrame, listings: DataFrame, run_time: datetime
) -> DataFrame:
    derived_exprs = {
        # Index members trade on the main exchange; the exchange reported by the feeds is unreliable.
        "exchange": f"if(is_vn30, '{market.MAIN_EXCHANGE}', '{market.SECOND_EXCHANGE}')",
        **price_change_exprs("previous_close"),
        "bid_ask_spread": "ask_price - bid_price",
        "bid_ask_spread_pct": "(ask_price - bid_price) / close_price",
        "foreign_ownership_limit_pct": "foreign_ownership_limit",
        "data_sources": f"coalesce(source, '{UNKNOWN}')",
        # Default to the unadjusted values until `day_context` applies dividend adjustments.
        **{
            f"adj_{name.removesuffix('_price')}": name
            for name in (*schemas.PRICES, "volume")
        },
        # These cannot be derived from a single row; `day_context` populates the first three.
        "trades_count": "int(null)",
        **dict.fromkeys(
            ("avg_trade_size", "turnover_ratio", "foreign_ownership_pct"),
            "double(null)",
        ),
    }
    enriched = _described(df, listings).withColumn(
        "last_updated", times.timestamp_ntz_literal(run_time)
    )
    return enriched.selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in schemas.SILVER.names)
    )
