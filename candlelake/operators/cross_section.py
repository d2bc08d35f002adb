"""Cross-sectional metrics that compare a daily bar with other symbols on the same day.

A single day or sector can contain most of the table, so a window partitioned by either would be skewed. These
operators aggregate first and join the small result back instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from candlelake import market
from candlelake.functions.performance import price_return_sql
from candlelake.functions.rolling import DAILY
from candlelake.workspace import broadcast_if_small


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the simple close-to-close return as `move`, dropping each symbol's first bar."""
    returns = bars.selectExpr(
        "symbol", "trade_date", f"{price_return_sql(DAILY, 1)} AS move"
    )
    return returns.filter("move IS NOT NULL")


def with_market_return(bars: DataFrame, member_bars: DataFrame) -> DataFrame:
    """Add `market_return`: the equal-weighted mean of the day's returns in `member_bars`, or null if there are none."""
    market_returns = (
        compute_daily_returns(member_bars)
        .groupBy("trade_date")
        .agg(avg("move").alias("market_return"))
    )
    return bars.join(broadcast_if_small(market_returns), "trade_date", "left")


def with_sector_return(bars: DataFrame) -> DataFrame:
    """Add `sector_return`: the equal-weighted mean 21-bar return for the bar's `sector` and day."""
    monthly_returns = bars.selectExpr(
        "sector", "trade_date", f"{price_return_sql(DAILY, 21)} AS returns_21d"
    )
    return with_sector_mean(bars, monthly_returns)


def with_sector_mean(bars: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Add `sector_return` like `with_sector_return`, using the precomputed `returns_21d` in `monthly_returns`."""
    sector_returns = monthly_returns.groupBy("sector", "trade_date").agg(
        avg("returns_21d").alias("sector_return")
    )
    return bars.join(
        broadcast_if_small(sector_returns), ["sector", "trade_date"], "left"
    )


def with_market_cap(df: DataFrame, shares: DataFrame | None) -> DataFrame:
    """Add `market_cap`, `enterprise_value` and `free_float_market_cap`.

    `shares` has one row per symbol with any of `shares`, `net_debt` and `free_float` (a fraction).
    """
    joined = df if shares is None else df.join(shares, "symbol", "left")
    defaults = {
        "shares": market.DEFAULT_SHARES,
        "net_debt": 0,
        "free_float": market.DEFAULT_FREE_FLOAT,
    }
    share_count, net_debt, free_float = (
        coalesce(name, lit(default)) if name in joined.columns else lit(default)
        for name, default in defaults.items()
    )
    market_cap = col("close_price") * share_count
    return joined.withColumns(
        {
            "market_cap": market_cap,
            "enterprise_value": market_cap + net_debt,
            "free_float_market_cap": market_cap * free_float,
        }
    ).drop(*defaults)


def with_index_weight(
    bars: DataFrame, member_bars: DataFrame, shares: DataFrame | None
) -> DataFrame:
    """Add the `with_market_cap` columns and `vn30_weight`, the daily market-cap index weight (0 for non-members)."""
    if shares is not None:
        shares = broadcast_if_small(shares)
    index_caps = (
        with_market_cap(member_bars, shares)
        .groupBy("trade_date")
        .agg(F.sum("market_cap").alias("total"))
    )
    bars_with_caps = with_market_cap(bars, shares).join(
        broadcast_if_small(index_caps), "trade_date", "left"
    )
    return bars_with_caps.withColumn(
        "vn30_weight", expr("if(is_vn30, market_cap / total, 0)")
    ).drop("total")
