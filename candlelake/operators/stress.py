"""Stress tests of current portfolios against the market's worst historical periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    product,
    sequence,
    struct,
)

from candlelake.operators import risk
from candlelake.operators.ordering import top_n_per_group
from candlelake.operators.strategies import EPSILON
from candlelake.workspace import broadcast_if_small

HORIZONS = (1, 5, 21)
# Minimum monetary amount by which a loss must exceed its limit to count as a breach.
_MIN_EXCESS = 0.001


def find_worst_periods(
    returns: DataFrame, members: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the period with the lowest `market_shock` for each horizon in trading days; the earliest if tied.

    The market return is the mean of the daily `returns` of `members`. The windows process only one row per date.
    """
    market_df = (
        returns.join(members, "symbol", "left_semi")
        .groupBy("trade_date")
        .agg(avg("move").alias("move"))
    )
    date_window = Window.orderBy("trade_date")
    periods = (
        struct(
            lit(days).alias("horizon_days"),
            col("trade_date").alias("start_date"),
            lead("trade_date", days - 1).over(date_window).alias("end_date"),
            (
                product(1 + col("move")).over(date_window.rowsBetween(0, days - 1)) - 1
            ).alias("market_shock"),
        )
        for days in horizons
    )
    complete_df = (
        market_df.select(array(*periods).alias("runs"))
        .select(inline("runs"))
        .filter("end_date IS NOT NULL")
    )
    min_shock = F.min("market_shock").over(Window.partitionBy("horizon_days"))
    worst_df = complete_df.withColumn("lowest", min_shock).filter(
        f"market_shock - lowest < {EPSILON}"
    )
    return top_n_per_group(worst_df, ["horizon_days"], ["start_date"], 1).select(
        *complete_df.columns
    )


def compute_symbol_shocks(returns: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute the compounded `shock` of every symbol with returns in each `find_worst_periods` scenario."""
    dates_df = broadcast_if_small(
        scenarios.withColumn("trade_date", explode(sequence("start_date", "end_date")))
    )
    grouped_returns = returns.join(dates_df, "trade_date").groupBy(
        *scenarios.columns, "symbol"
    )
    return grouped_returns.agg((product(1 + col("move")) - 1).alias("shock"))


def apply_shocks(lots: DataFrame, scenarios: DataFrame, shocks: DataFrame) -> DataFrame:
    """Return one row per lot and scenario, with the stressed P&L in `daily_pnl`.

    Lots without a symbol-level shock fall back to the market shock and are flagged `is_proxied`.
    """
    horizons = lit(
        [days for (days,) in scenarios.select("horizon_days").collect()]
    ).cast("array<int>")
    symbol_shocks_df = broadcast_if_small(
        shocks.select("symbol", "horizon_days", "shock")
    )
    return (
        lots.withColumn("horizon_days", explode(horizons))
        .join(broadcast_if_small(scenarios), "horizon_days")
        .join(symbol_shocks_df, ["symbol", "horizon_days"], "left")
        .withColumn("is_proxied", isnull("shock"))
        .withColumn(
            "daily_pnl",
            expr(
                "coalesce(quantity * market_price, 0) * coalesce(shock, market_shock)"
            ),
        )
    )


def find_loss_limit_breaches(
    stressed_lots: DataFrame, limits: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the `MAX_LOSS` limit breaches in each scenario."""
    breaches = risk.limit_breaches(
        stressed_lots,
        limits.filter("limit_type = 'MAX_LOSS'"),
        listings,
        by=["horizon_days"],
    )
    return breaches.filter(col("breach_magnitude") >= _MIN_EXCESS)


def summarise_stress_results(
    stressed_lots: DataFrame, breaches: DataFrame
) -> DataFrame:
    """Aggregate P&L, proxied lot count and limit breach count per portfolio and scenario."""
    keys = ["portfolio_id", "horizon_days"]
    scenario_cols = ["start_date", "end_date", "market_shock"]
    totals_df = stressed_lots.groupBy(
        *keys, col("position_date").alias("as_of"), *scenario_cols
    ).agg(
        F.sum("daily_pnl").alias("stress_pnl"),
        count_if("is_proxied").alias("proxied_lots"),
    )
    breach_counts_df = breaches.groupBy(*keys).agg(count("*").alias("loss_breaches"))
    return totals_df.join(breach_counts_df, keys, "left").fillna(0, ["loss_breaches"])
