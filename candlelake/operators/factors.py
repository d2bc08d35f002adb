"""Cross-sectional strategies and factor models. To avoid skew, no day or sector is processed in a single task."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lead,
    least,
    struct,
    trunc,
)

from candlelake.functions import performance
from candlelake.functions.rolling import DAILY, with_steps
from candlelake.operators.backtests import BROKER_FEE, MARKET_IMPACT
from candlelake.operators.cross_section import with_market_cap
from candlelake.operators.ordering import with_global_row_number
from candlelake.operators.silver import with_listing_attributes
from candlelake.operators.strategies import EPSILON
from candlelake.workspace import broadcast_if_small, materialize

# Style factors of the model, each lagged one bar relative to the return it explains.
STYLE_FACTORS = {
    "size": "ln(market_cap)",
    "momentum": "returns_63d",
    "volatility": "volatility_30d",
}
_STYLE_EFFECT_SQL = (
    "(" + " + ".join(f"{name} * {name}_return" for name in STYLE_FACTORS) + ")"
)


def build_momentum_holdings(
    adjusted_bars: DataFrame,
    listings: DataFrame,
    lookback: int = 126,
    num_quantiles: int = 3,
) -> DataFrame:
    """Build month-end holdings that are long the top and short the bottom `lookback`-bar return quantile per sector.

    `adjusted_bars` are daily bars with an `adj_close`. Positions are equal-weighted on each date. Returns one row per
    open or just-closed position, with its `weight`, its `gross_return` to the next rebalance, and the trade's `cost`.
    """
    scored = adjusted_bars.selectExpr(
        "*",
        f"round(try_divide(adj_close, {DAILY.lag('adj_close', lookback)}), 9) AS score",
    )
    last_bar = F.max(struct("trade_date", "adj_close", "score")).alias("bar")
    month_end_bars = scored.groupBy(
        "symbol", trunc("trade_date", "month").alias("month")
    ).agg(last_bar)
    next_bar = lead("bar").over(Window.partitionBy("symbol").orderBy("month"))
    month_end_bars = materialize(month_end_bars.withColumn("next_bar", next_bar))
    rebalance_dates = month_end_bars.groupBy("month").agg(
        F.max("bar.trade_date").alias("rebalance_date")
    )
    # The unpartitioned window is safe because there is only one row per month.
    rebalance_dates = broadcast_if_small(
        rebalance_dates.withColumn(
            "next_date", lead("rebalance_date").over(Window.orderBy("month"))
        )
    )

    candidates = (
        with_listing_attributes(month_end_bars.join(rebalance_dates, "month"), listings)
        .filter("bar.trade_date = rebalance_date")
        .selectExpr(
            "rebalance_date",
            "next_date",
            "sector",
            "symbol",
            "-bar.score AS weakness",
            "if(next_bar.trade_date <= next_date, next_bar.adj_close / bar.adj_close - 1, 0) AS move",
        )
    )
    group_keys = ["rebalance_date", "sector"]
    ranked = with_global_row_number(
        candidates.filter("weakness IS NOT NULL"),
        [*group_keys, "weakness", "symbol"],
        "number",
    )
    rank_bounds = ranked.groupBy(*group_keys).agg(
        F.min("number").alias("best"), F.max("number").alias("worst")
    )
    quantile_size = f"(worst - best + 1) div {num_quantiles}"
    side = expr(
        f"int(number - best < {quantile_size}) - int(worst - number < {quantile_size})"
    )
    positions = (
        ranked.join(broadcast_if_small(rank_bounds), group_keys)
        .withColumn("side", side)
        .filter("side != 0")
    )
    positions_with_count = positions.join(
        broadcast_if_small(positions.groupBy("rebalance_date").count()),
        "rebalance_date",
    )
    entry_sql = "rebalance_date, side / count, 0D, move"
    exit_sql = "next_date, 0D, side / count, 0D"
    position_events = positions_with_count.selectExpr(
        "symbol",
        "sector",
        f"stack(2, {entry_sql}, {exit_sql}) AS (day, weight, former, gain)",
    )
    return (
        position_events.filter("day IS NOT NULL")
        .groupBy(col("day").alias("rebalance_date"), "symbol", "sector")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(weight * gain) AS gross_return"),
            (expr("abs(sum(weight - former))") * (BROKER_FEE + MARKET_IMPACT)).alias(
                "cost"
            ),
        )
    )


def compute_monthly_performance(holdings: DataFrame) -> DataFrame:
    """Aggregate `build_momentum_holdings` output into position count, gross and net return, and turnover per date."""
    return holdings.groupBy("rebalance_date").agg(
        expr("count_if(weight != 0) AS positions"),
        F.sum("gross_return").alias("gross_return"),
        expr("sum(gross_return - cost) AS net_return"),
        (F.sum("cost") / (BROKER_FEE + MARKET_IMPACT)).alias("turnover"),
    )


def fit_factor_model(
    bars: DataFrame, listings: DataFrame, shares: DataFrame | None
) -> DataFrame:
    """Regress each day's returns on the standardised `STYLE_FACTORS` by OLS, with one intercept per sector.

    Each observation gets its `*_exposure` to each style, the day's sector and style `*_return` values, and the residual
    `specific_return`. Days on which a style factor is constant or the solution is not unique are dropped.
    """
    metrics = with_steps(
        with_market_cap(bars.select("symbol", "trade_date", "close_price"), shares),
        performance.returns(DAILY, [63]),
        performance.volatility(DAILY, [30]),
    )
    lagged_factors = (
        f"{DAILY.lag(sql)} AS {name}" for name, sql in STYLE_FACTORS.items()
    )
    observations = metrics.selectExpr(
        "symbol", "trade_date", "returns_1d AS move", *lagged_factors
    ).filter("momentum IS NOT NULL")
    observations = materialize(
        with_listing_attributes(observations, listings).select(
            *observations.columns, "sector"
        )
    )

    scaling_stats = observations.groupBy("trade_date").agg(
        *(
            expr(
                f"struct(avg({name}) AS mean, stddev_samp({name}) AS deviation) AS {name}_scale"
            )
            for name in STYLE_FACTORS
        ),
        least(*(F.max(name) - F.min(name) for name in STYLE_FACTORS)).alias(
            "least_range"
        ),
    )
    exposures = observations.join(
        broadcast_if_small(scaling_stats.filter(col("least_range") >= EPSILON)),
        "trade_date",
    ).withColumns(
        {
            name: expr(f"({name} - {name}_scale.mean) / {name}_scale.deviation")
            for name in STYLE_FACTORS
        }
    )
    return exposures.join(
        broadcast_if_small(_fit_coefficients(exposures)), ["trade_date", "sector"]
    ).selectExpr(
        "symbol",
        "trade_date",
        "sector",
        *(f"{name} AS {name}_exposure" for name in STYLE_FACTORS),
        "sector_return",
        *(f"{name}_return" for name in STYLE_FACTORS),
        f"move - sector_return - {_STYLE_EFFECT_SQL} AS specific_return",
    )


def factor_returns(model_results: DataFrame) -> DataFrame:
    """Unpivot `fit_factor_model` output to one row per `trade_date`, `factor_type` (sector or style) and `factor`."""
    style_args = ", ".join(
        f"'style', '{name}', {name}_return" for name in STYLE_FACTORS
    )
    stack_sql = f"stack({len(STYLE_FACTORS) + 1}, 'sector', sector, sector_return, {style_args})"
    return model_results.selectExpr(
        "trade_date", f"{stack_sql} AS (factor_type, factor, factor_return)"
    ).distinct()


def _fit_coefficients(exposures: DataFrame) -> DataFrame:
    """Return the sector intercept and the day's style slopes for each day and sector.

    With sector fixed effects, the slopes follow from the within-sector covariances (Frisch and Waugh, 1933). This
    leaves one normal equation per style and day regardless of the sector count, solved by Gauss-Jordan elimination.
    """
    variables = [*STYLE_FACTORS, "move"]
    covariance_columns = {
        (a, b): f"{a}_by_{b}" for a, b in combinations_with_replacement(variables, 2)
    }
    sector_stats = exposures.groupBy("trade_date", "sector").agg(
        count("*").alias("n"),
        *(avg(name).alias(name) for name in variables),
        *(
            covar_pop(*pair).alias(column)
            for pair, column in covariance_columns.items()
        ),
    )
    sector_stats = materialize(sector_stats)
    pooled_covariances = (
        f"sum(n * {covariance_columns.get((a, b)) or covariance_columns[b, a]}) / sum(n) AS {a}_by_{b}"
        for a in STYLE_FACTORS
        for b in variables
    )
    equations = sector_stats.groupBy("trade_date").agg(*map(expr, pooled_covariances))
    for pivot in STYLE_FACTORS:
        pivot_row = {
            b: f"if({pivot}_by_{pivot} > {EPSILON}, {pivot}_by_{b} / {pivot}_by_{pivot}, null)"
            for b in variables
        }
        equations = equations.withColumns(
            {
                f"{a}_by_{b}": expr(
                    pivot_row[b]
                    if a == pivot
                    else f"{a}_by_{b} - {a}_by_{pivot} * {pivot_row[b]}"
                )
                for a in STYLE_FACTORS
                for b in variables
            }
        )
    slopes = equations.selectExpr(
        "trade_date", *(f"{name}_by_move AS {name}_return" for name in STYLE_FACTORS)
    )
    stats_with_slopes = sector_stats.join(broadcast_if_small(slopes), "trade_date")
    return stats_with_slopes.selectExpr(
        *slopes.columns, "sector", f"move - {_STYLE_EFFECT_SQL} AS sector_return"
    ).dropna()
