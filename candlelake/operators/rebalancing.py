"""Mean-variance rebalancing of each portfolio's latest holdings, subject to its limits."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from candlelake import market
from candlelake.functions.allocation import AllocationProblem
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.packing import (
    apply_per_group,
    align_series_by_date,
    with_packed_series,
)
from candlelake.operators.risk import get_latest_lots, with_limits
from candlelake.operators.silver import with_listing_attributes
from candlelake.workspace import materialize

_POSITION_KEYS = ["portfolio_id", "as_of", "symbol", "strategy_name", "sector"]
_METRIC_COLUMNS = (
    "current_weight",
    "trimmed_weight",
    "weight",
    "current_exposure",
    "exposure",
    "expected_return",
    "volatility",
    "trimmed_return",
    "trimmed_volatility",
    "forced_turnover",
    "turnover",
)
_PLAN_SCHEMA = (
    "portfolio_id long, as_of date, symbol string, strategy_name string, sector string, "
    + "".join(f"{name} double, " for name in _METRIC_COLUMNS)
    + "over_turnover_limit boolean"
)
# Grouping columns for each cap, narrowest scope first. The `own` caps apply to a single strategy.
_CAP_GROUP_COLUMNS = {
    f"{scope}{'_own' * per_strategy}_cap": [*columns, *["strategy_name"] * per_strategy]
    for (scope, columns), per_strategy in product(
        {
            "symbol": ["symbol"],
            "sector": ["sector"],
            "portfolio": ["portfolio_id"],
        }.items(),
        (True, False),
    )
}
# Optimisation is skipped unless both the remaining turnover budget and the risk budget exceed this.
_MIN_BUDGET = 1e-6


def compute_mean_variance_weights(
    positions: DataFrame,
    bars: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    max_turnover: float = 0.25,
    lookback_days: int = 365,
    min_days: int = 60,
) -> DataFrame:
    """Compute the weights that maximise each portfolio's expected return within its risk budget.

    A position is all lots of one symbol in one strategy, which are scaled together. Its weight is their net
    value as a fraction of capital, and its exposure is their gross value as a fraction of capital. The
    remainder is cash.

    `current_weight` is first trimmed to satisfy all active exposure limits, including per-strategy limits.
    This costs `forced_turnover` and gives `trimmed_weight`, whose volatility is the risk budget. The final
    `weight` is the exact optimum with total `turnover` from the current weights of at most `max_turnover`. If
    the forced trades alone exceed that limit, no other trades are made and `over_turnover_limit` is set.

    Positions never flip between long and short. With fewer than `min_days` dates of returns, only forced trades
    are made. Returns and volatilities are annualised, and missing returns are treated as 0.
    """
    capped = materialize(
        _with_caps(
            with_listing_attributes(get_latest_lots(positions), listings), limits
        )
    )
    holdings = with_packed_series(
        capped, compute_daily_returns(bars), "move", how="left"
    )

    def build_plan(portfolio: pd.DataFrame) -> pd.DataFrame:
        return _rebalance(portfolio, max_turnover, lookback_days, min_days)

    return apply_per_group(
        holdings.withColumn("last_day", unix_date("as_of")),
        ["portfolio_id"],
        build_plan,
        _PLAN_SCHEMA,
    )


def _with_caps(lots: DataFrame, limits: DataFrame) -> DataFrame:
    """Aggregate lots into positions with their weights and the tightest limit for each cap in `_CAP_GROUP_COLUMNS`.

    Weights and caps are fractions of capital. Caps never exceed 1.
    """
    lots = lots.selectExpr(
        "*", "position_date AS as_of", "coalesce(quantity * market_price, 0) AS worth"
    )
    capital = lots.groupBy("portfolio_id").agg(
        expr("if(max(capital) > 0, max(capital), sum(abs(worth))) AS funds")
    )
    positions = lots.groupBy(*_POSITION_KEYS).agg(
        F.sum("worth").alias("net"), expr("sum(abs(worth)) AS gross")
    )
    weights = positions.join(capital, "portfolio_id").selectExpr(
        *_POSITION_KEYS,
        "funds",
        "coalesce(try_divide(net, funds), 0) AS current_weight",
        "coalesce(try_divide(gross, funds), 0) AS current_exposure",
    )
    # A limit that specifies a symbol applies only to that symbol's lots, regardless of its type.
    scope_sql = (
        "CASE WHEN position_type = 'SYMBOL' OR selector[0] IS NOT NULL THEN 'symbol' "
        "WHEN position_type = 'SECTOR' THEN 'sector' ELSE 'portfolio' END || if(selector[1] IS NULL, '', '_own')"
    )
    fraction_sql = (
        "least(try_divide(double(limit_value), funds), double(limit_percentage) / 100)"
    )
    cap_exprs = (
        f"greatest(0, least(1, min({fraction_sql}) FILTER (WHERE {scope_sql} || '_cap' = '{name}')))"
        for name in _CAP_GROUP_COLUMNS
    )
    matched = with_limits(weights, limits.where("limit_type != 'MAX_LOSS'"), how="left")
    return matched.groupBy(*weights.columns).agg(
        *(expr(sql).alias(name) for name, sql in zip(_CAP_GROUP_COLUMNS, cap_exprs))
    )


def _rebalance(
    portfolio: pd.DataFrame, max_turnover: float, lookback_days: int, min_days: int
) -> pd.DataFrame:
    """Build the rebalancing plan for a single portfolio."""
    portfolio = portfolio.sort_values(["symbol", "strategy_name"], ignore_index=True)
    current = portfolio["current_exposure"].to_numpy()
    trimmed = _trim_to_caps(portfolio)
    net_ratios = (
        (portfolio["current_weight"] / portfolio["current_exposure"])
        .fillna(0)
        .to_numpy()
    )

    calendar, returns, has_return = align_series_by_date(
        portfolio["days"], portfolio["move"]
    )
    age_days = portfolio["last_day"].iat[0] - calendar
    returns = (
        returns[
            :,
            (age_days >= 0)
            & (age_days <= lookback_days)
            & has_return[trimmed > 0].any(axis=0),
        ]
        * net_ratios[:, None]
    )
    n_days = returns.shape[1]
    mean_returns = returns.sum(axis=1) / max(n_days, 1)
    expected_returns = mean_returns * market.TRADING_DAYS_PER_YEAR
    loadings = (returns - mean_returns[:, None]) * np.sqrt(
        market.TRADING_DAYS_PER_YEAR / max(n_days - 1, 1)
    )

    optimal, forced_turnover, risk_budget = (
        trimmed,
        (current - trimmed).sum(),
        np.linalg.norm(trimmed @ loadings),
    )
    if (
        n_days >= min_days
        and min(max_turnover - forced_turnover, risk_budget) > _MIN_BUDGET
    ):
        optimal = max(
            trimmed,
            _optimise_exposures(
                portfolio,
                trimmed,
                expected_returns,
                loadings / risk_budget,
                max_turnover,
            ),
            key=expected_returns.dot,
        )

    stats = [
        stat
        for x in (optimal, trimmed)
        for stat in (expected_returns @ x, np.linalg.norm(x @ loadings))
    ]
    metrics = [
        current * net_ratios,
        trimmed * net_ratios,
        optimal * net_ratios,
        current,
        optimal,
        *stats,
        forced_turnover,
        np.abs(optimal - current).sum(),
    ]
    return portfolio[_POSITION_KEYS].assign(
        **dict(zip(_METRIC_COLUMNS, metrics)),
        over_turnover_limit=forced_turnover > max_turnover,
    )


def _get_cap_groups(
    portfolio: pd.DataFrame, cap_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group ID for the given cap, and each group's cap value."""
    groups = portfolio.groupby(_CAP_GROUP_COLUMNS[cap_column], dropna=False, sort=False)
    return groups.ngroup().to_numpy(), groups[cap_column].min().to_numpy()


def _trim_to_caps(portfolio: pd.DataFrame) -> np.ndarray:
    """Return the exposures, with any group that exceeds its cap scaled down pro rata to that cap."""
    exposures = portfolio["current_exposure"].to_numpy()
    for cap_column in _CAP_GROUP_COLUMNS:
        group_ids, caps = _get_cap_groups(portfolio, cap_column)
        totals = np.bincount(group_ids, exposures)
        exposures = (
            exposures
            * np.divide(caps, totals, out=np.ones_like(caps), where=totals > caps)[
                group_ids
            ]
        )
    return exposures


def _optimise_exposures(
    portfolio: pd.DataFrame,
    trimmed: np.ndarray,
    expected_returns: np.ndarray,
    loadings: np.ndarray,
    max_turnover: float,
) -> np.ndarray:
    """Solve for the optimal exposures.

    Positions that are empty or capped at 0 are fixed at 0. Closing them counts against the turnover budget.
    """
    current = portfolio["current_exposure"].to_numpy()
    tradable = trimmed > 0
    (_, position_caps), (symbol_ids, symbol_caps), *broad_scopes = (
        _get_cap_groups(portfolio[tradable], cap_column)
        for cap_column in _CAP_GROUP_COLUMNS
    )
    membership = np.vstack(
        [group_ids == np.arange(len(caps))[:, None] for group_ids, caps in broad_scopes]
    )
    group_caps = np.concatenate([caps for _, caps in broad_scopes])
    # A cap is redundant unless it is tighter than the portfolio-wide cap, which is the last entry.
    is_required = np.append(group_caps[:-1] < group_caps[-1], True)
    problem = AllocationProblem(
        expected_returns[tradable],
        loadings[tradable],
        current[tradable],
        position_caps,
        symbol_ids,
        symbol_caps,
        membership[is_required].astype(float),
        group_caps[is_required],
        max_turnover - current[~tradable].sum(),
    )
    optimal = np.zeros_like(trimmed)
    optimal[tradable] = problem.best(trimmed[tradable])
    return optimal
