"""Risk parity (equal risk contribution) weights for the symbols in each portfolio.

Let A be the symbols-by-dates matrix of centred returns. The weights are proportional to the x that minimises
|x A|^2 / 2 - sum(log x) (Spinu, "An Algorithm for Computing Risk Parity Weights", 2013). Each Newton step
needs only a dates-by-dates matrix summed over the symbols. A portfolio with too many symbols for one task is
therefore split into chunks, whose partial sums Spark aggregates once per step. Smaller portfolios are solved
within a single task.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    posexplode,
    size,
    sort_array,
)

from candlelake import market
from candlelake.operators.cross_section import compute_daily_returns
from candlelake.operators.packing import apply_per_group, with_packed_series
from candlelake.operators.risk import get_latest_holdings
from candlelake.workspace import materialize

MAX_STEPS = 100
_TOLERANCE = 1e-9
# Portfolio volatility below this fraction of its symbols' standalone volatility is zero within double precision.
_ZERO_RISK_THRESHOLD = 1e-6
_SOLVED = "solved"
_SIZES_SCHEMA = "portfolio_id long, symbol string, size double, outcome string"
_STATE_SCHEMA = "portfolio_id long, targets array<array<double>>"


class RiskParityResult(NamedTuple):
    """The `weights` of the solved portfolios, and the `unsolved` portfolios with a `reason` for each."""

    weights: DataFrame
    unsolved: DataFrame


def solve_risk_parity(
    positions: DataFrame,
    bars: DataFrame,
    max_days: int = market.TRADING_DAYS_PER_YEAR,
    min_days: int = 60,
    chunk_symbols: int = 5_000,
) -> RiskParityResult:
    """Compute long-only weights for each portfolio's latest holdings, and the resulting annualised volatility.

    Risk is estimated from the last `max_days` dates on which all of the portfolio's priced symbols have a return.
    A portfolio is unsolved if it has `too_few_dates` or a `constant_symbol`, or if the solver finds a
    zero-variance combination of its symbols (`riskless_mix`), which proves that no solution exists. The job
    fails if the solver reaches no outcome within `MAX_STEPS` iterations.
    """
    holdings = materialize(
        get_latest_holdings(positions).selectExpr(
            "portfolio_id", "symbol", "unix_date(as_of) AS last_day"
        )
    )
    samples = materialize(_build_samples(holdings, bars, max_days, min_days))
    small_portfolios, large_portfolios = (
        samples.where(f"symbols {op} {chunk_symbols}") for op in ("<=", ">")
    )
    results = apply_per_group(
        small_portfolios, ["portfolio_id"], _solve_in_task, _SIZES_SCHEMA
    )
    if not large_portfolios.isEmpty():
        results = results.unionByName(_solve_in_chunks(large_portfolios, chunk_symbols))
    results = materialize(results)
    solved = results.where(f"outcome = '{_SOLVED}'")
    totals = solved.groupBy("portfolio_id").agg(
        F.sum("size").alias("total"), count("*").alias("symbols")
    )
    # At the solution, each symbol's unnormalised weight (`size`) contributes exactly 1 to the variance.
    volatility_sql = f"sqrt(symbols * {market.TRADING_DAYS_PER_YEAR}) / total AS portfolio_volatility"
    weights = solved.join(totals, "portfolio_id").selectExpr(
        "portfolio_id", "symbol", "size / total AS weight", volatility_sql
    )
    outcomes = results.select("portfolio_id", "outcome").distinct()
    reasons = (
        holdings.select("portfolio_id")
        .distinct()
        .join(outcomes, "portfolio_id", "left")
        .selectExpr("portfolio_id", "coalesce(outcome, 'too_few_dates') AS reason")
    )
    return RiskParityResult(weights, reasons.where(f"reason != '{_SOLVED}'"))


def _build_samples(
    holdings: DataFrame, bars: DataFrame, max_days: int, min_days: int
) -> DataFrame:
    """Add each holding's packed returns, and its portfolio's symbol count (`symbols`) and common dates (`sample`)."""
    priced = materialize(
        with_packed_series(holdings, compute_daily_returns(bars), "move").where(
            "days[0] <= last_day"
        )
    )
    # `present` counts a symbol on each of its dates. `debuts` counts it only on its first, so sums to the symbol count.
    date_counts = (
        priced.select(
            "portfolio_id", "last_day", posexplode("days").alias("index", "day")
        )
        .where("day <= last_day")
        .groupBy("portfolio_id", "day")
        .agg(count("*").alias("present"), expr("count_if(index = 0) AS debuts"))
    )
    common_dates = (
        date_counts.withColumn(
            "symbols", expr("sum(debuts) OVER (PARTITION BY portfolio_id)")
        )
        .where("present = symbols")
        .groupBy("portfolio_id", "symbols")
        .agg(
            F.slice(sort_array(collect_list("day"), asc=False), 1, max_days).alias(
                "sample"
            )
        )
    )
    return priced.join(common_dates.where(size("sample") >= min_days), "portfolio_id")


def _standardise_returns(holdings: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred sample returns as unit-norm rows, and their standard deviations. Constant rows are NaN."""
    sample_days = holdings["sample"].iat[0]
    series = zip(holdings["days"], holdings["move"])
    returns = np.array(
        [values[np.searchsorted(days, sample_days)] for days, values in series]
    )
    stddevs = np.where(
        np.ptp(returns, axis=1) > 1e-12, returns.std(axis=1, ddof=1), np.nan
    )
    centred = returns - returns.mean(axis=1, keepdims=True)
    return centred / (stddevs[:, None] * np.sqrt(len(sample_days) - 1)), stddevs


def _newton_sums(returns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return these symbols' partial sums for the Newton system: the matrix, with the right-hand side as last row."""
    scaled = returns * sizes[:, None]
    return np.vstack([scaled.T @ scaled, 2 * scaled.sum(axis=0)])


def _newton_target(sums: np.ndarray) -> np.ndarray:
    """Solve for the portfolio's returns after a full Newton step."""
    return np.linalg.solve(np.eye(sums.shape[1]) + sums[:-1], sums[-1])


def _newton_step(
    returns: np.ndarray, sizes: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated sizes, damped to stay positive, and the maximum absolute risk contribution error."""
    residuals = sizes * (returns @ target) - 1
    return sizes * np.clip(1 - residuals, 0.25, 4), np.abs(residuals).max()


def _check_convergence(
    error: float, portfolio_returns: np.ndarray, total_size: float
) -> str | None:
    """Return the solver outcome given the portfolio's returns at the current sizes, or None to keep iterating."""
    if np.isnan(portfolio_returns).any():
        return "constant_symbol"
    if error < _TOLERANCE:
        return _SOLVED
    return (
        "riskless_mix"
        if np.linalg.norm(portfolio_returns) < _ZERO_RISK_THRESHOLD * total_size
        else None
    )


def _solve_in_task(holdings: pd.DataFrame) -> pd.DataFrame:
    returns, stddevs = _standardise_returns(holdings)
    if np.isfinite(stddevs).all():
        # The triangular QR factor preserves the covariances with at most as many columns as there are symbols.
        returns = np.linalg.qr(returns.T, mode="r").T
    sizes, error = np.ones(len(returns)), np.inf
    for _ in range(MAX_STEPS):
        if outcome := _check_convergence(error, sizes @ returns, sizes.sum()):
            return holdings[["portfolio_id", "symbol"]].assign(
                size=sizes / stddevs, outcome=outcome
            )
        sizes, error = _newton_step(
            returns, sizes, _newton_target(_newton_sums(returns, sizes))
        )
    raise ArithmeticError(
        f"portfolio {holdings['portfolio_id'].iat[0]} is undecided after {MAX_STEPS} steps"
    )


def _solve_in_chunks(samples: DataFrame, chunk_symbols: int) -> DataFrame:
    """Solve large portfolios with Newton iterations distributed over chunks of symbols.

    A portfolio's state is the list of `targets` from its previous steps, which each chunk replays to recover
    its sizes.
    """
    keys = ["portfolio_id", "chunk"]
    chunks = samples.withColumn(
        "chunk", expr(f"pmod(xxhash64(symbol), ceil(symbols / {chunk_symbols}))")
    )
    chunk_ids = materialize(chunks.select(*keys).distinct())

    def apply_per_chunk(states: DataFrame, func: Callable, schema: str) -> DataFrame:
        holdings = chunks.join(
            states.select("portfolio_id"), "portfolio_id", "left_semi"
        )
        chunk_states = chunk_ids.join(states, "portfolio_id")
        # Both sides' keys share a lineage; re-alias with toDF so that Spark treats them as distinct columns.
        cogrouped = holdings.groupBy(*keys).cogroup(
            chunk_states.toDF(*chunk_states.columns).groupBy(*keys)
        )
        return cogrouped.applyInPandas(func, schema)

    active = chunk_ids.selectExpr(
        "portfolio_id", "cast(array() AS array<array<double>>) AS targets"
    ).distinct()
    finished = []
    for _ in range(MAX_STEPS):
        partial_sums = apply_per_chunk(
            active,
            _chunk_sums,
            f"{_STATE_SCHEMA}, error double, total_size double, sums array<double>",
        )
        states = materialize(
            partial_sums.groupBy("portfolio_id").applyInPandas(
                _next_state, f"{_STATE_SCHEMA}, outcome string"
            )
        )
        finished.append(states.where("outcome IS NOT NULL"))
        active = states.where("outcome IS NULL").drop("outcome")
        if active.isEmpty():
            return apply_per_chunk(
                reduce(DataFrame.union, finished), _chunk_sizes, _SIZES_SCHEMA
            )
    raise ArithmeticError(
        f"portfolio {active.first().portfolio_id} is undecided after {MAX_STEPS} steps"
    )


def _replay_newton_steps(
    returns: np.ndarray, state: pd.DataFrame
) -> tuple[np.ndarray, float]:
    sizes, error = np.ones(len(returns)), np.inf
    for target in state["targets"].iat[0]:
        sizes, error = _newton_step(returns, sizes, target)
    return sizes, error


def _chunk_sums(holdings: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    returns, _ = _standardise_returns(holdings)
    sizes, error = _replay_newton_steps(returns, state)
    sums = _newton_sums(returns, sizes).ravel()
    return state.drop(columns="chunk").assign(
        error=error, total_size=sizes.sum(), sums=[sums]
    )


def _next_state(parts: pd.DataFrame) -> pd.DataFrame:
    sums = sum(parts["sums"])
    targets = list(parts["targets"].iat[0])
    sums = sums.reshape(-1, int(np.sqrt(len(sums))))
    if not (
        outcome := _check_convergence(
            parts["error"].max(), sums[-1] / 2, parts["total_size"].sum()
        )
    ):
        targets.append(_newton_target(sums))
    return parts[["portfolio_id"]].iloc[:1].assign(targets=[targets], outcome=outcome)


def _chunk_sizes(holdings: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    returns, stddevs = _standardise_returns(holdings)
    sizes = _replay_newton_steps(returns, state)[0] / stddevs
    return holdings[["portfolio_id", "symbol"]].assign(
        size=sizes, outcome=state["outcome"].iat[0]
    )
