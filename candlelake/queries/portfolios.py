"""Queries for portfolio limits, risk, P&L attribution and weight optimisation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import backtests, rebalancing, risk
from candlelake.operators.cleansing import clean_bars
from candlelake.operators.risk_parity import solve_risk_parity
from candlelake.operators.silver import get_index_members
from candlelake.plans import risk_reports
from candlelake.sources.landing import load
from candlelake.sources.vendor_companies import parse_share_counts
from candlelake.workspace import new_temp_path

logger = logging.getLogger(__name__)


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's daily breaches of symbol, sector and portfolio limits."""
    limits = load(spark, data_dir, "position_limits")
    listings = load(spark, data_dir, "listings")
    return risk.limit_breaches(_load_positions(spark, data_dir), limits, listings)


def limit_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert limit breaches to risk events, with severity based on breach magnitude."""
    return risk.to_breach_events(
        limit_breaches(spark, data_dir), load(spark, data_dir, "position_limits")
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5% and 1% value at risk and the mean and standard deviation of P&L per strategy and day."""
    return risk.compute_value_at_risk(_load_positions(spark, data_dir))


def portfolio_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's value at risk and expected shortfall from the past year's returns."""
    return risk.compute_tail_risk(
        _load_positions(spark, data_dir), _load_clean_bars(spark, data_dir)
    )


def portfolio_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each portfolio's P&L and loss limit breaches under the market's worst historical day, week and month."""
    reference_tables = load(spark, data_dir, "listings"), load(
        spark, data_dir, "position_limits"
    )
    output_dir = new_temp_path(spark, "stress-test")
    return risk_reports.run_stress_test(
        _load_positions(spark, data_dir),
        _load_clean_bars(spark, data_dir),
        *reference_tables,
        output_dir,
    )


def factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily return into sector, size, momentum and volatility contributions and a residual."""
    listings = load(spark, data_dir, "listings")
    share_counts = parse_share_counts(load(spark, data_dir, "feed_payloads"))
    return risk_reports.run_factor_model(
        _load_clean_bars(spark, data_dir),
        listings,
        share_counts,
        new_temp_path(spark, "factors"),
    )


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate P&L by strategy, sector and month, including all subtotals."""
    return risk.compute_pnl_attribution(
        _load_positions(spark, data_dir), load(spark, data_dir, "listings")
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that give every symbol in a portfolio an equal risk contribution."""
    solution = solve_risk_parity(
        _load_positions(spark, data_dir), _load_clean_bars(spark, data_dir)
    )
    if unsolved_counts := dict(solution.unsolved.groupBy("reason").count().collect()):
        logger.warning(
            "portfolios without weights, as listed by risk_parity_unsolved: %s",
            unsolved_counts,
        )
    return solution.weights


def risk_parity_unsolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolios with no risk parity solution and the reason for each."""
    return solve_risk_parity(
        _load_positions(spark, data_dir), _load_clean_bars(spark, data_dir)
    ).unsolved


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's realised return, drawdown, risk-adjusted ratios and index tracking metrics."""
    index_member_bars = _load_clean_bars(spark, data_dir).join(
        get_index_members(load(spark, data_dir, "listings")), "symbol", "left_semi"
    )
    return backtests.compute_portfolio_performance(
        _load_positions(spark, data_dir), index_member_bars
    )


def mean_variance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise each portfolio's weights at its current risk level, subject to position, sector and turnover limits."""
    positions = _load_positions(spark, data_dir)
    bars = _load_clean_bars(spark, data_dir)
    listings = load(spark, data_dir, "listings")
    limits = load(spark, data_dir, "position_limits")
    return rebalancing.compute_mean_variance_weights(positions, bars, listings, limits)


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "portfolio_positions")


def _load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(load(spark, data_dir, "daily_prices"))
