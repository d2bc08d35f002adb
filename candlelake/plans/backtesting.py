"""Backtest jobs that persist per-bar positions and trades for auditing."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from candlelake.functions.rolling import SeriesSpec
from candlelake.operators import backtests, factors
from candlelake.sources.revisions import overwrite_and_reload

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """The persisted per-bar `ledger` and `trades` of a backtest, with methods to summarise them."""

    ledger: DataFrame
    trades: DataFrame

    def per_symbol(self) -> DataFrame:
        """Compute return, drawdown, ratios, costs, and total and winning trade counts per strategy and symbol."""
        series = SeriesSpec(("strategy_name", "symbol"))
        cost_rates = {
            "broker_fees": backtests.BROKER_FEE,
            "market_impact": backtests.MARKET_IMPACT,
        }
        cost_exprs = {
            name: f"sum(traded) * {rate!r}D" for name, rate in cost_rates.items()
        }
        trade_counts_df = self.trades.groupBy(*series.keys).agg(
            count("*").alias("trades"), count_if("won").alias("winning_trades")
        )
        metrics_df = backtests.compute_return_metrics(self.ledger, series, cost_exprs)
        return metrics_df.join(trade_counts_df, list(series.keys), "left").fillna(
            0, ["trades", "winning_trades"]
        )

    def per_strategy(self) -> DataFrame:
        """Compute win rate, profit factor and expectancy per strategy."""
        return backtests.compute_trade_statistics(self.trades)


def run_backtest(bars: DataFrame, dividends: DataFrame, folder: str) -> BacktestResult:
    """Backtest the mean-reversion and breakout strategies on every symbol; write `ledger` and `trades` to `folder`."""
    ledger = overwrite_and_reload(
        backtests.build_strategy_ledger(backtests.with_adjusted_close(bars, dividends)),
        f"{folder}/ledger",
    )
    backtest = BacktestResult(
        ledger, overwrite_and_reload(backtests.trades(ledger), f"{folder}/trades")
    )
    for stats in backtest.per_strategy().collect():
        logger.info(
            "at fees of %s and an impact of %s: %s",
            backtests.BROKER_FEE,
            backtests.MARKET_IMPACT,
            stats,
        )
    return backtest


def write_report(backtest: BacktestResult, folder: str) -> DataFrame:
    """Write all metrics per strategy and symbol to `report`, including costs and the Sortino and Calmar ratios."""
    return overwrite_and_reload(backtest.per_symbol(), f"{folder}/report")


def run_momentum(
    bars: DataFrame, dividends: DataFrame, listings: DataFrame, folder: str
) -> DataFrame:
    """Write and return a sector-neutral momentum portfolio's `holdings`; write monthly performance to `months`."""
    adjusted_bars = backtests.with_adjusted_close(bars, dividends)
    holdings = overwrite_and_reload(
        factors.build_momentum_holdings(adjusted_bars, listings), f"{folder}/holdings"
    )
    for month in sorted(
        overwrite_and_reload(
            factors.compute_monthly_performance(holdings), f"{folder}/months"
        ).collect()
    ):
        logger.info("%s", month)
    return holdings


def run_walk_forward(bars: DataFrame, dividends: DataFrame, folder: str) -> DataFrame:
    """Write and return the crossover selected per symbol and month (`choices`); write monthly means to `months`."""
    choices = overwrite_and_reload(
        backtests.walk_forward(backtests.with_adjusted_close(bars, dividends)),
        f"{folder}/choices",
    )
    overwrite_and_reload(backtests.summarise_walk_forward(choices), f"{folder}/months")
    return choices
