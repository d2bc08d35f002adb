"""Strategy backtests net of transaction costs, and standard performance metrics for return series."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    expr,
    max_by,
    min_by,
    product,
    trunc,
)

from candlelake import market
from candlelake.functions import indicators
from candlelake.functions.rolling import DAILY, SeriesSpec, WindowSums, with_steps
from candlelake.operators import strategies
from candlelake.operators.cross_section import with_market_return
from candlelake.operators.dividends import with_dividend_factors
from candlelake.operators.strategies import EPSILON

# Transaction costs, as fractions of trade value.
BROKER_FEE = 0.0015
MARKET_IMPACT = 0.001
TRADING_COST = BROKER_FEE + MARKET_IMPACT

_BACKTEST_SERIES = SeriesSpec(("strategy_name", "symbol"))
_TRADING_DAYS_PER_YEAR = market.TRADING_DAYS_PER_YEAR


def with_adjusted_close(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return the raw close and volume for generating signals, plus the dividend-adjusted `adj_close` for returns."""
    factors = with_dividend_factors(
        bars.select("symbol", "trade_date", "close_price", "volume"), dividends
    )
    return factors.withColumn("adj_close", expr("close_price * price_factor")).drop(
        "price_factor", "volume_factor"
    )


def net_return(position: str, series: SeriesSpec = DAILY) -> str:
    """Build SQL for a bar's return on the previous position, net of the cost of rebalancing to `position`."""
    prev_position = f"coalesce({series.lag(position)}, 0)"
    asset_return = f"coalesce(adj_close / {series.lag('adj_close')} - 1, 0)"
    return f"greatest(-1, {prev_position} * {asset_return} - {TRADING_COST!r}D * abs({position} - {prev_position}))"


def build_strategy_ledger(adjusted_bars: DataFrame) -> DataFrame:
    """Return the closing `position`, turnover (`traded`), `net_return` and `equity` per strategy and bar."""
    positions = with_steps(
        adjusted_bars,
        strategies.mean_reversion_position(),
        strategies.breakout_position(),
    )
    unpivot_sql = "stack(2, 'mean_reversion', held_position, 'breakout', breakout_position) AS (strategy_name, position)"
    ledger = positions.selectExpr(
        "symbol", "trade_date", "adj_close", unpivot_sql
    ).selectExpr(
        "*",
        f"abs(position - coalesce({_BACKTEST_SERIES.lag('position')}, 0)) AS traded",
        f"{net_return('position', _BACKTEST_SERIES)} AS net_return",
    )
    return with_equity(ledger, _BACKTEST_SERIES)


def with_equity(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add `equity`, which compounds `net_return` from 1, and its `drawdown` from the running peak."""
    equity = product(1 + col("net_return")).over(series.window_so_far())
    drawdown = expr(f"equity / greatest(1, max(equity) {series.so_far}) - 1")
    return df.withColumn("equity", equity).withColumn("drawdown", drawdown)


def compute_return_metrics(
    df: DataFrame, series: SeriesSpec, extra_metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate `with_equity` output per series into return, drawdown, risk-adjusted ratios and SQL `extra_metrics`."""
    annual_return = f"avg(net_return) * {_TRADING_DAYS_PER_YEAR}"
    metrics = {
        "total_return": f"max_by(equity, {series.order}) - 1",
        "max_drawdown": "min(drawdown)",
        "sharpe_ratio": f"try_divide({annual_return}, stddev_samp(net_return) * sqrt({_TRADING_DAYS_PER_YEAR}))",
        "sortino_ratio": f"try_divide({annual_return}, sqrt(avg(pow(least(net_return, 0), 2)) * {_TRADING_DAYS_PER_YEAR}))",
        "calmar_ratio": f"try_divide({annual_return}, abs(min(drawdown)))",
        **extra_metrics,
    }
    return df.groupBy(*series.keys).agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )


def trades(ledger: DataFrame) -> DataFrame:
    """Return one trade per run of bars with the same nonzero position, exiting on the next bar or the final one."""
    ledger_with_runs = ledger.selectExpr(
        "*",
        f"count_if(traded > 0) {_BACKTEST_SERIES.so_far} AS run",
        *(
            f"coalesce(lead({name}) {_BACKTEST_SERIES.over()}, {name}) AS next_{name}"
            for name in ("trade_date", "adj_close")
        ),
    )
    runs = (
        ledger_with_runs.filter("position != 0")
        .groupBy(*_BACKTEST_SERIES.keys, "run", "position")
        .agg(
            F.min("trade_date").alias("entry_date"),
            min_by("adj_close", "trade_date").alias("entry_price"),
            F.max("next_trade_date").alias("exit_date"),
            max_by("next_adj_close", "trade_date").alias("exit_price"),
        )
    )
    trade_return = expr(
        f"position * (exit_price / entry_price - 1) - {2 * TRADING_COST!r}D"
    )
    return (
        runs.drop("run")
        .withColumn("net_return", trade_return)
        .withColumn("won", col("net_return") > EPSILON)
    )


def compute_trade_statistics(closed_trades: DataFrame) -> DataFrame:
    """Compute the trade count, win rate, profit factor and expectancy per strategy."""
    return closed_trades.groupBy("strategy_name").agg(
        count("*").alias("trades"),
        expr("avg(int(won)) AS win_rate"),
        expr(
            "try_divide(sum(greatest(net_return, 0)), -sum(least(net_return, 0))) AS profit_factor"
        ),
        avg("net_return").alias("expectancy"),
    )


def walk_forward(
    adjusted_bars: DataFrame,
    periods: Sequence[int] = (5, 10, 20, 50, 200),
    training_bars: int = 126,
) -> DataFrame:
    """Select the best in-sample moving-average crossover per symbol and month, and report its out-of-sample return.

    Every pair of `periods` is a candidate, long while its fast average is above its slow one, and is scored on the
    `training_bars` before the month. Candidates are columns, so they share one pass over a symbol's bars. Ties go
    to the shortest periods.
    """
    pairs = {
        f"pair_{fast}_{slow}": (fast, slow)
        for fast, slow in combinations(sorted(periods), 2)
    }
    sums = WindowSums(DAILY, "train", **{name: name for name in pairs})
    steps = [
        *indicators.moving_averages(periods=periods),
        {
            f"_{name}": f"int(sma_{fast} - sma_{slow} > {EPSILON} * close_price)"
            for name, (fast, slow) in pairs.items()
        },
        {name: net_return(f"_{name}") for name in pairs},
        *sums.steps(training_bars),
        {
            f"{name}_before": DAILY.lag(sums.name(name, training_bars))
            for name in (*pairs, "n")
        },
    ]
    candidates = (
        f"struct({fast} AS fast_period, {slow} AS slow_period, min_by({name}_before, trade_date) AS train_return, "
        f"count(*) AS test_bars, sum({name}) AS test_return)"
        for name, (fast, slow) in pairs.items()
    )
    folds = (
        with_steps(adjusted_bars, steps)
        .groupBy("symbol", trunc("trade_date", "month").alias("test_month"))
        .agg(
            expr(f"array({', '.join(candidates)}) AS candidates"),
            min_by("n_before", "trade_date").alias("history"),
        )
    )
    valid_folds = folds.filter(col("history") == training_bars).withColumn(
        "best", array_max("candidates.train_return")
    )
    best_candidate = f"filter(candidates, candidate -> candidate.train_return >= best - {EPSILON})[0] AS winner"
    return valid_folds.selectExpr("symbol", "test_month", best_candidate).select(
        "symbol", "test_month", "winner.*"
    )


def summarise_walk_forward(results: DataFrame) -> DataFrame:
    """Average the in-sample and out-of-sample returns from `walk_forward` per month."""
    means = (
        avg(name).alias(f"mean_{name}") for name in ("train_return", "test_return")
    )
    return results.groupBy("test_month").agg(count("*").alias("symbols"), *means)


def compute_portfolio_performance(
    positions: DataFrame, member_bars: DataFrame
) -> DataFrame:
    """Apply `compute_return_metrics` to each portfolio's daily return on capital, adding index tracking metrics."""
    daily_pnl = positions.groupBy(
        "portfolio_id", col("position_date").alias("trade_date")
    ).agg(
        expr("coalesce(sum(daily_pnl), 0) AS profit"), F.max("capital").alias("capital")
    )
    returns = daily_pnl.filter("capital > 0").withColumn(
        "net_return", expr("profit / capital")
    )
    series = SeriesSpec(("portfolio_id",))
    excess_return = "net_return - market_return"
    tracking_error = f"stddev_samp({excess_return}) * sqrt({_TRADING_DAYS_PER_YEAR})"
    extra_metrics = {
        "tracking_error": tracking_error,
        "information_ratio": f"try_divide(avg({excess_return}) * {_TRADING_DAYS_PER_YEAR}, {tracking_error})",
        "trading_days": "count(*)",
    }
    metrics = compute_return_metrics(
        with_equity(with_market_return(returns, member_bars), series),
        series,
        extra_metrics,
    )
    return metrics.select("portfolio_id", "trading_days", *metrics.columns[1:-1])
