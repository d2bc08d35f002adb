"""Queries for trading signals, signal outcomes and price models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import (
    drift,
    networks,
    outcomes,
    pair_search,
    pairs,
    regimes,
    strategies,
)
from candlelake.operators.cleansing import clean_bars, clean_points
from candlelake.operators.tick_series import TickSeries
from candlelake.plans import backtesting, training
from candlelake.sources.landing import load
from candlelake.sources.revisions import overwrite_and_reload
from candlelake.sources.vendor_companies import dividends
from candlelake.workspace import new_temp_path

# Models are trained on data before this date and evaluated on data from this date onwards.
TRAINING_CUTOFF = date(2024, 7, 1)


def mean_reversion_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and signal of a 20-bar mean-reversion strategy for each daily bar."""
    return strategies.mean_reversion(_load_clean_bars(spark, data_dir))


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate buy signals when the close breaks above its 50-bar moving average on high volume."""
    return strategies.detect_breakouts(_load_clean_bars(spark, data_dir))


def pairs_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate signals when the spread between two correlated symbols in the same industry is unusually wide."""
    return pairs.spread_signals(
        _load_clean_bars(spark, data_dir), load(spark, data_dir, "listings")
    )


def pair_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test symbol pairs within each industry for cointegration and compute their hedge ratios."""
    return pairs.cointegration(
        _load_clean_bars(spark, data_dir), load(spark, data_dir, "listings")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols with highly correlated returns within each sector."""
    return networks.correlation_clusters(
        _load_clean_bars(spark, data_dir), load(spark, data_dir, "listings")
    )


def correlated_pair_search(
    spark: SparkSession,
    data_dir: str,
    end_date: date | None = None,
    length: int = 60,
    threshold: float = 0.8,
) -> DataFrame:
    """Find all symbol pairs across the market whose returns are highly correlated over the lookback window."""
    search_result = pair_search.find_correlated_pairs(
        _load_clean_bars(spark, data_dir), end_date, length, threshold
    )
    return pair_search.with_same_industry(
        search_result.pairs, load(spark, data_dir, "listings")
    )


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's win rate and mean return at signal expiry."""
    return outcomes.compute_strategy_outcomes(
        *_load_signals_and_points(spark, data_dir)
    )


def stop_loss_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first price that hit each signal's stop-loss or take-profit level."""
    return outcomes.find_exit_triggers(*_load_signals_and_points(spark, data_dir))


def direction_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return out-of-sample probabilities that the next close is higher."""
    return training.forecast_direction(
        _load_clean_bars(spark, data_dir), cutoff, new_temp_path(spark, "model")
    ).scores


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return out-of-sample forecasts of volatility over the next ten bars."""
    return training.forecast_volatility(
        _load_clean_bars(spark, data_dir), cutoff, new_temp_path(spark, "model")
    ).scores


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's daily regime as calm, normal or turbulent using a hidden Markov model."""
    features = regimes.build_regime_features(
        _load_clean_bars(spark, data_dir), load(spark, data_dir, "listings")
    )
    return regimes.label_regimes(features, regimes.fit_regimes(features))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean-reversion and breakout strategies on each symbol, net of costs."""
    output_dir = new_temp_path(spark, "backtest")
    backtest = backtesting.run_backtest(
        *_load_bars_and_dividends(spark, data_dir), output_dir
    )
    return backtesting.write_report(backtest, output_dir).select(
        "strategy_name",
        "symbol",
        "total_return",
        "max_drawdown",
        "sharpe_ratio",
        "trades",
        "winning_trades",
    )


def sector_neutral_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly holdings and costs of a sector-neutral long/short momentum portfolio."""
    listings = load(spark, data_dir, "listings")
    output_dir = new_temp_path(spark, "momentum")
    return backtesting.run_momentum(
        *_load_bars_and_dividends(spark, data_dir), listings, output_dir
    )


def walk_forward_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best moving-average crossover before each month and report its return in that month."""
    return backtesting.run_walk_forward(
        *_load_bars_and_dividends(spark, data_dir), new_temp_path(spark, "walk-forward")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and report the range, nulls and drift per feature and month."""
    output_dir = new_temp_path(spark, "features")
    features = overwrite_and_reload(
        drift.build_feature_table(_load_clean_bars(spark, data_dir)),
        f"{output_dir}/table",
    )
    return overwrite_and_reload(
        drift.detect_monthly_drift(features), f"{output_dir}/drift"
    )


def _load_bars_and_dividends(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_clean_bars(spark, data_dir), dividends(
        load(spark, data_dir, "feed_payloads")
    )


def _load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(load(spark, data_dir, "daily_prices"))


def _load_signals_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TickSeries]:
    signals = load(spark, data_dir, "trading_signals")
    points = load(spark, data_dir, "market_points")
    symbol_timestamps = points.select("symbol", "data_timestamp").union(
        signals.select("symbol", "expires_at")
    )
    return (
        signals,
        clean_points(points),
        TickSeries.measure(symbol_timestamps, "data_timestamp"),
    )
