"""Technical indicators, returns, risk metrics and rankings for daily bars and intraday points."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlelake.functions import indicators, performance
from candlelake.functions.rolling import Steps, with_steps
from candlelake.operators import covariation, cross_section, reports, resampling
from candlelake.operators.cleansing import clean_bars, clean_points, row_quality_score
from candlelake.operators.ordering import max_subquery
from candlelake.operators.silver import with_listing_attributes, get_index_members
from candlelake.operators.tick_series import TickSeries
from candlelake.sources.landing import load
from candlelake.sources.vendor_companies import parse_share_counts

_BAR_KEY = ("symbol", "trade_date")
_MACD_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "macd_histogram")


def moving_averages_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages and the gold table's MACD variant for each daily bar."""
    bars = _load_bars_with_indicators(
        spark, data_dir, indicators.moving_averages(), indicators.simple_macd()
    )
    return bars.select(
        *_BAR_KEY, "sma_5", "sma_10", "sma_20", "sma_50", "sma_200", *_MACD_COLUMNS
    )


def recursive_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive exponential moving averages (EMAs) and the resulting MACD for each daily bar."""
    return _load_bars_with_indicators(
        spark, data_dir, indicators.exponential_macd()
    ).select(*_BAR_KEY, *_MACD_COLUMNS)


def rsi_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index and stochastic oscillator for each daily bar."""
    bars = _load_bars_with_indicators(
        spark, data_dir, indicators.rsi(), indicators.stochastic()
    )
    return bars.select(*_BAR_KEY, "rsi_14", "stoch_k", "stoch_d")


def bollinger_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands and the average true range for each daily bar."""
    bars = _load_bars_with_indicators(
        spark, data_dir, indicators.bollinger_bands(), indicators.average_true_range()
    )
    return bars.select(
        *_BAR_KEY,
        "bb_upper",
        "bb_middle",
        "bb_lower",
        "bb_width",
        "bb_position",
        "atr_14",
    )


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative volume, liquidity, on-balance volume and the money flow index for each daily bar."""
    formulas = (
        indicators.relative_volume(),
        indicators.on_balance_volume(),
        indicators.money_flow_index(),
    )
    return _load_bars_with_indicators(spark, data_dir, *formulas).select(
        *_BAR_KEY,
        "volume_sma_20",
        "volume_ratio",
        "liquidity_score",
        "on_balance_volume",
        "money_flow_index",
    )


def returns_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, volatility, Sharpe ratio and maximum drawdown for each daily bar."""
    formulas = (
        performance.returns(),
        performance.volatility(),
        performance.risk_scores(),
        performance.max_drawdown(),
    )
    return _load_bars_with_indicators(spark, data_dir, *formulas).select(
        *_BAR_KEY,
        "returns_1d",
        "returns_5d",
        "returns_21d",
        "returns_63d",
        "returns_252d",
        "volatility_10d",
        "volatility_30d",
        "volatility_60d",
        "volatility_score",
        "sharpe_ratio_60d",
        "max_drawdown_60d",
    )


def momentum_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum scores over four horizons and a data quality score for each daily bar."""
    score_columns = (
        f"momentum_score_{horizon}" for horizon in performance.MOMENTUM_HORIZONS
    )
    bars = _load_bars_with_indicators(spark, data_dir, performance.momentum_scores())
    return bars.select(
        *_BAR_KEY, *score_columns, row_quality_score().alias("quality_score")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling beta and correlation against the index members' mean return for each daily bar."""
    bars = _load_bars_with_indicators(spark, data_dir)
    member_bars = bars.join(
        get_index_members(load(spark, data_dir, "listings")), "symbol", "left_semi"
    )
    bars_with_market_return = cross_section.with_market_return(bars, member_bars)
    return with_steps(bars_with_market_return, performance.market_sensitivity()).select(
        *_BAR_KEY, "beta_60d", "beta_252d", "vn_index_correlation_30d"
    )


def intraday_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute beta and correlation against the index members per symbol and day, from asynchronous points."""
    points = load(spark, data_dir, "market_points")
    intervals = covariation.build_return_intervals(
        clean_points(points), TickSeries.measure(points, "data_timestamp")
    )
    return covariation.compute_intraday_beta(
        intervals, get_index_members(load(spark, data_dir, "listings"))
    )


def sector_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily bar's 21-bar return with its sector's return."""
    bars = with_listing_attributes(
        _load_bars_with_indicators(spark, data_dir), load(spark, data_dir, "listings")
    )
    return with_steps(
        cross_section.with_sector_return(bars), performance.sector_strength()
    ).select(
        *_BAR_KEY, "sector", "returns_21d", "sector_return", "sector_relative_strength"
    )


def market_cap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market capitalisation and index weight for each daily bar."""
    bars = with_listing_attributes(
        _load_bars_with_indicators(spark, data_dir), load(spark, data_dir, "listings")
    )
    shares = parse_share_counts(load(spark, data_dir, "feed_payloads"))
    return cross_section.with_index_weight(bars, bars.filter("is_vn30"), shares).select(
        *_BAR_KEY,
        "market_cap",
        "enterprise_value",
        "free_float_market_cap",
        "vn30_weight",
    )


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the market and index members for the latest trading day."""
    return reports.market_summary(
        with_listing_attributes(
            _load_latest_day_bars(spark, data_dir), load(spark, data_dir, "listings")
        )
    )


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by 21-bar return on the latest trading day."""
    return reports.best_performers(_load_latest_day_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten symbols by volume, traded value, gain and loss."""
    return reports.daily_leaders(_load_bars_with_indicators(spark, data_dir))


def index_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index members' daily closes and percent changes, with name and sector."""
    return reports.member_changes(
        load(spark, data_dir, "daily_prices"), load(spark, data_dir, "listings")
    )


def symbol_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over each symbol's full daily history."""
    return reports.symbol_statistics(load(spark, data_dir, "daily_prices"))


def tick_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive EMAs over each symbol's full intraday series."""
    points = load(spark, data_dir, "market_points")
    closes = clean_points(points).select("symbol", "data_timestamp", "close_price")
    series = TickSeries.measure(points, "data_timestamp")
    return series.with_exponential_means(closes, "close_price", spans=(12, 26))


def intraday_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample cleaned points to 15-minute bars, and add a moving average and the day's cumulative VWAP."""
    bars = resampling.resample(
        clean_points(load(spark, data_dir, "market_points")), timedelta(minutes=15)
    )
    return resampling.with_intraday_indicators(bars).drop("traded_value")


def trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, mean trade size and share turnover per symbol and day."""
    shares = parse_share_counts(load(spark, data_dir, "feed_payloads"))
    return resampling.compute_daily_activity(
        clean_points(load(spark, data_dir, "market_points")), shares
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each symbol's relative bid-ask spread."""
    return reports.spread_quantiles(load(spark, data_dir, "market_points"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct symbol and observation counts for each source, per day and in total."""
    return reports.feed_coverage(load(spark, data_dir, "market_points"))


def _load_bars_with_indicators(
    spark: SparkSession, data_dir: str, *formulas: Steps
) -> DataFrame:
    return with_steps(clean_bars(load(spark, data_dir, "daily_prices")), *formulas)


def _load_latest_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = _load_bars_with_indicators(spark, data_dir)
    bars_with_metrics = with_steps(
        bars, performance.returns(periods=[21]), performance.volatility(periods=[30])
    )
    latest_bars = bars_with_metrics.filter(
        col("trade_date") == max_subquery(bars, "trade_date")
    )
    return latest_bars.withColumn("quality_score", row_quality_score())
