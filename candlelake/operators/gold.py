"""The gold layer: returns, indicators, risk measures and scores for every silver row."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, min_by, when

from candlelake import market, schemas
from candlelake.functions import indicators, performance, times
from candlelake.functions.rolling import (
    DAILY,
    SeriesSpec,
    Steps,
    merge_steps,
    with_steps,
)
from candlelake.operators import covariation, cross_section
from candlelake.operators.cleansing import row_quality_score
from candlelake.operators.live_sums import sum_latest_values
from candlelake.operators.ordering import top_n_per_group
from candlelake.operators.tick_series import TickSeries, apply_formulas_in_blocks
from candlelake.workspace import broadcast_if_small, materialize, write_and_reload

# Maximum lookback in rows, set by the one-year and three-month returns respectively.
_LONG_LOOKBACK = market.TRADING_DAYS_PER_YEAR
_SHORT_LOOKBACK = 63
# Silver columns required to build gold.
_BAR_COLUMNS = ("symbol", "timestamp", *schemas.BAR_VALUES, "vwap", *schemas.ROW_SCORES)
_VALUATION_COLUMNS = ("market_cap", "enterprise_value", "free_float_market_cap")
_GROUP_COLUMNS = ("sector", "is_vn30")
_ROW_KEY = ["symbol", "timestamp"]
# Columns used for cross-sectional comparisons between symbols.
_PEER_COLUMNS = (*_ROW_KEY, *_GROUP_COLUMNS, "market_cap", "returns_21d")


def windowed_formulas(series: SeriesSpec) -> list[Steps]:
    """Return the formulas for gold columns computed over a bounded per-symbol window."""
    return [*_long_window_formulas(series), *_short_window_formulas(series)]


def _long_window_formulas(series: SeriesSpec) -> list[Steps]:
    return [
        indicators.moving_averages(series),
        performance.returns(series),
        performance.momentum_scores(series),
    ]


def _short_window_formulas(series: SeriesSpec) -> list[Steps]:
    return [
        indicators.simple_macd(series),
        indicators.rsi(series),
        indicators.stochastic(series),
        indicators.bollinger_bands(series),
        indicators.average_true_range(series),
        indicators.relative_volume(series),
        indicators.money_flow_index(series),
        performance.volatility(series),
        performance.risk_scores(series),
        performance.max_drawdown(series),
    ]


def build_daily_gold(
    silver_df: DataFrame,
    since: date | None = None,
    shares: DataFrame | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Build gold from silver data with one row per symbol and day. Rows before `since` are used only for lookback.

    The history is shuffled once by symbol, during which `observation` records its count as `rows`. Sector means and
    index weights are then computed for the requested days only.
    """
    metrics_df = materialize(compute_symbol_metrics(silver_df, since, observation))
    enriched_df = cross_section.with_sector_mean(metrics_df, metrics_df)
    enriched_df = cross_section.with_index_weight(
        enriched_df, metrics_df.filter("is_vn30"), shares
    )
    return _select_gold_columns(
        enriched_df.withColumn(
            "sector_relative_strength", expr(performance.SECTOR_STRENGTH)
        )
    )


def compute_symbol_metrics(
    silver_df: DataFrame,
    since: date | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return bars from `since` onward, with metrics derived from each symbol's history and the market return."""
    bars_df = silver_df.select(
        *_BAR_COLUMNS,
        "sector",
        "is_vn30",
        col("timestamp").cast("date").alias("trade_date"),
    )
    observed_df = (
        bars_df.observe(observation, count("*").alias("rows"))
        if observation
        else bars_df
    )
    df = cross_section.with_market_return(observed_df, bars_df.filter("is_vn30"))
    long_window_steps = merge_steps(
        *_long_window_formulas(DAILY),
        indicators.on_balance_volume(),
        performance.market_sensitivity(),
    )
    if since is None:
        return with_steps(df, long_window_steps, *_short_window_formulas(DAILY))
    # Most of the history is outside the short lookback, so filter it out before evaluating the short windows.
    cutoff_steps = [
        {
            "too_old": f"lead(trade_date, {_SHORT_LOOKBACK}) {DAILY.over()} < DATE '{since}'"
        }
    ]
    recent_df = with_steps(df, long_window_steps, cutoff_steps).filter(
        "too_old IS NOT TRUE"
    )
    return with_steps(recent_df, *_short_window_formulas(DAILY)).filter(
        col("trade_date") >= since
    )


def build_intraday_gold(
    silver_df: DataFrame,
    since: date | None = None,
    shares: DataFrame | None = None,
    series: TickSeries | None = None,
    covariations: DataFrame | None = None,
) -> DataFrame:
    """Build gold from intraday silver, with periods measured in rows. Rows before `since` are used only for lookback.

    Symbols tick asynchronously, and no column uses future data. Index weight and sector strength compare each row
    with the other symbols' latest rows as of its timestamp. Beta and correlation use daily periods and are as of the
    day's open. They are derived from prior days' `covariations`, which are computed from `silver_df` if not provided.

    Cross-sectional comparisons run on narrow rows. Indicators are added last to avoid storing or shuffling wide rows.
    """
    series = series or TickSeries.measure(silver_df, "timestamp")
    shares = None if shares is None else broadcast_if_small(shares)
    in_range = (
        col("timestamp") >= times.timestamp_ntz_literal(since) if since else lit(True)
    )
    signed_volume = expr("coalesce(signum(price_change), 0) * volume")

    # On-balance volume starts at 0 on the first input row, regardless of that row's price change.
    opening_obv = F.sum(when(in_range, 0).otherwise(signed_volume)) - min_by(
        signed_volume, "timestamp"
    )
    opening_obv_df = broadcast_if_small(
        silver_df.groupBy("symbol").agg(opening_obv.alias("opening_balance"))
    )
    current_df = series.with_running_totals(
        silver_df.filter(in_range), {"position": lit(1), "flow_so_far": signed_volume}
    )
    current_df = cross_section.with_market_cap(
        current_df.join(opening_obv_df, "symbol"), shares
    ).selectExpr(
        *_BAR_COLUMNS,
        *_GROUP_COLUMNS,
        *_VALUATION_COLUMNS,
        "position",
        "opening_balance + flow_so_far AS on_balance_volume",
    )

    history_df = silver_df.filter(~in_range).select(
        "symbol", "timestamp", *_GROUP_COLUMNS, *schemas.PRICES, "volume"
    )
    lookback_df = top_n_per_group(
        history_df, ["symbol"], [desc("timestamp")], _LONG_LOOKBACK
    )
    lookback_df = lookback_df.withColumn("position", 1 - col("place")).drop("place")

    df = write_and_reload(
        current_df.unionByName(lookback_df, allowMissingColumns=True), "positions"
    )
    returns_df = apply_formulas_in_blocks(
        df, "position", 21, lambda spec: [performance.returns(spec, [21])]
    )
    peers_df = write_and_reload(
        returns_df.select(*_PEER_COLUMNS).union(
            _get_latest_prior_points(df, shares).select(*_PEER_COLUMNS)
        ),
        "compared",
    )

    trade_date = col("timestamp").cast("date").alias("trade_date")
    symbol_days_df = write_and_reload(
        df.filter("position > 0").select("symbol", trade_date).distinct(), "days"
    )
    covariations = (
        covariation.compute_covariations(silver_df, series)
        if covariations is None
        else covariations
    )
    sensitivity_df = broadcast_if_small(
        covariation.compute_opening_sensitivity(symbol_days_df, covariations)
    )
    if since:
        df = df.join(
            broadcast_if_small(symbol_days_df.select("symbol").distinct()),
            "symbol",
            "left_semi",
        )
    enriched_df = _with_peer_sums(
        df.select("*", trade_date).join(sensitivity_df, symbol_days_df.columns, "left"),
        peers_df,
        series,
    )

    short_windows = [(_SHORT_LOOKBACK, _short_window_formulas)]
    metrics_df = apply_formulas_in_blocks(
        enriched_df,
        "position",
        _LONG_LOOKBACK,
        _long_window_formulas,
        nearer=short_windows,
    )
    relative_metrics = {
        "vn30_weight": expr("if(is_vn30, try_divide(market_cap, index_cap), 0)"),
        "sector_relative_strength": expr(performance.SECTOR_STRENGTH),
    }
    return _select_gold_columns(metrics_df.withColumns(relative_metrics))


def _get_latest_prior_points(df: DataFrame, shares: DataFrame | None) -> DataFrame:
    """Return each symbol's last row before the requested range, with its `market_cap` and `returns_21d`."""
    base_prices_df = df.filter("position = -21").selectExpr(
        "symbol", "close_price AS base"
    )
    latest_df = cross_section.with_market_cap(df.filter("position = 0"), shares).join(
        base_prices_df, "symbol", "left"
    )
    return latest_df.withColumn("returns_21d", expr("close_price / base - 1"))


def _with_peer_sums(
    df: DataFrame, peers_df: DataFrame, series: TickSeries
) -> DataFrame:
    """Add `sector_return` and, for index constituents, `index_cap`, using each symbol's as-of row in `peers_df`."""
    constituents_df = broadcast_if_small(
        peers_df.filter("is_vn30").select("symbol").distinct()
    )
    index_caps_df = sum_latest_values(
        peers_df.join(constituents_df, "symbol", "left_semi"),
        series,
        "is_vn30",
        col("market_cap"),
    )
    sector_sums_df = sum_latest_values(peers_df, series, "sector", col("returns_21d"))
    joined_df = df.join(
        index_caps_df.selectExpr(*_ROW_KEY, "total AS index_cap"), _ROW_KEY, "left"
    )
    return joined_df.join(
        sector_sums_df.selectExpr(
            *_ROW_KEY, "try_divide(total, symbols) AS sector_return"
        ),
        _ROW_KEY,
        "left",
    )


def _select_gold_columns(df: DataFrame) -> DataFrame:
    trade_date = col("timestamp").cast("date")
    renamed_df = df.withColumnsRenamed(
        {name: name.removesuffix("_price") for name in schemas.PRICES}
    )
    derived_cols = {
        "date": trade_date.cast("string"),
        "quality_score": row_quality_score(),
        **times.date_parts(trade_date),
    }
    return renamed_df.withColumns(derived_cols).selectExpr(*schemas.GOLD.names)
