"""Trading signals computed independently for each symbol from its price bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlelake.functions import indicators
from candlelake.functions.rolling import (
    DAILY,
    SeriesSpec,
    Steps,
    exponential_mean,
    merge_steps,
    with_steps,
)

# Floating-point tolerance for threshold comparisons.
EPSILON = 1e-9
# Number of prior bars `crossovers` needs to resume a series; equal to the RSI period.
CROSSOVER_LOOKBACK = 14


def mean_reversion_position(
    period: int = 20, entry_z: float = 2.0, exit_z: float = 0.5
) -> Steps:
    """Build steps for a mean-reversion position that enters at |z| >= `entry_z` and exits at |z| <= `exit_z`.

    Adds the close's `z_score` (null if the window is incomplete or has zero variance) and `held_position`,
    the position after each bar: 1 (long), 0 (flat) or -1 (short).
    """
    window = DAILY.last(period)
    z_score = f"try_divide(close_price - avg(close_price) {window}, stddev_samp(close_price) {window})"
    signal_sql = (
        f"CASE WHEN z_score <= {-entry_z + EPSILON} THEN 1 WHEN z_score >= {entry_z - EPSILON} THEN -1 "
        f"WHEN abs(z_score) <= {exit_z + EPSILON} THEN 0 END"
    )
    return [
        {"z_score": f"if(row_number() {DAILY.over()} >= {period}, {z_score}, null)"},
        {"held_position": _forward_fill_position_sql(signal_sql)},
    ]


def mean_reversion(
    bars: DataFrame, period: int = 20, entry_z: float = 2.0, exit_z: float = 0.5
) -> DataFrame:
    """Return each bar's `mean_reversion_position` and a `signal_type` derived from the change in position."""
    steps = [
        *mean_reversion_position(period, entry_z, exit_z),
        {"_trade": f"held_position - coalesce({DAILY.lag('held_position')}, 0)"},
        {
            "signal_type": "CASE WHEN _trade > 0 THEN 'BUY' WHEN _trade < 0 THEN 'SELL' ELSE 'HOLD' END"
        },
    ]
    return with_steps(bars, steps).select(
        "symbol", "trade_date", "z_score", "held_position", "signal_type"
    )


def breakout_position(
    period: int = 50, threshold: float = 0.05, volume_multiple: float = 2.0
) -> Steps:
    """Build steps that add `is_breakout` and `breakout_position`.

    A breakout closes more than `threshold` above its moving average with relative volume above `volume_multiple`.
    The position is 1 from a breakout until a close falls below the moving average, and 0 otherwise.
    """
    sma_col = f"sma_{period}"
    signal_sql = f"CASE WHEN is_breakout THEN 1 WHEN {sma_col} - close_price > {EPSILON} THEN 0 END"
    return [
        *merge_steps(
            indicators.moving_averages(periods=[period]), indicators.relative_volume()
        ),
        {
            "is_breakout": f"close_price - {1 + threshold} * {sma_col} > {EPSILON} AND volume_ratio > {volume_multiple}"
        },
        {"breakout_position": _forward_fill_position_sql(signal_sql)},
    ]


def detect_breakouts(
    bars: DataFrame,
    period: int = 50,
    threshold: float = 0.05,
    volume_multiple: float = 2.0,
) -> DataFrame:
    """Return a BUY signal for each bar that `breakout_position` flags as a breakout."""
    flagged_df = with_steps(bars, breakout_position(period, threshold, volume_multiple))
    return flagged_df.filter("is_breakout").selectExpr(
        "symbol",
        "trade_date",
        "'BUY' AS signal_type",
        "close_price AS close",
        f"sma_{period}",
        "volume_ratio",
    )


def crossovers(bars: DataFrame) -> DataFrame:
    """Add `ema_12`, `ema_26`, `rsi_14` and `action` (BUY or SELL on an EMA crossover, else HOLD) to intraday bars.

    To resume a series, prepend its last `CROSSOVER_LOOKBACK` bars with their previously computed EMAs.
    """
    series = SeriesSpec(order="window_start")
    ema_spans = {"ema_12": 12, "ema_26": 26}
    bars = bars.withColumns(
        {
            name: lit(None).cast("double")
            for name in ema_spans
            if name not in bars.columns
        }
    )
    seeded_inputs = {
        name: f"if(_row = 0, coalesce({name}, close_price), close_price)"
        for name in ema_spans
    }
    was_bullish = f"({series.lag('_bullish')} IS TRUE)"
    steps = [
        {"_row": f"row_number() {series.over()} - 1"},
        {
            name: exponential_mean(series.keys, seeded_inputs[name], "_row", span)
            for name, span in ema_spans.items()
        },
        {"_bullish": f"ema_12 - ema_26 > {EPSILON} * close_price"},
        {
            "action": f"CASE WHEN _bullish = {was_bullish} THEN 'HOLD' WHEN _bullish THEN 'BUY' ELSE 'SELL' END"
        },
    ]
    return with_steps(bars, steps, indicators.rsi(series, CROSSOVER_LOOKBACK))


def _forward_fill_position_sql(signal_sql: str) -> str:
    """Return SQL that forward-fills the last non-null position signal, defaulting to 0."""
    return f"coalesce(last({signal_sql}, true) {DAILY.so_far}, 0)"
