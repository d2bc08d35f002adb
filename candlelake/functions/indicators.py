"""Technical indicators, defined as `Steps` for `rolling.with_steps`.

    with_steps(clean_bars(daily_prices), rsi(), bollinger_bands(period=50))

Indicators expect cleaned `high_price`, `low_price`, `close_price` and `volume` columns. Periods are measured in
rows, not days, and partial windows are evaluated over the available rows.
"""

from collections.abc import Sequence

from candlelake.functions.rolling import (
    DAILY,
    SeriesSpec,
    Step,
    Steps,
    WindowSums,
    exponential_mean,
)


def _previous_close(series: SeriesSpec) -> Step:
    return {"_previous_close": series.lag("close_price")}


def moving_averages(
    series: SeriesSpec = DAILY, periods: Sequence[int] = (5, 10, 20, 50, 200)
) -> Steps:
    """Compute `sma_N`, the simple moving average of the close over the last N rows."""
    sums = WindowSums(series, "close", x="close_price")
    return [*sums.steps(*periods), {f"sma_{n}": sums.mean("x", n) for n in periods}]


def simple_macd(
    series: SeriesSpec = DAILY, fast: int = 12, slow: int = 26, signal: int = 9
) -> Steps:
    """Compute the gold table's MACD, which uses simple moving averages in place of all three EMAs."""
    sums = WindowSums(series, "close", x="close_price")
    macd_line = f"{sums.mean('x', fast)} - {sums.mean('x', slow)}"
    return [
        *sums.steps(fast, slow),
        {
            **{f"ema_{n}": sums.mean("x", n) for n in (fast, slow)},
            "macd": macd_line,
            "macd_signal": f"avg({macd_line}) {series.last(signal)}",
        },
        {"macd_histogram": "macd - macd_signal"},
    ]


def exponential_macd(
    series: SeriesSpec = DAILY, fast: int = 12, slow: int = 26, signal: int = 9
) -> Steps:
    """Compute the standard MACD from EMAs over the full series. Output columns match `simple_macd`."""
    macd_line = f"ema_{fast} - ema_{slow}"
    return [
        {"_row": f"row_number() {series.over()} - 1"},
        {
            f"ema_{n}": exponential_mean(series.keys, "close_price", "_row", n)
            for n in (fast, slow)
        },
        {
            "macd": macd_line,
            "macd_signal": exponential_mean(series.keys, macd_line, "_row", signal),
        },
        {"macd_histogram": "macd - macd_signal"},
    ]


def rsi(series: SeriesSpec = DAILY, period: int = 14) -> Steps:
    """Compute `rsi_N` from simple averages. With no losses, relative strength defaults to 100 (RSI about 99.01)."""
    return [
        _previous_close(series),
        {
            f"_gain_{period}": f"sum(greatest(close_price - _previous_close, 0)) {series.last(period)}",
            f"_loss_{period}": f"sum(greatest(_previous_close - close_price, 0)) {series.last(period)}",
        },
        {
            f"rsi_{period}": f"100 - 100 / (1 + coalesce(try_divide(_gain_{period}, _loss_{period}), 100))"
        },
    ]


def stochastic(
    series: SeriesSpec = DAILY, period: int = 14, smoothing: int = 3
) -> Steps:
    """Compute the stochastic oscillator: `stoch_k` (%K, 50 if the range is zero) and its moving average `stoch_d`."""
    percent_k = (
        "coalesce(100 * try_divide(close_price - _lowest, _highest - _lowest), 50)"
    )
    return [
        {
            "_lowest": f"min(low_price) {series.last(period)}",
            "_highest": f"max(high_price) {series.last(period)}",
        },
        {"stoch_k": percent_k, "stoch_d": f"avg({percent_k}) {series.last(smoothing)}"},
    ]


def bollinger_bands(
    series: SeriesSpec = DAILY, period: int = 20, num_stddevs: float = 2.0
) -> Steps:
    """Compute Bollinger Bands, their relative width and the close's position in them (0.5 if the width is zero)."""
    return [
        {
            "bb_middle": f"avg(close_price) {series.last(period)}",
            "_band": f"{num_stddevs} * stddev_samp(close_price) {series.last(period)}",
        },
        {
            "bb_upper": "bb_middle + _band",
            "bb_lower": "bb_middle - _band",
            "bb_width": "2 * _band / bb_middle",
            "bb_position": "0.5 + coalesce(try_divide(close_price - bb_middle, 2 * _band), 0)",
        },
    ]


def average_true_range(series: SeriesSpec = DAILY, period: int = 14) -> Steps:
    """Compute `atr_N`, the average true range. The first row has no previous close, so its true range is null."""
    true_range = (
        "greatest(high_price, _previous_close) - least(low_price, _previous_close)"
    )
    return [
        _previous_close(series),
        {
            f"atr_{period}": f"avg(if(_previous_close IS NULL, null, {true_range})) {series.last(period)}"
        },
    ]


def relative_volume(series: SeriesSpec = DAILY, period: int = 20) -> Steps:
    """Compute `volume_sma_N`, `volume_ratio` (1 if the window has no volume) and the derived `liquidity_score`."""
    sums = WindowSums(series, "volume", x="volume")
    count_col = sums.name("n", period)
    sum_col = sums.name("x", period)
    return [
        *sums.steps(period),
        {
            f"volume_sma_{period}": sums.mean("x", period),
            # Use a single division of exact values so that rounding cannot push a ratio across a threshold.
            "volume_ratio": f"coalesce(try_divide(double(volume) * {count_col}, {sum_col}), 1)",
        },
        {
            "liquidity_score": "CASE WHEN volume_ratio > 1.5 THEN 1D WHEN volume_ratio > 1 THEN 0.8D "
            "WHEN volume_ratio > 0.5 THEN 0.6D ELSE 0.3D END"
        },
    ]


def on_balance_volume(series: SeriesSpec = DAILY) -> Steps:
    """Compute `on_balance_volume`, the cumulative volume on up closes minus that on down closes."""
    signed_volume = "coalesce(signum(close_price - _previous_close), 0) * volume"
    return [
        _previous_close(series),
        {"on_balance_volume": f"sum({signed_volume}) {series.so_far}"},
    ]


def money_flow_index(series: SeriesSpec = DAILY, period: int = 14) -> Steps:
    """Compute `money_flow_index`, inflow as a percentage of inflow plus outflow; 50 if both are zero."""
    # Use 3x the typical price, as the factor cancels. Equal decimal prices can differ by floating-point error.
    hlc_sum = "(high_price + low_price + close_price)"
    epsilon = "1e-12"
    return [
        {"_typical_change": f"{hlc_sum} / {series.lag(hlc_sum)} - 1"},
        {
            "_inflow": f"sum(if(_typical_change > {epsilon}, {hlc_sum} * volume, 0)) {series.last(period)}",
            "_outflow": f"sum(if(_typical_change < -{epsilon}, {hlc_sum} * volume, 0)) {series.last(period)}",
        },
        {
            "money_flow_index": "coalesce(100 * try_divide(_inflow, _inflow + _outflow), 50)"
        },
    ]
