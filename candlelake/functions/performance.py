"""Return and risk metrics for a price series, defined as `Steps` for `rolling.with_steps`."""

from collections.abc import Sequence
from itertools import accumulate

from candlelake import market
from candlelake.functions.rolling import (
    DAILY,
    SeriesSpec,
    Steps,
    WindowSums,
    merge_steps,
)

# Lookback in rows for each momentum horizon.
MOMENTUM_HORIZONS = {"1m": 21, "3m": 63, "6m": 126, "12m": 252}
SECTOR_STRENGTH = "try_divide(1 + returns_21d, 1 + sector_return)"


def price_return_sql(series: SeriesSpec, period: int) -> str:
    """Build SQL for the close-to-close return over `period` rows; null if there is insufficient history."""
    return f"(close_price / {series.lag('close_price', period)} - 1)"


def returns(
    series: SeriesSpec = DAILY, periods: Sequence[int] = (1, 5, 21, 63, 252)
) -> Steps:
    """Compute `returns_Nd` for each period."""
    return [{f"returns_{n}d": price_return_sql(series, n) for n in periods}]


def momentum_scores(series: SeriesSpec = DAILY) -> Steps:
    """Compute `momentum_score_*`, the percentage return over each horizon; 0 if there is insufficient history."""
    return [
        {
            f"momentum_score_{horizon}": f"coalesce(100 * {price_return_sql(series, period)}, 0)"
            for horizon, period in MOMENTUM_HORIZONS.items()
        }
    ]


def sector_strength(series: SeriesSpec = DAILY) -> Steps:
    """Compute `sector_relative_strength` from the 21-row return and `sector_return`; above 1 means outperformance."""
    return [*returns(series, [21]), {"sector_relative_strength": SECTOR_STRENGTH}]


def volatility(
    series: SeriesSpec = DAILY, periods: Sequence[int] = (10, 30, 60)
) -> Steps:
    """Compute `volatility_Nd`, the annualised sample stddev of one-row returns; null with fewer than two returns."""
    sums = WindowSums(series, "return", x="returns_1d", xx="returns_1d * returns_1d")

    def build_volatility_sql(period: int) -> str:
        count_col = sums.name("n", period)
        variance = f"{sums.scatter('x', period)} / ({count_col} - 1)"
        return f"if({count_col} > 1, sqrt({variance} * {market.TRADING_DAYS_PER_YEAR}), null)"

    return [
        *returns(series, [1]),
        *sums.steps(*periods),
        {f"volatility_{n}d": build_volatility_sql(n) for n in periods},
    ]


def risk_scores(series: SeriesSpec = DAILY) -> Steps:
    """Compute `volatility_score` and `sharpe_ratio_60d` (the 63-row return divided by the 60-row volatility)."""
    return [
        *merge_steps(volatility(series, (30, 60)), returns(series, [63])),
        {
            "volatility_score": "CASE WHEN volatility_30d < 0.2 THEN 1D WHEN volatility_30d < 0.4 THEN 0.8D "
            "WHEN volatility_30d < 0.6 THEN 0.6D ELSE 0.3D END",
            "sharpe_ratio_60d": "coalesce(try_divide(returns_63d, volatility_60d), 0)",
        },
    ]


def max_drawdown(series: SeriesSpec = DAILY, period: int = 60) -> Steps:
    """Compute `max_drawdown_Nd`, the largest relative peak-to-trough decline within the last N rows.

    Each segment of rows is summarised by its peak, trough and maximum drawdown, so adjacent segments can be
    merged. Each step merges up to four segments, so the cost is logarithmic in the period.
    """
    steps, segment_stats = _build_drawdown_sql(series, period)
    return [*steps, {f"max_drawdown_{period}d": f"{segment_stats['fall']} - 1"}]


def _build_drawdown_sql(
    series: SeriesSpec, length: int
) -> tuple[Steps, dict[str, str]]:
    """Build the steps and SQL for the `peak`, `trough` and `fall` (drawdown ratio) of the last `length` rows."""
    if length == 1:
        return [], {"peak": "close_price", "trough": "close_price", "fall": "1D"}
    # Segments are ordered newest to oldest. Those before the start of the series are null and are ignored.
    segment_sizes = [size for index in range(4) if (size := (length + index) // 4)]
    offsets = list(accumulate(segment_sizes[:-1], initial=0))
    segment_steps, segment_stats = zip(
        *(_build_drawdown_sql(series, size) for size in segment_sizes)
    )
    lagged_stats = {
        f"_{metric}_{length}_{offset}": series.lag(sql, offset)
        for stats, offset in zip(segment_stats, offsets)
        for metric, sql in stats.items()
    }
    peaks, troughs, drawdowns = (
        [f"_{metric}_{length}_{offset}" for offset in offsets]
        for metric in segment_stats[0]
    )
    cross_segment_drawdowns = [
        f"{trough} / {peak}"
        for index, trough in enumerate(troughs)
        for peak in peaks[index + 1 :]
    ]
    return [*merge_steps(*segment_steps), lagged_stats], {
        "peak": f"greatest({', '.join(peaks)})",
        "trough": f"least({', '.join(troughs)})",
        "fall": f"least({', '.join(drawdowns + cross_segment_drawdowns)})",
    }


def market_sensitivity(
    series: SeriesSpec = DAILY,
    beta_periods: Sequence[int] = (60, 252),
    correlation_period: int = 30,
) -> Steps:
    """Compute `beta_Nd` and `vn_index_correlation_Nd` of the one-row return against the `market_return` column.

    Only rows where both returns are non-null are used. Each metric is null if a variance in its denominator is zero.
    """
    asset_return = price_return_sql(series, 1)
    sums = WindowSums(
        series, "pair", x="_x", y="_y", xx="_x * _x", xy="_x * _y", yy="_y * _y"
    )
    n = correlation_period
    denominator = f"sqrt({sums.scatter('x', n)} * {sums.scatter('y', n)})"
    correlation = (
        f"greatest(-1, least(1, {sums.comoment('x', 'y', n)} / {denominator}))"
    )
    return [
        {
            "_market": f"if({asset_return} IS NULL, null, market_return)",
            "_own": f"if(market_return IS NULL, null, {asset_return})",
        },
        # Shift by the first pair of returns for numerical stability when a window holds only a few similar values.
        # Cap the shift at 1: a larger first return is a bad print and would be no better as an offset.
        {
            "_x": f"_market - least(first(_market, true) {series.so_far}, 1)",
            "_y": f"_own - least(first(_own, true) {series.so_far}, 1)",
        },
        *sums.steps(*beta_periods, n),
        {
            **{
                f"beta_{period}d": f"try_divide({sums.comoment('x', 'y', period)}, {sums.scatter('x', period)})"
                for period in beta_periods
            },
            f"vn_index_correlation_{n}d": f"if({denominator} > 0, {correlation}, null)",
        },
    ]
