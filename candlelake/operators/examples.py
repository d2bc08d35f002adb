"""Labelled training examples for the forecasting models, built from clean daily bars.

`features` use only the current and earlier bars, while `label` looks ahead as far as `known_on`. To avoid
data leakage, train only on examples whose `known_on` is before the cutoff date.
"""

from pyspark.sql import DataFrame

from candlelake import market
from candlelake.functions import indicators, performance
from candlelake.functions.rolling import DAILY, WindowSums, with_steps


def build_direction_examples(bars: DataFrame, min_history: int = 30) -> DataFrame:
    """Build examples labelled 1 if the next close is higher. Features are bounded to limit the impact of bad prices."""
    metrics = with_steps(
        bars,
        performance.returns(periods=(1, 5, 21)),
        performance.volatility(periods=[30]),
        indicators.relative_volume(),
        [
            {
                "earlier_bars": f"row_number() {DAILY.over()} - 1",
                "label": f"double(lead(close_price) {DAILY.over()} > close_price)",
                "known_on": f"lead(trade_date) {DAILY.over()}",
            },
            {"flat_share": f"avg(int(returns_1d = 0)) {DAILY.last(10)}"},
        ],
    )

    def normalized_return_sql(period: int) -> str:
        period_volatility = (
            f"volatility_30d * sqrt({period} / {market.TRADING_DAYS_PER_YEAR})"
        )
        return (
            f"tanh(coalesce(try_divide(returns_{period}d, 2 * {period_volatility}), 0))"
        )

    features = [
        *map(normalized_return_sql, (1, 5, 21)),
        "tanh(20 * returns_1d)",
        "tanh(volume_ratio)",
        "flat_share",
    ]
    return _build_examples(metrics, features, min_history)


def build_volatility_examples(
    bars: DataFrame, horizon: int = 10, min_history: int = 60
) -> DataFrame:
    """Build examples labelled with the annualised volatility of the next `horizon` bars.

    Features are volatilities over several periods, following Corsi's heterogeneous autoregressive (HAR) model, and
    mean absolute returns, which are more robust to single jumps. The first feature is the 30-bar volatility.
    """
    volatility_periods = (30, 10, 60)
    abs_return_periods = (5, 20, 60, 250)
    abs_return_sums = WindowSums(DAILY, "size", x="abs(returns_1d)")
    metrics = with_steps(
        bars,
        performance.volatility(periods=(*volatility_periods, horizon)),
        [
            *performance.returns(periods=[1]),
            *abs_return_sums.steps(*abs_return_periods),
            {
                f"mean_size_{n}": abs_return_sums.mean("x", n)
                for n in abs_return_periods
            },
            {
                "earlier_bars": f"row_number() {DAILY.over()} - 1",
                "label": f"lead(volatility_{horizon}d, {horizon}) {DAILY.over()}",
                "known_on": f"lead(trade_date, {horizon}) {DAILY.over()}",
            },
        ],
    )
    features = [
        *(f"volatility_{n}d" for n in volatility_periods),
        *(f"mean_size_{n}" for n in abs_return_periods),
    ]
    return _build_examples(metrics, features, min_history)


def _build_examples(
    metrics: DataFrame, features: list[str], min_history: int
) -> DataFrame:
    return metrics.filter(
        f"earlier_bars >= {min_history} AND known_on IS NOT NULL"
    ).selectExpr(
        "symbol",
        "trade_date",
        "known_on",
        "label",
        f"array({', '.join(features)}) AS features",
    )
