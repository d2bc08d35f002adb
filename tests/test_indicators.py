"""Tests for indicators and risk metrics against known values and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from candlelake.functions import indicators, performance
from candlelake.functions.rolling import DAILY, with_steps
from candlelake.operators.cleansing import clean_bars
from candlelake.operators.gold import windowed_formulas
from tests.samples import bars, closes_from_returns


def compute_indicators(prices_df, *formulas) -> pd.DataFrame:
    return (
        with_steps(clean_bars(prices_df), *formulas)
        .orderBy("symbol", "trade_date")
        .toPandas()
    )


def test_indicators_match_known_values_for_rising_and_flat_series(landing):
    rising_bars = [
        bar
        | {
            "high_price": 102 + i,
            "low_price": 98.5 + i,
            "volume": 1_000_000 + 10_000 * i,
        }
        for i, bar in enumerate(bars("AAA", [100.5 + i for i in range(10)]))
    ]
    prices_df = landing.add(
        "daily_prices", rising_bars + bars("FLAT", [100.1] * 70, volume=0)
    )

    result_pdf = compute_indicators(
        prices_df, *windowed_formulas(DAILY), indicators.on_balance_volume()
    )

    expected = {
        # column: (first rising bar, last rising bar, last flat bar)
        "sma_5": (100.5, 107.5, 100.1),
        "sma_200": (100.5, 105.0, 100.1),
        "macd_histogram": (0, 0, 0),
        "rsi_14": (99.009901, 99.009901, 99.009901),
        "bb_upper": (np.nan, 111.055301, 100.1),
        "bb_position": (0.5, 0.871575, 0.5),
        "stoch_k": (57.142857, 88.0, 50),
        "stoch_d": (57.142857, 86.890269, 50),
        "atr_14": (np.nan, 3.5, 0),
        "on_balance_volume": (0, 9_450_000, 0),
        "money_flow_index": (50, 100, 50),
        "volume_ratio": (1, 1.043062, 1),
        "liquidity_score": (0.6, 0.8, 0.6),
        "returns_5d": (np.nan, 0.047847, 0),
        "volatility_30d": (np.nan, 0.003986, 0),
        "volatility_score": (0.3, 1, 1),
        "sharpe_ratio_60d": (0, 0, 0),
        "max_drawdown_60d": (0, 0, 0),
    }
    for column, expected_values in expected.items():
        assert list(result_pdf[column].iloc[[0, 9, -1]]) == pytest.approx(
            expected_values, abs=1e-6, nan_ok=True
        ), column


def test_rolling_sums_retain_precision_after_outlier_leaves_window(landing):
    closes = closes_from_returns(
        np.random.default_rng(1).normal(0, 0.001, 80), start=100
    )
    closes[4:6] = 0.01, 9_999_999.99
    closes += [closes[-1]] * 12

    result_pdf = compute_indicators(
        landing.add("daily_prices", bars("AAA", closes)),
        indicators.moving_averages(periods=[5]),
        performance.volatility(periods=[10]),
    )

    returns = pd.Series(closes).pct_change()
    for end in range(20, len(closes)):
        assert result_pdf.sma_5[end] == pytest.approx(
            np.mean(closes[end - 4 : end + 1]), rel=1e-14
        )
        assert result_pdf.volatility_10d[end] == pytest.approx(
            returns[end - 9 : end + 1].std() * 252**0.5, rel=1e-10
        )
    assert result_pdf.volatility_10d.iloc[-1] == 0


@pytest.mark.parametrize("period", [1, 2, 7, 17, 60])
def test_max_drawdown_is_largest_peak_to_trough_decline_in_window(landing, period):
    closes = np.array(
        closes_from_returns(np.random.default_rng(period).normal(0, 0.03, 150))
    )

    result_pdf = compute_indicators(
        landing.add("daily_prices", bars("AAA", closes)),
        performance.max_drawdown(period=period),
    )

    windows = (closes[max(0, end - period + 1) : end + 1] for end in range(len(closes)))
    expected = [
        (window / np.maximum.accumulate(window)).min() - 1 for window in windows
    ]
    assert list(result_pdf[f"max_drawdown_{period}d"]) == pytest.approx(
        expected, abs=1e-15
    )


@pytest.mark.parametrize(("fast", "slow", "signal"), [(12, 26, 9), (2, 200, 3)])
def test_exponential_macd_matches_recursive_ema_over_long_history(
    landing, fast, slow, signal
):
    closes = pd.Series(
        closes_from_returns(np.random.default_rng(2).normal(0, 0.01, 5_000))
    )
    prices_df = landing.add("daily_prices", bars("AAA", closes))

    result_pdf = compute_indicators(
        prices_df, indicators.exponential_macd(DAILY, fast, slow, signal)
    )

    fast_ema, slow_ema = (
        closes.ewm(span=span, adjust=False).mean() for span in (fast, slow)
    )
    np.testing.assert_allclose(result_pdf[f"ema_{fast}"], fast_ema, rtol=1e-12)
    np.testing.assert_allclose(result_pdf[f"ema_{slow}"], slow_ema, rtol=1e-12)
    signal_line = (fast_ema - slow_ema).ewm(span=signal, adjust=False).mean()
    np.testing.assert_allclose(result_pdf.macd_signal, signal_line, atol=1e-7)
    assert result_pdf.macd[0] == result_pdf.macd_signal[0] == 0


def test_beta_is_null_for_constant_market_returns(spark, landing):
    returns = np.random.default_rng(3).normal(0, 0.02, 40)
    prices_df = clean_bars(
        landing.add(
            "daily_prices",
            bars("AAA", closes_from_returns(returns)) + bars("FLAT", [10.0] * 41),
        )
    )

    def get_latest_sensitivity(market_return_sql: str) -> dict:
        with_market_df = prices_df.selectExpr(
            "*", f"{market_return_sql} AS market_return"
        )
        rows = (
            with_steps(with_market_df, performance.market_sensitivity())
            .orderBy("trade_date")
            .collect()
        )
        return {
            row.symbol: (row.beta_60d, row.vn_index_correlation_30d) for row in rows
        }

    assert get_latest_sensitivity("0.013D") == {
        "AAA": (None, None),
        "FLAT": (None, None),
    }
    assert get_latest_sensitivity("sin(unix_date(trade_date)) / 100")["FLAT"] == (
        0,
        None,
    )
    assert get_latest_sensitivity(f"{performance.price_return_sql(DAILY, 1)} / -2")[
        "AAA"
    ] == pytest.approx((-2, -1))


def test_indicators_have_no_lookahead_bias(landing):
    history = bars(
        "AAA", closes_from_returns(np.random.default_rng(4).normal(0, 0.02, 300))
    )
    formulas = [*windowed_formulas(DAILY), indicators.on_balance_volume()]

    before_pdf = compute_indicators(
        landing.add("daily_prices", history[:270]), *formulas
    )
    after_pdf = compute_indicators(
        landing.add("daily_prices", history[270:]), *formulas
    )

    pd.testing.assert_frame_equal(after_pdf[:270], before_pdf, check_exact=True)
