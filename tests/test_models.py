"""Tests for the ML models: held-out accuracy and absence of look-ahead bias."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from candlelake.operators import regimes
from candlelake.operators.cleansing import clean_bars
from candlelake.plans import training
from candlelake.plans.errors import NoDataError
from candlelake.queries import load_duckdb_sql, trading
from candlelake.queries.trading import TRAINING_CUTOFF
from candlelake.sources.landing import load
from tests.comparison import run_sql
from tests.samples import bars, make_listing, closes_from_returns

BAR_KEY = ["symbol", "trade_date"]


@pytest.fixture
def sample_bars(spark, data_dir):
    return clean_bars(load(spark, data_dir, "daily_prices"))


@pytest.fixture(scope="module")
def truth(data_dir):
    sql = f"""
        SELECT symbol, trade_date, bar, move, lead(close) OVER own > close AS rises,
               lead(trade_date, 10) OVER own AS tenth_date,
               stddev_samp(move) OVER (own ROWS 29 PRECEDING) * sqrt(252) AS recent,
               stddev_samp(move) OVER (own ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) * sqrt(252) AS coming
        FROM ({load_duckdb_sql("clean_bars")})
        WINDOW own AS (PARTITION BY symbol ORDER BY bar)
    """
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def test_direction_auc_is_within_tolerance_of_momentum_baseline(
    sample_bars, truth, tmp_path
):
    forecast = training.forecast_direction(
        sample_bars, TRAINING_CUTOFF, str(tmp_path / "model")
    )

    expected = truth[
        (truth.bar > 30) & truth.rises.notna() & (truth.trade_date >= TRAINING_CUTOFF)
    ]
    predictions = forecast.scores.toPandas().merge(expected, "outer", BAR_KEY)
    auc = area_under_roc(predictions.probability_up, predictions.went_up)
    assert (
        predictions.went_up == predictions.rises
    ).all() and predictions.probability_up.between(0, 1).all()
    assert (
        auc >= area_under_roc(predictions.move, predictions.went_up) - 0.03
        and auc > 0.53
    )
    assert forecast.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_volatility_mse_is_within_tolerance_of_linear_baseline(
    sample_bars, truth, tmp_path
):
    forecast = training.forecast_volatility(
        sample_bars, TRAINING_CUTOFF, str(tmp_path / "model")
    )

    examples = truth[(truth.bar > 60) & truth.tenth_date.notna()]
    train_set = examples[examples.tenth_date < TRAINING_CUTOFF]
    predictions = forecast.scores.toPandas().merge(
        examples[examples.trade_date >= TRAINING_CUTOFF], "outer", BAR_KEY
    )
    baseline_pred = np.polyval(
        np.polyfit(train_set.recent, train_set.coming, 1), predictions.recent
    )
    mse, baseline_mse = (
        np.mean((pred - predictions.coming) ** 2)
        for pred in (predictions.predicted_volatility, baseline_pred)
    )
    np.testing.assert_allclose(
        predictions.realized_volatility, predictions.coming, atol=1e-9, equal_nan=False
    )
    assert (predictions.predicted_volatility >= 0).all() and mse <= 1.1 * baseline_mse
    assert list(forecast.metrics.values()) == pytest.approx([mse, baseline_mse])


@pytest.mark.parametrize(
    "forecast", [training.forecast_direction, training.forecast_volatility]
)
def test_forecasts_have_no_lookahead_bias(sample_bars, tmp_path, forecast):
    full_scores = forecast(
        sample_bars, TRAINING_CUTOFF, str(tmp_path / "whole")
    ).scores.toPandas()
    truncated_bars_df = sample_bars.where("trade_date < '2024-09-01'")
    truncated_scores = forecast(
        truncated_bars_df, TRAINING_CUTOFF, str(tmp_path / "early")
    ).scores.toPandas()

    prediction_col = full_scores.columns[-1]
    joined = truncated_scores.merge(full_scores, on=BAR_KEY, suffixes=("", "_later"))
    assert len(joined) == len(truncated_scores) > 0
    np.testing.assert_allclose(
        joined[prediction_col], joined[f"{prediction_col}_later"], atol=1e-9
    )


def test_training_requires_examples_before_cutoff(sample_bars, tmp_path):
    with pytest.raises(NoDataError):
        training.forecast_direction(
            sample_bars, date(2000, 1, 1), str(tmp_path / "model")
        )


def test_regime_model_recovers_simulated_volatility_regimes(landing):
    rng = np.random.default_rng(11)
    true_regimes = np.repeat([0, 1, 2, 0, 2, 1], 50)
    volatilities = np.array([0.004, 0.012, 0.03])[true_regimes]
    symbols = [f"S{i:02}" for i in range(20)]
    prices = [
        bar
        for i, symbol in enumerate(symbols)
        for bar in bars(
            symbol,
            closes_from_returns(rng.normal(0, volatilities) * (0.5 + i / 10))[
                : 301 - i
            ],
        )
    ]
    prices += bars("FLAT", [10] * 5) + bars("ONE", [10])
    listings_df = landing.add(
        "listings", [make_listing(symbol, sector="Metals") for symbol in symbols]
    )

    features_df = regimes.build_regime_features(
        clean_bars(landing.add("daily_prices", prices)), listings_df
    )
    model = regimes.fit_regimes(features_df)
    labels = regimes.label_regimes(features_df, model).orderBy(*BAR_KEY).toPandas()

    sector_labels = labels[
        (labels.sector == "Metals") & (labels.groupby("symbol").cumcount() > 0)
    ]
    assert (
        sector_labels.regime == true_regimes[sector_labels.groupby("symbol").cumcount()]
    ).mean() > 0.95
    assert len(labels) == len(prices)
    assert set(labels.regime_name[labels.symbol == "FLAT"]) == {"calm"}
    assert np.diag(model.transitions).min() > 0.9
    with pytest.raises(ArithmeticError):
        regimes.fit_regimes(features_df, max_passes=1)


def test_sample_regimes_are_ordered_by_increasing_volatility(spark, data_dir, truth):
    labels = (
        trading.market_regimes(spark, data_dir)
        .toPandas()
        .merge(truth, "outer", BAR_KEY)
    )
    assert labels.probability.between(1 / 3, 1).all()
    calm_std, normal_std, turbulent_std = labels.groupby("regime").move.std()
    assert calm_std < normal_std < turbulent_std
