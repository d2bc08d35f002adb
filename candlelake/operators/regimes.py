"""Market regime detection with a single hidden Markov model, fitted to all symbols by Baum-Welch.

In each iteration, tasks run the forward-backward algorithm on their symbols and emit a few dozen sufficient
statistics, which Spark aggregates. Only the model itself is held on the driver.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    date_from_unix_date,
    expr,
    get,
    inline,
    least,
    lit,
)

from candlelake.functions.performance import price_return_sql
from candlelake.functions.rolling import DAILY
from candlelake.operators.packing import pack_series
from candlelake.operators.silver import with_listing_attributes
from candlelake.workspace import materialize

REGIMES = ("calm", "normal", "turbulent")
FEATURES = ("scaled_return", "own_unrest", "sector_unrest")

_SYMBOLS_PER_BATCH = 1_000
_MIN_VARIANCE = 1e-3


class RegimeModel(NamedTuple):
    """HMM parameters: start and transition probabilities, and per-regime Gaussian emissions over `FEATURES`."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def build_regime_features(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Materialize one row per symbol, with its `sector` and the `FEATURES` of every bar packed into arrays.

    Returns are scaled by the symbol's mean absolute return, so regimes are comparable across low- and
    high-volatility symbols. The `*_unrest` features are volatility proxies: the log of the mean absolute scaled
    return over the symbol's trailing week (`own_unrest`) and across its sector on that day (`sector_unrest`).
    A symbol's first bar has no return; its features are placeholders that the model ignores.
    """
    mean_abs_return = "avg(abs(move)) OVER (PARTITION BY symbol)"
    returns = bars.selectExpr(
        "symbol", "trade_date", f"{price_return_sql(DAILY, 1)} AS move"
    )
    scaled = with_listing_attributes(returns, listings).withColumn(
        "scaled_return",
        expr(
            f"nvl2(move, greatest(-5, least(5, coalesce(try_divide(move, {mean_abs_return}), 0))), null)"
        ),
    )
    sector_features = scaled.groupBy("sector", "trade_date").agg(
        expr("ln(0.25 + avg(abs(scaled_return))) AS sector_unrest")
    )
    symbol_features = scaled.withColumn(
        "own_unrest", expr(f"ln(0.25 + avg(abs(scaled_return)) {DAILY.last(5)})")
    )
    features = symbol_features.join(sector_features, ["sector", "trade_date"]).fillna(
        0, FEATURES
    )
    return materialize(pack_series(features, ["symbol", "sector"], *FEATURES))


def fit_regimes(
    features: DataFrame, max_passes: int = 100, tolerance: float = 1e-3
) -> RegimeModel:
    """Run EM until an iteration improves the mean log-likelihood by less than `tolerance`.

    Regimes are sorted by return variance, from calm to turbulent. Raises `ArithmeticError` if the fit does not
    converge within `max_passes` iterations.
    """
    n_regimes = len(REGIMES)
    model = RegimeModel(
        start=np.full(n_regimes, 1 / n_regimes),
        transitions=0.85 * np.eye(n_regimes) + 0.15 / n_regimes,
        means=np.outer(np.linspace(-0.2, 0.5, n_regimes), [0, 1, 1]),
        variances=np.tile([1.5, 0.1, 0.1], (n_regimes, 1)),
    )
    log_likelihood = -np.inf
    for _ in range(max_passes):
        (model, log_likelihood), previous_log_likelihood = (
            _run_em_step(features, model),
            log_likelihood,
        )
        if log_likelihood - previous_log_likelihood < tolerance:
            break
    else:
        raise ArithmeticError(f"the regimes did not settle in {max_passes} passes")
    order = np.argsort(model.variances[:, 0])
    return RegimeModel(
        model.start[order],
        model.transitions[order][:, order],
        model.means[order],
        model.variances[order],
    )


def label_regimes(features: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each symbol and day with its most likely regime and that regime's posterior probability.

    Posteriors are smoothed over the symbol's full history, so the labels include look-ahead information.
    """

    def label_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, observations, mask in _iter_batches(frames):
            posteriors = _forward_backward(model, observations, mask)[0]
            symbol_posteriors = [
                posteriors[: len(days), index]
                for index, days in enumerate(batch["days"])
            ]
            yield batch[["symbol", "sector", "days"]].assign(
                regime=[
                    posterior.argmax(axis=1).astype(np.int32)
                    for posterior in symbol_posteriors
                ],
                probability=[posterior.max(axis=1) for posterior in symbol_posteriors],
            )

    schema = "symbol string, sector string, days array<int>, regime array<int>, probability array<double>"
    daily_labels = features.mapInPandas(label_partition, schema).select(
        "symbol", "sector", inline(arrays_zip("days", "regime", "probability"))
    )
    return daily_labels.select(
        "symbol",
        date_from_unix_date("days").alias("trade_date"),
        "sector",
        "regime",
        get(lit(list(REGIMES)), "regime").alias("regime_name"),
        least("probability", lit(1.0)).alias("probability"),
    )


def _run_em_step(features: DataFrame, model: RegimeModel) -> tuple[RegimeModel, float]:
    """Run one EM iteration and return the updated model and the mean log-likelihood under the input model."""

    def compute_sufficient_stats(
        frames: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for _, observations, mask in _iter_batches(frames):
            posteriors, transition_counts, log_likelihood = _forward_backward(
                model, observations, mask
            )
            moments = (
                np.tensordot(
                    posteriors[1:], observations[1:] ** power, ([0, 1], [0, 1])
                )
                for power in (0, 1, 2)
            )
            stats = [
                [log_likelihood],
                posteriors[0].sum(axis=0),
                transition_counts,
                *moments,
            ]
            flat_stats = np.concatenate([np.ravel(stat) for stat in stats])
            yield pd.DataFrame({"slot": np.arange(len(flat_stats)), "part": flat_stats})

    totals = (
        features.mapInPandas(compute_sufficient_stats, "slot long, part double")
        .groupBy("slot")
        .sum("part")
        .collect()
    )
    if not totals:
        return model, 0.0
    n_regimes = len(model.start)
    flat_stats = np.array([total for _, total in sorted(totals)])
    log_likelihood, start_counts, transition_counts, moments = np.split(
        flat_stats, np.cumsum([1, n_regimes, n_regimes**2])
    )
    regime_counts, first_moments, second_moments = moments.reshape(3, n_regimes, -1)
    # Add one pseudo-observation to each estimate so that a regime with no observations stays well defined.
    start_counts, transition_counts = (
        start_counts + 1,
        transition_counts.reshape(n_regimes, n_regimes) + 1,
    )
    means = (first_moments + model.means) / (regime_counts + 1)
    variances = (second_moments + model.variances + model.means**2) / (
        regime_counts + 1
    ) - means**2
    updated_model = RegimeModel(
        start_counts / start_counts.sum(),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        means,
        np.maximum(variances, _MIN_VARIANCE),
    )
    return updated_model, log_likelihood[0] / max(regime_counts[:, 0].sum(), 1)


def _iter_batches(
    frames: Iterable[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield each batch of symbols with a zero-padded (steps, symbols, features) array and a mask of valid steps."""
    for frame in frames:
        for offset in range(0, len(frame), _SYMBOLS_PER_BATCH):
            batch = frame.iloc[offset : offset + _SYMBOLS_PER_BATCH]
            lengths = batch["days"].map(len).to_numpy()
            mask = np.arange(lengths.max()) < lengths[:, None]
            observations = np.zeros((*mask.shape, len(FEATURES)))
            observations[mask] = np.column_stack(
                [np.concatenate(batch[name].tolist()) for name in FEATURES]
            )
            yield batch, np.ascontiguousarray(observations.swapaxes(0, 1)), mask.T


def _forward_backward(
    model: RegimeModel, observations: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the regime posteriors per step and symbol, the expected transition counts and the log-likelihood."""
    precision = 1 / model.variances
    constant = (model.means**2 * precision + np.log(2 * np.pi * model.variances)).sum(
        axis=1
    )
    log_density = (
        observations @ (model.means * precision).T
        - (observations**2 @ precision.T + constant) / 2
    )
    # A symbol's first bar and its padded steps get density 1 in every regime, which makes them uninformative.
    density = np.exp(np.maximum(log_density, -300) * mask[..., None])
    density[0] = 1

    forward = np.empty_like(density)
    scale_factors = np.empty((*mask.shape, 1))
    prior = model.start
    for step, step_density in enumerate(density):
        joint = prior * step_density
        scale_factors[step] = joint.sum(axis=1, keepdims=True)
        forward[step] = joint / scale_factors[step]
        prior = forward[step] @ model.transitions

    scaled_density = density / scale_factors
    backward = np.ones_like(density)
    for step in range(len(density) - 1, 0, -1):
        backward[step - 1] = (
            scaled_density[step] * backward[step]
        ) @ model.transitions.T

    backward *= mask[..., None]
    transition_counts = model.transitions * np.tensordot(
        forward[:-1], (scaled_density * backward)[1:], ([0, 1], [0, 1])
    )
    return forward * backward, transition_counts, np.log(scale_factors).sum()
