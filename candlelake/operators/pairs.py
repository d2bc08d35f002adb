"""Pairs trading within industries. Each pair is evaluated on the dates on which both symbols have a bar."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log

from candlelake.operators.packing import (
    compare_peers,
    align_series_by_date,
    pack_series,
)

# The 5% critical value of the Engle-Granger test for two series.
COINTEGRATION_THRESHOLD = -3.34
# Log-price differences below this tolerance are treated as rounding error.
_EPSILON = 1e-11


class _PairBatch(NamedTuple):
    """One symbol paired with several others, as pair-by-date matrices.

    Each row holds one pair's series, left-aligned and zero-padded. `present` marks the valid entries.
    """

    present: np.ndarray
    days: np.ndarray
    a: np.ndarray
    b: np.ndarray


# The batch row index of each result, followed by one array per result column.
_PairResults = tuple[np.ndarray, ...]


def spread_signals(
    bars: DataFrame,
    listings: DataFrame,
    period: int = 60,
    min_correlation: float = 0.8,
    entry_z: float = 2.5,
    holding_days: int = 5,
    tile_size: int = 64,
) -> DataFrame:
    """Return the dates on which the log-price spread of correlated peers reaches an absolute z-score of `entry_z`.

    Correlation and z-score use a rolling window of `period` dates. `action_a` is the mean-reversion trade
    for `symbol_a`, held until `exit_date`.
    """

    def find_signals(pairs: _PairBatch) -> _PairResults:
        correlation, z_score = _rolling_spread(pairs, period)
        is_signal = (correlation >= min_correlation) & (np.abs(z_score) >= entry_z)
        rows, window_start = np.nonzero(is_signal)
        entry_idx = window_start + period - 1
        last_idx = pairs.present.sum(axis=1)[rows] - 1
        exit_day = pairs.days[rows, np.minimum(entry_idx + holding_days, last_idx)]
        exit_day = np.where(entry_idx + holding_days <= last_idx, exit_day, np.nan)
        return (
            rows,
            pairs.days[rows, entry_idx],
            correlation[is_signal],
            z_score[is_signal],
            exit_day,
        )

    columns = ("day", "correlation", "z_score", "exit_day")
    return _evaluate_pairs(
        bars, listings, find_signals, columns, period, tile_size
    ).selectExpr(
        "symbol_a",
        "symbol_b",
        "date_from_unix_date(int(day)) AS trade_date",
        "correlation",
        "z_score",
        "if(z_score > 0, 'SELL', 'BUY') AS action_a",
        "date_from_unix_date(int(exit_day)) AS exit_date",
    )


def cointegration(
    bars: DataFrame,
    listings: DataFrame,
    min_observations: int = 60,
    tile_size: int = 64,
) -> DataFrame:
    """Compute the Engle-Granger test and hedge ratio for each pair of peers whose closes are both non-constant.

    The result has one row per pair, so it grows quadratically with industry size.
    """
    columns = ("observations", "hedge_ratio", "intercept", "test_statistic")
    return _evaluate_pairs(
        bars, listings, _engle_granger, columns, min_observations, tile_size
    ).withColumns(
        {
            "observations": col("observations").cast("long"),
            "cointegrated": expr(
                f"(test_statistic < {COINTEGRATION_THRESHOLD}) IS TRUE"
            ),
        }
    )


def _evaluate_pairs(
    bars: DataFrame,
    listings: DataFrame,
    evaluate: Callable[[_PairBatch], _PairResults],
    columns: tuple[str, ...],
    min_days: int,
    tile_size: int,
) -> DataFrame:
    """Run `evaluate` on pairs sharing at least `min_days` dates. Return both symbols and `columns` as doubles."""

    def kernel(members: pd.DataFrame, pair_mask: np.ndarray) -> pd.DataFrame:
        symbols, chunks = members["symbol"].to_numpy(), []
        for index_a, indices_b, pairs in _iter_pair_batches(
            members, pair_mask, min_days
        ):
            rows, *results = evaluate(pairs)
            chunks.append(
                [
                    symbols[np.full(len(rows), index_a)],
                    symbols[indices_b[rows]],
                    *results,
                ]
            )
        data = dict(
            zip(("symbol_a", "symbol_b", *columns), map(np.concatenate, zip(*chunks)))
        )
        return pd.DataFrame(data)

    series = pack_series(
        bars.withColumn("log_close", log("close_price")), ["symbol"], "log_close"
    )
    schema = ", ".join(
        ["symbol_a string", "symbol_b string", *(f"{name} double" for name in columns)]
    )
    return compare_peers(series, listings, "industry", kernel, schema, tile_size)


def _iter_pair_batches(
    members: pd.DataFrame, pair_mask: np.ndarray, min_days: int
) -> Iterator[tuple[int, np.ndarray, _PairBatch]]:
    """Yield each member's index, the indices of the later members it is paired with, and their aligned series."""
    calendar, prices, has_bar = align_series_by_date(
        members["days"], members["log_close"]
    )
    for index_a, row_mask in enumerate(np.triu(pair_mask)):
        indices_b = np.flatnonzero(row_mask)
        indices_b = indices_b[
            (has_bar[indices_b] & has_bar[index_a]).sum(axis=1) >= min_days
        ]
        if len(indices_b):
            overlap = has_bar[indices_b] & has_bar[index_a]
            present = np.arange(len(calendar)) < overlap.sum(axis=1, keepdims=True)
            series = np.zeros((3, *present.shape))
            for target, values in zip(
                series, (calendar, prices[index_a], prices[indices_b])
            ):
                target[present] = np.broadcast_to(values, overlap.shape)[overlap]
            yield index_a, indices_b, _PairBatch(present, *series)


def _rolling_sums(values: np.ndarray, period: int) -> np.ndarray:
    cumulative = np.cumsum(values, axis=-1)
    sums = cumulative[..., period - 1 :].copy()
    sums[..., 1:] -= cumulative[..., :-period]
    return sums


def _rolling_spread(pairs: _PairBatch, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return correlation and spread z-score per full window; NaN where a close or the spread is constant."""

    def compute_moments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = values - values[:, :1]
        mean = _rolling_sums(values, period) / period
        sum_squares = _rolling_sums(values**2, period) - period * mean**2
        has_variance = _rolling_sums(np.abs(np.diff(values)) > _EPSILON, period - 1) > 0
        is_valid = pairs.present[:, period - 1 :] & has_variance & (sum_squares > 0)
        return values[:, period - 1 :] - mean, np.where(is_valid, sum_squares, np.nan)

    (_, ss_a), (_, ss_b), (deviation, ss_spread) = map(
        compute_moments, (pairs.a, pairs.b, pairs.a - pairs.b)
    )
    correlation = (ss_a + ss_b - ss_spread) / (2 * np.sqrt(ss_a * ss_b))
    return correlation, deviation / np.sqrt(ss_spread / (period - 1))


def _engle_granger(pairs: _PairBatch) -> _PairResults:
    """Regress `a` on `b` and compute the residuals' Dickey-Fuller t-statistic (NaN if either fit is perfect)."""

    def has_variance(values: np.ndarray) -> np.ndarray:
        return ((values != values[:, :1]) & pairs.present).any(axis=1)

    rows = np.flatnonzero(has_variance(pairs.a) & has_variance(pairs.b))
    present, _, a, b = (matrix[rows] for matrix in pairs)
    n_obs = present.sum(axis=1)

    def sum_squares(errors: np.ndarray) -> np.ndarray:
        total = np.vecdot(errors, errors)
        return np.where(total > n_obs * _EPSILON**2, total, np.nan)

    mean_a = a.sum(axis=1) / n_obs
    mean_b = b.sum(axis=1) / n_obs
    a = (a - mean_a[:, None]) * present
    b = (b - mean_b[:, None]) * present
    slope = np.vecdot(a, b) / np.vecdot(b, b)
    residuals = a - slope[:, None] * b
    lagged = residuals[:, :-1] * present[:, 1:]
    diffs = np.diff(residuals) * present[:, 1:]
    lag_coef = np.vecdot(lagged, diffs) / sum_squares(lagged)
    variance = sum_squares(diffs - lag_coef[:, None] * lagged) / (n_obs - 2)
    statistic = lag_coef / np.sqrt(variance / sum_squares(lagged))
    return rows, n_obs.astype(float), slope, mean_a - slope * mean_b, statistic
