"""Test signals, outcomes and pair statistics against brute-force SQL, using random data with edge cases."""

import tracemalloc
from datetime import timedelta

import numpy as np
import pytest

from candlelake.operators import networks, outcomes, pairs, strategies
from candlelake.operators.cleansing import clean_bars, clean_points
from candlelake.operators.tick_series import TickSeries
from candlelake.queries import load_duckdb_sql
from tests.comparison import assert_matches_sql
from tests.samples import (
    at,
    bars,
    day,
    make_listing,
    make_market_point,
    values,
    closes_from_returns,
)

SLICED_SERIES = TickSeries("data_timestamp", ("HOT",), timedelta(seconds=30))


@pytest.fixture
def signals_and_points(landing):
    """Return random signals and cleaned market points.

    Validity windows and exit levels often coincide exactly with a point; some are null, reversed or empty.
    """
    rng = np.random.default_rng(8)
    points = [
        make_market_point(symbol, at(2 * i), float(close))
        for symbol, count in (("HOT", 600), ("LOW", 5))
        for i, close in enumerate(1_000 + np.cumsum(rng.integers(-2, 3, count)))
    ]
    signals = [
        {
            "signal_id": rng.choice(["a", "b", None]),
            "symbol": rng.choice(["HOT", "HOT", "HOT", "LOW", "NONE", None]),
            "strategy_name": rng.choice(["x", "y", None]),
            "signal_type": rng.choice(["BUY", "SELL", "SELL", "HOLD", None]),
            "signal_time": at(start),
            "expires_at": at(start + int(rng.choice([-5, 0, 1, 2, 30, 5_000]))),
            "market_price": rng.choice([0.0, 995.0, 1_000.0]),
            **{
                level: rng.choice([None, *range(970, 1_030, 6)])
                for level in ("stop_loss", "take_profit")
            },
        }
        for start in rng.integers(-10, 1_250, 1_500).tolist()
    ]
    return landing.add("trading_signals", signals * 2), clean_points(
        landing.add("market_points", points)
    )


@pytest.fixture
def peers(landing):
    """Return cleaned bars and listings for symbols that each correlate with the previously generated one.

    The data includes gaps, constant, proportional and short price series, and a symbol with no prices.
    """
    rng = np.random.default_rng(9)
    returns, prices = rng.normal(0, 0.02, 150), []
    for i in range(14):
        returns = 0.9 * returns + rng.normal(0, 0.03 if i == 8 else 0.008, 150)
        prices += bars(
            f"S{i * 5 % 14:02}",
            [c if rng.random() > 0.05 else None for c in closes_from_returns(returns)],
        )
    closes = closes_from_returns(returns)
    prices += bars("TWIN", closes) + bars("DOUBLE", [2 * close for close in closes])
    prices += (
        bars("FLAT", [10.1] * 151)
        + bars("HALT", closes[:70] + closes[69:70] * 81)
        + bars("NEW", closes[:59])
    )
    symbols = sorted({bar["symbol"] for bar in prices} | {"BARE"})
    listings = [
        make_listing(symbol, sector="Metals", industry="Steel") for symbol in symbols
    ] + [make_listing("LOST")]
    prices += bars("LOST", closes) + bars("UNLISTED", closes)
    return clean_bars(landing.add("daily_prices", prices)), landing.add(
        "listings", listings
    )


@pytest.mark.parametrize("fan_out", [3, 1_000])
def test_exit_triggers_find_the_first_hit(landing, signals_and_points, fan_out):
    actual_df = outcomes.find_exit_triggers(*signals_and_points, SLICED_SERIES, fan_out)
    assert_matches_sql(actual_df, load_duckdb_sql("stop_loss_triggers"), landing.folder)


def test_strategy_outcomes_exit_at_last_observed_price(landing, signals_and_points):
    actual_df = outcomes.compute_strategy_outcomes(*signals_and_points, SLICED_SERIES)
    assert_matches_sql(actual_df, load_duckdb_sql("signal_outcomes"), landing.folder)


@pytest.mark.parametrize("tile_size", [2, 100])
@pytest.mark.parametrize(
    ("compare", "sql"),
    [
        (pairs.spread_signals, "pairs_signals"),
        (pairs.cointegration, "pair_cointegration"),
        (networks.correlation_clusters, "correlation_clusters"),
    ],
)
def test_tiles_cover_every_pair_once(landing, peers, compare, sql, tile_size):
    actual_df = compare(*peers, tile_size=tile_size)
    assert not actual_df.isEmpty()
    assert_matches_sql(actual_df, load_duckdb_sql(sql), landing.folder)


def test_mean_reversion_holds_until_the_close_returns_to_its_mean(landing):
    closes = [99, 101] * 10 + [90, 96, 99, 120]

    signals_df = strategies.mean_reversion(
        clean_bars(landing.add("daily_prices", bars("AAA", closes)))
    )

    assert values(signals_df, "trade_date", "held_position", "signal_type")[-5:] == [
        (day(19), 0, "HOLD"),
        (day(20), 1, "BUY"),
        (day(21), 1, "HOLD"),
        (day(22), 0, "SELL"),
        (day(23), -1, "SELL"),
    ]


def test_adjacency_is_built_without_materializing_full_correlation_matrix():
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(2_000, 70)) + 2 * rng.normal(size=70)

    tracemalloc.start()
    adjacency = networks._build_correlation_adjacency(
        returns, np.ones(returns.shape, bool), 0.8, 60
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    correlations = np.corrcoef(returns)
    assert np.array_equal(np.triu(adjacency), np.triu(correlations >= 0.8))
    assert peak_bytes < correlations.nbytes / 2
