"""Tests for cross-sectional metrics against reference loops, least squares and brute-force SQL."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from candlelake.operators import covariation, factors, pair_search
from candlelake.operators.cleansing import clean_bars, clean_points
from candlelake.operators.silver import get_index_members
from candlelake.operators.tick_series import TickSeries
from candlelake.plans import risk_reports
from candlelake.queries import load_duckdb_sql, portfolios
from candlelake.sources.revisions import RevisionedTable
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    at,
    bars,
    day,
    make_listing,
    make_position,
    make_market_point,
    values,
    closes_from_returns,
)


def test_intraday_beta_matches_reference_loop_over_overlapping_intervals(landing):
    """Coarse timestamps make many intervals share only an endpoint. No index member trades on the second day."""
    rng = np.random.default_rng(1)
    tick_counts = {
        ("HOT", 0): 250,
        ("MEM", 0): 40,
        ("OUT", 0): 60,
        ("FLAT", 0): 9,
        ("ONE", 0): 1,
        ("OUT", 1): 5,
    }
    closes = {
        key: closes_from_returns(rng.normal(0, 0.01 * (key[0] != "FLAT"), n))
        for key, n in tick_counts.items()
    }
    series = {
        key: list(zip(sorted(rng.permutation(300)[:n].tolist()), closes[key]))
        for key, n in tick_counts.items()
    }
    points = [
        make_market_point(symbol, at(time, days), close)
        for (symbol, days), ticks in series.items()
        for time, close in ticks
    ]
    listings_df = landing.add(
        "listings",
        [make_listing(symbol, is_vn30=True) for symbol in ("HOT", "MEM", "ONE")],
    )
    sliced_series = TickSeries("data_timestamp", ("HOT",), timedelta(seconds=20))

    intervals_df = covariation.build_return_intervals(
        clean_points(landing.add("market_points", points)), sliced_series
    )
    result_df = covariation.compute_intraday_beta(
        intervals_df, get_index_members(listings_df), timedelta(seconds=7)
    )

    def compute_covariance(left_key, right_key):
        pairs = itertools.product(
            itertools.pairwise(series[left_key]), itertools.pairwise(series[right_key])
        )
        overlapping_returns = (
            (b[1] / a[1], d[1] / c[1])
            for (a, b), (c, d) in pairs
            if a[0] < d[0] and c[0] < b[0]
        )
        return sum(
            math.log(left) * math.log(right) for left, right in overlapping_returns
        )

    members = [("HOT", 0), ("MEM", 0)]
    market_variance = np.mean(
        [compute_covariance(*pair) for pair in itertools.product(members, repeat=2)]
    )
    expected = [
        (
            "OUT",
            at(days=1).date(),
            4,
            compute_covariance(("OUT", 1), ("OUT", 1)),
            None,
            None,
            None,
        )
    ]
    for key in list(tick_counts)[:4]:
        variance = compute_covariance(key, key)
        covariance = float(
            np.mean([compute_covariance(key, member) for member in members])
        )
        correlation = (
            covariance / math.sqrt(variance * market_variance) if variance else None
        )
        expected.append(
            (
                key[0],
                at().date(),
                tick_counts[key] - 1,
                variance,
                covariance,
                covariance / float(market_variance),
                correlation,
            )
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("tile_size", [6, 1_000])
def test_pair_search_finds_all_matches_and_prunes_most_pairs(landing, tile_size):
    rng = np.random.default_rng(2)
    factor_returns = rng.normal(0, 0.02, (4, 45))
    returns = [
        factor_returns[n % 4]
        + rng.normal(0, 0.001 if n < 60 else 0.01 if n < 90 else 0.1, 45)
        for n in range(130)
    ]
    closes = {
        f"S{n * 7 % 130:03}": closes_from_returns(symbol_returns)
        for n, symbol_returns in enumerate(returns)
    }
    ineligible_closes = {
        "FLAT": [5.0] * 46,
        "GAP": closes["S000"][:30] + [None] + closes["S000"][31:],
        "OLD": closes["S000"][:40],
    }
    prices_df = landing.add(
        "daily_prices",
        [
            bar
            for symbol, series in (closes | ineligible_closes).items()
            for bar in bars(symbol, series)
        ],
    )

    result = pair_search.find_correlated_pairs(
        clean_bars(prices_df), end=day(42), length=40, tile_size=tile_size
    )

    correlations = pd.DataFrame(closes).pct_change()[3:43].corr()
    expected = [
        (a, b, correlations[a][b])
        for a, b in itertools.combinations(sorted(closes), 2)
        if correlations[a][b] >= 0.8
    ]
    assert_same_rows(result.pairs.collect(), expected)
    assert (result.candidates, result.pairs_found) == (
        130,
        len(expected),
    ) and result.ruled_out > 0.8
    assert (result.pairs_met < 130 * 129 // 2) == (tile_size < 130)


def test_pair_search_returns_no_pairs_with_insufficient_history(landing):
    prices_df = landing.add(
        "daily_prices", bars("AAA", [1, 2, 3]) + bars("BBB", [1, 2, 3])
    )
    result = pair_search.find_correlated_pairs(clean_bars(prices_df))
    assert (result.candidates, result.pairs.collect()) == (0, [])


def test_factor_model_matches_least_squares_with_sector_dummies(spark, data_dir):
    sql = f"""
        SELECT symbol, date::DATE, coalesce(sector, 'Other'), returns_1d, lag(ln(market_cap)) OVER series,
               lag(returns_63d) OVER series AS momentum, lag(volatility_30d) OVER series
        FROM ({load_duckdb_sql("gold_backfill")}) LEFT JOIN listings USING (symbol)
        WINDOW series AS (PARTITION BY symbol ORDER BY date)
        QUALIFY momentum IS NOT NULL
    """
    expected = []
    for _, day_pdf in pd.DataFrame(run_sql(sql, data_dir)[1]).groupby(1):
        styles = day_pdf[[4, 5, 6]]
        dummies = pd.get_dummies(day_pdf[2]).to_numpy(float)
        design = np.hstack([(styles - styles.mean()) / styles.std(), dummies])
        if (
            np.isfinite(design).all()
            and np.linalg.matrix_rank(design) == design.shape[1]
        ):
            coefs = np.linalg.lstsq(design, day_pdf[3])[0]
            metrics = np.c_[
                design[:, :3],
                dummies @ coefs[3:],
                np.tile(coefs[:3], (len(day_pdf), 1)),
                day_pdf[3] - design @ coefs,
            ]
            expected += [
                (*keys, *row_metrics)
                for keys, row_metrics in zip(
                    day_pdf[[0, 1, 2]].to_numpy(), metrics.tolist()
                )
            ]

    result_df = portfolios.factor_model(spark, data_dir)

    assert len(expected) > 1_000
    assert_same_rows(result_df.collect(), expected)
    sector_days = {row[1:3] for row in expected}
    assert factors.factor_returns(result_df).count() == len(sector_days) + 3 * len(
        dict(sector_days)
    )


def test_factor_model_skips_rank_deficient_days(landing):
    """One sector and three style factors are exactly determined by four symbols and underdetermined by three."""
    rng = np.random.default_rng(3)
    prices = [
        bar
        for n in range(4)
        for bar in bars(
            f"S{n}", closes_from_returns(rng.normal(0, 0.02, 70 if n else 66))
        )
    ]
    result_df = factors.fit_factor_model(
        clean_bars(landing.add("daily_prices", prices)), landing.add("listings"), None
    )
    assert set(values(result_df, "trade_date")) == {day(64), day(65), day(66)}
    assert values(result_df, "specific_return") == pytest.approx([0] * 12, abs=1e-9)


def test_stress_test_matches_hand_calculated_results(spark, landing, tmp_path):
    prices_df = landing.add(
        "daily_prices",
        bars("IDX", [100, 90, 180, 162, 162, 162]) + bars("AAA", [10, 5]),
    )
    positions = [
        make_position(1, "AAA"),
        make_position(1, "NEW", -10),
        make_position(1, "AAA", None),
        make_position(1, "SOLD", number=1),
    ]
    positions_df = landing.add("portfolio_positions", positions)
    limit = {"position_type": "SYMBOL", "limit_type": "MAX_LOSS", "is_active": True}
    limits_df = landing.add(
        "position_limits",
        [limit | {"limit_id": n, "limit_value": 5_000 - n} for n in range(2)],
    )
    listings_df = landing.add("listings", [make_listing("IDX", is_vn30=True)])

    result_df = risk_reports.run_stress_test(
        positions_df, clean_bars(prices_df), listings_df, limits_df, str(tmp_path)
    )

    expected_1d = (day(1), day(1), -0.1, -4_900.0, 1, 1)
    expected_5d = (day(1), day(5), 0.62, -5_620.0, 1, 1)
    assert_same_rows(
        result_df.collect(),
        [(1, 1, day(400), *expected_1d), (1, 5, day(400), *expected_5d)],
    )
    breaches_df = RevisionedTable.open(spark, str(tmp_path / "broken_limits")).read()
    assert values(breaches_df, "horizon_days", "limit_id", "scope") == [
        (1, 1, "AAA"),
        (5, 1, "AAA"),
    ]
