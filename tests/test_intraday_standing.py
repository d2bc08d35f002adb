"""Tests for intraday cross-sectional metrics over asynchronous ticks."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from candlelake import layouts, schemas
from candlelake.operators import covariation, gold, silver
from candlelake.operators.live_sums import sum_latest_values
from candlelake.operators.tick_series import TickSeries
from candlelake.plans.gold_upkeep import refresh_covariations
from tests.comparison import assert_same_rows
from tests.samples import RUN_TIME, at, make_listing, make_market_point, values

SLICED_SERIES = TickSeries("timestamp", ("AAA",), timedelta(seconds=20))
TICK_SCHEMA = "symbol string, timestamp timestamp_ntz, team string, size double"
CROSS_SYMBOL_COLUMNS = (
    "vn30_weight",
    "sector_relative_strength",
    "beta_60d",
    "beta_252d",
    "vn_index_correlation_30d",
)


@pytest.fixture
def three_days(landing):
    """Build silver data for two index members and one non-member. One member has no trades on the last day."""
    rng = random.Random(3)
    listings = [
        make_listing(symbol, sector="Steel", is_vn30=symbol != "CCC")
        for symbol in ("AAA", "BBB", "CCC")
    ]
    points = [
        make_market_point(symbol, at(second, days), float(rng.randrange(95, 105)))
        for symbol, n_days, count in (("AAA", 3, 60), ("BBB", 2, 15), ("CCC", 3, 9))
        for days in range(n_days)
        for second in rng.sample(range(90), count)
    ]
    input_dfs = landing.add("market_points", points), landing.add("listings", listings)
    return silver.points_to_silver(*input_dfs, RUN_TIME).checkpoint()


@pytest.mark.parametrize("series", [TickSeries("timestamp"), SLICED_SERIES])
def test_sum_latest_values_matches_reference_loop_with_ties_gaps_and_changing_groups(
    spark, series
):
    rng = random.Random(1)
    size_choices = [None, math.inf, math.nan, 2.5, -7.0, 40.0]
    ticks = [
        (
            symbol,
            at(second),
            rng.choice(["x", "x", "x", "y", None]),
            rng.choice(size_choices),
        )
        for symbol, count in (("AAA", 70), ("BBB", 20), ("CCC", 20), ("DDD", 1))
        for second in sorted(rng.sample(range(80), count))
    ]
    expected = []
    for symbol, time, group_key, _ in ticks:
        latest_by_symbol = {tick[0]: tick[2:] for tick in ticks if tick[1] <= time}
        sizes = [
            size
            for key, size in latest_by_symbol.values()
            if key == group_key and size is not None and math.isfinite(size)
        ]
        expected.append((symbol, time, sum(sizes) if sizes else None, len(sizes)))

    assert_same_rows(
        sum_latest_values(
            spark.createDataFrame(ticks, TICK_SCHEMA), series, "team", col("size")
        ).collect(),
        expected,
    )


def test_sum_latest_values_handles_empty_input(spark):
    assert sum_latest_values(
        spark.createDataFrame([], TICK_SCHEMA), SLICED_SERIES, "team", col("size")
    ).isEmpty()


def test_opening_sensitivity_pools_moments_from_prior_days_with_data(spark):
    moments_by_day = {
        4: (1.0, 2.0, 1.0),
        5: (8.0, 1.0, 3.0),
        6: (5.0, None, None),
        7: (1.0, -5.0, 1.0),
    }
    covariations_df = spark.createDataFrame(
        [("AAA", *moments, 2024, 3, day) for day, moments in moments_by_day.items()],
        schemas.COVARIATIONS,
    )
    days_df = spark.createDataFrame(
        [("AAA", at(days=n).date()) for n in range(5)], "symbol string, trade_date date"
    )

    result_df = covariation.compute_opening_sensitivity(
        days_df, covariations_df, beta_periods=[2], correlation_period=2
    )

    assert [
        row[1:]
        for row in values(result_df, "trade_date", "beta_2d", "vn_index_correlation_2d")
    ] == [
        (None, None),
        (2, 1),
        (0.75, 0.5),
        (0.75, 0.5),
        (-1, -4 / 6),
    ]


def test_intraday_gold_has_no_lookahead_bias_and_forward_fills_inactive_symbols(
    three_days,
):
    within_cutoff = expr(f"timestamp <= TIMESTAMP_NTZ '{at(45, 2)}'")
    last_day = at(days=2).date()
    expected = (
        gold.build_intraday_gold(three_days)
        .filter(within_cutoff & (col("day") == last_day.day))
        .collect()
    )

    actual = gold.build_intraday_gold(
        three_days.filter(within_cutoff), last_day, series=SLICED_SERIES
    ).collect()

    assert_same_rows(actual, expected)
    member_rows = [row for row in actual if row.symbol == "AAA"]
    assert member_rows and all(
        row[column] is not None
        for row in member_rows
        for column in CROSS_SYMBOL_COLUMNS
    )
    inactive_close = values(
        three_days.filter("symbol = 'BBB'"), "timestamp", "close_price"
    )[-1][1]
    assert all(
        math.isclose(row.vn30_weight, row.close / (row.close + inactive_close))
        for row in member_rows
    )


def test_refresh_covariations_reads_only_changed_silver_partitions(
    spark, three_days, tmp_path
):
    table = layouts.SILVER.at(spark, str(tmp_path / "silver"))
    table.append(three_days)
    refresh_covariations(table)
    # Corrupt the already processed files so that any attempt to reread them fails.
    for file in Path(table.path, "revision=0").rglob("*.parquet"):
        file.write_text("unread")
    restated_df = three_days.filter("day = 4 OR day = 5 AND symbol != 'BBB'")

    table.replace_partitions(restated_df.filter("day = 5"), ["year=2024/month=3/day=6"])

    assert_same_rows(
        refresh_covariations(table).collect(),
        covariation.compute_covariations(restated_df).collect(),
    )


def test_indicators_are_not_materialized_in_intermediate_results(
    three_days, intermediates
):
    gold_df = gold.build_intraday_gold(three_days)

    assert (
        gold_df.filter("sma_200 IS NOT NULL AND rsi_14 IS NOT NULL").count()
        == three_days.count()
    )
    assert intermediates and not any(
        {"sma_200", "rsi_14"} & columns for columns in intermediates
    )
