"""Tests for data quality suites, audits and surveillance on small tables with known defects."""

import pytest

from candlelake.functions.times import timestamp_ntz_literal
from candlelake.operators import audits, quality, surveillance
from candlelake.operators.cleansing import clean_bars
from candlelake.operators.quality_rules import bronze_rules, gold_rules, silver_rules
from candlelake.plans.inspection import inspect_table
from tests.samples import at, bars, day, make_market_point, values, make_vendor_bar


def count_failures_by_rule(df, rules) -> dict[str, int]:
    failed_df = quality.explode_rule_results(quality.evaluate_rules(df, rules)).filter(
        "NOT passed"
    )
    return dict(values(failed_df, "rule_name", "affected_records"))


def test_valid_points_pass_eighteen_rules(landing):
    report = inspect_table(
        landing.add(
            "market_points", [make_market_point(), make_market_point(close=0.0)]
        ),
        bronze_rules(),
    )
    assert report.rules.count() == report.summary["listed_rules"] == 18
    assert (report.summary["quality_score"], report.invalid_symbols) == (1, [])


@pytest.mark.parametrize("rules", [bronze_rules(), silver_rules(), gold_rules()])
def test_empty_input_scores_zero_and_lists_no_rules(landing, rules):
    report = inspect_table(landing.add("market_points"), rules)
    assert report.rules.isEmpty() and report.summary["quality_score"] == 0


def test_report_counts_failures_by_severity_and_lists_ten_invalid_symbols(landing):
    points = [make_market_point(f"bad{i:02}") for i in range(12)] + [
        make_market_point("AAA\n"),
        make_market_point(None, close=10.5),
    ]

    report = inspect_table(landing.add("market_points", points), bronze_rules())

    assert report.invalid_symbols == [None, "AAA\n", *(f"bad{i:02}" for i in range(8))]
    assert report.summary == {
        "total_records": 14,
        "listed_rules": 22,
        "failed_rules": 6,
        "critical_failures": 0,
        "error_failures": 2,
        "warning_failures": 4,
        "info_failures": 0,
        "affected_records": 14 + 1 + 4,
        "quality_score": 44 / 58,
    }


def test_completeness_fails_only_above_five_percent_missing(landing):
    at_threshold_df = landing.add(
        "market_points",
        [make_market_point(open_price=float("nan"))] + [make_market_point()] * 19,
    )
    assert count_failures_by_rule(at_threshold_df, bronze_rules()) == {}
    above_threshold_df = landing.add(
        "market_points", [make_market_point(open_price=None)]
    )
    assert count_failures_by_rule(above_threshold_df, bronze_rules()) == {
        "open_price_completeness": 2
    }


def test_freshness_allows_exactly_thirty_minutes(landing):
    points_df = landing.add(
        "market_points",
        [make_market_point(time=at(0)), make_market_point(time=at(0.000001))],
    )
    checked_df = points_df.withColumn(
        "checked_at", timestamp_ntz_literal(at(1800.000001))
    )
    assert count_failures_by_rule(checked_df, bronze_rules()) == {"data_freshness": 1}


def test_invalid_indicators_are_counted_but_fail_only_in_strict_mode(spark):
    df = spark.range(1).selectExpr(
        "'AAA' AS symbol",
        "'2024-01-01' AS date",
        "1 AS close",
        "1 AS volume",
        "1 AS sma_20",
        "101 AS rsi_14",
        "-1 AS returns_1d",
        "-0.1 AS volatility_30d",
        "3 AS bb_lower",
        "2 AS bb_middle",
    )
    rule_names = [
        "technical_indicators",
        "return_calculations",
        "risk_metrics",
        "analytics_consistency",
    ]

    lenient_result = quality.evaluate_rules(df, gold_rules()).first()

    assert lenient_result.quality_score == 1 and [
        lenient_result.offences[name] for name in rule_names
    ] == [1, 1, 1, 1]
    assert count_failures_by_rule(df, gold_rules(strict=True)) == dict.fromkeys(
        rule_names, 1
    )


@pytest.mark.parametrize("ids_per_stretch", [1, 2, 100_000])
def test_series_quality_counts_extreme_moves_across_refetched_dates(
    landing, ids_per_stretch
):
    closes = [
        (0, 100.0),
        (0, 110.0),
        (0, 130.0),
        (0, 130.0),
        (1, 0.0),
        (1, 0.0),
        (7, 5.0),
        (None, 900.0),
    ]
    source_bars_df = landing.add(
        "source_bars", [make_vendor_bar("SSI", "AAA", *bar) for bar in closes]
    )

    (row,) = audits.score_series_quality(source_bars_df, ids_per_stretch).collect()

    assert (row.record_count, row.weekdays, row.extreme_moves) == (7, 6, 3)
    assert (row.quality_score, row.status) == (0.95, "valid")


def test_price_band_uses_latest_prior_positive_close(landing):
    prices_df = landing.add(
        "daily_prices", bars("AAA", [90.0, 100.0, 0.0, *[None] * 60, 500.0])
    )
    points = [
        make_market_point(close=close) for close in (107.0, 93.0, 107.01, 92.99, 0.0)
    ] + [make_market_point("NEW", close=1.0)]

    breaches_df = surveillance.price_limit_breaches(
        landing.add("market_points", points + points), prices_df
    )

    assert at().date() == day(63)
    assert values(breaches_df, "close_price", "direction", "reference_date") == [
        (92.99, "DOWN", day(1)),
        (107.01, "UP", day(1)),
    ]


def test_anomaly_thresholds_are_exclusive(landing):
    history = bars("AAA", [10.2, 11.73, 13.5, 13.5, 13.5])
    volumes = [100, 1_000, 100, 4_001, 99]
    prices_df = landing.add(
        "daily_prices",
        [bar | {"volume": volume} for bar, volume in zip(history, volumes)],
    )

    anomalies_df = surveillance.detect_anomalies(clean_bars(prices_df))

    assert values(
        anomalies_df, "trade_date", "price_jump", "volume_spike", "thin_volume"
    ) == [
        (day(2), True, False, False),
        (day(3), False, True, False),
        (day(4), False, False, True),
    ]


def test_calendar_gaps_exclude_weekends_and_holidays(landing):
    prices_df = landing.add(
        "daily_prices", bars("AAA", [None, None, 7.0, *[None] * 5, 8.0])
    )
    gaps_df = surveillance.find_calendar_gaps(prices_df, holidays=[day(4)])
    assert values(gaps_df, "missing_date", "previous_close", "gap_length") == [
        (day(3), 7, 2),
        (day(7), 7, 2),
    ]
