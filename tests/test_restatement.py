"""Tests that incremental market and reference data loads match a full silver backfill and rewrite only affected days."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from candlelake import layouts
from candlelake.operators import day_context, silver
from candlelake.operators.bronze import to_bronze
from candlelake.operators.silver import CompanyReferenceData
from candlelake.plans import refinement, restatement
from candlelake.plans.errors import VerificationError
from candlelake.queries import lake
from candlelake.sources.vendor_companies import dividends, parse_share_counts
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    RUN_TIME,
    at,
    make_listing,
    make_market_point,
    power_cut,
    response,
    values,
)

HISTORY = [
    ("AAA", 0, 0),
    ("AAA", 9, 0),
    ("BBB", 0, 1),
    ("AAA", 0, 2),
    ("AAA", 9, 2),
    ("AAA", 0, 3),
]


def history() -> list[dict]:
    return [
        make_market_point(symbol, at(seconds, days), 100.0 + i)
        for i, (symbol, seconds, days) in enumerate(HISTORY)
    ]


def make_dividend_response(day_offset: int | None, **amounts) -> dict:
    events = (
        []
        if day_offset is None
        else [{"exDate": str(at(days=day_offset).date()), **amounts}]
    )
    return response("TCBS", "dividends", {"data": events})


class IncrementalLakeHarness:
    """Apply incremental batches to a lake and accumulate them in landing tables for comparison with a backfill."""

    def __init__(self, landing, root):
        self.landing = landing
        self.root = str(root)
        self.runs = 0
        self.listings = landing.add("listings", [make_listing("AAA", is_vn30=True)])
        self.silver = layouts.SILVER.at(landing.spark, f"{root}/silver")

    def deliver(self, points=(), payloads=()):
        self.points = self.landing.add("market_points", points)
        self.payloads = self.landing.add("feed_payloads", payloads)
        self.runs += 1
        report = restatement.apply_delivery(
            self.points.filter(
                self.points.point_id.isin([row["point_id"] for row in points])
            ),
            self.payloads.filter(
                self.payloads.payload_id.isin([row["payload_id"] for row in payloads])
            ),
            self.listings,
            self.root,
            RUN_TIME + timedelta(hours=self.runs),
        )
        return (
            [(day - at().date()).days for day in report.days_rewritten],
            report.rows_added,
            report.rows_restated,
        )

    def assert_equals_backfill(self):
        reference_data = CompanyReferenceData(
            self.listings, dividends(self.payloads), parse_share_counts(self.payloads)
        )
        backfill_df = day_context.enrich(
            silver.points_to_silver(self.points, self.listings, RUN_TIME),
            reference_data,
        )
        assert_same_rows(
            self.silver.read().drop("last_updated").collect(),
            backfill_df.drop("last_updated").collect(),
        )


@pytest.fixture
def filled(landing, tmp_path):
    harness = IncrementalLakeHarness(landing, tmp_path / "lake")
    assert harness.deliver(history()) == ([0, 1, 2, 3], 6, 0)
    return harness


def test_sample_batches_match_three_backfills(spark, data_dir):
    assert_matches_sql(
        lake.silver_restatement(spark, data_dir), lake.RESTATED_SILVER_SQL, data_dir
    )


def test_late_close_restates_next_row_across_days_and_skips_unaffected_partitions(
    filled,
):
    files_before = set(filled.silver.read().inputFiles())
    stale_point = make_market_point("AAA", at(0, 3), 1.0, ingestion_timestamp=at())
    late_points = [
        make_market_point("AAA", at(20), 90.0, source=None),
        stale_point,
        make_market_point("BBB", at(5, 1), is_valid=False),
        make_market_point(time=None),
    ]

    assert filled.deliver(late_points) == ([0, 2], 1, 3)

    filled.assert_equals_backfill()
    files_after = set(filled.silver.read().inputFiles())
    assert {Path(file).parent.name for file in files_before & files_after} == {
        "day=5",
        "day=7",
    }
    rows = values(
        filled.silver.read().filter("day = 6"),
        "timestamp",
        "price_change",
        "last_updated",
    )
    assert [(change, last_updated.hour) for _, change, last_updated in rows] == [
        (13, 2),
        (1, 1),
    ]
    assert "unknown" in values(filled.silver.read(), "data_sources")
    paths_before_replay = sorted(Path(filled.root).rglob("*"))
    assert (
        filled.deliver(late_points) == ([], 0, 0)
        and sorted(Path(filled.root).rglob("*")) == paths_before_replay
    )


def test_dividends_restate_earlier_days_without_reading_bronze_and_can_be_retracted(
    filled,
):
    # Deliberately corrupt bronze so that any attempt to read it fails.
    for file in Path(filled.root, "bronze").rglob("*.parquet"):
        file.write_text("expired")

    assert filled.deliver(payloads=[make_dividend_response(2, stockDividend=1)]) == (
        [0],
        0,
        2,
    )
    assert values(
        filled.silver.read().filter("day = 4"), "adj_close", "adj_volume"
    ) == [(50, 200), (50.5, 200)]
    assert filled.deliver(payloads=[make_dividend_response(2, cashDividend=50.5)]) == (
        [0],
        0,
        2,
    )
    assert values(
        filled.silver.read().filter("day = 4"), "adj_close", "adj_volume"
    ) == [(50, 100), (50.5, 100)]
    shares_response = response(
        "TCBS", "company", {"data": {"sharesOutstanding": 400}}, symbol="bbb"
    )
    assert filled.deliver(payloads=[make_dividend_response(None), shares_response]) == (
        [0, 1],
        0,
        3,
    )
    filled.assert_equals_backfill()


@pytest.mark.parametrize("after_commit", [False, True])
def test_next_batch_recovers_from_crash_at_commit(filled, monkeypatch, after_commit):
    with power_cut(monkeypatch, after_commit, spared=2):
        filled.deliver(
            [make_market_point("BBB", at(7, 1))],
            [make_dividend_response(2, stockDividend=1)],
        )
    assert filled.silver.read().count() == 6 + after_commit

    filled.deliver(payloads=[make_dividend_response(None)])

    filled.assert_equals_backfill()


def test_catch_up_raises_when_bronze_is_incomplete_for_affected_day(
    spark, landing, tmp_path
):
    reference_data = CompanyReferenceData(landing.add("listings"))
    silver_path = str(tmp_path / "silver")
    points_df = to_bronze(landing.add("market_points", history()))
    refinement.backfill_silver(points_df, reference_data, silver_path, RUN_TIME)
    bronze_table = layouts.BRONZE.at(spark, str(tmp_path / "bronze"))
    bronze_table.append(points_df.filter("close_price = 100"))

    with pytest.raises(VerificationError, match="2024-03-04"):
        restatement.catch_up(bronze_table, reference_data, silver_path, RUN_TIME)


def test_daily_rebuild_propagates_late_close_and_new_dividend(spark, landing, tmp_path):
    base_reference_data = CompanyReferenceData(landing.add("listings"))
    silver_path = str(tmp_path / "silver")

    def rebuild_day(day_offset, points, reference_data=base_reference_data):
        bronze_df = to_bronze(landing.add("market_points", points))
        table = refinement.rebuild_silver_day(
            bronze_df, reference_data, silver_path, at(days=day_offset).date(), RUN_TIME
        ).table
        return [
            row[1:]
            for row in values(table.read(), "timestamp", "price_change", "adj_close")
        ]

    rebuild_day(0, [make_market_point()])
    assert rebuild_day(1, [make_market_point(time=at(days=1), close=50.0)]) == [
        (None, 100),
        (-50, 50),
    ]
    assert rebuild_day(0, [make_market_point(time=at(60), close=90.0)]) == [
        (None, 100),
        (-10, 90),
        (-40, 50),
    ]
    split_reference_data = replace(
        base_reference_data,
        dividends=dividends(
            landing.add("feed_payloads", [make_dividend_response(1, stockDividend=1)])
        ),
    )
    assert rebuild_day(1, [], split_reference_data) == [
        (None, 50),
        (-10, 45),
        (-40, 50),
    ]
