"""Tests for the output and idempotency of the bronze, silver and gold jobs."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from candlelake import layouts, schemas
from candlelake.operators import gold, silver
from candlelake.operators.bronze import to_bronze
from candlelake.operators.cleansing import clean_points
from candlelake.operators.conformance import SchemaChange
from candlelake.operators.tick_series import TickSeries
from candlelake.plans import ingestion, refinement
from candlelake.plans.errors import NoDataError
from candlelake.sources.revisions import RevisionedTable
from tests.comparison import assert_same_rows
from tests.samples import (
    RUN_TIME,
    at,
    bars,
    day,
    make_listing,
    make_market_point,
    values,
    closes_from_returns,
)


@pytest.fixture
def listings(landing):
    return landing.add(
        "listings",
        [make_listing("AAA", sector="Metals", is_vn30=True), make_listing("BBB")],
    )


@pytest.fixture
def facts(listings):
    return refinement.CompanyReferenceData(listings)


def partitions(path) -> set[str]:
    files = Path(path).glob("revision=*/**/*.parquet")
    return {"/".join(file.parent.relative_to(path).parts[1:]) for file in files}


def test_layer_schemas_have_expected_column_counts():
    assert [
        len(schema) for schema in (schemas.BRONZE, schemas.SILVER, schemas.GOLD)
    ] == [25, 39, 61]


def test_ingestion_rejects_low_quality_batches_and_is_idempotent(
    spark, landing, tmp_path
):
    invalid_point = make_market_point(
        "bad",
        close=-0.5,
        batch_id=2,
        volume=-1,
        bid_price=-1.0,
        ask_price=-1.0,
        source=None,
    )
    duplicate = make_market_point()
    null_time_point = make_market_point(time=None)
    points_df = landing.add(
        "market_points",
        [
            duplicate,
            duplicate,
            null_time_point,
            invalid_point,
            make_market_point(batch_id=2),
        ],
    )
    table = layouts.BRONZE.at(spark, str(tmp_path / "bronze"))

    ingestion.ingest_points(points_df, table.path)
    points_df = landing.add(
        "market_points",
        [make_market_point(time=at(days=1), batch_id=3), make_market_point(batch_id=3)],
    )
    batch_results_df = ingestion.ingest_points(points_df, table.path)

    assert values(
        batch_results_df, "batch_id", "records", "accepted", "records_written"
    ) == [
        (1, 3, True, 3),
        (2, 2, False, 0),
        (3, 2, True, 2),
    ]
    assert table.read().count() == 5
    assert (
        spark.read.parquet(table.path).drop("revision").columns == schemas.BRONZE.names
    )
    assert {"year=2024/month=3/day=4", "year=2024/month=3/day=5"} < partitions(
        table.path
    )


def test_quarantines_incomplete_records_and_lists_missing_fields(landing, tmp_path):
    complete_signal = {
        "signal_id": "",
        "symbol": "AAA",
        "signal_time": at(),
        "strategy_name": "s",
        "signal_type": "odd",
        "confidence": 64.0,
        "market_price": 0.0,
        "is_active": False,
        "created_at": at(),
        "stop_loss": 9.0,
    }
    signals_df = landing.add(
        "trading_signals",
        [complete_signal, complete_signal | {"signal_time": None, "confidence": None}],
    )

    result = ingestion.ingest_signals(
        signals_df, str(tmp_path / "table"), str(tmp_path / "rejects"), RUN_TIME
    )

    assert (result.accepted, result.rejected) == (1, 1)
    assert values(result.table.read(), "stop_loss", "ingestion_timestamp") == [
        (9.0, RUN_TIME)
    ]
    assert partitions(result.table.path) == {"year=2024/month=3/day=4"}
    assert values(result.rejects.read(), "missing_fields", "year") == [
        ("signal_time,confidence", 2025)
    ]


def test_schema_evolution_allows_new_columns_but_missing_columns_only_in_gold(
    spark, tmp_path
):
    def try_append(layer, *columns):
        df = spark.range(1).selectExpr(
            "2024 AS year", "1 AS month", "1 AS day", *columns
        )
        return ingestion.append_with_schema_evolution(
            df, str(tmp_path / layer), layouts.LAYOUTS_BY_NAME[layer]
        )

    assert try_append("bronze", "1 AS a") == SchemaChange.CREATED
    assert try_append("bronze", "2 AS a") == SchemaChange.UNCHANGED
    assert try_append("bronze", "3 AS a", "'x' AS b") == SchemaChange.COLUMNS_ADDED
    assert try_append("bronze", "4L AS a", "'x' AS b") == SchemaChange.TYPE_CHANGED
    assert try_append("bronze", "5 AS a") == SchemaChange.COLUMN_MISSING
    stored_df = RevisionedTable.open(spark, str(tmp_path / "bronze")).read()
    assert values(stored_df, "a", "b") == [(1, None), (2, None), (3, "x")]

    try_append("gold", "1 AS a", "'x' AS b")
    assert try_append("gold", "2 AS a").allowed


def test_ingested_table_evolves_from_declared_schema(spark, landing, tmp_path):
    points_df = landing.add("market_points", [make_market_point()])
    path = str(tmp_path / "bronze")
    ingestion.ingest_points(points_df, path)

    assert (
        ingestion.append_with_schema_evolution(points_df, path, layouts.BRONZE)
        == SchemaChange.COLUMN_MISSING
    )
    assert (
        ingestion.append_with_schema_evolution(
            to_bronze(points_df), path, layouts.BRONZE
        )
        == SchemaChange.COLUMNS_ADDED
    )
    assert values(RevisionedTable.open(spark, path).read(), "batch_id") == [None, 1]


def test_cleansing_keeps_and_repairs_latest_valid_record(landing):
    points = [
        make_market_point(close=1.0, ingestion_timestamp=at(9)),
        make_market_point(
            open_price=120.0,
            high_price=90.0,
            low_price=110.0,
            volume=-5,
            ingestion_timestamp=at(9),
        ),
        make_market_point(close=2.0, ingestion_timestamp=at(8)),
        make_market_point(close=0.0, ingestion_timestamp=at(10)),
        make_market_point(close=float("nan"), ingestion_timestamp=at(10)),
        make_market_point(close=3.0, ingestion_timestamp=at(10), is_valid=None),
        make_market_point(
            "aaa", open_price=float("nan"), high_price=None, low_price=-1.0, source=None
        ),
    ]

    cleaned_df = clean_points(landing.add("market_points", points))

    assert values(
        cleaned_df, "symbol", *schemas.PRICES, "volume", *schemas.ROW_SCORES
    ) == [
        ("AAA", 120, 100, 100, 100, 0, 1, 0.5, 1),
        ("aaa", 100, 100, 100, 100, 100, 1, 1, 0.7),
    ]


def test_out_of_order_and_repeated_daily_runs_match_backfill(landing, facts, tmp_path):
    point_specs = [
        ("AAA", 0, 0),
        ("AAA", 5, 0),
        ("AAA", 0, 1),
        ("AAA", 0, 30),
        ("BBB", 0, 0),
        ("BBB", 9, 30),
    ]
    points = [
        make_market_point(symbol, at(seconds, days), 100.0 + n)
        for n, (symbol, seconds, days) in enumerate(point_specs)
    ]
    bronze_df = to_bronze(landing.add("market_points", points))
    path = str(tmp_path / "daily")

    backfill_run = refinement.backfill_silver(
        bronze_df, facts, str(tmp_path / "whole"), RUN_TIME
    )
    for days in (1, 30, 0, 1):
        daily_run = refinement.rebuild_silver_day(
            bronze_df, facts, path, at(days=days).date(), RUN_TIME
        )

    assert (
        backfill_run.rows_read,
        backfill_run.rows_written,
        backfill_run.quality_score,
    ) == (6, 6, 1.0)
    assert (daily_run.rows_read, daily_run.rows_written) == (1, 1)
    assert_same_rows(
        daily_run.table.read().collect(), backfill_run.table.read().collect()
    )
    assert partitions(path) == {
        f"year=2024/month={month}/day={day}" for month, day in ((3, 4), (3, 5), (4, 3))
    }
    with pytest.raises(NoDataError):
        refinement.rebuild_silver_day(
            bronze_df, facts, path, date(2024, 3, 9), RUN_TIME
        )


def test_daily_run_reads_and_overwrites_only_target_partition(
    spark, landing, facts, tmp_path
):
    bronze_table = layouts.BRONZE.at(spark, str(tmp_path / "bronze"))
    path = str(tmp_path / "silver")
    bronze_table.append(
        to_bronze(
            landing.add(
                "market_points",
                [
                    make_market_point("AAA", at(days=n), 100.0 + 10 * n)
                    for n in range(3)
                ],
            )
        )
    )
    silver_table = refinement.backfill_silver(
        bronze_table.read(), facts, path, RUN_TIME
    ).table
    other_day_files = {
        file for file in silver_table.read().inputFiles() if "day=5" not in file
    }
    # Corrupt the other bronze partitions so that any attempt to read them fails.
    for file in Path(bronze_table.path).glob("**/day=[46]/*.parquet"):
        file.write_text("expired")

    for bronze_df in (bronze_table.read(), bronze_table.read().where("day = 5")):
        refinement.rebuild_silver_day(
            bronze_df, facts, path, at(days=1).date(), RUN_TIME
        )
        assert values(silver_table.read(), "day", "price_change") == [
            (4, None),
            (5, 10),
            (6, 10),
        ]
    assert len(other_day_files) == 2 and other_day_files < set(
        silver_table.read().inputFiles()
    )


def test_daily_silver_matches_backfill_with_dividends_and_shares(
    spark, landing, facts, tmp_path
):
    points = [
        make_market_point("AAA", at(n, n // 2), 100.0 * (1 + n), volume=10)
        for n in range(5)
    ] + [make_market_point("BBB")]
    bronze_df = to_bronze(landing.add("market_points", points))
    dividend_exprs = "'AAA' AS symbol, DATE '2024-03-06' AS ex_date, 100D AS cash_dividend, 0.15D AS share_dividend"
    facts = replace(
        facts,
        dividends=spark.sql(f"SELECT {dividend_exprs}"),
        shares=spark.sql("SELECT 'AAA' symbol, 80D shares"),
    )

    backfill_df = refinement.backfill_silver(
        bronze_df, facts, str(tmp_path / "whole"), RUN_TIME
    ).table.read()
    for days in (0, 1, 2, 0):
        daily_run = refinement.rebuild_silver_day(
            bronze_df, facts, str(tmp_path / "daily"), at(days=days).date(), RUN_TIME
        )

    assert_same_rows(daily_run.table.read().collect(), backfill_df.collect())
    actual = values(
        backfill_df,
        "symbol",
        "timestamp",
        "adj_close",
        "adj_volume",
        "trades_count",
        "turnover_ratio",
    )
    assert [row[2:] for row in (actual[0], *actual[-2:])] == [
        (pytest.approx(100 * 0.75 / 1.15), 12, 2, 0.25),
        (500, 10, 1, 0.125),
        (100, 100, 1, None),
    ]


def test_pipeline_computes_cross_symbol_metrics_in_daily_gold(landing, tmp_path):
    symbols = ("AAA", "BBB", "CCC")
    rng = np.random.default_rng(8)
    listings_df = landing.add(
        "listings",
        [
            make_listing(symbol, sector="Metals", is_vn30=symbol != "CCC")
            for symbol in symbols
        ],
    )
    closes = {
        symbol: np.round(closes_from_returns(rng.normal(0, 0.01, 47))).tolist()
        for symbol in symbols
    }
    points = [
        make_market_point(symbol, at(n, n // 2), close)
        for symbol in symbols
        for n, close in enumerate(closes[symbol])
    ]

    runs = refinement.run_medallion_pipeline(
        landing.add("market_points", points),
        refinement.CompanyReferenceData(listings_df),
        str(tmp_path),
        RUN_TIME,
    )

    gold_pdf = runs["gold"].table.read().toPandas()
    cross_symbol_cols = [
        "beta_60d",
        "beta_252d",
        "vn_index_correlation_30d",
        "sector_relative_strength",
    ]
    assert len(gold_pdf) == runs["gold"].rows_written == 72
    assert (
        gold_pdf[gold_pdf.date == gold_pdf.date.max()][cross_symbol_cols]
        .notna()
        .all()
        .all()
    )
    np.testing.assert_allclose(gold_pdf.groupby("date").vn30_weight.sum(), 1)


def test_backfill_preserves_partitions_no_longer_in_bronze(landing, facts, tmp_path):
    bronze_df = to_bronze(
        landing.add(
            "market_points",
            [make_market_point(time=at(days=days)) for days in range(3)],
        )
    )
    path = str(tmp_path / "silver")

    refinement.backfill_silver(bronze_df, facts, path, RUN_TIME)
    rerun = refinement.backfill_silver(
        bronze_df.where("day > 4"), facts, path, RUN_TIME
    )

    assert rerun.rows_written == 2
    assert values(rerun.table.read(), "day") == [4, 5, 6]


def test_gold_uses_one_year_lookback_and_overwrites_only_target_dates(
    landing, listings, tmp_path
):
    silver_df = silver.build_daily_silver(
        landing.add("daily_prices", bars("AAA", range(100, 500))), listings
    )
    path = str(tmp_path / "gold")

    refinement.build_gold(silver_df, path, day(399), since=day(398))
    rerun = refinement.build_gold(silver_df, path, day(399))

    assert (rerun.rows_read, rerun.rows_written) == (366, 1)
    assert values(rerun.table.read(), "close", "on_balance_volume", "vn30_weight") == [
        (498, 365_000, 1),
        (499, 365_000, 1),
    ]
    with pytest.raises(NoDataError):
        refinement.build_gold(silver_df, path, day(400))


def test_single_day_intraday_gold_matches_full_computation(landing, listings):
    closes = closes_from_returns(np.random.default_rng(7).normal(0, 0.01, 699))
    points = [
        make_market_point("AAA", at(n % 300 * 10, n // 300), close)
        for n, close in enumerate(closes)
    ]
    silver_df = silver.points_to_silver(
        landing.add("market_points", points), listings, RUN_TIME
    ).checkpoint()
    sliced_series = TickSeries("timestamp", ("AAA",), timedelta(minutes=2))

    last_day_rows = gold.build_intraday_gold(
        silver_df, at(days=2).date(), series=sliced_series
    ).collect()

    assert len(last_day_rows) == 100 and all(
        row.returns_252d is not None for row in last_day_rows
    )
    assert_same_rows(
        last_day_rows, gold.build_intraday_gold(silver_df).where("day = 6").collect()
    )


def test_pipeline_resumes_after_bronze_ingestion(landing, facts, tmp_path):
    points_df = landing.add(
        "market_points",
        [make_market_point(time=at(n, n // 2), close=100.0 + n) for n in range(4)],
    )
    ingestion.ingest_points(points_df, str(tmp_path / "bronze"))

    runs = refinement.run_medallion_pipeline(
        points_df, facts, str(tmp_path), RUN_TIME, intraday=True
    )

    assert {layer: run.rows_written for layer, run in runs.items()} == {
        "bronze": 4,
        "silver": 4,
        "gold": 2,
    }
    assert values(runs["gold"].table.read(), "sma_5", "on_balance_volume") == [
        (101, 200),
        (101.5, 300),
    ]


def test_backfill_does_not_materialize_full_silver_rows_as_intermediates(
    spark, landing, tmp_path, intermediates
):
    bronze_df = to_bronze(
        landing.add(
            "market_points",
            [make_market_point("AAA", at(second), volume=10) for second in range(3)],
        )
    )
    shares_df = spark.createDataFrame([("AAA", 60.0)], "symbol string, shares double")
    reference_data = silver.CompanyReferenceData(
        landing.add("listings"), shares=shares_df
    )

    run = refinement.backfill_silver(
        bronze_df, reference_data, str(tmp_path / "silver"), RUN_TIME
    )

    assert values(run.table.read(), "turnover_ratio") == [0.5] * 3
    assert intermediates and not any(
        "adj_close" in columns for columns in intermediates
    )
