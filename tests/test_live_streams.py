"""Tests for running streams: live bars, persisted running totals, and per-batch processing cost."""

import math
import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest

from candlelake import schemas
from candlelake.functions.times import timestamp_ntz_literal
from candlelake.queries import load_duckdb_sql
from candlelake.sources import filesystem
from candlelake.streaming import layers, live_bars, monitors, trading
from candlelake.streaming.runtime import StreamSettings
from candlelake.streaming.tables import StreamTable
from candlelake.streaming.totals import RunningTotals
from candlelake.workspace import session_settings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import at, make_position, message, power_cut, tick, values


@pytest.fixture
def backlog(tmp_path):
    return StreamSettings.for_backlog(str(tmp_path / "streams"))


@pytest.mark.parametrize("after_commit", [False, True])
def test_live_bars_account_for_every_tick_after_crash_recovery(
    spark, landing, backlog, monkeypatch, after_commit
):
    live_settings = replace(backlog, lateness="2 minutes", state_partitions=2)

    def run_stream():
        stream = live_bars.start_live_bars(landing.stream(), live_settings)
        stream.job.finish()
        return stream

    same_time_ticks = [
        tick(5, 101.0, sequence_id=2**60 + 1),
        tick(5, 103.0, sequence_id=2**60),
        tick(5, 102.0),
    ]
    landing.add(
        "market_messages", [*same_time_ticks, tick(180, symbol="BBB"), message("ping")]
    )
    assert values(
        run_stream().job.table.read(), "timeframe", "open_price", "close_price"
    ) == [("1 minute", 102, 101)]
    landing.add(
        "market_messages",
        [late_tick := tick(59.999999, 999.0, volume=7), tick(60, 104.0)],
    )
    with power_cut(monkeypatch, after_commit):
        run_stream()
    landing.add(
        "market_messages",
        [
            live_bars.build_clock_message(spark, timestamp_ntz_literal(at(420)))
            .first()
            .asDict()
        ],
    )

    bar_stream = run_stream()

    assert values(
        bar_stream.account(),
        "timeframe",
        "symbol",
        "window_start",
        "high_price",
        "tick_count",
        "late_volume",
    ) == [
        ("1 minute", "AAA", at(0), 103, 3, 7),
        ("1 minute", "AAA", at(60), 104, 1, 0),
        ("1 minute", "BBB", at(180), 100, 1, 0),
        ("5 minutes", "AAA", at(0), 999, 5, 0),
        ("5 minutes", "BBB", at(0), 100, 1, 0),
    ]
    assert values(bar_stream.late_ticks.read(), "kafka_partition", "kafka_offset") == [
        (0, late_tick["kafka_offset"])
    ]
    metric_names = (
        "messages",
        "rejected",
        "late 1 minute",
        "published 1 minute",
        "published 5 minutes",
    )
    assert [bar_stream.totals()[name] for name in metric_names] == [7, 1, 1, 5, 6]
    assert bar_stream.job.query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_totals_persist_across_restarts_and_beyond_progress_retention(
    spark, landing, backlog
):
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        for run_count in (1, 2):
            for _ in range(4):
                landing.add("market_messages", [tick(0), tick(1), message("ping")])
            job = layers.start_ticks(landing.stream(), backlog)
            job.finish()
            assert len(job.query.recentProgress) < 4
            assert [job.status()[name] for name in ("batches", "output_rows")] == [
                4 * run_count,
                8 * run_count,
            ]
    assert job.status()["input_rows"] == 24


def test_totals_ignore_replayed_batch_and_truncated_file(spark, tmp_path):
    initial_totals = RunningTotals(spark, str(tmp_path))
    for batch_id in range(120):
        initial_totals.add(batch_id, {"rows": 2})
    # Write a truncated file to simulate a crash mid-write.
    (tmp_path / f"{120:012}-torn.json").write_text('{"rows": 9')

    recovered_totals = RunningTotals(spark, str(tmp_path))
    for batch_id in (119, 120):
        recovered_totals.add(batch_id, {"rows": 2})

    assert (
        recovered_totals.read() == {"rows": 242, "batches": 121}
        and len(list(tmp_path.glob("*.json"))) == 3
    )


def test_file_listing_cost_per_batch_is_constant(spark, tmp_path, monkeypatch):
    df = spark.range(1).selectExpr("id", "1 AS day")
    table = StreamTable(spark, str(tmp_path), df.schema, ("day",))
    listing_costs = []
    original_matching = filesystem.matching

    def spy_matching(*args):
        listing_costs[-1] += 1 + len(matches := original_matching(*args))
        return matches

    monkeypatch.setattr(filesystem, "matching", spy_matching)
    monkeypatch.setattr(
        StreamTable,
        "_save",
        lambda self, rows, path, mode: Path(path, "day=1").mkdir(parents=True),
    )
    for batch_id in range(200):
        listing_costs.append(0)
        with table.as_sole_writer():
            assert table.last_batch() == batch_id - 1
            table.append(df, batch_id)
            assert len(table.folders()["day=1"]) == batch_id + 1
    assert len(set(listing_costs[1:])) == 1 and table.last_batch() == 199


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (trading.start_strategy_engine, "stream_strategy_engine"),
        (monitors.start_volume_spikes, "stream_volume_spikes"),
        (monitors.start_source_mismatches, "stream_source_mismatches"),
    ],
)
def test_backlog_results_match_reference_sql_after_every_batch(
    landing, backlog, start, name
):
    rng = random.Random(3)
    for days, symbols in ((1, "AB"), (0, "A"), (2, "AB"), (1, "B"), (2, "A")):
        seconds = (86_400 * days + rng.randrange(2_400) for _ in range(60))
        ticks = [
            tick(
                n,
                100 + 9 * math.sin(n / 99),
                rng.choice([1] * 9 + [99]),
                symbol=rng.choice(symbols),
                source=rng.choice(["SSI", "TCBS"]),
            )
            for n in seconds
        ]
        landing.add("market_messages", ticks)
        job = start(landing.stream(), backlog)
        job.query.awaitTermination()

        result_df, (columns, expected) = job.table.read(), run_sql(
            load_duckdb_sql(name), landing.folder
        )
        active_df = (
            result_df.where("is_active")
            if "is_active" in result_df.columns
            else result_df
        )
        assert_same_rows(active_df.select(*dict(columns)).collect(), expected)
    assert expected


def test_tick_rewrites_only_buckets_of_portfolios_holding_symbol(landing, backlog):
    positions = [
        make_position(portfolio_id, f"S{portfolio_id % 10}", number=0)
        for portfolio_id in range(20)
    ]
    static_dfs = (
        landing.add("portfolio_positions", positions),
        landing.add("position_limits"),
        landing.add("listings"),
    )

    def run_stream(*ticks):
        landing.add("market_messages", ticks)
        job = trading.start_portfolio_pnl(
            landing.stream(), *static_dfs, at().date(), backlog
        )
        return job.finish(), job.table.folders()

    _, dirs_before = run_stream(tick(9, 101.0, symbol="S1"))
    pnl_df, dirs_after = run_stream(
        tick(9, 102.0, symbol="S2"), tick(1, 5.0, symbol="S1")
    )

    nonzero_pnl = values(pnl_df.where("live_pnl != 0"), "portfolio_id", "live_pnl")
    assert nonzero_pnl == [(1, 100), (2, 200), (11, 100), (12, 200)]
    affected_buckets = {
        f"key_bucket={bucket}"
        for bucket in values(pnl_df.where("live_pnl = 200"), "key_bucket")
    }
    assert {
        name for name in dirs_after if dirs_after[name] != dirs_before[name]
    } == affected_buckets and pnl_df.count() == 20
    assert run_stream(tick(9, symbol="NOBODY"))[1] == dirs_after


def test_slot_merge_cost_is_linear_in_tick_count(monkeypatch):
    numeric_cols = [
        *schemas.BAR_VALUES,
        "tick_count",
        *live_bars._FIRST,
        *live_bars._LAST,
    ]
    symbols = [f"S{i % 1_000}" for i in range(2_000)]
    ticks = pd.DataFrame(
        {
            "kind": "tick",
            "symbol": symbols,
            "source": "SSI",
            **dict.fromkeys(numeric_cols, 1),
        }
    )
    processor = live_bars._SlotProcessor(
        (1_000,), pa.Schema.from_pandas(ticks.assign(length=0, end=0))
    )
    state = Mock(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 0)
    original_merge = live_bars._SlotProcessor._merged
    merge_sizes = []

    def spy_merge(self, parts):
        merge_sizes.append(len(parts))
        return original_merge(self, parts)

    monkeypatch.setattr(live_bars._SlotProcessor, "_merged", spy_merge)
    list(
        processor.update(
            (0,),
            (ticks[start : start + 50] for start in range(0, len(ticks), 50)),
            state,
        )
    )

    state_batch = pa.ipc.read_record_batch(
        state.update.call_args.args[0][0], processor.schema
    )
    assert state_batch["tick_count"].to_pylist() == [2] * 1_000
    assert sum(merge_sizes) <= 3 * len(ticks)
