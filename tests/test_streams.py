"""File-based streaming integration tests: multiple micro-batches, restarts, batch replays and late data."""

import math
import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlelake.operators import message_reports, messages
from candlelake.queries import load_duckdb_sql
from candlelake.sources.revisions import RevisionedTable
from candlelake.streaming import consumers, layers, monitors, sinks, tables, trading
from candlelake.streaming.runtime import StreamSettings
from tests.comparison import assert_same_rows, run_sql
from tests.samples import at, message, power_cut, tick, values

STREAMS = {
    "valid_ticks": layers.start_ticks,
    "stream_minute_bars": partial(layers.start_bars, length="5 minutes"),
    "stream_daily_summary": layers.start_daily_summary,
    "stream_upsert_ticks": layers.start_corrected_ticks,
    "stream_signal_summary": layers.start_signal_summary,
    "stream_risk_summary": layers.start_risk_summary,
    "stream_latest_prices": consumers.start_latest_prices,
    "stream_active_signals": consumers.start_active_signals,
    "stream_portfolio_metrics": consumers.start_portfolio_metrics,
    "stream_feed_monitor": monitors.start_feed_monitor,
    "stream_volume_spikes": monitors.start_volume_spikes,
    "stream_source_mismatches": monitors.start_source_mismatches,
    "stream_strategy_engine": trading.start_strategy_engine,
}


@pytest.fixture
def backlog(tmp_path):
    return StreamSettings.for_backlog(str(tmp_path / "streams"))


@pytest.fixture
def live(backlog):
    return replace(backlog, lateness="2 minutes")


@pytest.mark.parametrize("name", STREAMS)
def test_result_does_not_depend_on_batches_or_restarts(
    data_dir, landing, backlog, name
):
    records = pq.read_table(Path(data_dir, "market_messages.parquet")).to_pylist()
    random.Random(0).shuffle(records)

    landing.add("market_messages", records[0::3])
    STREAMS[name](landing.stream(), backlog).finish()
    landing.add("market_messages", records[1::3])
    landing.add("market_messages", records[2::3])
    result_df = STREAMS[name](landing.stream(), backlog).finish()

    columns, expected = run_sql(load_duckdb_sql(name), data_dir)
    if "is_active" in result_df.columns:
        result_df = monitors.filter_active_alerts(result_df)
    actual_df = result_df.select(
        *(column.removeprefix("primary_") for column, _ in columns)
    )
    assert_same_rows(
        actual_df.collect(), [row for row in expected if row[0] != "1 minute"]
    )


@pytest.mark.parametrize(
    ("start", "counter"),
    [
        (layers.start_corrected_ticks, "reports"),
        (layers.start_daily_summary, "tick_count"),
        (consumers.start_latest_prices, "tick_count"),
    ],
)
@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash_at_commit(
    landing, backlog, monkeypatch, start, counter, after_commit
):
    landing.add("market_messages", [tick(1)])
    job = start(landing.stream(), backlog)
    job.finish()
    landing.add("market_messages", [tick(1), tick(1)])

    with power_cut(monkeypatch, after_commit):
        start(landing.stream(), backlog).finish()

    assert values(job.table.read(), counter) == [3 if after_commit else 1]
    assert values(start(landing.stream(), backlog).finish(), counter) == [3]


def test_backlog_stream_is_stateless_and_writes_incrementally(spark, landing, backlog):
    for batch_index in range(10):
        landing.add(
            "market_messages",
            [tick(0), *(tick(60 * (3 * batch_index + n + 1)) for n in range(3))],
        )

    job = layers.start_bars(landing.stream(), backlog, "1 minute")

    assert values(job.finish(), "tick_count") == [1] * 30 + [10]
    assert len(job.query.recentProgress) == 10 and not any(
        batch.stateOperators for batch in job.query.recentProgress
    )
    revision_counts_df = spark.read.parquet(job.table.path).groupBy("revision").count()
    assert [count for _, count in values(revision_counts_df, "revision", "count")] == [
        4
    ] * 10 + [31]


def test_long_running_stream_retains_bounded_revisions(landing, backlog, monkeypatch):
    monkeypatch.setattr(tables, "TIDY_EVERY", 2)
    for batch_index in range(8):
        landing.add("market_messages", [tick(batch_index, close=100.0 + batch_index)])

    job = consumers.start_latest_prices(landing.stream(), backlog)

    assert values(job.finish(), "latest_price", "tick_count") == [(107, 8)]
    assert len(job.table.revisions()) == 4 and job.table.last_batch() == 7


def test_live_strategy_recovers_from_crash_and_matches_backlog_signals(
    spark, landing, live, tmp_path, monkeypatch
):
    closes = [round(100 + 10 * math.sin(minute / 5), 2) for minute in range(90)]
    for start_minute in (0, 45):
        landing.add(
            "market_messages",
            [tick(60 * n, closes[n]) for n in range(start_minute, start_minute + 45)],
        )
    backlog = StreamSettings.for_backlog(str(tmp_path / "backlog"))
    expected_df = trading.start_strategy_engine(landing.stream(), backlog).finish()
    landing.add("market_messages", [tick(9000)])

    with power_cut(monkeypatch, after_commit=True, spared=7):
        trading.start_strategy_engine(landing.stream(), live).finish()
    actual_df = trading.start_strategy_engine(landing.stream(), live).finish()

    assert_same_rows(
        actual_df.drop("last_tick").collect(), expected_df.drop("last_tick").collect()
    )
    signals = values(expected_df.filter("action != 'HOLD'"), "window_start", "action")
    assert len(signals) > 3 and [action for _, action in signals[:3]] == [
        "BUY",
        "SELL",
        "BUY",
    ]
    for settings in (live, backlog):
        outbox_df = RevisionedTable.open(spark, settings.path(trading.OUTBOX)).read()
        assert (
            values(
                messages.parse_signals_with_defaults(outbox_df), "event_time", "action"
            )
            == signals
        )


def test_ticks_dropped_by_live_bars_match_late_tick_report(landing, live):
    def add_ticks(arrival_seconds, *ticks):
        return landing.add(
            "market_messages",
            [row | {"kafka_timestamp": at(arrival_seconds)} for row in ticks],
        )

    add_ticks(10, tick(5, 101.0, sequence_id=2), tick(5, 100.0, sequence_id=1))
    add_ticks(200, tick(200))
    add_ticks(210, tick(201))
    add_ticks(220, tick(30, 999.0), tick(70, 102.0))
    messages_df = add_ticks(900, tick(900))

    job = layers.start_bars(landing.stream(), live, "1 minute")

    assert values(
        job.finish(), "window_start", "open_price", "close_price", "tick_count"
    ) == [
        (at(0), 100, 101, 2),
        (at(60), 102, 102, 1),
        (at(180), 100, 100, 2),
    ]
    assert job.status()["late_rows"] == 1
    assert values(
        message_reports.late_ticks(messages.parse_timestamped_ticks(messages_df)),
        "event_time",
    ) == [at(30)]


def test_live_alerts_are_emitted_when_window_closes(landing, live):
    landing.add(
        "market_messages", [tick(0), tick(60, volume=50), tick(300, volume=151)]
    )
    landing.add("market_messages", [tick(301, 103.0, volume=0, source="TCBS")])
    start_functions = (monitors.start_volume_spikes, monitors.start_source_mismatches)
    assert all(
        start(landing.stream(), live).finish().isEmpty() for start in start_functions
    )

    landing.add("market_messages", [tick(600)])
    spikes_df, mismatches_df = (
        start(landing.stream(), live).finish() for start in start_functions
    )

    assert values(spikes_df, "window_start", "usual_volume") == [(at(300), 30)]
    assert values(mismatches_df, "window_start", "base_source", "other_source") == [
        (at(300), "SSI", "TCBS")
    ]


def test_live_volume_history_state_is_bounded(spark, landing, live):
    for start_minute in (0, 10, 20):
        minutes = range(start_minute, start_minute + 10)
        landing.add(
            "market_messages",
            [tick(60 * n, volume=99 if n % 7 == 3 else n) for n in minutes],
        )

    spikes_df = monitors.start_volume_spikes(landing.stream(), live, period=3).finish()

    assert values(spikes_df, "window_start", "usual_volume") == [
        (at(60 * n), n - 2) for n in (3, 10, 17)
    ]
    assert (
        RevisionedTable.open(spark, live.path("state/monitoring/volume_spikes"))
        .read()
        .count()
        == 3
    )


def test_backlog_alerts_are_retracted_when_later_data_invalidates_them(
    landing, backlog
):
    landing.add(
        "market_messages",
        [tick(0), tick(60, volume=99), tick(61, 110.0, source="TCBS")],
    )
    landing.add("market_messages", [tick(1, volume=90), tick(62, 110.0)])

    for start in (monitors.start_volume_spikes, monitors.start_source_mismatches):
        alerts_df = start(landing.stream(), backlog).finish()
        assert values(alerts_df, "window_start", "is_active") == [(at(60), False)]


def test_failed_messages_are_routed_to_dead_letter_queue(spark, landing, backlog):
    valid, invalid = tick(0), message("ping")
    landing.add("market_messages", [valid, invalid, valid | {"topic": "other"}])

    job = consumers.start_routing(landing.stream(), backlog)

    routed_df = job.finish()
    assert values(routed_df, "outlet") == [
        consumers.DEAD_LETTERS,
        "market_data",
        "none",
    ]
    dlq_df = spark.read.parquet(f"{job.table.path}/outlet={consumers.DEAD_LETTERS}")
    assert values(dlq_df, *messages.KAFKA_POSITION_COLUMNS) == [
        tuple(invalid[name] for name in messages.KAFKA_POSITION_COLUMNS)
    ]


def test_console_sink_outputs_parsed_ticks(landing):
    landing.add("market_messages", [tick(0), message("ping")])
    query = sinks.print_rows(messages.parse_ticks(landing.stream()))
    query.processAllAvailable()
    query.stop()
    assert sum(batch.sink.numOutputRows for batch in query.recentProgress) == 1


def test_state_partitions_apply_to_the_stream_and_not_to_the_session(
    spark, landing, live
):
    landing.add("market_messages", [tick(0)])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    job = layers.start_bars(
        landing.stream(), replace(live, state_partitions=3), "1 minute"
    )
    job.finish()

    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_all_streams_resume_after_being_stopped(landing, backlog):
    landing.add("market_messages", [tick(0), tick(61)])
    for job in layers.start_all(
        landing.stream(), replace(backlog, trigger="1 second")
    ).values():
        job.query.stop()
    landing.add("market_messages", [tick(62)])

    jobs = layers.start_all(landing.stream(), backlog)
    for job in jobs.values():
        job.finish()

    counts_by_table = {
        name: counts for name, *counts in layers.count_rows_and_messages(jobs).collect()
    }
    assert len(counts_by_table) == 8 and not any(
        job.status()["error"] for job in jobs.values()
    )
    assert {
        name: counts for name, counts in counts_by_table.items() if any(counts)
    } == {
        "market_ticks": [3, 3],
        "bars_1m": [2, 3],
        "bars_5m": [1, 3],
        "daily_summary": [1, 3],
    }


def test_stream_resumes_after_interrupted_first_offset_write(landing, backlog):
    landing.add("market_messages", [tick(0)])
    # Simulate the temporary file that an interrupted offset log write leaves behind.
    temp_offset_file = Path(
        backlog.path("checkpoints/bronze/market_ticks/offsets/.0.draft.tmp")
    )
    temp_offset_file.parent.mkdir(parents=True)
    temp_offset_file.write_text("v1")

    assert layers.start_ticks(landing.stream(), backlog).finish().count() == 1
    assert temp_offset_file.with_name("0").exists()
