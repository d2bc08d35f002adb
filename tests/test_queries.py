"""Tests for the built-in queries on the sample tables, against reference SQL or their documented error bounds."""

import gzip
import json
import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from candlelake import market, queries, schemas
from candlelake.queries import (
    analytics,
    data_quality,
    load_duckdb_sql,
    lake,
    messaging,
    storage,
    streams,
)
from candlelake.schemas import BAR_VALUES
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.samples import at, make_market_point

QUERIES = queries.discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if queries.has_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_duckdb_sql(name), data_dir)


@pytest.mark.parametrize(
    ("query", "sql", "data_keys"),
    [
        (
            messaging.publish_ticks,
            "published_ticks",
            ("close_price", "volume", "value"),
        ),
        (messaging.replay_history, "replayed_ticks", ("close_price", "volume")),
        (messaging.publish_bars_signals_risk, "published_records", ()),
    ],
)
def test_published_messages_round_trip(spark, data_dir, query, sql, data_keys):
    published_df = query(spark, data_dir)
    assert_matches_sql(published_df.drop("payload"), load_duckdb_sql(sql), data_dir)
    for row in published_df.collect():
        payload = json.loads(row.payload)
        assert set(payload) == {
            "source",
            "symbol",
            "timestamp",
            "message_type",
            "sequence_id",
            "data",
        }
        assert payload["sequence_id"] > 0
        assert all(payload["data"][key] == row[key] for key in data_keys)


def test_json_folders_preserve_all_points_and_raw_records(spark, data_dir):
    bronze_df = lake.bronze_json_folders(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("raw_data", "market_type"),
        load_duckdb_sql("bronze_records"),
        data_dir,
    )
    for row in bronze_df.collect():
        raw_record = json.loads(row.raw_data)
        assert row.market_type == "EQUITY"
        assert all(raw_record[key] == row[key] for key in ("symbol", *BAR_VALUES))


def test_signal_and_risk_records_round_trip_through_topics(spark, data_dir):
    received_df = messaging.signal_risk_round_trip(spark, data_dir)
    assert_matches_sql(
        received_df.drop("payload"), load_duckdb_sql("received_records"), data_dir
    )
    for row in received_df.filter(received_df.topic == market.RISK_TOPIC).collect():
        has_metric = row.risk_metric is not None and row.current_value is not None
        metrics = json.loads(row.payload)["data"].get("metrics")
        assert metrics == ({row.risk_metric: row.current_value} if has_metric else None)


def test_table_stats_match_stored_tables(spark, small_data_dir):
    stats = {
        row.table_name: row
        for row in storage.table_stats(spark, small_data_dir).collect()
    }
    expected_count = run_sql(
        f"SELECT sum(records_written) FROM ({load_duckdb_sql('ingest_bronze')})",
        small_data_dir,
    )[1][0][0]
    assert (stats["bronze"].row_count, stats["bronze"].partition_columns) == (
        expected_count,
        "year,month,day",
    )
    assert f"struct<{stats['bronze'].fields}>" == schemas.BRONZE.simpleString()
    assert (
        stats["daily_prices"].latest_version,
        stats["daily_prices"].partition_columns,
    ) == (0, "year,month")
    assert stats["daily_prices"].committed_at <= stats["bronze"].committed_at


def test_tick_stream_ingests_only_valid_ticks(spark, data_dir):
    ticks_df = streams.stream_ticks_to_bronze(spark, data_dir)
    assert_matches_sql(
        ticks_df.drop("ingestion_time"), load_duckdb_sql("valid_ticks"), data_dir
    )
    assert ticks_df.filter("ingestion_time IS NULL").isEmpty()


def test_streamed_risk_events_preserve_json_details(spark, data_dir):
    def parse_details(rows):
        return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows]

    expected = run_sql(load_duckdb_sql("risk_messages"), data_dir)[1]
    assert_same_rows(
        parse_details(streams.stream_risk_events(spark, data_dir).collect()),
        parse_details(expected),
    )


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT symbol, list_sort(list((ask_price - bid_price) / close_price))
        FROM ({load_duckdb_sql("landed_points")})
        WHERE is_valid AND symbol IS NOT NULL AND close_price > 0 AND bid_price > 0 AND ask_price >= bid_price
        GROUP BY symbol
    """
    spreads_by_symbol = dict(run_sql(sql, data_dir)[1])
    estimates = analytics.approx_spread_quantiles(spark, data_dir).collect()
    assert {row.symbol: row.quotes for row in estimates} == {
        name: len(spreads) for name, spreads in spreads_by_symbol.items()
    }
    for symbol, count, *quantiles in estimates:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * count) - 1
            max_rank = math.ceil((q + 0.005) * count)
            assert (
                spreads_by_symbol[symbol][max(min_rank, 0)]
                <= estimate
                <= spreads_by_symbol[symbol][min(max_rank, count - 1)]
            )


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT source, data_timestamp::DATE AS day, count(*), count(DISTINCT symbol),
               count(DISTINCT (symbol, data_timestamp))
        FROM market_points
        WHERE source IS NOT NULL AND symbol IS NOT NULL AND data_timestamp IS NOT NULL
        GROUP BY ROLLUP (source, day)
    """
    exact_counts = {row[:2]: row[2:] for row in run_sql(sql, data_dir)[1]}
    estimates = {
        row[:2]: row[2:]
        for row in analytics.approx_feed_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimates[group_key][0] == row_count
        assert list(estimates[group_key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_strict_scores_also_count_informational_rule_failures(spark, data_dir):
    def count_affected_records(suite: str) -> int:
        return run_sql(
            f"SELECT sum(affected_records) FROM ({load_duckdb_sql(suite)})", data_dir
        )[1][0][0]

    def count_rows(sql: str) -> int:
        return len(run_sql(sql, data_dir)[1])

    breach_count = count_rows(
        f"FROM market_points SEMI JOIN ({load_duckdb_sql('price_limit_breaches')}) USING (point_id)"
    )
    source_mismatch_count = count_rows(
        f"FROM ({load_duckdb_sql('reconcile_sources')}) SEMI JOIN daily_prices USING (symbol, trade_date) "
        "WHERE source_consensus < 1"
    )
    scores_by_layer = {
        row.layer: row
        for row in data_quality.dq_strict_scores(spark, data_dir).collect()
    }
    assert (
        scores_by_layer["bronze"].affected_records
        == count_affected_records("dq_bronze_suite") + breach_count
    )
    assert (
        scores_by_layer["silver"].affected_records
        == count_affected_records("dq_silver_suite") + source_mismatch_count
    )
    assert (
        scores_by_layer["gold"].listed_rules,
        scores_by_layer["gold"].quality_score,
    ) == (9, 1.0)


def test_json_folders_are_compressed(spark, landing):
    landing.add(
        "market_points", [make_market_point("AAA", at(second)) for second in range(200)]
    )

    files = [
        Path(urlparse(path).path)
        for path in lake.bronze_json_folders(spark, landing.folder).inputFiles()
    ]

    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert [json.loads(line)["symbol"] for line in lines] == ["AAA"] * 200
    assert 5 * sum(file.stat().st_size for file in files) < sum(map(len, lines))
