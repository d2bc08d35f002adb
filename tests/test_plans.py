"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from candlelake import layouts, queries, workspace
from candlelake.functions.rolling import DAILY, with_steps
from candlelake.functions.times import date_range_filter
from candlelake.operators import messages
from candlelake.operators.bronze import to_bronze
from candlelake.operators.cleansing import clean_bars, clean_points
from candlelake.operators.gold import compute_symbol_metrics, windowed_formulas
from candlelake.operators.silver import build_daily_silver
from candlelake.plans.refinement import CompanyReferenceData, backfill_silver
from candlelake.sources import vendor_bars
from tests.samples import RUN_TIME, at, make_market_point


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_all_indicators_share_one_shuffle_and_one_sort(landing, capsys):
    plan = get_query_plan(
        with_steps(clean_bars(landing.add("daily_prices")), *windowed_formulas(DAILY)),
        capsys,
    )
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        3,
    )


def test_gold_shuffles_history_once(landing, capsys):
    silver_df = build_daily_silver(landing.add("daily_prices"), landing.add("listings"))
    plan = get_query_plan(compute_symbol_metrics(silver_df, since=at().date()), capsys)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["symbol"]
        and plan.count("Sort ") == 1
    )


def test_bronze_day_query_prunes_partitions(spark, small_data_dir, capsys):
    plan = get_query_plan(
        queries.discover_queries()["scan_bronze_day"](spark, small_data_dir),
        capsys,
        "formatted",
    )
    assert re.search(r"PartitionFilters: \[.*make_date", plan)


def test_partial_deduplication_runs_before_shuffle(landing, capsys):
    plan = get_query_plan(clean_points(landing.add("market_points")), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_messages_are_parsed_once_with_topic_filter_pushdown(landing, capsys):
    plan = get_query_plan(
        messages.parse_timestamped_ticks(landing.add("market_messages")),
        capsys,
        "formatted",
    )
    assert (
        len(re.findall(r"from_json\(.*payload#", plan)) == 1
        and "EqualTo(topic," in plan
    )


def test_vendor_bars_are_parsed_without_shuffle(spark, small_data_dir, capsys):
    payloads_df = spark.read.parquet(f"{small_data_dir}/feed_payloads.parquet")
    plan = get_query_plan(vendor_bars.parse_all_vendor_bars(payloads_df), capsys)
    assert len(re.findall(r"from_json\(.*body#", plan)) == 3 and "Exchange" not in plan


def test_date_range_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, landing, tmp_path, capsys
):
    bronze_table = layouts.BRONZE.at(spark, str(tmp_path / "bronze"))
    bronze_table.append(to_bronze(landing.add("market_points", [make_market_point()])))
    reference_data = CompanyReferenceData(landing.add("listings"))
    silver_table = backfill_silver(
        bronze_table.read(), reference_data, str(tmp_path / "silver"), RUN_TIME
    ).table

    for table, column in (
        (bronze_table, "data_timestamp"),
        (silver_table, "timestamp"),
    ):
        plan = get_query_plan(
            table.read().filter(date_range_filter(column, at().date(), at().date())),
            capsys,
            "formatted",
        )
        assert (
            re.search(r"PartitionFilters: \[.*make_date", plan)
            and f"LessThan({column}," in plan
        )


@pytest.mark.parametrize(
    "name",
    [
        "limit_breaches",
        "price_limit_breaches",
        "signal_outcomes",
        "stop_loss_triggers",
        "adjust_prices",
        "portfolio_tail_risk",
        "constraint_audit",
        "source_scorecard",
        "gold_summary",
        "pairs_signals",
    ],
)
def test_range_and_wildcard_matches_use_only_equi_joins(
    spark, small_data_dir, capsys, name
):
    plan = get_query_plan(
        queries.discover_queries()[name](spark, small_data_dir), capsys
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_broadcasts_only_within_row_and_byte_limits(spark, capsys, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 3)
    small_plan, large_plan = (
        get_query_plan(
            workspace.broadcast_if_small(spark.range(size)), capsys, "extended"
        )
        for size in (3, 4)
    )
    assert "broadcast" in small_plan and "broadcast" not in large_plan
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 100)
    wide_df = workspace.broadcast_if_small(
        spark.range(1).selectExpr("space(101) AS text")
    )
    assert "broadcast" not in get_query_plan(wide_df, capsys, "extended")


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    workspace.materialize(spark.range(1))
    assert workspace.new_temp_path(spark, "table").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_join_above_broadcast_limit_falls_back_to_shuffled_hash_then_sort_merge(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 3)
    with workspace.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_dfs = (
            spark.range(99).join(
                workspace.broadcast_if_small(spark.range(size)), "id", "left"
            )
            for size in (12, 13)
        )
        at_limit_plan, over_limit_plan = (
            get_query_plan(joined_df, capsys) for joined_df in joined_dfs
        )
    assert (
        "ShuffledHashJoin" in at_limit_plan
        and "Sort" not in at_limit_plan
        and "SortMergeJoin" in over_limit_plan
    )
