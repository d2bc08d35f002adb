"""Tests for table DML, time travel and maintenance, including partial write failures."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_sub, desc, expr, lit

from candlelake import layouts
from candlelake.operators.history import ChangeLog
from candlelake.operators.inventory import DatedTable
from candlelake.plans import catalogue, edits, extraction, maintenance
from candlelake.plans.edits import EditReport
from candlelake.sources import csv_bars, filesystem
from candlelake.sources.landing import load
from candlelake.sources.revisions import RevisionedTable
from candlelake.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.samples import RUN_TIME, bars, power_cut, values

ROWS = [("a", 1, 10, 5), ("b", 1, None, 6), ("c", 2, 30, 40), ("d", None, 7, 7)]
SCHEMA = "name string, month int, high int, low int"


@pytest.fixture
def table(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    revisioned_table = RevisionedTable(
        spark, str(tmp_path / "table"), df.schema, ("month",)
    )
    revisioned_table.append(df)
    return revisioned_table


def collect_rows(df):
    return values(df, "name", "month", "high", "low")


def numbers(table):
    return [revision.number for revision in table.revisions()]


def test_delete_keeps_rows_with_null_predicate_and_can_empty_a_partition(table):
    assert edits.delete_where(table, "high > 8") == EditReport(table_rows=2, deleted=2)
    assert edits.delete_where(table, "high > 8") == EditReport(table_rows=2)
    assert collect_rows(table.read()) == [ROWS[1], ROWS[3]]
    assert edits.delete_where(table, "true") == EditReport(table_rows=0, deleted=2)
    assert collect_rows(table.read(revision=0)) == ROWS


def test_update_uses_original_values_and_rewrites_only_affected_partitions(
    spark, table
):
    swap_assignments = {"high": "low", "low": "high"}
    assert edits.update_where(table, "high < low", swap_assignments) == EditReport(
        table_rows=4, updated=1
    )
    assert edits.update_where(table, "high < low", swap_assignments) == EditReport(
        table_rows=4
    )
    assert collect_rows(table.read())[2] == ("c", 2, 40, 30)
    assert filesystem.matching(spark, table.path, "revision=1/month=*") == [
        "revision=1/month=2"
    ]


def test_update_can_move_rows_between_partitions(table):
    edits.update_where(table, "name = 'c'", {"month": "1"})
    assert collect_rows(table.read()) == [ROWS[0], ROWS[1], ("c", 1, 30, 40), ROWS[3]]


def test_merge_deduplicates_source_and_never_matches_null_keys(spark, table):
    source_rows = [
        ("a", 1, None, 1),
        ("a", 1, 99, 0),
        ("e", 3, 1, 1),
        ("d", None, 8, 8),
        ("d", None, 9, 9),
    ]

    report = edits.merge(
        table, spark.createDataFrame(source_rows, SCHEMA), ["name", "month"], ["low"]
    )

    assert report == EditReport(table_rows=7, inserted=3, updated=1)
    assert values(table.read_with_actions(), "name", "high", "action") == [
        ("a", None, "updated"),
        ("b", None, "kept"),
        ("c", 30, "kept"),
        ("d", 7, "kept"),
        ("d", 8, "inserted"),
        ("d", 9, "inserted"),
        ("e", 1, "inserted"),
    ]


def test_append_preserves_existing_partition_rows(spark, table):
    assert table.append(spark.createDataFrame([("e", 1, 0, 0)], SCHEMA)) == 1
    assert collect_rows(table.read()) == [*ROWS, ("e", 1, 0, 0)]


def test_uncommitted_revision_is_not_visible(table, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "create_marker", raise_interrupt)
        edits.update_where(table, "true", {"low": "0"})

    assert collect_rows(table.read()) == ROWS
    edits.delete_where(table, "name = 'a'")
    assert (numbers(table), collect_rows(table.read())) == ([0, 2], ROWS[1:])
    with pytest.raises(ValueError):
        table.read(revision=1)


def test_failed_overwrite_raises_and_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "low", expr("if(name = 'd', raise_error('disk full'), 0)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_partitions(failing_df)

    assert collect_rows(table.read()) == ROWS


def test_compaction_interrupted_during_commit_loses_no_data(spark, table, monkeypatch):
    table.append(spark.createDataFrame(ROWS, SCHEMA))
    layout = replace(layouts.SILVER, cluster_by=("name",))
    rows_before = collect_rows(table.read())

    with power_cut(monkeypatch, after_commit=False):
        maintenance.compact(table, layout)

    assert collect_rows(table.read()) == rows_before
    assert (
        maintenance.compact(table, layout) == 3
        and collect_rows(table.read()) == rows_before
    )


def test_describe_versions_requires_only_table_path(spark, table, tmp_path):
    evolved_df = (
        table.read()
        .filter("low > 5")
        .selectExpr("name", "month", "string(high) AS high", "1 AS note")
    )
    replace(table, schema=evolved_df.schema).replace_all(evolved_df)

    first, second = (
        catalogue.describe_versions(spark, {"t": table.path})
        .orderBy("table_version")
        .collect()
    )

    assert (first.row_count, first.is_latest, first.schema_changed) == (4, False, False)
    assert (second.row_count, second.is_latest, second.partition_columns) == (
        3,
        True,
        "month",
    )
    assert second.fields == "name:string,month:int,high:string,note:int"
    assert (second.added_fields, second.removed_fields) == ("high,note", "high,low")
    assert first.committed_at <= second.committed_at
    with pytest.raises(FileNotFoundError):
        catalogue.describe_versions(spark, {"t": str(tmp_path)})


def test_compaction_commits_one_new_revision(spark, table):
    table.append(spark.createDataFrame(ROWS * 3, SCHEMA).repartition(3))
    rows_before = collect_rows(table.read())

    assert (
        maintenance.compact(table, replace(layouts.SILVER, cluster_by=("name",))) == 3
    )

    assert (
        collect_rows(table.read()) == rows_before
        and len(table.read().inputFiles()) == 3
    )
    assert numbers(table) == [0, 1, 2] and len(table.superseded()) == 6


def test_compaction_clusters_rows_into_fewer_files_and_preserves_data(spark, tmp_path):
    df = spark.range(0, 40_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 50)) AS symbol",
        "xxhash64(id) AS moment",
        "int(id % 100 = 0) AS day",
    )
    revisioned_table = RevisionedTable(
        spark, str(tmp_path / "plain"), df.schema, ("day",)
    )
    revisioned_table.append(df)
    layout = replace(layouts.BRONZE, cluster_by=("symbol", "moment"), file_mb=0.1)

    assert maintenance.compact(revisioned_table, layout) == 2
    assert maintenance.compact(revisioned_table, layout) == 0

    assert_same_rows(revisioned_table.read().collect(), df.collect())
    for partition, allowed_file_counts in (("day=0", range(2, 6)), ("day=1", [1])):
        files = (tmp_path / "plain" / "revision=1" / partition).glob("*.parquet")
        rows_by_file = sorted(
            list(zip(*pq.ParquetFile(file).read().to_pydict().values()))
            for file in files
        )
        rows_in_file_order = [row for file_rows in rows_by_file for row in file_rows]
        assert len(
            rows_by_file
        ) in allowed_file_counts and rows_in_file_order == sorted(rows_in_file_order)


def test_retention_splits_rows_by_age(spark, tmp_path):
    today = date(2025, 1, 1)
    df = spark.createDataFrame([(age,) for age in (None, -1, 7, 8, 30, 31)], "age int")
    source = DatedTable("points", df, date_sub(lit(today), "age"), layouts.BRONZE)
    live_path = str(tmp_path / "live")
    archive_path = str(tmp_path / "archive")

    assert maintenance.apply_retention(source, today, live_path, archive_path) == {
        "hot": 3,
        "cold": 2,
    }

    assert values(spark.read.parquet(live_path), "age") == [None, -1, 7]
    assert values(spark.read.parquet(archive_path), "age") == [8, 30]
    with pytest.raises(FileExistsError):
        maintenance.apply_retention(source, today, live_path, archive_path)


@pytest.mark.parametrize("target", [20, datetime(2024, 12, 5)])
def test_restore_commits_earlier_snapshot_as_new_version(
    spark, small_data_dir, tmp_path, target
):
    commits_df = load(spark, small_data_dir, "price_commits")
    history_table = Table(spark, str(tmp_path / "history"), commits_df.schema)
    history_table.append(commits_df)
    log_before = ChangeLog(commits_df)
    latest_version = log_before.version_at()

    edits.restore(history_table, target, RUN_TIME)

    log_after = ChangeLog(history_table.read())
    expected_df = (
        log_before.at_time(target)
        if isinstance(target, datetime)
        else log_before.at_version(target)
    )
    restored_df = log_after.at_version(latest_version + 1)
    assert_same_rows(
        restored_df.drop("commit_version").collect(),
        expected_df.drop("commit_version").collect(),
    )
    assert_same_rows(
        log_after.at_version(latest_version).collect(),
        log_before.at_version(latest_version).collect(),
    )


def test_replaying_change_feed_reproduces_snapshot(spark, small_data_dir):
    log = ChangeLog(load(spark, small_data_dir, "price_commits"))
    state = {row[:2]: row[2:5] for row in log.at_version(9).collect()}

    for change in (
        log.changes(10, 30).orderBy("commit_version", desc("change_type")).collect()
    ):
        key, image = change[3:5], change[5:]
        if change.change_type in ("update_preimage", "delete"):
            assert state.pop(key) == image
        else:
            assert state.setdefault(key, image) is image

    assert state == {row[:2]: row[2:5] for row in log.at_version(30).collect()}


def test_filling_nulls_does_not_change_schema(spark, table):
    edits.update_where(table, "high IS NULL", {"high": "5"})
    assert catalogue.diff_schema_versions(spark, table.path, 0, 1) == ([], [])


def test_csv_export_preserves_edge_case_symbols_and_nulls(landing, tmp_path):
    symbols = ["", " AAA ", 'A,"B"', "A\nB", "A\\", "aaa", "AAA", "ĐA/A", "_A"]
    prices = [
        bar for symbol in symbols for bar in bars(symbol, [1_234.5], low_price=None)
    ]

    audit_df = extraction.export_csv(
        landing.add("daily_prices", prices), str(tmp_path / "export")
    )

    assert values(audit_df, "symbol", "max_price", "has_nulls") == [
        (s, 1_234.5, True) for s in sorted(symbols)
    ]


def test_csv_read_raises_on_missing_required_column(spark, tmp_path):
    header = ",".join(name for name in csv_bars.SCHEMA.names if name != "volume")
    (tmp_path / "bars.csv").write_text(f"{header}\nAAA,2024-01-01 00:00:00,1,1,1,1,1\n")
    with pytest.raises(Exception, match="CSV header"):
        csv_bars.read(spark, str(tmp_path)).select("symbol").collect()
