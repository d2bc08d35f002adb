"""Tests for table version diffs, rollback, bucketed merges and Z-ordering."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from candlelake.operators import differences
from candlelake.plans import edits, maintenance, versions
from candlelake.queries import load_duckdb_sql, storage
from candlelake.sources.buckets import BucketedTable
from candlelake.sources.revisions import RevisionedTable
from candlelake.workspace import session_settings
from tests.comparison import assert_matches_sql
from tests.samples import at, power_cut, values

PRICE_SCHEMA = "id int, price int, updated_at timestamp_ntz, part int"


def to_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("buckets", [1, 64])
def test_snapshot_diff_can_be_applied_and_inverted(spark, buckets):
    rng = random.Random(buckets)

    def make_snapshot():
        keys = [*rng.sample(range(60), 45), 7, 7, *[None] * rng.randint(10, 30)]
        rows = [(key, rng.choice([None, 1]), rng.choice([None, 1])) for key in keys]
        return (
            spark.createDataFrame(rows, "id int, a int, b int").coalesce(2).checkpoint()
        )

    old, new = make_snapshot(), make_snapshot()
    changes = differences.diff_snapshots(old, new, ["id"], buckets).checkpoint()

    assert to_multiset(differences.apply_changes(old, changes)) == to_multiset(new)
    assert to_multiset(
        differences.apply_changes(new, differences.invert_changes(changes))
    ) == to_multiset(old)
    assert (
        changes.count()
        == (to_multiset(old) - to_multiset(new)).total()
        + (to_multiset(new) - to_multiset(old)).total()
    )
    assert set(values(changes.where("id IS NULL"), "change_type")) <= {
        "insert",
        "delete",
    }
    pre_ids, post_ids = (
        values(changes.where(f"change_type = 'update_{prefix}image'"), "id")
        for prefix in ("pre", "post")
    )
    assert pre_ids == post_ids != []


def test_only_the_buckets_of_changed_keys_are_compared(spark):
    old = spark.range(20_000).selectExpr("id", "array(id, null) AS pair")
    new = old.withColumn(
        "pair", expr("if(id % 5000 = 7, reverse(pair), pair)")
    ).repartition(3)
    assert differences.find_changed_buckets(old, new, ["id"]).count() == 4


def test_edits_support_time_travel_change_feed_and_rollback(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(n, 10 * n, at(), n // 2) for n in range(6)], PRICE_SCHEMA
    )
    table = RevisionedTable(
        spark, str(tmp_path / "prices"), initial_df.schema, ("part",)
    )
    replace(table, commit_time=at()).append(initial_df)
    source_df = spark.createDataFrame(
        [(0, 0, None, 0), (9, 90, None, 4)], PRICE_SCHEMA
    ).drop("updated_at")
    edits.merge(table, source_df, ["id"], ["price"], at(10))
    edits.update_where(table, "id < 0", {"price": "0"}, at(20))
    edits.update_where(table, "id = 1", {"price": "-1"}, at(30))
    edits.delete_where(table, "part = 1", at(40))

    assert versions.roll_back(table, at(9.9), at(50)) == 5

    assert to_multiset(table.read()) == to_multiset(initial_df) and table.folders()[
        "part=2"
    ] == ["revision=0/part=2"]
    assert values(table.read(at(39)), "id", "updated_at")[:3] == [
        (0, at(10)),
        (1, at(30)),
        (2, at()),
    ]
    assert values(
        versions.read_change_feed(table, 1, at(45), ["id"]),
        "commit_version",
        "id",
        "change_type",
    ) == [
        (1, 0, "update_postimage"),
        (1, 0, "update_preimage"),
        (1, 9, "insert"),
        (3, 1, "update_postimage"),
        (3, 1, "update_preimage"),
        (4, 2, "delete"),
        (4, 3, "delete"),
    ]
    diff_df = versions.diff_versions(table, 0, 5, ["id"])
    assert diff_df.isEmpty() and not any(
        "part=2" in file for file in diff_df.inputFiles()
    )
    with pytest.raises(ValueError):
        table.read(at(-1))


def test_bucketed_merge_shuffles_only_source_rows(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(n, n, at(), n % 2) for n in range(40)] + [(None, 1, at(), None)], PRICE_SCHEMA
    )
    table = BucketedTable(
        spark,
        str(tmp_path / "prices"),
        initial_df.schema,
        ("part",),
        bucket_by=("id",),
        buckets=3,
    )
    table.append(table.gathered(initial_df))
    source_df = spark.createDataFrame(
        [(2, 7, None, 0), (2, 8, None, 0), (50, 9, None, 0), (None, 1, None, None)],
        PRICE_SCHEMA,
    )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            edits.build_merged_partitions(table, source_df, ["id"], ["price"])
            ._jdf.queryExecution()
            .executedPlan()
        )
    nodes = [plan.apply(i) for i in range(len(plan.numberedTreeString().splitlines()))]
    shuffles = [node.toString() for node in nodes if node.nodeName() == "Exchange"]
    assert (
        "Bucketed: true" in plan.toString()
        and shuffles
        and not any("FileScan" in node for node in shuffles)
    )

    assert edits.merge(table, source_df, ["id"], ["price"], at(10)) == edits.EditReport(
        43, inserted=2, updated=1
    )
    assert edits.merge(
        table, source_df.limit(3), ["id"], ["price"], at(20)
    ) == edits.EditReport(43, updated=2)
    changed_df = (
        RevisionedTable.open(spark, table.path).read().where("second(updated_at) > 0")
    )
    assert values(changed_df, "id", "price", "updated_at") == [
        (None, 1, at(10)),
        (2, 8, at(20)),
        (50, 9, at(20)),
    ]
    with pytest.raises(ValueError, match="buckets"):
        replace(table, buckets=4).read()


def mean_file_overlap_depth(day_pdf, column: str) -> float:
    """Return the mean, over one day's rows, of the number of files whose min/max strictly enclose the row's value."""
    non_null = day_pdf.dropna(subset=column)
    bounds = (
        non_null.groupby("data_file")[column]
        .agg(["min", "max"])
        .itertuples(index=False)
    )
    return sum(
        ((non_null[column] > low) & (non_null[column] < high)).sum()
        for low, high in bounds
    ) / len(day_pdf)


def test_zorder_preserves_sample_points_and_clusters_on_both_columns(spark, data_dir):
    zordered_df = storage.zorder_table(spark, data_dir)
    points = zordered_df.drop("data_file")
    assert_matches_sql(
        points,
        f"SELECT {', '.join(points.columns)} FROM ({load_duckdb_sql('landed_points')})",
        data_dir,
    )
    pdf = (
        zordered_df.withColumn("day", expr("string(date(data_timestamp))"))
        .fillna("none", "day")
        .toPandas()
    )
    assert pdf.groupby("data_file")["day"].nunique().max() == 1
    large_partitions = [
        day_pdf for _, day_pdf in pdf.groupby("day") if len(day_pdf) >= 400
    ]
    assert large_partitions and pdf.groupby("day")["data_file"].nunique().max() == 10
    for day_pdf in large_partitions:
        assert (
            day_pdf["data_file"].nunique() == 10
            and day_pdf["data_file"].value_counts().max() <= len(day_pdf) / 5
        )
        assert (
            max(
                mean_file_overlap_depth(day_pdf, "symbol"),
                mean_file_overlap_depth(day_pdf, "data_timestamp"),
            )
            <= 7
        )


def test_zorder_reduces_second_column_overlap_and_splits_duplicates_evenly(
    spark, tmp_path, monkeypatch
):
    uniform_df = spark.range(40_000).selectExpr(
        "nullif(string(id % 97), '5') AS name", "hash(id) AS time", "0 AS part"
    )
    df = uniform_df.union(
        spark.range(9_000).selectExpr("'same'", "1", "if(id < 5, null, 1)")
    )
    table = RevisionedTable(spark, str(tmp_path / "points"), df.schema, ("part",))
    table.append(df.repartitionByRange(20, "part", "name", "time"))
    with power_cut(monkeypatch, after_commit=False):
        maintenance.zorder(table, ["name", "time"], max_files=16, partitions=["part=1"])
    assert table.newest() == 0

    report = maintenance.zorder(
        table, ["name", "time"], max_files=16, partitions=["part=0"]
    )
    full_table_report = maintenance.zorder(table, ["name", "time"], max_files=16)

    assert (
        to_multiset(table.read()) == to_multiset(df)
        and full_table_report.files_after == table.files().count() == 33
    )
    assert (
        report.met_before["time"] > 12
        and report.met_after["time"] < 0.7 * report.met_before["time"]
    )
    row_counts = values(table.files().where("part = 1"), "row_count")
    assert len(row_counts) == 16 and row_counts[-1] < 1.2 * row_counts[0]


def test_diff_snapshots_handles_many_renamed_columns(spark, tmp_path):
    spark.range(3).selectExpr(
        "id", *(f"id + {n} AS raw_{n}" for n in range(24))
    ).write.parquet(str(tmp_path / "wide"))
    renamed_df = spark.read.parquet(str(tmp_path / "wide")).toDF(
        "key", *(f"value_{n}" for n in range(24))
    )

    changes = differences.diff_snapshots(
        renamed_df.where("key < 2"), renamed_df.where("key > 0"), ["key"]
    )

    assert values(changes, "key", "change_type") == [(0, "delete"), (2, "insert")]
