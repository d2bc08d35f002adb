"""Test shard assignment against sequential placement on a consistent hash ring."""

import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from candlelake.llm.corpus import load
from candlelake.llm.queries import balanced_shards
from candlelake.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        set(shard_sizes) == set(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (s, slot) for s in shard_sizes for slot in range(shard_sizes[s])
    }


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_overflow_goes_to_next_ring_node_with_capacity(spark, slack):
    df = spark.range(2000).select(
        col("id").alias("doc_id"), xxhash64("id").alias("position")
    )
    positions, node_shards = zip(*build_hash_ring(7, virtual_nodes=3))
    capacities = compute_shard_capacities(2000, 7, slack)
    shard_sizes = Counter()
    n_overflowed = 0
    actual = assign_shards(df, 7, slack=slack, virtual_nodes=3).collect()
    for row in sorted(actual, key=lambda row: row.position):
        node = primary_node = bisect_right(positions, row.position)
        while (
            shard_sizes[shard := node_shards[node % len(node_shards)]]
            == capacities[shard]
        ):
            node += 1
        assert (row.shard, row.slot) == (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
        n_overflowed += node != primary_node
    assert (
        len(actual) == 2000
        and n_overflowed
        and max(shard_sizes.values()) <= (1 + slack) * 2000 / 7 + 1
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(30_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, n).select("doc_id", "shard").collect()) for n in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 30_000 / 17


def test_full_corpus_shards_are_balanced_and_checksums_match(spark, data_dir):
    actual = balanced_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(actual, 16)
    texts = [
        (row.doc_id, row.text.encode())
        for row in load(spark, data_dir, "documents").collect()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)


def test_handles_edge_case_rows_and_skewed_keys(spark, tmp_path):
    rows = make_edge_case_rows() + [(9, "again")] * 200 + [(None, "no id")] * 100
    sharded_df = assign_shards(
        add_conflicting_columns(table(spark, rows), "shard", "position"), 5
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 5)
    assert_conflicting_columns_preserved(actual)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(table(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)
