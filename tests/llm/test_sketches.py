"""Test bottom-k sketch estimates against exact metrics computed from the shingle sets."""

import pytest
from xxhash import xxh64_intdigest

from candlelake.llm import sketches
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_sketch(shingle_set):
    return sorted(xxh64_intdigest(shingle, 42) >> 1 for shingle in shingle_set)[
        : sketches.K
    ]


def collect_estimates(spark, pairs):
    sketches_df = table(spark, pairs, "a string, b string").select(
        sketches.compute_sketches("a", "b").alias("both")
    )
    sketches_df = sketches_df.selectExpr("both[0] AS a", "both[1] AS b")
    metric_cols = (
        sketches.jaccard_similarity("a", "b"),
        sketches.containment("a", "b"),
        sketches.estimate_distinct_shingles("a"),
    )
    return [tuple(row) for row in sketches_df.select(*metric_cols).collect()]


def compute_exact_metrics(text_a, text_b):
    a = extract_shingles(text_a)
    b = extract_shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_edge_case_rows_match_reference(spark):
    actual = (
        add_conflicting_columns(table(spark, make_edge_case_rows()))
        .withColumn("sketch", sketches.sketch("text"))
        .collect()
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        row.sketch == reference_sketch(extract_shingles(row.text)) for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    assert table(spark, []).select(sketches.sketch("text")).collect() == []


def test_small_set_estimates_are_exact(spark):
    words = make_random_text(1, 100).split()
    pair = " ".join(words[:60]), " ".join(words[20:])
    actual = collect_estimates(
        spark, [pair, (None, " "), (None, "word"), ("word", None)]
    )
    assert actual == [
        pytest.approx(compute_exact_metrics(*pair)),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_large_set_estimates_are_within_tolerance(spark):
    words = make_random_text(2, 9000).split()
    pairs = [
        (" ".join(words[:4000]), " ".join(words[start:]))
        for start in range(0, 5000, 1000)
    ]
    for (jaccard, containment, cardinality), pair in zip(
        collect_estimates(spark, pairs), pairs
    ):
        assert (jaccard, containment) == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.15
        )
        assert cardinality == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.25)


def test_containment_is_null_when_it_cannot_be_estimated(spark):
    assert (
        collect_estimates(spark, [("just one shingle", make_random_text(3, 70_000))])[
            0
        ][1]
        is None
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = make_random_text(4, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    docs = add_conflicting_columns(
        table(spark, [*chunks, chunks[0], (2, None), (None, "a b")]), "hash"
    )
    merged_df = sketches.merge_sketches_by_group(
        docs.withColumn("sketch", sketches.sketch("text")), ["doc_id", "hash"]
    )
    full_sketch = reference_sketch(extract_shingles(" ".join(words)))
    assert dict(merged_df.drop("hash").collect()) == {
        1: full_sketch,
        2: [],
        None: reference_sketch({b"a b"}),
    }

    halves_df = table(
        spark, [(" ".join(words[:1504]), " ".join(words[1500:]))], "a string, b string"
    )
    halves_df = halves_df.select(*(sketches.sketch(name).alias(name) for name in "ab"))
    assert halves_df.select(sketches.merge("a", "b")).first()[0] == full_sketch
