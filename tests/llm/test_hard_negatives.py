"""Tests for hard-negative mining, checked against brute-force pairwise scoring. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlelake.llm import segment_search
from candlelake.llm.hard_negatives import mine_hard_negatives
from tests.llm.samples import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = sorted(
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id = {vec_id: (label, vector) for vec_id, label, vector in reversed(valid_rows)}
    triples = []
    for anchor in (vec_id for vec_id in by_id if vec_id % anchor_stride == 0):
        label, vector = by_id[anchor]
        scores = {
            candidate: sum(a * b for a, b in zip(vector, by_id[candidate][1]))
            for candidate in by_id
            if candidate != anchor
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if by_id[candidate][0] == label
        ][:5]:
            in_band = (
                candidate
                for candidate in ranked
                if 50 * scores[positive]
                <= 100 * scores[candidate]
                <= 95 * scores[positive]
            )
            for rank, negative in enumerate(
                [candidate for candidate in in_band if by_id[candidate][0] != label][
                    :3
                ],
                start=1,
            ):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def collect_mined_triples(embeddings, anchor_stride: int, **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings, col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("tile_rows", [10_000, 70])
def test_matches_reference_on_random_vectors_with_duplicates(spark, tile_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (600, 21))
    vectors[rng.random(600) < 1 / 3] = vectors[0]
    rows = [
        (index - 50, vector.tolist(), "aabc"[rng.integers(4)])
        for index, vector in enumerate(vectors)
    ]
    expected = reference_triples(rows, 4)
    assert len(expected) > 1_000
    assert (
        collect_mined_triples(
            spark.createDataFrame(rows, SCHEMA), 4, tile_rows=tile_rows
        )
        == expected
    )


@pytest.mark.parametrize("step", [1 / 256, 1e6])
def test_handles_ties_band_boundaries_and_scores_beyond_double_precision(spark, step):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (200, 3)) * step + rng.integers(0, 2, (200, 3)) / 256
    rows = [
        (index, vector.tolist(), str(index % 41))
        for index, vector in enumerate(vectors)
    ]
    assert collect_mined_triples(
        spark.createDataFrame(rows, SCHEMA), 2
    ) == reference_triples(rows, 2)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (0, [1.0, 1.0], "a"),
        (0, [1.0, 1.0], "a"),
        (1, [1.0, 0.9], "a"),
        (1, [9.0, 9.0], "b"),
        (2, [1.0], "b"),
        (3, [0.7] * 5_000, "b"),
        (4, [], "a"),
        (5, [], "b"),
        (6, None, "a"),
        (7, [0.8, 0.8], None),
        (8, [0.8, None], "b"),
        (9, [math.nan, 1.0], "b"),
        (10, [-math.inf, 1.0], "a"),
        (None, [0.8, 0.8], "b"),
        (12, [-1.0, -1.0], "a"),
        (14, [0.6, 0.6], "alone"),
    ]
    embeddings = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "is_anchor", "score", "x", "pool"
    )
    assert collect_mined_triples(embeddings, 2) == reference_triples(rows, 2) != []
    assert (
        collect_mined_triples(embeddings.limit(0), 2)
        == collect_mined_triples(embeddings.filter("vec_id % 2 = 1"), 2)
        == []
    )


def test_score_bounds_hold_and_tighten_at_each_level():
    values = np.random.default_rng(3).integers(-(10**6), 10**6, (80, 48))
    values[:10] = values[:10, :1]
    segment_stats = segment_search.compute_segment_stats(values)
    scores = values @ values.T
    bounds = [
        segment_search.score_bounds(segment_stats, segment_stats, 48, level)
        for level in range(3)
    ]
    assert all(
        (lower <= scores).all() and (scores <= upper).all() for lower, upper in bounds
    )
    widths = [np.mean(upper - lower) for lower, upper in bounds]
    assert widths == sorted(widths, reverse=True)


def test_prunes_most_pairs_of_smooth_vectors():
    values = np.random.default_rng(4).integers(-9, 10, (4_000, 64)).cumsum(axis=1)
    vectors = segment_search.Vectors(
        np.arange(4_000),
        np.zeros(4_000),
        values,
        segment_search.compute_segment_stats(values),
    )
    max_scores = np.full((50, 1), segment_search.MAX_SCORE)
    result = segment_search.find_top_k_per_band(
        vectors.part(slice(50)), -max_scores, max_scores, vectors, 5, same_label=True
    )
    assert len(result.rows) == 250 and result.n_scored < 0.05 * 50 * 4_000


def test_raises_when_scores_would_overflow_long():
    with pytest.raises(OverflowError):
        segment_search.compute_segment_stats(np.full((1, 16), 2**30))
