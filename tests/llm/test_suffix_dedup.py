"""Test substring deduplication against a brute-force count of sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from candlelake.llm import suffix_dedup
from candlelake.llm.corpus import load
from candlelake.llm.queries import repeated_strings
from candlelake.llm.suffix_dedup import remove_repeated_strings, find_repeated_passages
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)


def reference_suffix_dedup(rows, depth):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[start : start + depth]) for start in range(len(text) - depth + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        removal_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + depth] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removal_mask].tobytes()


def reference_repeated_word_counts(rows):
    word_lists = [(text or "").encode().split() for _, text in rows]
    window_hashes = [
        [hash(tuple(words[start : start + 51])) for start in range(len(words) - 50)]
        for words in word_lists
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    return [
        len(
            {
                start + n
                for start, window_hash in enumerate(doc_hashes)
                if counts[window_hash] > 1
                for n in range(51)
            }
        )
        for doc_hashes in window_hashes
    ]


def assert_matches_reference(docs, rows, depth):
    result_rows = remove_repeated_strings(docs, depth).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(reference_suffix_dedup(rows, depth))
    return result_rows


def test_full_corpus_matches_reference(spark, small_data_dir):
    rows = load(spark, small_data_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for (doc_id, spans, retained_bytes), n_words in zip(
        reference_suffix_dedup(rows, 400), reference_repeated_word_counts(rows)
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                n_removed + len(retained_bytes),
                n_removed,
                len(spans),
                digest,
                n_words,
                n_words > 0,
            )
        )
    assert sorted(
        map(tuple, repeated_strings(spark, small_data_dir).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows_and_lengths_at_threshold(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=2000))
    substrings_by_length = {
        399: letters[:399],
        400: letters[500:900],
        401: letters[1000:1401],
    }
    rows = make_edge_case_rows() + [
        (n + 1000 * k, f"{k}{text}{k}")
        for n, text in substrings_by_length.items()
        for k in (1, 2)
    ]
    rows += [
        (20, "z" * 400),
        (21, "y" * 401),
        (22, "é " * 3000),
        (23, letters[1500:1700]),
        (24, letters[1700:]),
    ]
    rows += [
        (25, letters[1500:]),
        (26, f"è{make_random_text(1, 99)}ü"),
        (27, f"Ĩ{make_random_text(1, 99)}ö"),
        (28, rows[4][1][250_000:]),
    ]
    actual = assert_matches_reference(
        add_conflicting_columns(table(spark, rows), "kept"), rows, 400
    )
    assert_conflicting_columns_preserved(actual)
    spans = {row.doc_id: list(map(tuple, row.removed_spans)) for row in actual}
    assert [spans[n] for n in (1399, 1400, 20, 21, 25)] == [
        [],
        [(1, 401)],
        [],
        [(0, 401)],
        [],
    ]


@pytest.mark.parametrize("depth, sample_runs", [(32, 200_000), (45, 32)])
def test_near_duplicates_over_small_alphabet_match_reference(
    spark, monkeypatch, depth, sample_runs
):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_BUCKET", 40)
    monkeypatch.setattr(suffix_dedup, "MAX_SAMPLE_RUNS", sample_runs)
    rng = random.Random(depth)
    texts = ["".join(rng.choices("ab", k=300)), "abc" * 60]
    for _ in range(600):
        letters = list(rng.choice(texts[:20] + texts[-5:])[rng.randrange(20) :])
        for _ in range(rng.randrange(9)):
            letters.insert(
                rng.randrange(len(letters) + 1), rng.choice(["a", "b", "ab" * 9])
            )
        texts.append("".join(letters))
    rows = list(enumerate(texts))
    assert_matches_reference(table(spark, rows), rows, depth)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_BUCKET", 100)
    passage = make_random_text(0, 90)
    docs = table(
        spark,
        [
            (n, f"{make_random_text(n, 70)} {passage} {make_random_text(-n, 70)}")
            for n in range(1, 1001)
        ],
    )
    segments_df = (
        suffix_dedup._find_candidate_segments(docs.toDF("document", "text"), 400)
        .drop("end")
        .cache()
    )
    bucket_sizes = [
        row["count"]
        for row in suffix_dedup._assign_buckets(segments_df, 400)
        .groupBy("bucket")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 500 and sum(bucket_sizes) < 4 * segments_df.count()


def test_detects_repeated_passages_of_short_words_by_word_count(spark):
    words = [str(number) for number in range(100, 201)]
    rows = make_edge_case_rows() + [
        (20, " ".join(["a", *words[:50], "b", *words[50:]])),
        (21, "\n".join(words)),
    ]
    actual = find_repeated_passages(
        add_conflicting_columns(table(spark, rows), "spans")
    ).collect()
    expected = {
        row: count
        for row, count in zip(rows, reference_repeated_word_counts(rows))
        if count
    }
    assert Counter(
        (row.document.doc_id, row.n_repeated_words) for row in actual
    ) == Counter((doc_id, count) for (doc_id, _), count in expected.items())
    assert [
        list(map(tuple, row.passages)) for row in actual if row.document.doc_id == 20
    ] == [[(52, 103)]]


def test_empty_table(spark):
    assert find_repeated_passages(table(spark, [])).collect() == []
    assert remove_repeated_strings(table(spark, [])).collect() == []
