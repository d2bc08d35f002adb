"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from candlelake.llm import queries
from candlelake.llm.decontamination import drop_contaminated, with_contamination
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_words(text):
    return list(
        WORD_PATTERN.finditer(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def reference_ngram_index(items):
    ngram_index = defaultdict(set)
    for item_id, *fields in items:
        for words in ([match[0] for match in find_words(field)] for field in fields):
            for start in range(max(len(words) - 9, bool(words))):
                ngram_index[tuple(words[start : start + 10])].add(item_id)
    return ngram_index


def reference_contamination(text, ngram_index):
    word_matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in word_matches]
    for ngram_size in range(1, 11):
        for start in range(len(words) - ngram_size + 1):
            if (ngram := tuple(words[start : start + ngram_size])) in ngram_index:
                hit_positions.update(range(start, start + ngram_size))
                item_ids |= ngram_index[ngram] - {None}
    span_starts = [
        word_matches[n].start()
        for n in sorted(hit_positions)
        if n - 1 not in hit_positions
    ]
    span_ends = [
        word_matches[n].end()
        for n in sorted(hit_positions)
        if n + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids)),
        list(zip(span_starts, span_ends)),
    )


def assert_matches_reference(rows, items):
    ngram_index = reference_ngram_index(items)
    for row in rows:
        actual = row.n_words, row.n_hit, row.item_ids, list(map(tuple, row.hit_spans))
        assert actual == reference_contamination(row.text, ngram_index)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    question = make_random_text(30, 25)
    words = question.split()
    items = [
        (2, question, "Forty-two"),
        (10, question, None),
        (10, "one", "?!"),
        (None, "中文 😀😀", ""),
    ]
    items += [
        (3, None, None),
        (4, " ".join(make_random_text(5, 70_000).split()[-12:]), "ha ha"),
    ]
    rows = make_edge_case_rows() + [
        (
            20,
            "ÉÉ 😀: "
            + ",\n ".join(words[3:13]).replace("a", "A")
            + " -- it is FORTY two.",
        ),
        (21, " ".join(words[:9])),
        (22, "x" + " ".join(words[:10])),
        (23, "ha ha ha, someone: ha"),
    ]
    docs = add_conflicting_columns(table(spark, rows), "n_hit")
    benchmark = table(spark, items, ITEM_SCHEMA)
    result = with_contamination(docs, benchmark, ["question", "answer"]).collect()
    assert len(result) == len(rows)
    assert_matches_reference(result, items)
    assert_conflicting_columns_preserved(result)
    # The long text matches on its last twelve words plus a single occurrence of the word "one".
    assert {row.doc_id: row.n_hit for row in result if row.n_hit} == {
        4: 1,
        5: 13,
        -(2**63): 2,
        20: 12,
        23: 3,
    }


@pytest.mark.parametrize("letters", ["ab", "abc"])
def test_handles_long_failure_link_chains_from_small_vocabulary(spark, letters):
    rng = random.Random(letters)

    def make_text(min_words, max_words):
        return " ".join(rng.choices(letters, k=rng.randint(min_words, max_words)))

    items = [(n, make_text(5, 25), make_text(6, 11)) for n in range(4 ** len(letters))]
    docs = table(spark, [(n, make_text(0, 400)) for n in range(60)])
    assert_matches_reference(
        with_contamination(
            docs, table(spark, items, ITEM_SCHEMA), ["question", "answer"]
        ).collect(),
        items,
    )


def test_large_benchmark_uses_single_scan_without_intermediate_files(spark):
    items = [(n, make_random_text(n, 80), None) for n in range(5_000)]
    docs = table(
        spark,
        [
            (n, f"{make_random_text(-n - 9_000, 30)} {items[n][1][n % 90 : 140]}")
            for n in range(0, 5_000, 50)
        ],
    )
    benchmark = table(spark, items, ITEM_SCHEMA)
    result = with_contamination(docs, benchmark, ["question"])
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    )
    assert not result.inputFiles()
    assert_matches_reference(result.collect(), items)
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        with_contamination(docs, benchmark, ["question"], max_benchmark_bytes=2**21)


def test_uncontaminated_rows_are_unchanged(spark):
    docs = add_conflicting_columns(
        table(spark, [(1, "the Answer!"), (2, "answers"), (3, None)]), "n_hit"
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(1, "answer")], "item_id long, text string")
    )
    assert clean_docs.collect() == docs.filter("doc_id > 1").collect()


def test_benchmark_overlap_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries.BENCHMARK_OVERLAP_SQL,
        data_dir,
    )


def test_handles_empty_tables(spark):
    empty_benchmark = table(spark, [], "item_id long, text string")
    assert with_contamination(table(spark, []), empty_benchmark).collect() == []
    assert with_contamination(
        table(spark, [(1, "two words")]), empty_benchmark
    ).first()[2:] == (2, 0, [], [])
