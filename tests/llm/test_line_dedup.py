"""Tests for line chunk deduplication, checked against a sequential reference implementation."""

from collections import Counter

from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from candlelake.llm import line_dedup
from candlelake.llm.corpus import load
from candlelake.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from candlelake.llm.queries import deduplicated_lines
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)


def signed_hash(text):
    return (xxh64_intdigest(text.encode(), 42) + 2**63) % 2**64 - 2**63


def reference_chunks(text):
    lines = text.split("\n")
    hashes = [0, *map(signed_hash, lines)]
    is_candidate = [
        (current_hash & 1) == (previous_hash < 0)
        for previous_hash, current_hash in zip(hashes, hashes[1:])
    ]
    boundaries = [
        n + 1
        for n in range(1, len(lines) - 2)
        if is_candidate[n] and not is_candidate[n - 1]
    ]
    chunks = []
    for start, end in zip([0, *boundaries], [*boundaries, len(lines)]):
        while end - start > 4:
            chunks.append(tuple(lines[start : start + 3]))
            start += 3
        chunks.append(tuple(lines[start:end]))
    return chunks


def reference_line_dedup(rows):
    seen, results = set(), {}
    distinct_rows = {tuple(row) for row in rows if row[1] is not None}
    for doc_id, text in sorted(
        distinct_rows, key=lambda row: (row[0] is None, row[0], signed_hash(row[1]))
    ):
        chunks = reference_chunks(text)
        retained_chunks = []
        for chunk in chunks:
            if (
                chunk not in seen
                or sum(bool(line.encode().strip()) for line in chunk) < 2
            ):
                retained_chunks.append("\n".join(chunk))
            seen.add(chunk)
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_chunks),
            len(chunks),
            len(chunks) - len(retained_chunks),
        )
    return Counter(results.get(tuple(row), (row[0], None, 0, 0)) for row in rows)


def count_results(rows):
    return Counter(
        (row.doc_id, row.text, row.n_chunks, row.n_removed_chunks) for row in rows
    )


def test_sample_corpus_matches_reference_without_python_udfs(spark, data_dir):
    result_df = deduplicated_lines(spark, data_dir)
    result = result_df.collect()
    assert count_results(result) == reference_line_dedup(
        load(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert any(row.n_removed_chunks for row in result)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_edge_case_rows_and_heavily_duplicated_passage(spark):
    passage = make_random_text(0, 200, per_line=5)
    rows = make_edge_case_rows() + [
        (100 + n, f"{make_random_text(100 + n, 5 + n % 30, per_line=5)}\n{passage}")
        for n in range(400)
    ]
    rows += [
        (20, "a\n\n\n"),
        (21, "a\n\n\n"),
        (22, "1:2\n3:4"),
        (23, "1:2\n3:4"),
        (24, "again\n" * 50),
    ]
    rows += [(25, "\n".join([make_random_text(25, 100, per_line=5)] * 3))]
    result = remove_repeated_chunks(
        add_conflicting_columns(table(spark, rows), "suspects", "n_chunks")
    ).collect()
    assert count_results(result) == reference_line_dedup(rows)
    assert_conflicting_columns_preserved(result)
    texts = {row.doc_id: row.text for row in result}
    assert (texts[21], texts[22], texts[23]) == ("a\n\n\n", "1:2\n3:4", "")
    assert [n for n in range(100, 500) if passage.split("\n")[20] in texts[n]] == [100]


def test_chunk_boundaries_are_stable_when_lines_are_prepended(spark):
    body = make_random_text(1, 500, per_line=5)
    docs = table(spark, [(n, "a new line\n" * n + body) for n in range(4)])
    chunks = dict(docs.select("doc_id", split_line_chunks("text")).collect())
    assert "\n".join(chunks[0]) == body and all(
        1 <= chunk.count("\n") <= 3 for chunk in chunks[0]
    )
    assert len(chunks[0]) > 15 and all(
        chunks[n][-14:] == chunks[0][-14:] for n in range(4)
    )


def test_periodic_text_is_chunked_despite_constant_hash(spark):
    docs = table(
        spark,
        [(1, "\n".join(["again"] * 30_000)), (2, "\n".join(["tick", "tock"] * 15_000))],
    )
    texts = dict(remove_repeated_chunks(docs).select("doc_id", "text").collect())
    assert texts[1] == "again\nagain\nagain"
    assert texts[2].startswith("tick\ntock") and texts[2].count("\n") < 10


def test_duplicate_candidate_with_different_bytes_is_retained(spark):
    dedup_expr = line_dedup._remove_confirmed_duplicates(
        lit(["a\nb", "c\nd", "a\nb"]), lit(["1:other\nbytes", "2:a\nb"])
    )
    assert tuple(spark.range(1).select(dedup_expr).first()[0]) == ("a\nb\nc\nd", 3, 1)


def test_handles_empty_table(spark):
    assert remove_repeated_chunks(table(spark, [])).collect() == []
