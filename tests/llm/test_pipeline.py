"""Test the pipeline on a synthetic corpus with known outcomes, edge-case rows and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from candlelake.llm.corpus import COLUMNS
from candlelake.workspace import write_and_reload
from tests.llm.samples import (
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)

FOOTER = make_random_text(900, 150, per_line=5)
QUESTION = make_random_text(901, 20)


def documents(spark, rows):
    metadata_exprs = (
        "string(null) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return table(spark, rows).selectExpr("*", *metadata_exprs)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus where one in four documents is low quality and one in four has a synthetic toxic term."""
    rows = [
        (
            n,
            [
                make_random_text(n, 80),
                make_random_text(n, 90),
                "buy ### " * n,
                f"{make_random_text(n, 80)} zzwit",
            ][n % 4],
        )
        for n in range(100, 200)
    ]
    rows += [
        (200, make_random_text(200, 3000)),
        (201, make_random_text(200, 3000) + " more"),
        (202, f"{make_random_text(202, 60)} {QUESTION}"),
    ]
    rows += [
        (n, f"{make_random_text(n, 300, per_line=30)}\n{FOOTER}") for n in (203, 204)
    ]
    rows += [(205, rows[-1][1])]
    labels = [(n, int(n % 4 != 2), int(n % 4 == 3)) for n in range(100, 180)]
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert rows_by_id.keys() == {n for n in range(100, 200) if n % 4 < 2} | {
        200,
        203,
        204,
    }
    assert FOOTER in rows_by_id[203].text and FOOTER[-200:] not in rows_by_id[204].text
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in rows_by_id.values()
    )
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


@pytest.mark.parametrize(
    "place, dropped",
    list(enumerate([{0, 1, 2, 11}, {9}, {1, 2, 6, 9, 11}, {13}, set()])),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, place, dropped
):
    name, stage = corpus_pipeline.STAGES[place]
    rows = [*make_edge_case_rows(), (8, f"{make_random_text(8, 90)} {QUESTION}")]
    docs = add_conflicting_columns(
        documents(spark, rows), "keep", "n_chunks", "token_ids"
    )
    result_df = write_and_reload(stage(spark, docs, corpus_dir), name)
    assert result_df.dtypes[:5] == docs.select(*COLUMNS["documents"]).dtypes
    assert len(result_df.columns) == 5 or all(
        row.round_trips for row in result_df.select("round_trips").collect()
    )
    retained_rows = (row for i, row in enumerate(rows) if i not in dropped)
    expected = (
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in retained_rows
    )
    assert Counter(row[:5] for row in result_df.collect()) == Counter(expected)
    assert write_and_reload(stage(spark, docs.limit(0), corpus_dir), name).count() == 0
