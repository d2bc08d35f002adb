"""Test auditing dataset copies against a Merkle manifest. All tampered rows and forged entries are synthetic."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import array_prepend, col, expr, lit

from candlelake.llm import merkle
from candlelake.llm.merkle_audit import audit_against_manifest
from tests.llm.samples import make_edge_case_rows, table, add_conflicting_columns
from tests.llm.test_merkle import (
    DOCUMENT_SCHEMA,
    FIELDS,
    build_manifest,
    reference_leaf_digest,
)

INJECTED_ROW = (99, "never published", "de")
INJECTED_LEAF_DIGEST = reference_leaf_digest(99, "de", "never published")
ROWS = [
    *((doc_id, text, None) for doc_id, text in make_edge_case_rows()),
    *((doc_id, f"text {doc_id}", "de") for doc_id in range(20, 29)),
    (29, INJECTED_LEAF_DIGEST, "de"),
]


@pytest.fixture(scope="module")
def entries(spark):
    return (
        build_manifest(table(spark, ROWS, DOCUMENT_SCHEMA))
        .select("doc_id", "leaf", "witness", "root")
        .checkpoint()
    )


@pytest.fixture(scope="module")
def check(spark, entries):
    root = entries.first().root

    def run_audit(rows, manifest_df=entries):
        leaves_df = table(spark, rows, DOCUMENT_SCHEMA).withColumn(
            "leaf", merkle.leaf_digest(FIELDS)
        )
        result = audit_against_manifest(
            add_conflicting_columns(leaves_df, "id", "sign"),
            add_conflicting_columns(manifest_df, "id", "parts"),
            root,
        )
        return (
            set(map(tuple, result.findings.collect())),
            result.n_forged,
            result.covered,
            result.is_intact(),
        )

    return run_audit


def test_unmodified_copy_is_intact_regardless_of_row_order(check):
    assert check(ROWS[::-1]) == (set(), 0, 1, True)


def test_reports_changed_missing_and_added_rows_including_duplicates(check):
    rows = [row for row in dict.fromkeys(ROWS) if row[0] != 4] + [
        (4, "one", None),
        INJECTED_ROW,
        (None, None, None),
    ]
    expected_findings = {
        (4, 1, 1, "changed"),
        (6, 0, 1, "missing"),
        (99, 1, 0, "added"),
        (None, 1, 0, "added"),
    }
    assert check(rows) == (expected_findings, 0, 1, False)


def test_dropping_row_and_manifest_entry_reduces_coverage(check, entries):
    result = check(
        [row for row in ROWS if row[0] != 20],
        entries.filter("doc_id IS DISTINCT FROM 20"),
    )
    assert result == (set(), 0, 1 - Fraction(1, 2 * 2 * 8), False)


def test_row_duplicated_with_manifest_entry_is_reported_as_added(check, entries):
    result = check(
        [*ROWS, (20, "text 20", "de")], entries.union(entries.filter("doc_id = 20"))
    )
    assert result == ({(20, 1, 0, "added")}, 0, 1, False)


def test_rejects_forged_proof_using_leaf_as_internal_node(check, entries):
    forged_witness = array_prepend(
        "witness", expr("named_struct('before', '2:292:de64:', 'after', '')")
    )
    forged_df = entries.filter("doc_id = 29").withColumns(
        {
            "doc_id": lit(99),
            "leaf": lit(INJECTED_LEAF_DIGEST),
            "witness": forged_witness,
        }
    )
    assert (
        forged_df.filter(merkle.compute_root_from_proof("leaf") == col("root")).count()
        == 1
    )
    null_witness_df = forged_df.withColumn("witness", lit(None))

    assert check(
        [*ROWS, INJECTED_ROW], entries.union(forged_df).union(null_witness_df)
    ) == ({(99, 1, 0, "added")}, 2, 1, False)


def test_empty_tables(check, entries):
    assert sum(n_missing for _, _, n_missing, _ in check([])[0]) == len(ROWS)
    assert check([], entries.limit(0)) == (set(), 0, 0, False)
