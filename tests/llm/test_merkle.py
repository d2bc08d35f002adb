"""Test the Merkle manifest against a reference tree built level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr

from candlelake.llm import merkle
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
FIELDS = ("doc_id", "lang", "text")


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_digest(*fields) -> str:
    return sha256_hex(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and the witness (inclusion proof) for each input node."""
    witnesses, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, witness in enumerate(witnesses):
            parent, offset = divmod(leaf_index // span, fanout)
            witness.append(
                (
                    "".join(sibling_groups[parent][:offset]),
                    "".join(sibling_groups[parent][offset + 1 :]),
                )
            )
        nodes, span = [
            sha256_hex("".join(siblings)) for siblings in sibling_groups
        ], span * fanout
    return nodes[0], witnesses


def reference_manifest(leaves: list[tuple], fanout: int = 8) -> list[tuple]:
    """Build (doc_id, leaf, subroot, root, witness) entries from (doc_id, group, leaf) tuples."""
    groups = defaultdict(list)
    for doc_id, group, leaf in sorted(
        leaves, key=lambda row: (row[0] is None, row[0] or 0, row[2])
    ):
        groups[group is not None, (group or "").encode()].append((doc_id, leaf))
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [
        reference_tree([leaf for _, leaf in members], fanout)
        for members in sorted_groups
    ]
    root, subroot_witnesses = reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, witness + subroot_witness)
        for members, (subroot, witnesses), subroot_witness in zip(
            sorted_groups, subtrees, subroot_witnesses
        )
        for (doc_id, leaf), witness in zip(members, witnesses)
    ]


def build_manifest(docs, **options):
    return merkle.with_merkle_proofs(
        docs.withColumn("leaf", merkle.leaf_digest(FIELDS)), "lang", "doc_id", **options
    )


def assert_matches_reference(
    manifest_rows: list, rows: list[tuple], fanout: int
) -> None:
    expected = reference_manifest(
        [
            (doc_id, lang, reference_leaf_digest(doc_id, lang, text))
            for doc_id, text, lang in rows
        ],
        fanout,
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.witness)))
        for row in manifest_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("fanout", "block_levels"), [(8, 4), (8, 1), (2, 3)])
def test_boundary_group_sizes_match_reference_across_tiers(spark, fanout, block_levels):
    group_sizes = {
        None: 1,
        "": 2,
        "-": 7,
        "Z": 8,
        "a": 9,
        "é": 63,
        "\N{FULLWIDTH TILDE}": 64,
        "😀": 65,
        "en": 513,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [(i * 7919 % 1009 - 500, f"text {i}", lang) for i, lang in enumerate(langs)]
    assert_matches_reference(
        build_manifest(
            table(spark, rows, DOCUMENT_SCHEMA),
            fanout=fanout,
            block_levels=block_levels,
        ).collect(),
        rows,
        fanout,
    )


def test_witness_is_extended_as_right_siblings_complete():
    tree = merkle.IncrementalMerkleTree(fanout=2, levels=2)
    for leaf in "abc":
        tree.append(leaf)
    assert list(zip(tree.before, tree.after)) == [
        ("", "b"),
        ("a", ""),
        ("", ""),
        ("", ""),
    ]
    assert tree.close() == sha256_hex(sha256_hex("ab") + sha256_hex("c"))
    assert [tree.after[subtree] for subtree in tree.paths()[0]] == [
        "b",
        sha256_hex("c"),
    ]


def test_only_tampered_rows_fail_proof_verification(spark):
    manifest_df = build_manifest(
        table(
            spark, [(i, f"Text {i}", "ab"[i % 2]) for i in range(30)], DOCUMENT_SCHEMA
        )
    )
    tampered_df = manifest_df.withColumn(
        "text",
        expr("CASE doc_id WHEN 3 THEN lower(text) WHEN 8 THEN null ELSE text END"),
    )
    invalid_df = tampered_df.filter(
        merkle.compute_root_from_proof(merkle.leaf_digest(FIELDS)) != col("root")
    )
    assert sorted(row.doc_id for row in invalid_df.collect()) == [3, 8]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None if text is None else "en")
        for doc_id, text in make_edge_case_rows()
    ]
    actual = build_manifest(
        add_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "tree", "proof", "root", "digest"
        )
    ).collect()
    assert_matches_reference(actual, rows, 8)
    assert_conflicting_columns_preserved(actual)
    assert {(row.tree, row.proof, row.digest) for row in actual} == {
        ("tree", "proof", "digest")
    }


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (row,) = (
        build_manifest(table(spark, [(1, "a", "en")], DOCUMENT_SCHEMA))
        .withColumn("proof", merkle.proof_digest())
        .collect()
    )
    assert (row.subroot, row.root, row.witness, row.proof) == (
        row.leaf,
        row.leaf,
        [],
        sha256_hex(""),
    )
    assert build_manifest(table(spark, [], DOCUMENT_SCHEMA)).collect() == []
