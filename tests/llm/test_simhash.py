"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlelake.llm import hamming_index
from candlelake.llm.corpus import load
from candlelake.llm.queries import simhash_groups
from candlelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from candlelake.workspace import session_settings
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = parent[a] = parent[b] = low
    return {node: find_root(node) for node in nodes}


def reference_components(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return find_connected_components(values.tolist(), values[pair_indices].tolist())


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_components(fingerprints, 4)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[fingerprint]] = min(
                doc_id, min_doc_ids.get(roots[fingerprint], doc_id)
            )
    return Counter(
        (row[0], value, min_doc_ids.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    )


def make_clustered_fingerprints(seed):
    """Generate random fingerprints, random-walk chains with distant endpoints, and one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}

    def flip_random_bits(value, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            fingerprints.add(value := flip_random_bits(value, 6))
    return fingerprints | {flip_random_bits(value, 7) for _ in range(600)}


@pytest.mark.parametrize(
    "distance, page_size, leading",
    [
        (4, 16, None),
        (4, 2048, None),
        (0, 64, None),
        (7, 100, None),
        (4, 50, 2),
        (4, 200, 3),
    ],
)
def test_index_components_match_brute_force(
    spark, monkeypatch, distance, page_size, leading
):
    if leading:
        layout = hamming_index._leading_blocks(300**leading, distance)
        assert layout[0] == leading
        monkeypatch.setattr(hamming_index, "_leading_blocks", lambda *_: layout)
    fingerprints = make_clustered_fingerprints(distance)
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = hamming_index.find_spanning_edges(signed_df, distance, page_size).collect()
    assert find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_components(fingerprints, distance)


def test_page_search_prunes_distant_query_at_top_level():
    codes = np.arange(1024, dtype=np.uint64)
    levels = hamming_index._build_page_levels(codes)
    distant_query = np.array([0b11111 << 20], np.uint64)
    assert (
        len(hamming_index._search_page(levels[:1], distant_query, 4, np.uint64(0))[0])
        == 0
    )


def test_full_corpus_matches_reference(spark, data_dir):
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    actual = simhash_groups(spark, data_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    assert Counter(
        (doc_id, int(value, 16), group) for doc_id, value, group in actual
    ) == reference_groups(rows)


def test_handles_edge_case_rows_and_large_duplicate_clusters(spark):
    base_text = make_random_text(20, 400)
    rows = (
        make_edge_case_rows()
        + [(100 + n, base_text) for n in range(300)]
        + [(500 + n, f"{base_text} {n}") for n in range(300)]
    )
    docs = add_conflicting_columns(table(spark, rows), "fingerprint")
    expected = reference_groups(rows)
    actual = find_near_duplicate_groups(docs).collect()
    assert (
        Counter((doc_id, value % 2**64, group) for doc_id, value, group in actual)
        == expected
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert_conflicting_columns_preserved(deduplicated)
    roots = reference_components([value for _, value, _ in expected], 4)
    assert sorted(
        roots[reference_fingerprint(row.text)] for row in deduplicated
    ) == sorted(set(roots.values()))
    assert {row.doc_id for row in deduplicated} == {group for *_, group in expected}


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_deduplication_shuffles_text_column_once(spark):
    docs = table(spark, [(n, make_random_text(n % 7, 30)) for n in range(20)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        plan = spark._jvm.PythonSQLUtils.explainString(
            deduplicated_df._jdf.queryExecution(), "formatted"
        )
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))
    assert len(re.findall(r"\) Exchange\nInput.*\btext#", plan)) == 1
