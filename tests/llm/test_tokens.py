"""Test BPE encoding and token counting against the tiktoken and tokenizers libraries."""

import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlelake.llm import bpe, queries
from candlelake.llm.corpus import load
from candlelake.llm.pretokens import (
    SPLIT_PATTERN,
    PretokenCache,
    resolve_tokenizer_path,
    unknown_characters,
)
from candlelake.llm.token_counts import LengthTable, with_token_counts
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    table,
    add_conflicting_columns,
)

LONG_PRETOKENS = [
    (20, "a" * 100_001),
    (21, make_random_text(1, 8000).replace(" ", "")),
    (22, " " * 5000 + "=" * 5001),
]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_token_ids(ranks, text):
    (packed,) = bpe._Encoder(ranks, SPLIT_PATTERN, unknown_characters()).packed_ids(
        [text.encode()]
    )
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed)]


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    return Counter(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc ", max_size=80),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + 500 * i for i, token in enumerate(tokens)}
    assert encode_token_ids(ranks, text) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    ranks = bpe.read_ranks(resolve_tokenizer_path(queries.RANK_FILE))
    unknown_chars = unknown_characters()
    text = "".join(
        f"a{character}'s " for character in [*unknown_chars, *map(chr, range(0x3000))]
    )
    assert encode_token_ids(ranks, text) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_queue_drains_in_rank_then_position_order():
    rng = random.Random(0)
    queue = bpe.RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, rng.randrange(300_000)]), n * 7 % 500)
        for n in range(500)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and list(queue.drain()) == []


def test_cache_is_bounded_and_retains_frequently_used_entries():
    cache_misses = []
    cache = PretokenCache(
        lambda word: cache_misses.append(word) or len(word), entries=10
    )
    assert all(cache["often"] == 5 and cache[str(n)] == len(str(n)) for n in range(200))
    assert cache["x" * 100] == 100 and "x" * 100 not in cache
    assert len(cache) <= 10 and cache_misses.count("often") == 1


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(name))
    rows = make_edge_case_rows() + LONG_PRETOKENS
    encoded_df = add_conflicting_columns(table(spark, rows), "ids").withColumn(
        "ids", codec.encode("text")
    )
    actual = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    encoding = build_tiktoken_encoding(bpe.read_ranks(resolve_tokenizer_path(name)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.ids == encoding.encode_ordinary(row.text or "") for row in actual)
    assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert_conflicting_columns_preserved(actual)
    assert table(spark, []).select(codec.decode(codec.encode("text"))).collect() == []


def test_unknown_ids_decode_to_null(spark):
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(queries.RANK_FILE))
    ids_df = table(
        spark,
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([64, 10**6],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_full_corpus_round_trip(spark, small_data_dir):
    encoding = build_tiktoken_encoding(
        bpe.read_ranks(resolve_tokenizer_path(queries.RANK_FILE))
    )
    expected = []
    for row in load(spark, small_data_dir, "documents").collect():
        ids = encoding.encode_ordinary(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.token_round_trip(spark, small_data_dir).collect())
    ) == sorted(expected)


def test_length_table_has_no_false_positives():
    known_lengths = {f"w{n}": n % 9 + 1 for n in range(3000)} | {
        "a" * 15: 4,
        "a": 1,
        "é" * 8: 9,
    }
    length_table = LengthTable.of(known_lengths)
    assert length_table.get(list(known_lengths)).tolist() == [
        *list(known_lengths.values())[:-1],
        0,
    ]
    assert not length_table.get(["a" * 16, "a\x00", "w3000", "w"]).any()
    assert len(length_table.get([])) == 0 and LengthTable.of({}).get(
        ["a"]
    ).tolist() == [0]


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_edge_case_token_counts_match_reference_for_any_length_table_size(
    spark, table_entries
):
    rows = (
        make_edge_case_rows()
        + LONG_PRETOKENS
        + [(30, " <|endoftext|><|endoftext|> <|endoftext| a")]
    )
    docs = add_conflicting_columns(table(spark, rows), "n_tokens")
    actual = with_token_counts(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILE), table_entries
    ).collect()
    assert Counter(
        (row.doc_id, row.n_tokens) for row in actual
    ) == reference_token_counts(rows)
    assert_conflicting_columns_preserved(actual)


def test_counts_full_corpus_tokens_without_shuffle(spark, small_data_dir):
    result_df = queries.token_counts(spark, small_data_dir)
    actual = result_df.collect()
    rows = load(spark, small_data_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        (row.doc_id, row.n_tokens) for row in actual
    ) == reference_token_counts(rows)
    assert {row.doc_id: row.n_bytes for row in actual} == {
        doc_id: len(text.encode()) for doc_id, text in rows
    }
    assert all(row.over_limit == (row.n_tokens > 512) for row in actual)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_token_counts_handle_empty_input_and_reject_unsupported_tokenizers(spark):
    path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    assert with_token_counts(table(spark, []), path).collect() == []
    assert with_token_counts(table(spark, [(1, None)]), path).first().n_tokens == 0
    with pytest.raises(ValueError):
        with_token_counts(table(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
