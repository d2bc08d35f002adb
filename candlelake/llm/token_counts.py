"""Map-side token counting, without materialising tokens or shuffling pre-tokens.

A text's count is the sum of its pre-tokens' lengths in tokens. The lengths of frequent pre-tokens are broadcast
in a compact hash table. The rest are encoded by the tokenizer and cached per worker. The table is built from a
sample, which affects performance but never the counts.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from candlelake.llm.pretokens import (
    SPLIT_PATTERN,
    PretokenCache,
    PretokenSplitter,
    unknown_characters,
)
from candlelake.llm.workers import (
    byte_strings,
    apply_batch_udf,
    broadcast_worker_state,
    configure_arrow_batch_size,
    utf8,
)

# At 17 bytes per slot and two slots per entry, the broadcast table is at most 4.5 MB.
TABLE_ENTRIES = 2**17
SAMPLE_DOCUMENTS = 10_000
_SAMPLE_TASKS = 4
_KEY_DTYPE = np.dtype("S16")
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add an `n_tokens` column matching the `tokenizers` library's count for the full text.

    `tokenizer_file` is the JSON file of a byte-level BPE tokenizer. No special tokens, truncation or padding are
    applied; a special token in the text counts as one. Null and empty texts count as 0. Each row is counted
    independently, regardless of id. Other columns pass through, and empty input gives empty output.
    """
    tokenizer_json = _read_tokenizer_json(tokenizer_file)
    table = LengthTable.of(
        _build_token_count_table(docs, tokenizer_json, table_entries, sample_documents)
    )
    counter_args = tokenizer_json, unknown_characters(), table.keys, table.lengths
    get_counter = broadcast_worker_state(
        docs.sparkSession, _TwoTierCounter, *counter_args
    )
    counts = apply_batch_udf(
        lambda texts: get_counter().count(byte_strings(texts)), "long", utf8("text")
    )
    return docs.withColumn("n_tokens", counts)


class LengthTable:
    """An open-addressing hash table, in two flat arrays, mapping pre-tokens under 16 bytes to their token counts.

    A key is the pre-token followed by a sentinel byte that never occurs in UTF-8. Longer pre-tokens lose the
    sentinel when truncated to the key size and match no key, so lookups have no false positives.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.keys, self.lengths = keys, lengths

    @classmethod
    def of(cls, lengths: Mapping[str, int]) -> "LengthTable":
        """Build a table of the pre-tokens that fit in a key, with a load factor of about 0.5."""
        pretokens = [
            pretoken
            for pretoken in lengths
            if len(pretoken.encode()) < _KEY_DTYPE.itemsize
        ]
        size = 2 * len(pretokens) + 1
        table = cls(np.zeros(size, _KEY_DTYPE), np.zeros(size, np.uint8))
        keys = cls._keys(pretokens)
        for pretoken, key, slot in zip(
            pretokens, keys, table._home_slots(keys).tolist()
        ):
            while table.lengths[slot]:
                slot = (slot + 1) % size
            table.keys[slot], table.lengths[slot] = key, lengths[pretoken]
        return table

    def get(self, pretokens: Sequence[str]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = self._keys(pretokens)
        lengths = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            is_hit = self.keys[slots] == keys[pending]
            lengths[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (self.lengths[slots] > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return lengths

    @staticmethod
    def _keys(pretokens: Sequence[str]) -> np.ndarray:
        return np.array(
            [pretoken.encode() + b"\xff" for pretoken in pretokens], _KEY_DTYPE
        )

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view("<u8").reshape(-1, 2) @ _HASH_MULTIPLIERS % len(self.keys)
        ).astype(np.intp)


class _Pretokenizer:
    """A tokenizer wrapper that exposes pre-tokenization and single pre-token encoding as separate steps."""

    def __init__(self, tokenizer_json: str, unknown_chars: frozenset[str]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_pattern = (
            "|".join(map(regex.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = regex.compile(f"({added_token_pattern})").split
        self._ordinary = PretokenSplitter(SPLIT_PATTERN, unknown_chars)

    def split(self, text: bytes) -> list[str]:
        """Split the text into added tokens and pre-tokens, in no particular order."""
        parts = self._around_added(text.decode(errors="replace"))
        pretokens = parts[1::2]
        for part in parts[::2]:
            pretokens += self._ordinary(part)
        return pretokens

    def length(self, pretoken: str) -> int:
        return len(self._tokenizer.encode(pretoken, add_special_tokens=False))


class _TwoTierCounter:
    def __init__(
        self,
        tokenizer_json: str,
        unknown_chars: frozenset[str],
        keys: np.ndarray,
        lengths: np.ndarray,
    ):
        self._pretokenizer = _Pretokenizer(tokenizer_json, unknown_chars)
        self._table = LengthTable(keys, lengths)
        self._cache = PretokenCache(self._pretokenizer.length)

    def count(self, texts: list[bytes]) -> np.ndarray:
        pretoken_arrays = [
            pa.array(self._pretokenizer.split(text), pa.string()) for text in texts
        ]
        encoded = pa.concat_arrays(pretoken_arrays).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = self._table.get(distinct)
        is_miss = lengths == 0
        lengths[is_miss] = [self._cache[pretoken] for pretoken in distinct[is_miss]]
        prefix_sums = np.concatenate(
            [[0], lengths[encoded.indices.to_numpy()].cumsum()]
        )
        return np.diff(prefix_sums[np.cumsum([0, *map(len, pretoken_arrays)])])


def _read_tokenizer_json(path: str) -> str:
    """Read the tokenizer JSON and validate that it encodes each match of the split pattern independently."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    context_flags = (
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or any(context_flags)
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that takes texts as they are"
        )
    return tokenizer_json


def _build_token_count_table(
    docs: DataFrame, tokenizer_json: str, max_entries: int, sample_documents: int
) -> dict[str, int]:
    """Return token counts for a sample's most frequent pre-tokens, merging the top entries of a fixed number of tasks."""
    unknown_chars = unknown_characters()

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer = _Pretokenizer(tokenizer_json, unknown_chars)
        counts = Counter()
        for batch in batches:
            for text in byte_strings(batch.column(0)):
                counts.update(pretokenizer.split(text))
        top = {
            word: n
            for word, n in counts.most_common(max_entries)
            if n > 1 and len(word) < _KEY_DTYPE.itemsize
        }
        if top:
            columns = [
                list(top),
                list(top.values()),
                [pretokenizer.length(word) for word in top],
            ]
            yield pa.record_batch(columns, names=["pretoken", "count", "length"])

    configure_arrow_batch_size(docs.sparkSession)
    sample = docs.select(utf8("text")).sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    )
    task_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_pretokens, "pretoken string, count long, length long"
    )
    totals = (
        task_counts.toArrow()
        .group_by(["pretoken", "length"])
        .aggregate([("count", "sum")])
    )
    top = totals.sort_by([("count_sum", "descending")]).slice(0, max_entries)
    return dict(zip(top["pretoken"].to_pylist(), top["length"].to_pylist()))
