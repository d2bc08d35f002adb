"""Byte-level BPE encoding and decoding using a tiktoken rank file.

Within a pre-token, the adjacent pair with the lowest rank is merged, leftmost first, until no ranked pair
remains. Rescanning for that pair after every merge takes quadratic time, so candidate pairs are kept in a
`RankQueue`. A million-byte pre-token therefore costs about as much per byte as a single word.
"""

import base64
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from candlelake.llm.pretokens import (
    CACHE_ENTRIES,
    SPLIT_PATTERN,
    PretokenCache,
    PretokenSplitter,
    unknown_characters,
)
from candlelake.llm.workers import (
    byte_strings,
    apply_batch_udf,
    broadcast_worker_state,
    utf8,
)

# Capped because the ranks are broadcast.
MAX_RANKS = 2**21
_MERGE_BATCH_SIZE = 2_000
_TOKEN_ID_DTYPE = np.dtype("<i4")


class BytePairCodec:
    """Column functions that encode text to token ids and decode them, without special tokens.

    Rows are processed independently, so ids, duplicates, extra columns and empty tables need no special handling.
    Each Python worker caches up to 2 * `cache_entries` pre-tokens (about 150 bytes each), which only affects speed.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str,
        pattern: str = SPLIT_PATTERN,
        cache_entries: int = CACHE_ENTRIES,
    ):
        ranks = read_ranks(rank_file)
        self._encoder = broadcast_worker_state(
            spark, _Encoder, ranks, pattern, unknown_characters(), cache_entries
        )
        self._tokens = broadcast_worker_state(spark, _tokens_by_id, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array; invalid UTF-8 becomes U+FFFD."""
        get_encoder = self._encoder
        return apply_batch_udf(
            lambda texts: _unpack_token_ids(
                get_encoder().packed_ids(byte_strings(texts))
            ),
            "array<int>",
            utf8(text),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        get_tokens = self._tokens
        ids = col(ids) if isinstance(ids, str) else ids
        return apply_batch_udf(
            lambda id_lists: _decode_token_ids(id_lists, get_tokens()), "binary", ids
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, using one Python worker instead of two.

        If `packed`, `ids` is a binary of little-endian 32-bit integers, the format training loaders memory-map.
        """
        get_encoder = self._encoder
        get_tokens = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = get_encoder().packed_ids(byte_strings(texts))
            id_lists = _unpack_token_ids(encoded)
            fields = (
                pa.array(encoded, pa.binary()) if packed else id_lists
            ), _decode_token_ids(id_lists, get_tokens())
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return apply_batch_udf(
            encode_and_decode,
            f"struct<ids:{'binary' if packed else 'array<int>'}, decoded:binary>",
            utf8(text),
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a token-to-rank mapping. Each line has a base64 token and its rank, which is also its id."""
    with open(path, "rb") as rank_file:
        pairs = (line.split() for line in rank_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= MAX_RANKS
    ):
        raise ValueError(
            f"{path} must rank all 256 bytes, and every rank must be below {MAX_RANKS}"
        )
    return ranks


class RankQueue:
    """Priority queue of positions with one bucket per rank. A three-level bitmap tracks the non-empty buckets."""

    def __init__(self, n_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._lower = [0] * (n_ranks // 64 + 1)
        self._middle = [0] * (n_ranks // 64**2 + 1)
        self._top = 0
        # The rank being drained, and whether a lower rank has been pushed in the meantime.
        self._current, self._overtaken = 0, False

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for `rank`."""
        if not (bucket := self._buckets[rank]):
            self._lower[rank >> 6] |= 1 << (rank & 63)
            self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._top |= 1 << (rank >> 12)
            self._overtaken |= rank < self._current
        heappush(bucket, position)

    def fill(self, ranks: np.ndarray) -> None:
        """Bulk-load an empty queue with every position where `ranks` is non-negative."""
        positions = np.argsort(ranks, kind="stable")
        unique_ranks, starts = np.unique(ranks[positions], return_index=True)
        for rank, bucket_positions in zip(
            unique_ranks.tolist(), np.split(positions, starts[1:])
        ):
            if rank >= 0:
                self.push(rank, 0)
                # A sorted list is already a valid min-heap.
                self._buckets[rank] = bucket_positions.tolist()

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest (rank, position) until empty, including entries pushed during iteration."""
        while self._top:
            block = _lowest_set_bit(self._top)
            word = 64 * block + _lowest_set_bit(self._middle[block])
            rank = 64 * word + _lowest_set_bit(self._lower[word])
            bucket, self._current, self._overtaken = self._buckets[rank], rank, False
            while bucket and not self._overtaken:
                yield rank, heappop(bucket)
            if not bucket:
                self._lower[word] ^= 1 << (rank & 63)
                self._middle[block] ^= (not self._lower[word]) << (word & 63)
                self._top ^= (not self._middle[block]) << block


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _Encoder:
    """BPE encoder that caches packed token ids per pre-token and encodes cache misses in batches."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str,
        unknown_chars: frozenset[str],
        entries: int = CACHE_ENTRIES,
    ):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.intc
        )
        self._pair_ranks = np.array(
            [[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)]
        )
        self._split = PretokenSplitter(pattern, unknown_chars)
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._cache = PretokenCache(self._reserve, entries)
        self._waiting: dict[str, bytearray] = {}

    def packed_ids(self, texts: list[bytes]) -> list[bytes]:
        encoded, pending_texts = [], []
        for count, text in enumerate(texts, 1):
            pending_texts.append(
                list(
                    map(
                        self._cache.__getitem__,
                        self._split(text.decode(errors="replace")),
                    )
                )
            )
            if len(self._waiting) >= _MERGE_BATCH_SIZE or count == len(texts):
                self._merge_waiting()
                encoded += map(b"".join, pending_texts)
                pending_texts.clear()
        return encoded

    def _reserve(self, pretoken: str) -> bytes | bytearray:
        if (rank := self._ranks.get(pretoken.encode())) is not None:
            return rank.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
        return self._waiting.setdefault(pretoken, bytearray())

    def _merge_waiting(self) -> None:
        """Encode all pending pre-tokens, concatenated with one-byte separators so that they share the queue."""
        pieces = [pretoken.encode() for pretoken in self._waiting]
        separators = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        starts, ids = self._merge(b" ".join([b"", *pieces, b""]), separators)
        id_bytes = ids.astype(_TOKEN_ID_DTYPE).tobytes()
        offsets = (starts.searchsorted(separators) * _TOKEN_ID_DTYPE.itemsize).tolist()
        for (pretoken, buffer), (start, end) in zip(
            self._waiting.items(), pairwise(offsets)
        ):
            buffer += (packed := id_bytes[start:end])
            if pretoken in self._cache:
                # Cache as bytes, which use half the memory of the placeholder bytearray.
                self._cache[pretoken] = packed
        self._waiting.clear()

    def _merge(
        self, text: bytes, separators: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the start offsets and ids of the final tokens.

        Tokens form a linked list in which separators and tokens absorbed by a merge have an end offset of 0.
        """
        get_rank = self._ranks.get
        push = self._queue.push
        lengths = self._lengths
        codes = np.frombuffer(text, np.uint8)
        positions = np.arange(len(text), dtype=np.intc)
        pair_ranks = self._pair_ranks[codes, np.roll(codes, -1)]
        next_positions = positions + 1
        (
            pair_ranks[separators],
            pair_ranks[separators - 1],
            next_positions[separators],
        ) = (-1, -1, 0)
        ids, ends, prev_starts = map(
            memoryview, (self._byte_ranks[codes], next_positions, positions - 1)
        )
        self._queue.fill(pair_ranks)
        for merged_id, start in self._queue.drain():
            # Tokens only grow, so an entry is stale if the pair's length no longer matches the merged token's.
            if (
                not (right_start := ends[start])
                or (end := ends[right_start]) - start != lengths[merged_id]
            ):
                continue
            ids[start], ends[start], ends[right_start], prev_starts[end] = (
                merged_id,
                end,
                0,
                start,
            )
            if (
                ends[prev_start := prev_starts[start]]
                and (rank := get_rank(text[prev_start:end])) is not None
            ):
                push(rank, prev_start)
            if (next_end := ends[end]) and (
                rank := get_rank(text[start:next_end])
            ) is not None:
                push(rank, start)
        starts = np.flatnonzero(ends)
        return starts, np.asarray(ids)[starts]


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array. The last entry is a null sentinel for out-of-range ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // _TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE)
    )


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    pieces = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    decoded = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, pieces), b"")
    return pc.if_else(id_lists.is_valid(), decoded, None)
