"""Detect benchmark contamination in training documents with a single Aho-Corasick automaton.

Documents and benchmarks are normalised the same way: ASCII letters are lowercased, and non-alphanumeric ASCII
characters separate words. The automaton contains every word n-gram of every question and answer. Each document
is scanned once, without a shuffle, and matches are mapped back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, zeroifnull

from candlelake.llm.word_automaton import NO_WORD, WordAutomaton
from candlelake.llm.workers import byte_strings, apply_batch_udf, utf8
from candlelake.operators.skew import unique_column_name

NGRAM_WORDS = 10
# In each Python worker, the automaton uses about 8x the benchmark size in memory. Building it takes more.
MAX_BENCHMARK_BYTES = 128 * 2**20

_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_CONTAMINATION_SCHEMA = "struct<n_words:long, n_hit:long, item_ids:array<string>, hit_spans:array<struct<start:int, end:int>>>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a benchmark n-gram), `item_ids` and `hit_spans` to each row.

    `benchmark` must have `item_id` and the `text_columns`, such as a question and an answer. A value with fewer
    than `ngram_size` words is matched as a single pattern; values that are null or have no words are ignored.
    `item_ids` are distinct and sorted as strings. Items with a null id still match but are not listed. `hit_spans`
    are the maximal runs of matched words, as code point offsets into the original text with `end` exclusive.

    Null and empty texts have zero words, and long texts are not truncated. Rows are scanned independently,
    regardless of id. Other columns pass through, empty input gives empty output, and an empty benchmark matches
    nothing. The automaton is broadcast, so the benchmark size is checked first and a ValueError is raised if it
    exceeds `max_benchmark_bytes`.
    """
    texts = explode(array(*map(utf8, text_columns))).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), texts)
        .filter("length(text) > 0")
        .distinct()
    )
    n_bytes = items.agg(
        zeroifnull(F.sum(F.length("text") + F.length(utf8("item_id"))))
    ).first()[0]
    if n_bytes > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes; raise max_benchmark_bytes if the workers have the memory"
        )
    items_table = items.toArrow()
    scanner = _Scanner.build(
        items_table["item_id"].to_pylist(),
        byte_strings(items_table["text"]),
        ngram_size,
    )
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)
    result_column = unique_column_name(docs, "found")
    scan_result = apply_batch_udf(
        lambda batch: list(broadcast_scanner.value.findings(byte_strings(batch))),
        _CONTAMINATION_SCHEMA,
        utf8("text"),
    )
    scanned = docs.withColumn(result_column, scan_result)
    field_names = scanned.schema[result_column].dataType.names
    return scanned.withColumns(
        {name: col(result_column)[name] for name in field_names}
    ).drop(result_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop documents in which `with_contamination` finds a match. The remaining rows are unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        with_contamination(packed, benchmark, text_columns, ngram_size)
        .filter("n_hit = 0")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Scanner:
    item_ids: list[str | None]
    vocabulary: dict[bytes, int]
    automaton: WordAutomaton

    @classmethod
    def build(
        cls, item_ids: list[str | None], texts: list[bytes], ngram_size: int
    ) -> "_Scanner":
        vocabulary = defaultdict(count(NO_WORD + 1).__next__)
        encoded = (
            chain(map(vocabulary.__getitem__, _words(text)), [NO_WORD])
            for text in texts
        )
        word_ids = np.fromiter(chain([NO_WORD], chain.from_iterable(encoded)), np.int32)
        return cls(
            item_ids, dict(vocabulary), WordAutomaton.build(word_ids, ngram_size)
        )

    def findings(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield a contamination result per text. Texts are scanned as one sequence with a separator before each."""
        encoded = [
            np.fromiter(
                chain(
                    [NO_WORD], map(self.vocabulary.get, _words(text), repeat(NO_WORD))
                ),
                np.int32,
            )
            for text in texts
        ]
        offsets = np.cumsum([1, *map(len, encoded)])
        hit_mask = np.zeros(offsets[-1], bool)
        matched_states = defaultdict(list)
        for length, positions, states in self.automaton.matches(
            np.concatenate([*encoded, [NO_WORD]], dtype=np.int32)
        ):
            for lookback in range(length):
                hit_mask[positions - lookback] = True
            bounds = positions.searchsorted(offsets)
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                matched_states[i].append(states[bounds[i] : bounds[i + 1]])
        for i, text in enumerate(texts):
            if i in matched_states:
                yield self._described(
                    text, hit_mask[offsets[i] : offsets[i + 1] - 1], matched_states[i]
                )
            else:
                yield len(encoded[i]) - 1, 0, [], []

    def _described(
        self, text: bytes, hit_mask: np.ndarray, matched_states: list[np.ndarray]
    ) -> tuple:
        item_ids = {
            self.item_ids[item]
            for item in self.automaton.items_of(np.concatenate(matched_states)).tolist()
        }
        (word_starts, word_ends), (run_starts, run_ends) = _word_offsets(
            text
        ), _find_true_runs(hit_mask)
        spans = list(
            zip(word_starts[run_starts].tolist(), word_ends[run_ends - 1].tolist())
        )
        return len(hit_mask), int(hit_mask.sum()), sorted(item_ids - {None}), spans


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the original text, in code points."""
    normalised = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8)
    continuations = np.flatnonzero(normalised >> 6 == 0b10)
    starts, ends = _find_true_runs(normalised != ord(" "))
    return starts - continuations.searchsorted(
        starts
    ), ends - continuations.searchsorted(ends)
