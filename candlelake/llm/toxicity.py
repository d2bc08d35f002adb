"""Toxicity scoring with hashed word and character n-gram features.

Spark counts the toxic and harmless examples containing each feature. The model assumes that nearly all features
follow the corpus's base toxicity rate, while a few are toxicity markers of one of three grades, the strongest of
which almost never occurs in harmless text. The counts give each feature's posterior probability of being a
marker, which is near zero for features that are rare or have mixed labels.
"""

import zlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from candlelake.llm.workers import byte_strings, utf8
from candlelake.operators.ordering import top_n_per_group

# Feature hashes are odd for words and even for n-grams. The high bits select a bucket in a fixed-size table.
HASH_BITS, BUCKET_BITS = 31, 22
NGRAM_BYTES = (6, 8)
# Maps each marker grade's strength (its toxicity rate, as a fraction of the distance from the base rate to 1)
# to its prior odds relative to a neutral feature.
GRADES = {0.999: 3e-4, 0.95: 3e-5, 0.75: 1e-4}
_TO_BUCKET = HASH_BITS - BUCKET_BITS
_TO_SIEVE = HASH_BITS - 19
_COUNTED_AT_ONCE, _JUDGED_AT_ONCE = 1_000, 100
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = np.array(
    [[(_GOLDEN_RATIO << 64 - 8 * n) % 2**64] for n in NGRAM_BYTES], np.uint64
)
_WORD_PADDING = b" " * 7
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


def vocabulary(text: bytes) -> set[bytes]:
    """Return the distinct words (letter sequences of any length), with ASCII letters lowercased."""
    return set(text.translate(_NORMALISATION_TABLE).split())


def hash_features(words: Collection[bytes]) -> np.ndarray:
    """Return the word hashes, followed by the n-gram hashes of the space-padded words for each n-gram length."""
    padded = _WORD_PADDING.join([b" ", *words, b" "])
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
    word_hashes = (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> 32 - HASH_BITS
    )
    ngram_hashes = ((windows * _HASH_MULTIPLIERS).ravel() >> 65 - HASH_BITS).astype(
        np.uint32
    )
    return np.concatenate([word_hashes | 1, ngram_hashes << 1])


@dataclass(frozen=True)
class FeatureCounts:
    """The most toxic feature in each bucket, with its document frequency in `toxic` and `harmless` examples."""

    features: np.ndarray
    toxic: np.ndarray
    harmless: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame) -> "FeatureCounts":
        """Count features over all `examples`, using their `text` and `toxic` columns."""
        partial_counts = examples.select(utf8("text"), "toxic").mapInArrow(
            _count, "feature int, is_toxic boolean, n int"
        )
        totals = partial_counts.groupBy("feature").agg(
            expr("int(sum(if(is_toxic, n, 0))) AS toxic"),
            expr("int(sum(if(is_toxic, 0, n))) AS harmless"),
        )
        bucketed = totals.filter("toxic > 0").withColumn(
            "bucket", shiftright("feature", _TO_BUCKET)
        )
        most_toxic = top_n_per_group(
            bucketed, ["bucket"], [expr("(harmless + 1) / toxic"), "feature"], 1
        )
        return cls(
            *(
                column.to_numpy()
                for column in most_toxic.select(*totals.columns).toArrow().columns
            )
        )


class ToxicityModel:
    """Per-feature marker probabilities, rounded to two decimals. `base_rate` is the fraction of toxic examples."""

    def __init__(self, counts: FeatureCounts, base_rate: float):
        pairs, pair_indices = np.unique(
            counts.toxic.astype(np.int64) << 32 | counts.harmless, return_inverse=True
        )
        n_toxic, n_harmless = np.divmod(pairs, 2**32)
        self._chances = {
            label: _marker_probabilities(
                n_toxic - (label is True),
                np.maximum(n_harmless - (label is False), 0),
                base_rate,
            ).round(2)
            for label in (None, True, False)
        }
        selected = np.flatnonzero(self._chances[False].any(axis=1)[pair_indices])
        selected = selected[counts.features[selected].argsort()]
        self._features = np.r_[
            counts.features[selected].astype(np.uint32), 2**HASH_BITS
        ]
        self._pairs = pair_indices[selected]
        # This prefilter fits in the CPU cache and lets nearly all of a text's features skip the binary search.
        self._sieve = np.zeros(2 ** (HASH_BITS - _TO_SIEVE), bool)
        self._sieve[self._features[:-1] >> _TO_SIEVE] = True

    def of(
        self, texts: Sequence[bytes], training_label: bool | None = None
    ) -> Iterator[list[float]]:
        """Yield each text's maximum marker probability at or above each grade, for words and then for n-grams.

        For training examples, set `training_label` to whether they were counted as toxic. Their own contribution to
        the counts is then excluded (leave-one-out), so they score like unseen texts.
        """
        zero_scores = [0.0] * (2 * len(GRADES))
        for start in range(0, len(texts), _JUDGED_AT_ONCE):
            vocabularies = list(map(vocabulary, texts[start : start + _JUDGED_AT_ONCE]))
            word_scores = self._marks(list(set().union(*vocabularies)), training_label)
            scored_words = set(word_scores)
            for words in vocabularies:
                yield list(
                    map(
                        max,
                        zip(zero_scores, *map(word_scores.get, words & scored_words)),
                    )
                )

    def _marks(
        self, words: list[bytes], training_label: bool | None
    ) -> dict[bytes, list[float]]:
        """Map each word to the maximum marker probabilities of its features, omitting words where all are zero."""
        features = hash_features(words)
        hits = np.flatnonzero(self._sieve.take(features >> _TO_SIEVE))
        positions = self._features.searchsorted(features[hits])
        is_known = self._features[positions] == features[hits]
        hits = hits[is_known]
        positions = positions[is_known]
        word_ends = np.cumsum(
            np.fromiter(map(len, words), np.int64, len(words)) + len(_WORD_PADDING)
        )
        is_ngram = hits >= len(words)
        offsets = (hits - len(words)) % (
            (len(features) - len(words)) // len(NGRAM_BYTES)
        )
        word_indices, rows = np.unique(
            np.where(is_ngram, word_ends.searchsorted(offsets), hits),
            return_inverse=True,
        )
        scores = np.zeros((len(word_indices), 2, len(GRADES)))
        np.maximum.at(
            scores,
            (rows, is_ngram.astype(int)),
            self._chances[training_label][self._pairs[positions]],
        )
        indexed_scores = zip(
            word_indices.tolist(), scores.reshape(-1, 2 * len(GRADES)).tolist()
        )
        return {
            words[i]: probabilities
            for i, probabilities in indexed_scores
            if any(probabilities) and i < len(words)
        }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _COUNTED_AT_ONCE)
        for batch in batches
        for i in range(0, len(batch), _COUNTED_AT_ONCE)
    )
    for chunk in chunks:
        labelled = zip(map(vocabulary, byte_strings(chunk[0])), chunk[1].to_pylist())
        keys = [
            np.unique_counts(hash_features(words)).values << 1 | is_toxic
            for words, is_toxic in labelled
        ]
        keys, counts = np.unique_counts(np.concatenate(keys))
        columns = (keys >> 1).astype(np.int32), keys & 1 == 1, counts.astype(np.int32)
        yield pa.record_batch(list(columns), ["feature", "is_toxic", "n"])


def _marker_probabilities(
    n_toxic: np.ndarray, n_harmless: np.ndarray, base_rate: float
) -> np.ndarray:
    rates = base_rate + (1 - base_rate) * np.array([*GRADES, 0])
    log_joint = (
        np.log([*GRADES.values(), 1])
        + np.outer(n_toxic, np.log(rates))
        + np.outer(n_harmless, np.log1p(-rates))
    )
    return np.exp(
        log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
    ).cumsum(axis=1)[:, :-1]
