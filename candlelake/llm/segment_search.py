"""Exact top-k inner product search within score bands, pruned with per-segment vector statistics.

Over a segment of length n, the inner product of two vectors is bounded by n * (mean * mean +/- std * std).
Pairs are checked against long segments first and then against shorter ones, which give tighter bounds. Only
pairs that could still reach the top k are scored exactly.
"""

from typing import NamedTuple

import numpy as np

SEGMENT_LENGTHS = (16, 4, 2)
# Squared norms below this limit guarantee that all scores and their partial sums fit in a long.
MAX_SCORE = 2**62

_QUERIES_AT_ONCE = 128
_FIRST_ROWS = 64
_MOST_ROWS = 1024
_CELLS_AT_ONCE = 2**17


class Vectors(NamedTuple):
    """Integer vectors of equal dimension, with their ids, integer labels and segment statistics (`summaries`)."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: np.ndarray

    def part(self, indices: slice | np.ndarray) -> "Vectors":
        """Return the subset of vectors selected by `indices`."""
        return Vectors(*(column[indices] for column in self))


class SearchResults(NamedTuple):
    """Search results as row indices, plus the number of pairs that were scored exactly."""

    queries: np.ndarray
    bands: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


def padded_width(width: int) -> int:
    """Round `width` up to a positive multiple of the longest segment length."""
    return max(1, -(-width // SEGMENT_LENGTHS[0])) * SEGMENT_LENGTHS[0]


def compute_segment_stats(values: np.ndarray) -> np.ndarray:
    """Return each vector's segment means followed by its standard deviations, for each segment length in order."""
    floats = values.astype(np.float64)
    if (np.square(floats).sum(axis=1) >= MAX_SCORE).any():
        raise OverflowError("a vector is so long that its scores would not fit a long")
    levels = (
        floats.reshape(len(floats), floats.shape[1] // length, length)
        for length in SEGMENT_LENGTHS
    )
    return np.hstack(
        [stat for level in levels for stat in (level.mean(axis=2), level.std(axis=2))],
        dtype=np.float32,
    )


def find_top_k_per_band(
    queries: Vectors,
    lows: np.ndarray,
    highs: np.ndarray,
    candidates: Vectors,
    k: int,
    same_label: bool,
) -> SearchResults:
    """Find the top `k` candidates for each query and score band (`lows` to `highs`), excluding self-matches.

    `candidates` must be sorted by ascending id, which breaks ties. If `same_label` is true, only candidates with
    the query's label are eligible; otherwise only those with a different label are.
    """
    results, n_scored = [], 0
    for query_start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
        query_batch = queries.part(query_slice)
        top_k = _TopKBuffer(lows[query_slice], highs[query_slice], k)
        start = 0
        while start < len(candidates.ids):
            # Start with small batches to raise the score thresholds early, so the bounds can prune later batches.
            batch = candidates.part(
                slice(start, start + min(max(start, _FIRST_ROWS), _MOST_ROWS))
            )
            eligible = ((query_batch.labels[:, None] == batch.labels) == same_label) & (
                query_batch.ids[:, None] != batch.ids
            )
            left, right = _prune_candidate_pairs(
                query_batch, batch, eligible, *top_k.wanted()
            )
            top_k.offer(
                left,
                start + right,
                _compute_exact_scores(query_batch.values, batch.values, left, right),
            )
            start = start + len(batch.ids)
            n_scored = n_scored + len(left)
        query_idx, bands = np.divmod(top_k.slots, lows.shape[1])
        results.append((query_start + query_idx, bands, top_k.rows, top_k.scores))
    return SearchResults(*map(np.concatenate, zip(*results)), n_scored)


def score_bounds(
    left: np.ndarray, right: np.ndarray, width: int, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's score, using the segment statistics at `level`."""
    length = SEGMENT_LENGTHS[level]
    n_segments = width // SEGMENT_LENGTHS[level]
    start = sum(2 * width // prev_length for prev_length in SEGMENT_LENGTHS[:level])

    def compute_terms(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = stats[:, start : start + 2 * n_segments] * np.float32(length**0.5)
        # An extra deviation term, proportional to the vector's norm, covers all float32 rounding error.
        tolerance = np.linalg.norm(scaled, axis=1, keepdims=True) * np.float32(
            ((width + 32) * 2.0**-22) ** 0.5
        )
        return scaled[:, :n_segments], np.hstack([scaled[:, n_segments:], tolerance])

    centre, radius = (
        lhs @ rhs.T for lhs, rhs in zip(compute_terms(left), compute_terms(right))
    )
    return centre - radius, centre + radius


def _prune_candidate_pairs(
    queries: Vectors,
    candidates: Vectors,
    pair_mask: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs in `pair_mask` that pass the bounds check at every level.

    Each level checks only the queries and candidates that still belong to an unpruned pair.
    """
    left = np.arange(len(queries.ids))
    right = np.arange(len(candidates.ids))
    min_scores = min_scores.astype(np.float32)[:, None]
    max_scores = max_scores.astype(np.float32)[:, None]
    for level in range(len(SEGMENT_LENGTHS)):
        lower, upper = score_bounds(
            queries.summaries[left],
            candidates.summaries[right],
            candidates.values.shape[1],
            level,
        )
        pair_mask = (
            pair_mask & (upper >= min_scores[left]) & (lower <= max_scores[left])
        )
        left_mask = pair_mask.any(axis=1)
        right_mask = pair_mask.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        pair_mask = pair_mask[left_mask].compress(right_mask, axis=1)
    left_pos, right_pos = pair_mask.nonzero()
    return left[left_pos], right[right_pos]


def _compute_exact_scores(
    queries: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact inner products of the given index pairs, using int32 when it cannot overflow."""
    score_bound = (
        float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1]
    )
    queries, rows = (
        values.astype(np.int32 if 0 < score_bound < 2**31 else np.int64)
        for values in (queries, rows)
    )
    scores = np.empty(len(left), np.int64)
    batch_size = max(1, _CELLS_AT_ONCE // rows.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.take(left[batch], axis=0),
            rows.take(right[batch], axis=0),
        )
    return scores


class _TopKBuffer:
    """Tracks the running top-k rows for each slot, where a slot is a (query, band) pair."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.slots = self.rows = self.scores = np.empty(0, np.int64)
        self._floors = lows.copy()
        self._highs = highs
        self._count = k

    def wanted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum scores that could still change each query's results."""
        is_active = self._floors <= self._highs
        return (
            self._floors.min(axis=1, where=is_active, initial=MAX_SCORE),
            self._highs.max(axis=1, where=is_active, initial=-MAX_SCORE),
        )

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the buffer. They must follow all previously offered rows, which win any ties."""
        passing_idx = np.flatnonzero(scores >= self.wanted()[0][queries])
        queries = queries[passing_idx]
        rows = rows[passing_idx]
        scores = scores[passing_idx]
        in_band = (self._floors[queries] <= scores[:, None]) & (
            scores[:, None] <= self._highs[queries]
        )
        pairs, bands = in_band.nonzero()
        slots = np.r_[self.slots, queries[pairs] * self._floors.shape[1] + bands]
        rows = np.r_[self.rows, rows[pairs]]
        scores = np.r_[self.scores, scores[pairs]]
        order = np.lexsort((rows, -scores, slots))
        ranks = np.arange(len(order)) - slots[order].searchsorted(slots[order])
        top_idx = order[ranks < self._count]
        kth_idx = order[ranks == self._count - 1]
        self._floors.flat[slots[kth_idx]] = scores[kth_idx] + 1
        self.slots, self.rows, self.scores = (
            slots[top_idx],
            rows[top_idx],
            scores[top_idx],
        )
