"""A word-level Aho-Corasick automaton stored in flat arrays, using about 35 bytes per indexed word.

The patterns are all word n-grams of the indexed items. Each state is a phrase from those items, identified by its
length in words (`depth`) and the `end` position of its first occurrence. This makes most edges and failure links
implicit: the next word in the array gives the outgoing edge, and the phrase minus its first word ends at the same
position. Edges and links are stored explicitly only where a phrase repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Word IDs start at 1. This sentinel separates items, separates texts and marks out-of-vocabulary words.
NO_WORD = 0
_LANE_WORDS = 128


@dataclass(frozen=True)
class WordAutomaton:
    """An automaton that matches n-grams of `width` words.

    Attributes:
        words: Concatenated word IDs of all items, with `NO_WORD` before and after each item.
        seen: For each position, the depth of the longest previously seen phrase that ends there.
        seen_at: End position of that phrase's first occurrence.
        from_root: For each word, the position of its first occurrence.
        edges: Sorted keys of the explicit non-root edges, whose destination positions are in `targets`.
        outputs: Sorted accepting states, one per pattern occurrence, whose item indices are in `owners`.
    """

    width: int
    words: np.ndarray
    seen: np.ndarray
    seen_at: np.ndarray
    from_root: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    owners: np.ndarray
    pattern_widths: frozenset[int]

    @classmethod
    def build(cls, words: np.ndarray, width: int) -> "WordAutomaton":
        """Build the automaton breadth-first. An item shorter than `width` words becomes a single pattern."""
        separators = np.flatnonzero(words == NO_WORD)
        radix = int(words.max()) + 1
        item_lengths = np.diff(separators) - 1
        from_root = np.zeros(radix, np.int32)
        seen = np.zeros(len(words), np.min_scalar_type(width))
        seen_at = np.zeros(len(words), np.int32)
        first_end = np.zeros(len(words), np.int32)
        ends = np.flatnonzero(words).astype(np.int32)
        edges, outputs = [], []
        for depth in range(1, width + 1):
            parents = first_end[ends - 1]
            keys = _state(parents, depth - 1, width) * radix + words[ends]
            _, first_indices, phrase_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            first_end[ends] = ends[first_indices[phrase_ids]]
            is_new = first_end[ends] == ends
            seen[ends[~is_new]], seen_at[ends[~is_new]] = (
                depth,
                first_end[ends[~is_new]],
            )
            if depth == 1:
                from_root[keys[is_new]] = ends[is_new]
            else:
                is_branch = is_new & (parents != ends - 1)
                edges.append((keys[is_branch], ends[is_branch]))
            pattern_ends = (
                ends if depth == width else separators[1:][item_lengths == depth] - 1
            )
            outputs.append(
                (
                    _state(first_end[pattern_ends], depth, width),
                    separators.searchsorted(pattern_ends).astype(np.int32) - 1,
                )
            )
            ends = ends[words[ends + 1] != NO_WORD] + 1
        widths = frozenset(np.unique(np.minimum(item_lengths, width)).tolist()) - {0}
        return cls(
            width,
            words,
            seen,
            seen_at,
            from_root,
            *_build_lookup_table(edges),
            *_build_lookup_table(outputs),
            widths
        )

    def matches(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each pattern width with the end positions and states of its matches in `text`."""
        ends, depths = self._run(text)
        min_width = min(self.pattern_widths, default=self.width)
        positions = np.flatnonzero(depths >= min_width)
        ends, depths = ends[positions], depths[positions]
        for depth in range(self.width, min_width - 1, -1):
            at_depth = np.flatnonzero(depths == depth)
            if depth in self.pattern_widths:
                states = _state(ends[at_depth], depth, self.width)
                is_pattern = self.outputs[self.outputs.searchsorted(states)] == states
                yield depth, positions[at_depth[is_pattern]], states[is_pattern]
            ends[at_depth], depths[at_depth] = self._failure(
                ends[at_depth], depths[at_depth]
            )

    def items_of(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of the patterns in `states`."""
        states = np.unique(states)
        starts = self.outputs.searchsorted(states)
        counts = self.outputs.searchsorted(states, "right") - starts
        return np.unique(
            self.owners[
                np.repeat(starts + counts - counts.cumsum(), counts)
                + np.arange(counts.sum())
            ]
        )

    def _run(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word. Only the last `width` words affect it, so chunks run as parallel lanes."""
        overlap = self.width - 1
        n_lanes = -(-len(text) // _LANE_WORDS)
        padded = np.pad(text, (overlap, n_lanes * _LANE_WORDS - len(text)))
        ends, depths = np.zeros((2, n_lanes), np.int32)
        states = np.empty((2, _LANE_WORDS, n_lanes), np.int32)
        for step in range(overlap + _LANE_WORDS):
            self._advance(ends, depths, padded[step::_LANE_WORDS][:n_lanes])
            states[:, max(step - overlap, 0)] = ends, depths
        return states[0].T.ravel()[: len(text)], states[1].T.ravel()[: len(text)]

    def _advance(self, ends: np.ndarray, depths: np.ndarray, words: np.ndarray) -> None:
        """Advance each lane in place by one word, following failure links to a matching edge or back to the root."""
        lanes = np.flatnonzero((depths > 0) & (words != NO_WORD))
        end = ends[lanes]
        depth = depths[lanes]
        word = words[lanes]
        ends[:], depths[:] = self.from_root[words], words != NO_WORD
        while len(lanes):
            keys = _state(end, depth, self.width) * len(self.from_root) + word
            edge_indices = self.edges.searchsorted(keys)
            has_implicit_edge = (self.words[end + 1] == word) & (depth < self.width)
            has_edge = has_implicit_edge | (self.edges[edge_indices] == keys)
            ends[lanes[has_edge]] = np.where(
                has_implicit_edge, end + 1, self.targets[edge_indices]
            )[has_edge]
            depths[lanes[has_edge]] = depth[has_edge] + 1
            unmatched = ~has_edge & (depth > 1)
            lanes, word, (end, depth) = (
                lanes[unmatched],
                word[unmatched],
                self._failure(end[unmatched], depth[unmatched]),
            )

    def _failure(
        self, ends: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.where(depths - 1 > self.seen[ends], ends, self.seen_at[ends]),
            depths - 1,
        )


def _state(ends: np.ndarray, depth: np.ndarray | int, width: int) -> np.ndarray:
    return ends.astype(np.int64) * (width + 1) + depth


def _build_lookup_table(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and values sorted by key, ending with a sentinel greater than any lookup key."""
    keys, values = map(
        np.concatenate, zip(*parts, (np.array([2**63 - 1]), np.zeros(1, np.int32)))
    )
    order = keys.argsort()
    return keys[order], values[order]
