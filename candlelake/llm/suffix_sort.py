"""Multikey quicksort of suffixes (Bentley and Sedgewick, 1997) and splitter-based range partitioning.

Suffixes are compared to a fixed depth. Adjacent suffixes of a text that share an *anchor* are grouped into one
`SuffixRun`, so their bytes are stored once. A suffix has three sort keys: `lead` (the anchor n-gram), `tail`
(the following bytes, up to the depth) and `head` (from the anchor back to the suffix's start). A run is split
when its suffixes fall on different sides of a pivot. A suffix's partition depends only on its own bytes, so
equal suffixes stay together.
"""

from collections.abc import Iterator
from typing import NamedTuple

_LEAD, _TAIL, _HEAD, _EXHAUSTED = range(4)


class SuffixRun(NamedTuple):
    """Suffixes that share an anchor.

    Bit `d` of the `starts` bitmask represents the suffix starting `d` bytes before the anchor. `head` is reversed.
    """

    lead: bytes
    tail: bytes
    head: bytes
    starts: int
    row: int


def find_repeated_suffixes(runs: list[SuffixRun], depth: int) -> Iterator[SuffixRun]:
    """Sort one bucket and yield, in order, the suffixes whose first `depth` bytes match another suffix."""
    stack = [(runs, _LEAD)]
    while stack:
        runs, key = stack.pop()
        if len(runs) < 2:
            continue
        if key == _EXHAUSTED:
            yield from _mask_runs(runs, _duplicate_starts_mask(runs))
        else:
            pivot = _median(runs[:: len(runs) // 5 + 1], key)
            less, equal, greater = _partition(runs, key, pivot, depth)
            stack += [(greater, key), (equal, key + 1), (less, key)]


def build_splitter_tree(
    sample: list[SuffixRun], runs_per_bucket: int, depth: int
) -> tuple:
    """Build a splitter tree by quicksorting the sample until each range has at most `runs_per_bucket` runs.

    An internal node is `(key, splitter, less, equal, greater)`, and a leaf is `(bucket, duplicate_mask)`. An
    oversized group with the same `lead` is split further on the other keys. A group equal on all keys cannot be
    split, but the sample then confirms it as duplicated: `duplicate_mask` marks the starts of those suffixes.
    """
    n_assigned = 0

    def build_subtree(runs: list[SuffixRun], key: int) -> tuple:
        nonlocal n_assigned
        if key == _EXHAUSTED:
            return n_assigned // runs_per_bucket, _duplicate_starts_mask(runs)
        if len(runs) <= runs_per_bucket:
            n_assigned += len(runs)
            return (n_assigned - len(runs) // 2) // runs_per_bucket, 0
        splitter = _median(runs, key)
        less, equal, greater = _partition(runs, key, splitter, depth)
        return (
            key,
            splitter,
            build_subtree(less, key),
            build_subtree(equal, key + 1),
            build_subtree(greater, key),
        )

    return build_subtree(sample, _LEAD)


def partition_runs(
    runs: list[SuffixRun], tree: tuple, depth: int
) -> Iterator[tuple[SuffixRun, int | None]]:
    """Yield `(run, bucket)` pairs, splitting runs as needed. The bucket is None for duplicates the tree confirms."""
    if not runs:
        return
    match tree:
        case (bucket, duplicate_mask):
            yield from ((run, None) for run in _mask_runs(runs, duplicate_mask))
            yield from ((run, bucket) for run in _mask_runs(runs, ~duplicate_mask))
        case (key, splitter, *subtrees):
            for partition, subtree in zip(
                _partition(runs, key, splitter, depth), subtrees
            ):
                yield from partition_runs(partition, subtree, depth)


def _median(runs: list[SuffixRun], key: int) -> bytes:
    return sorted(run[key] for run in runs)[len(runs) // 2]


def _partition(
    runs: list[SuffixRun], key: int, pivot: bytes, depth: int
) -> tuple[list[SuffixRun], list[SuffixRun], list[SuffixRun]]:
    less, equal, greater = [], [], []
    for run in runs:
        value = run[key]
        if value == pivot:
            equal.append(run)
            continue
        side = less if value < pivot else greater
        tie_mask = (
            0
            if key == _LEAD
            else _short_suffix_mask(
                run, key, _common_prefix_length(value, pivot), depth
            )
        )
        if tie_mask:
            equal.append(run._replace(starts=tie_mask))
            side += _mask_runs([run], ~tie_mask)
        else:
            side.append(run)
    return less, equal, greater


def _short_suffix_mask(run: SuffixRun, key: int, length: int, depth: int) -> int:
    """Return a bitmask of the run's suffixes whose tail or head (selected by `key`) has at most `length` bytes."""
    if key == _HEAD:
        return run.starts & ((2 << length) - 1)
    return run.starts & (-1 << (depth - len(run.lead) - length))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _duplicate_starts_mask(runs: list[SuffixRun]) -> int:
    seen_mask = duplicate_mask = 0
    for run in runs:
        duplicate_mask |= seen_mask & run.starts
        seen_mask |= run.starts
    return duplicate_mask


def _mask_runs(runs: list[SuffixRun], mask: int) -> Iterator[SuffixRun]:
    for run in runs:
        if masked_starts := run.starts & mask:
            yield (
                run
                if masked_starts == run.starts
                else run._replace(starts=masked_starts)
            )
