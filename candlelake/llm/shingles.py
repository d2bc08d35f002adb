"""Word shingle hashing for SimHash fingerprints and bottom-k sketches."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so hashes can be reproduced in SQL.
SEED = 42
_BLOCK_SIZE = 2**16


def shingle_hashes(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 hash of each space-joined shingle of `length` words, in blocks of bounded size.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than `length` words
    produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(length, len(words))))
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    while len(block := np.fromiter(islice(hashes, _BLOCK_SIZE), np.uint64)):
        yield block
