"""Shared utilities for byte-level tokenizers: vocabulary paths, pre-tokenization and a pre-token cache."""

import os
import sys
from collections.abc import Callable
from functools import cache
from typing import Any

import regex
from tokenizers import Regex, normalizers

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def unknown_characters() -> frozenset[str]:
    """Return the letters and digits known to `regex` but too new for the tokenizer libraries' Unicode tables."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(
        normalizers.Replace(Regex(alnum_pattern), "").normalize_str(alnum_chars)
    )


class PretokenSplitter:
    """Splits text into pre-tokens, treating `unknown_chars` as symbols to match the tokenizer libraries."""

    def __init__(self, pattern: str, unknown_chars: frozenset[str]):
        self._pattern = regex.compile(pattern)
        self._unknown = unknown_chars
        self._as_symbols = dict.fromkeys(
            map(ord, unknown_chars), "\N{REPLACEMENT CHARACTER}"
        )

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._unknown.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._as_symbols))
        ]


class PretokenCache(dict):
    """Two-generation cache that memoizes `compute(pretoken)` for up to `2 * entries` short pre-tokens.

    When the current generation fills up, it replaces the older one, whose entries are promoted back only on
    access. A cache hit therefore costs one dictionary lookup and no bookkeeping.
    """

    def __init__(self, compute: Callable[[str], Any], entries: int = CACHE_ENTRIES):
        super().__init__()
        self._compute = compute
        self._entries = entries
        self._older = {}

    def __missing__(self, pretoken: str) -> Any:
        value = self._older.pop(pretoken, None)
        if value is None:
            value = self._compute(pretoken)
        if len(pretoken) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._entries:
                self._older = dict(self)
                self.clear()
            self[pretoken] = value
        return value
