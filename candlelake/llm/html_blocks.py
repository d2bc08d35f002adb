"""Parse a web page into leaf blocks: the runs of text between block-level tags, each with its tag path."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output picture q "
    "rb rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed frame hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noembed|noframes|iframe"

# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """A leaf text block of a page.

    Attributes:
        path: The ancestor tags, plus each word of their classes, ids and roles prefixed with a dot.
        link_share: The fraction of the text that is inside links (link density).
        closed: The number of the previous block's ancestors that were closed before this block.
        opened: The number of this block's ancestors that were opened after the previous block.
    """

    text: str
    path: frozenset[str]
    link_share: float
    closed: int
    opened: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty leaf blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is accepted: missing end tags are implied, and unmatched ones are ignored, except `p` and `br`, which
    break the text as in a browser. Comments, scripts, styles, controls and hidden elements are skipped.
    """
    parser = _PageParser()
    tokens = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
    parser.add_text(next(tokens))
    for _, slash, tag, attributes, text in zip(*[tokens] * 5):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    """An open element. Inline elements are tracked only to hide their text, and close with the enclosing `block`."""

    tag: str
    block: str
    path: frozenset[str]
    is_seen: bool


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("", "", frozenset(), True)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._in_link, self._linked = False, 0
        self._last_depth = self._least_depth = 1

    def add_text(self, text: str) -> None:
        if self._open[-1].is_seen:
            self._texts.append(text := unescape(text))
            self._linked += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            if (
                self._open_tags.get(tag) or _is_hidden(attributes)
            ) and not attributes.endswith("/"):
                self._push(self._open[-1]._replace(tag=tag, is_seen=False))
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _NON_TEXT_TAGS:
            if not attributes.endswith("/"):
                self._push(_Element(tag, tag, self._open[-1].path, False))
        elif not (tag in _VOID_TAGS or tag in _DOCUMENT_TAGS):
            if self._open[-1].is_seen:
                self.end_block()
            while self._open[-1].block in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(_create_child_element(self._open[-1], tag, attributes))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags.get(tag):
            while self._open[-1].tag != tag:
                self._pop()
            self._pop()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "p" and self._open[-1].is_seen:
            self.end_block()

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            depth = len(self._open)
            depth_changes = (
                self._last_depth - self._least_depth,
                depth - self._least_depth,
            )
            self.blocks.append(
                Block(
                    text,
                    self._open[-1].path,
                    min(self._linked / len(text), 1),
                    *depth_changes,
                )
            )
            self._last_depth = self._least_depth = depth
        self._texts, self._linked = [], 0

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> None:
        if self._open[-1].is_seen:
            self.end_block()
        self._open_tags[self._open.pop().tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))


@lru_cache(maxsize=4096)
def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    values = _parse_attributes(attributes)
    name_parts = _NAME_PART.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop"))
    )
    path_tokens = {tag, *(f".{part.lower()}" for part in name_parts)}
    path = parent.path if path_tokens <= parent.path else parent.path | path_tokens
    return _Element(tag, tag, path, parent.is_seen and not _is_hidden(attributes))


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}


def _is_hidden(attributes: str) -> bool:
    lowercased = attributes.lower()
    if "hidden" not in lowercased and "none" not in lowercased:
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or bool(_NOT_DISPLAYED.search(values.get("style", "")))
