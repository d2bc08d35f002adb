"""Generate labelled training pages without manual annotation.

Pages with landmarks such as `article` and `nav` are weakly labelled from their markup. Their words are also used to
fill synthetic layouts, with and without landmarks, whose labels are known by construction.
"""

import random
import string
from collections.abc import Sequence

from candlelake.llm.html_blocks import Block, extract_leaf_blocks

# The semantic HTML element and common class names for each kind of boilerplate.
_BOILERPLATE_ELEMENTS = {
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "header": ("header", "header site-header masthead topbar banner branding logo"),
    "footer": (
        "footer",
        "footer site-footer foot contentinfo copyright legal colophon",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related related-posts complementary recommended share social tags",
    ),
    "notice": (
        "dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal disclaimer paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement ad-slot sponsor sponsored promo promotion",
    ),
    "form": ("form", "form newsletter subscribe signup login search"),
    "comments": (
        None,
        "comments comment comment-list reader-comments replies responses discussion disqus",
    ),
}
_ARTICLE_NAMES = "content main-content main article article-body post post-content entry entry-content story text"
_NEUTRAL_NAMES = (
    "container wrapper wrap page row col inner box block layout site section body item"
)
# Phrases that are common in boilerplate.
_BOILERPLATE_PHRASES = {
    "footer": (
        "© All rights reserved.",
        "Copyright",
        "Privacy policy and terms of use",
        "Powered by",
    ),
    "sidebar": ("Related articles", "Read more", "Share this", "Most popular"),
    "notice": (
        "We use cookies.",
        "This site uses cookies. Accept",
        "By continuing you agree to our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Sign up", "Log in", "Your email"),
    "comments": ("Comments", "Leave a reply", "Reader comments"),
}

_BOILERPLATE_MARKERS = frozenset(
    marker
    for tag, class_names in _BOILERPLATE_ELEMENTS.values()
    for marker in (
        tag,
        *(f".{name}" for name in class_names.split() if "-" not in name),
    )
    if marker
)
_HEADER_MARKERS = frozenset({"header", ".header"})


def label_blocks_by_landmarks(blocks: Sequence[Block]) -> list[bool] | None:
    """Return whether each block is main text according to the page's landmarks, or None if they identify none."""
    for landmark in ("article", "main"):
        excluded_markers = _BOILERPLATE_MARKERS - _HEADER_MARKERS
        labels = [
            landmark in block.path and excluded_markers.isdisjoint(block.path)
            for block in blocks
        ]
        if any(labels):
            return labels
    return None


def generate_synthetic_page(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a page with a random layout from `words`, and return its blocks and their main-text labels."""
    builder = _SyntheticPageBuilder(words, random.Random(seed))
    blocks = extract_leaf_blocks(builder.page())
    return blocks, [block.text in builder.main_texts for block in blocks]


class _SyntheticPageBuilder:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.main_texts: set[str] = set()
        self._words = words
        self._chance = rng
        self._used = set()
        # Sampling weights for this page's section markup: a semantic element, a common class name, or neither.
        self._habits = rng.choice(
            [(8, 2, 0), (4, 4, 1), (0, 1, 0), (0, 4, 1), (0, 0, 1)]
        )

    def page(self) -> str:
        before = self._some(notice=0.3, header=0.6, menu=0.8, advert=0.4, form=0.15)
        after = (
            self._some(advert=0.2, form=0.2, menu=0.2)
            + self._some(footer=0.85)
            + self._some(notice=0.2)
        )
        columns = [
            self._some(sidebar=0.3),
            self._article() + self._some(comments=0.5),
            self._some(sidebar=0.5),
        ]
        if self._maybe(0.08):
            return self._prose() if self._maybe(0.5) else self._article()
        if self._maybe(0.1):
            return f"<table><tr><td>{before}<tr><td>{'<td>'.join(columns)}<tr><td>{after}</table>"
        middle = (
            f"<main>{''.join(columns)}</main>"
            if self._habits[0] and self._maybe(0.4)
            else "".join(columns)
        )
        return self._padded(before + self._padded(middle) + after)

    def _article(self) -> str:
        title = f"<h1>{self._main_text(1, 14)}</h1>" if self._maybe(0.85) else ""
        start_tag, end_tag = self._frame(
            self._chance.choice(["article", "article", "main"]), _ARTICLE_NAMES
        )
        if end_tag != "</div>" and self._maybe(0.25):
            title = f"<header class='{self._chance.choice(['', 'entry-header'])}'>{title}</header>"
        boilerplate_probs = {
            "advert": 0.2,
            "sidebar": 0.12,
            "form": 0.06,
            "notice": 0.04,
            "menu": 0.04,
        }
        body = "".join(
            self._prose() + self._some(True, **boilerplate_probs)
            for _ in range(self._chance.randint(1, 3))
        )
        return (
            start_tag
            + title
            + self._padded(body)
            + self._some(True, comments=0.15, footer=0.1)
            + end_tag
        )

    def _prose(self) -> str:
        def make_elements(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{self._main_text(1, max_words)}</{tag}>"
                for _ in range(self._chance.randint(2, 4))
            )

        def make_element(tag: str, max_words: int) -> str:
            return f"<{tag}>{self._main_text(1, max_words)}</{tag}>"

        factory_weights = {
            lambda: make_element("p", self._chance.choice([8, 60, 60, 200])): 24,
            lambda: make_element(self._chance.choice(["h2", "h3", "h4"]), 8)
            + make_element("p", 80): 4,
            lambda: make_element(
                self._chance.choice(["blockquote", "pre", "div", "section"]), 60
            ): 3,
            lambda: "<{0}>{1}</{0}>".format(
                self._chance.choice(["ul", "ol"]), make_elements("li", 16)
            ): 2,
            lambda: f"<table><tbody><tr>{make_elements('th', 2)}<tr>{make_elements('td', 4)}</table>": 1,
            lambda: f"<p><a href=/>{self._main_text(2, 12)}</a></p>": 2,
            lambda: f"<blockquote>{make_element('p', 40)}</blockquote>": 1,
            lambda: f"<figure>{make_element('figcaption', 14)}</figure>": 1,
        }
        factories = self._chance.choices(
            list(factory_weights),
            factory_weights.values(),
            k=self._chance.randint(1, 5),
        )
        return "".join(factory() for factory in factories)

    def _some(self, require_marker: bool = False, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._maybe(probability)
        ]
        self._chance.shuffle(kinds)
        sections = (
            (
                self._frame(*_BOILERPLATE_ELEMENTS[kind], require_marker),
                self._padded(self._furniture(kind)),
            )
            for kind in kinds
        )
        return "".join(
            start_tag + html + end_tag for (start_tag, end_tag), html in sections
        )

    def _furniture(self, kind: str) -> str:
        phrase = (
            self._chance.choice(_BOILERPLATE_PHRASES.get(kind, [""]))
            if self._maybe(0.6)
            else ""
        )
        if kind == "menu":
            return self._links(2)
        if kind == "header":
            return self._line(self._text(1, 5), "h1", "div", "p") + (
                self._links(2) if self._maybe(0.4) else ""
            )
        if kind not in ("sidebar", "comments"):
            line = self._line(f"{phrase} {self._text(2, 30)}", "p", "span", "span")
            return line + (self._links(3) if self._maybe(0.25) else "")
        heading = (
            self._line(phrase or self._text(1, 3), "h2", "h3", "h4")
            if self._maybe(0.7)
            else ""
        )
        if kind == "sidebar" and self._maybe(0.65):
            return heading + self._links(10)
        has_author = kind == "comments" and self._maybe(0.6)
        entries = (
            f"<div>{self._line(self._text(1, 3), 'b', 'div') if has_author else ''}<p>{self._text(4, 80)}</p></div>"
            for _ in range(self._chance.randint(1, 4))
        )
        return heading + "".join(
            self._line(entry, "span", "span", "li", "article") for entry in entries
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._text(1, max_words)}</a>"
            for _ in range(self._chance.randint(1, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _frame(
        self, tag: str | None, class_names: str, require_marker: bool = False
    ) -> tuple[str, str]:
        markup_style = self._chance.choices(
            ["element", "class", "nothing"], self._habits
        )[0]
        class_name = self._chance.choice(class_names.split())
        if markup_style == "element" and tag:
            return (
                f"<{tag} class='{class_name if self._maybe(0.25) else ''}'>",
                f"</{tag}>",
            )
        if markup_style == "nothing" and not require_marker:
            class_name = "".join(
                self._chance.choices(
                    string.ascii_lowercase, k=self._chance.choice([0, 0, 4])
                )
            )
        return f"<div class='{class_name}'>", "</div>"

    def _padded(self, html: str) -> str:
        """Randomly add a wrapper element that has no effect on labels, even if its class name suggests main text."""
        class_name = self._chance.choice(
            (_ARTICLE_NAMES if self._maybe(0.2) else _NEUTRAL_NAMES).split()
        )
        tag = self._chance.choice(["div", "div", "section"])
        return (
            f"<{tag} class='{class_name}'>{html}</{tag}>" if self._maybe(0.3) else html
        )

    def _line(self, html: str, *tags: str) -> str:
        return "<{0}>{1}</{0}>".format(self._chance.choice(tags), html)

    def _main_text(self, min_words: int, max_words: int) -> str:
        self.main_texts.add(text := self._text(min_words, max_words))
        words = text.split()
        if len(words) > 8 and self._maybe(0.25):
            words[2], words[4] = f"<a href=/>{words[2]}", f"{words[4]}</a>"
        return " ".join(words)

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate random text that is unique within the page."""
        text = " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        )
        while text in self._used:
            text += self._chance.choice(string.ascii_lowercase)
        self._used.add(text)
        return text

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
