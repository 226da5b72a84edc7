"""Parse a web page into leaf text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline elements. Every other element starts and ends a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is never rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Attributes whose values indicate an element's purpose.
NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens from its ``NAMING_ATTRIBUTES``."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``link_share`` is its link density."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page: its elements (parents before children) and its blocks in reading order."""

    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str | None) -> Page:
    """Parse HTML into text blocks, tolerating malformed markup. Null input gives an empty page.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on them.
    parser.feed((html or "").removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        # Stack of open tags: (tag name, enclosing block-level element, is visible).
        self._open = [("", self.page.elements[0], True)]
        self._n_open = Counter()
        self._texts: list[str] = []
        self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_visible = (
            tag not in NON_CONTENT_TAGS
            and not is_hidden
            and attributes.get("aria-hidden") != "true"
        )
        is_block = tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS
        if is_block and tag not in VOID_TAGS:
            self._close_implied(tag)
        elif tag == "a" and self._open[-1][0] == "a":
            self._close_innermost()
        _, element, parent_visible = self._open[-1]
        if is_block and is_visible and parent_visible:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if is_block and is_visible and parent_visible:
            attr_text = " ".join(
                attributes.get(name) or "" for name in NAMING_ATTRIBUTES if attrs
            )
            element = Element(
                tag, tuple(map(str.lower, _NAME_WORD.findall(attr_text))), element
            )
            self.page.elements.append(element)
        self._open.append((tag, element, parent_visible and is_visible))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag in INLINE_TAGS:
            # A misnested inline end tag does not close blocks opened after its start tag.
            while self._open[-1][0] in INLINE_TAGS and self._close_innermost() != tag:
                pass
        else:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._texts.append(data)
            if self._n_open["a"]:
                self._n_linked += len(data.strip())

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            link_share = min(self._n_linked / len(text), 1.0)
            self.page.blocks.append(Block(text, self._open[-1][1], link_share))
        self._texts, self._n_linked = [], 0

    def _close_implied(self, tag: str) -> None:
        """Close any paragraph, list item or cell implicitly ended by this block-level start tag."""
        tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
        while True:
            innermost_tag, element, is_visible = self._open[-1]
            if innermost_tag not in tags_to_close and not (
                is_visible and element.tag in tags_to_close
            ):
                return
            self._close_innermost()

    def _close_innermost(self) -> str:
        if self._open[-1][1] is not self._open[-2][1]:
            self.end_block()
        tag = self._open.pop()[0]
        self._n_open[tag] -= 1
        return tag
