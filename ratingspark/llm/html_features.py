"""Feature extraction and weak labels for the block labeller.

Markup often identifies article content and boilerplate explicitly. These cues provide the training
labels and are also part of each block's tag-path vector. They are masked on some training pages so
that the network learns to work without them. On others, blocks swap their non-cue features so that
it learns to trust a cue even when a comment reads like an article.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log
from typing import NamedTuple
from zlib import crc32

import numpy as np

from ratingspark.llm.html_blocks import Block, Element, Page

# Tags, and tokens in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu "
    "menubar modal nav navbar navigation newsletter notice notification pager pagination popular "
    "popup promo recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe teaser toolbar topbar trending widget".split()
)
# Tags and tokens that indicate the article itself and the main content area around it.
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose prose is attributed to their parent.
GROUPING_TAGS = frozenset("blockquote dl figure ol ul".split())
# Unlike a tag, an attribute token marks the article only if it covers this share of the page's prose.
MIN_NAMED_SHARE = 0.2

N_CUES = 3
N_NUMERIC_FEATURES = 7
PATH_HASH_DIM = 96
WORD_HASH_DIM = 96
N_FEATURES = N_CUES + N_NUMERIC_FEATURES + PATH_HASH_DIM + WORD_HASH_DIM
# L2 norm of the word vector. At unit norm, the network overfits to the words of a small sample.
WORD_SCALE = 0.2
TYPICAL_LENGTH = 50

CLUTTER, CONTENT, UNKNOWN = 0, 1, -1


class Path(NamedTuple):
    """Markup cues accumulated from an element and its ancestors.

    ``level`` is 2 inside an article, 1 inside the main content area and 0 otherwise. ``tag_level``
    is the same, using tags only. ``slots`` is a bitmask of the path's hashed tags and tokens.
    """

    clutter: bool = False
    header: bool = False
    level: int = 0
    tag_level: int = 0
    slots: int = 0


@dataclass(slots=True)
class Leaf:
    """A block's input features and the weak label derived from its markup."""

    text: str
    cues: tuple[bool, ...]
    measures: tuple[float, ...]
    slots: int
    in_densest: bool
    weak_label: int

    def without_cues(self) -> "Leaf":
        """Return a copy with cues masked, as if the page had only plain ``div`` elements.

        Boilerplate inside the article is then indistinguishable from it, so is labelled ``UNKNOWN``.
        """
        label = (
            UNKNOWN
            if self.weak_label == CLUTTER and self.in_densest
            else self.weak_label
        )
        return replace(
            self,
            cues=(False,) * N_CUES,
            slots=_hash_to_bitmask(["div"]),
            weak_label=label,
        )

    def looking_like(self, other: "Leaf") -> "Leaf":
        """Return a copy of ``other`` with this block's cues and label, or ``self`` if it has no cues."""
        augmented = replace(other, cues=self.cues, weak_label=self.weak_label)
        return augmented if any(self.cues) else self


def extract_leaves(page: Page) -> list[Leaf]:
    """Return the features and weak label of each block in a page."""
    outline = _ContentOutline(page)
    return [outline.describe(block) for block in page.blocks]


class _ContentOutline:
    """The distribution of a page's *prose*: the text outside links and marked boilerplate."""

    def __init__(self, page: Page):
        self.paths = paths = _build_tag_paths(page)
        self.n_blocks = Counter(block.element for block in page.blocks)
        self.prose = Counter()
        for block in page.blocks:
            if not (paths[block.element].clutter or paths[block.element].header):
                self.prose[self.holder(block.element)] += len(block.text) * (
                    1 - block.link_share
                )
        self.total = self.prose.total() or 1

        self.level = max(
            (paths[container].tag_level for container in +self.prose), default=0
        )
        for level in range(self.level + 1, 3):
            prose_length = sum(
                n
                for container, n in self.prose.items()
                if paths[container].level >= level
            )
            self.level = (
                level if prose_length >= MIN_NAMED_SHARE * self.total else self.level
            )

        densest = max(self.prose, key=self.prose.get, default=page.elements[0])
        if densest.tag == "section" and densest.parent.parent is not None:
            densest = densest.parent
        self.in_densest = {densest}
        for element in page.elements:
            if element.parent in self.in_densest:
                self.in_densest.add(element)

    def holder(self, element: Element) -> Element:
        """Return the container a block's prose is attributed to: its own element or an ancestor."""
        is_multi_block = self.n_blocks[element] > 1 and element.tag in ("div", "td")
        if (
            element.parent is None
            or is_multi_block
            or _content_hint_level((element.tag, *element.names))
        ):
            return element
        parent = element.parent
        return parent.parent if parent.tag in GROUPING_TAGS else parent

    def describe(self, block: Block) -> Leaf:
        element = block.element
        path = self.paths[block.element]
        prose_share = self.prose[self.holder(element)] / self.total
        in_densest = element in self.in_densest
        is_headline = element.tag == "h1" and path.level > 0
        is_nav_link = (
            block.link_share > 0.9
            and not is_headline
            and (element.tag == "li" or prose_share < 0.05)
        )
        is_boilerplate = (
            path.clutter or is_nav_link or (path.header and not is_headline)
        )
        has_content_hint = self.level > 0
        in_article = (
            has_content_hint
            and not is_boilerplate
            and (path.level >= self.level or is_headline)
        )
        if is_boilerplate or has_content_hint:
            label = CONTENT if in_article else CLUTTER
        else:
            label = _label_by_density(block, in_densest)
        numeric_features = (
            log(len(block.text) / TYPICAL_LENGTH) / 2,
            block.link_share,
            prose_share,
            in_densest,
            block.text.endswith((".", "!", "?", "。")),
            element.tag in HEADINGS,
            element.tag == "h1",
        )
        cues = (
            in_article,
            is_boilerplate or (has_content_hint and not in_article),
            has_content_hint,
        )
        return Leaf(block.text, cues, numeric_features, path.slots, in_densest, label)


def build_feature_matrix(leaves: Sequence[Leaf]) -> np.ndarray:
    """Build one row per leaf from its cues, numeric features, hashed tag path and hashed words."""
    dense_features = np.array(
        [leaf.cues + leaf.measures for leaf in leaves], np.float32
    )
    packed_paths = b"".join(leaf.slots.to_bytes(PATH_HASH_DIM // 8) for leaf in leaves)
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8)).reshape(
        -1, PATH_HASH_DIM
    )
    texts = [leaf.text.lower().encode() for leaf in leaves]
    hashes = np.fromiter(map(crc32, b" ".join(texts).split(b" ")), np.int64)
    row_indices = np.repeat(
        np.arange(len(leaves)), [text.count(b" ") + 1 for text in texts]
    )
    flat_indices = row_indices * WORD_HASH_DIM + hashes % WORD_HASH_DIM
    word_counts = np.bincount(
        flat_indices, minlength=len(leaves) * WORD_HASH_DIM
    ).reshape(-1, WORD_HASH_DIM)
    feature_groups = (
        dense_features,
        _normalise_rows(path_bits),
        WORD_SCALE * _normalise_rows(word_counts),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_to_bitmask(tokens: Sequence[str]) -> int:
    return sum({1 << crc32(token.encode()) % PATH_HASH_DIM for token in tokens})


def _content_hint_level(tokens: Sequence[str]) -> int:
    return (
        2
        if ARTICLE_NAMES.intersection(tokens)
        else int(not MAIN_NAMES.isdisjoint(tokens))
    )


def _label_by_density(block: Block, in_densest: bool) -> int:
    """Label a block on a page without article markup. Ambiguous blocks get ``UNKNOWN``."""
    if block.link_share > 0.5:
        return CLUTTER
    if in_densest or block.element.tag == "h1":
        return CONTENT
    return CLUTTER if len(block.text) < 200 else UNKNOWN


def _build_tag_paths(page: Page) -> dict[Element | None, Path]:
    h1_containers = _find_elements_containing(page, "h1")
    paths = {None: Path()}
    main_articles = {element for element in h1_containers if element.tag == "article"}
    wrappers = _find_content_wrappers(page, h1_containers, main_articles)
    for element in page.elements:
        parent_path = paths[element.parent]
        tokens = (element.tag, *element.names)
        markers = BOILERPLATE_NAMES.intersection(
            element.names
        ) | BOILERPLATE_TAGS.intersection(tokens[:1])
        # If an article contains the headline, treat the other articles as teasers or comments.
        if element.tag == "article" and main_articles:
            markers |= {"article"}
        markers = frozenset() if element in wrappers else markers
        paths[element] = Path(
            clutter=parent_path.clutter or bool(markers - {"header"}),
            header=parent_path.header or "header" in markers,
            level=max(parent_path.level, _content_hint_level(tokens)),
            tag_level=max(parent_path.tag_level, _content_hint_level(tokens[:1])),
            slots=parent_path.slots | _hash_to_bitmask(tokens),
        )
    return paths


def _find_content_wrappers(
    page: Page, h1_containers: set[Element], main_articles: set[Element]
) -> set[Element]:
    """Find the elements that wrap ``main``, the main article, or the headline and most of the text.

    These are not boilerplate, even if they are forms or have a class such as ``with-sidebar``.
    """
    lengths, wrappers = (
        Counter(),
        _find_elements_containing(page, "main") | main_articles,
    )
    for block in page.blocks:
        lengths[block.element] += len(block.text)
    for element in reversed(page.elements):
        lengths[element.parent] += lengths[element]
        if element in wrappers:
            wrappers.add(element.parent)
    wrappers |= {
        element for element in h1_containers if 2 * lengths[element] > lengths[None]
    }
    return {
        element
        for element in wrappers - {None}
        if element.tag not in BOILERPLATE_TAGS - {"form"}
    }


def _find_elements_containing(page: Page, tag: str) -> set[Element]:
    """Return the elements with the given tag and all of their ancestors."""
    matches = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in matches:
            matches |= {element, element.parent}
    return matches - {None}
