"""Feature extraction for the block labeller: tag path, hashed bag of words and a few numeric features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.page_blocks import Page

PATH_SIZE, WORD_SIZE, MEASURES = 96, 32, 8
FEATURE_SIZE = PATH_SIZE + WORD_SIZE + MEASURES

# The low bits of a path vector are reserved for role flags (FURNITURE marks boilerplate). The rest are hashed features.
FURNITURE = 1
ARTICLE = 2
MAIN = 4
HEADING = 8
HEADER = 16
_NUM_ROLE_FLAGS = 5

BOILERPLATE_TAGS = (
    "aside button desc dialog footer form header label menu nav select text".split()
)
BOILERPLATE_NAMES = (
    "ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header legal"
    " login masthead menu modal nav navigation newsletter notice pager pagination popup promo rail recommended related"
    " replies reply responses search share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
).split()
ARTICLE_NAMES = "article entry post story".split()
MAIN_NAMES = "content main".split()

_TAG_ROLE_FLAGS = dict.fromkeys(BOILERPLATE_TAGS, FURNITURE) | {
    f"h{level}": HEADING for level in range(1, 7)
}
_TAG_ROLE_FLAGS |= {"article": ARTICLE, "main": MAIN, "header": FURNITURE | HEADER}
_NAME_ROLE_FLAGS = dict.fromkeys(BOILERPLATE_NAMES, FURNITURE) | dict.fromkeys(
    ARTICLE_NAMES, ARTICLE
)
_NAME_ROLE_FLAGS |= dict.fromkeys(MAIN_NAMES, MAIN) | {"header": FURNITURE | HEADER}

# Match compound names that have no separator, such as "sitefooter" and "commentlist".
_LAYOUT_AFFIXES = (
    "area|bar|block|bottom|box|container|list|main|page|section|site|top|wrap|wrapper"
)
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    f"(?:{_LAYOUT_AFFIXES})?(?:{'|'.join(BOILERPLATE_NAMES)}){{1,2}}(?:{_LAYOUT_AFFIXES})?"
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"display\s*:\s*none|\shidden(?=\s*(?:=|/|\Z)|\s+[\w-]+\s*=)", re.IGNORECASE
)

# Text content elements, as opposed to layout containers.
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
# A class like "has-sidebar" describes the layout around an element, not the element itself.
_LAYOUT_MODIFIERS = frozenset("has layout no with without".split())


class PageOutline:
    """The structural context of each block in a page.

    ``containers`` holds each block's nearest enclosing element that is not a paragraph, heading or list. ``prose``
    counts non-link characters per container. ``paths`` holds each block's bitmask of ancestor tags and names.
    """

    def __init__(self, page: Page, flags_fn: Callable[[str, str], int] | None = None):
        self.page = page
        elements = page.elements
        blocks = page.blocks
        parents = {element.parent for element in elements}
        block_counts = Counter(block.element for block in blocks)
        nearest, element_counts = [0], Counter(elements)
        for index, element in enumerate(elements[1:], 1):
            is_single_block = block_counts[index] == 1 and index not in parents
            is_paragraph_like = is_single_block and (
                not element.attributes or element_counts[element] > 1
            )
            nearest.append(
                nearest[element.parent]
                if element.tag in _TEXT_TAGS or is_paragraph_like
                else index
            )
        self.containers = [nearest[block.element] for block in blocks]
        self.prose = Counter()
        for container, block in zip(self.containers, blocks):
            self.prose[container] += max(len(block.text) - block.linked, 0)
        self.headed = {
            nearest[index]
            for index, element in enumerate(elements)
            if element.tag == "h1"
        }

        element_flags = [
            0,
            *(
                (flags_fn or _compute_element_flags)(tag, attributes)
                for tag, attributes, _ in elements[1:]
            ),
        ]
        for wrapper in _find_article_wrappers(page, element_flags):
            element_flags[wrapper] &= ~FURNITURE
        paths = self._inherited(element_flags)
        self.paths = [paths[block.element] for block in blocks]

    def _inherited(self, element_flags: list[int]) -> list[int]:
        """Propagate flags to descendants. ``main``, articles and their headlines do not inherit the boilerplate flag."""
        paths = [0]
        in_article_header = [False]
        max_text_length = max(self.prose.values(), default=0)
        for index, (tag, _, parent) in enumerate(self.page.elements[1:], 1):
            flags = element_flags[index]
            inherited = paths[parent]
            is_article_header = (
                flags & HEADER
                and (inherited | flags) & (ARTICLE | MAIN)
                and not inherited & FURNITURE
            )
            in_article_header.append(
                is_article_header
                or (in_article_header[parent] and not flags & FURNITURE)
            )
            is_article = index in self.headed and (
                flags & (ARTICLE | MAIN) or self.prose[index] == max_text_length
            )
            is_headline = (tag == "h1" and inherited & ARTICLE) or (
                tag in ("h1", "h2") and in_article_header[parent]
            )
            clears_boilerplate = tag == "main" or is_article or is_headline
            paths.append(inherited & ~(FURNITURE if clears_boilerplate else 0) | flags)
        return paths

    def measures(self) -> list[tuple]:
        """Return ``MEASURES`` numeric features per block, each scaled to roughly [0, 1]."""
        total_length = self.prose.total() + 1
        max_text_length = max(self.prose.values(), default=0)
        neighbours = zip(
            self.containers, [-1, *self.containers], [*self.containers[1:], -1]
        )
        return [
            (
                len(text).bit_length() / 8,
                min(link_chars / len(text), 1),
                text[-1] in ".!?",
                container != prev_container,
                container != next_container,
                container in self.headed,
                self.prose[container] / total_length,
                self.prose[container] == max_text_length,
            )
            for (text, _, link_chars), (
                container,
                prev_container,
                next_container,
            ) in zip(self.page.blocks, neighbours)
        ]


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with ``FEATURE_SIZE`` columns and one row per block across all pages."""
    flags_fn = cache(_compute_element_flags)
    outlines = [PageOutline(page, flags_fn) for page in pages]
    packed = b"".join(
        path.to_bytes(PATH_SIZE // 8, "little")
        for outline in outlines
        for path in outline.paths
    )
    paths = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").reshape(
        -1, PATH_SIZE
    )
    path_weights = np.where(np.arange(PATH_SIZE) < _NUM_ROLE_FLAGS, 2, 0.25).astype(
        np.float32
    )

    texts = pa.array(
        [block.text for page in pages for block in page.blocks], pa.string()
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hash_buckets = (
        np.fromiter(map(crc32, words.dictionary.to_numpy(False)), np.int64) % WORD_SIZE
    )
    flat_indices = (
        pc.list_parent_indices(tokens).to_numpy() * WORD_SIZE
        + hash_buckets[words.indices.to_numpy()]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_SIZE).reshape(
        -1, WORD_SIZE
    )

    numeric_features = np.array(
        [row for outline in outlines for row in outline.measures()]
    ).reshape(-1, MEASURES)
    return np.concatenate(
        [paths * path_weights, counts / counts.sum(1, keepdims=True), numeric_features],
        1,
        dtype=np.float32,
    )


def _find_article_wrappers(page: Page, element_flags: list[int]) -> list[int]:
    """Find elements flagged as boilerplate that contain the article, such as ``sidebar-right`` or a page-wide form.

    Each flagged element starts a region that extends down to the next flagged descendants. The article is assumed
    to be in the region with the most non-link text, among the root region and those enclosing a headline. If none
    of them has such text, fall back to regions with article or main content markup.
    """
    regions = [0]
    headline_regions = {0}
    text_lengths = Counter()
    for index, (tag, _, parent) in enumerate(page.elements[1:], 1):
        regions.append(index if element_flags[index] & FURNITURE else regions[parent])
        region = regions[parent] if tag == "h1" else 0
        while region not in headline_regions:
            headline_regions.add(region)
            region = regions[page.elements[region].parent]
    for text, element, link_chars in page.blocks:
        text_lengths[regions[element]] += max(len(text) - link_chars, 0)

    def can_wrap_article(region: int) -> bool:
        tag = page.elements[region].tag
        return (
            text_lengths[region] > 0
            and not element_flags[region] & HEADER
            and (tag == "form" or tag not in BOILERPLATE_TAGS)
        )

    content_regions = {
        region
        for region, flags in zip(regions, element_flags)
        if flags & (ARTICLE | MAIN) and not flags & FURNITURE
    }
    candidates = sorted(filter(can_wrap_article, headline_regions)) or sorted(
        filter(can_wrap_article, () if 0 in content_regions else content_regions)
    )
    wrappers, region = [], max(candidates, key=text_lengths.get, default=0)
    while region:
        wrappers.append(region)
        region = regions[page.elements[region].parent]
    return wrappers


def _compute_element_flags(tag: str, attributes: str) -> int:
    classes = (
        []
        if tag in ("html", "body", "main")
        else " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).split()
    )
    class_tokens = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in classes
    ]
    names = [
        word
        for words in class_tokens
        if _LAYOUT_MODIFIERS.isdisjoint(words)
        for word in words
    ]
    is_hidden = tag not in ("html", "body") and _HIDDEN_ATTRIBUTE_PATTERN.search(
        attributes
    )
    flags = _TAG_ROLE_FLAGS.get(tag, 0) | (
        FURNITURE
        if is_hidden or any(map(_COMPOUND_BOILERPLATE_PATTERN.fullmatch, names))
        else 0
    )
    for name in [f"<{tag}>", *names]:
        flags |= _NAME_ROLE_FLAGS.get(name, 0) | 1 << _NUM_ROLE_FLAGS + crc32(
            name.encode()
        ) % (PATH_SIZE - _NUM_ROLE_FLAGS)
    return flags
