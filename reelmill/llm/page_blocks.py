"""Split a web page into text blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Inline tags (including image and SVG tags) do not end a block. Void tags end a block but have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr"
    " circle defs ellipse g line path picture polygon polyline rect source svg symbol use".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {
    "tr": ("tr", "td", "th"),
    "option": ("option",),
    "body": ("head",),
}

# Skips comments, declarations and elements with no visible text. Unterminated markup extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)


class Element(NamedTuple):
    tag: str
    attributes: str
    parent: int


class Block(NamedTuple):
    """A block's unescaped, whitespace-normalised ``text``, its ``element`` index and its number of link characters."""

    text: str
    element: int
    linked: int


class Page(NamedTuple):
    """A page's elements and blocks in document order. Element 0 is the root, and parents precede their children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string leniently as HTML. Unclosed elements end with their parent; unmatched end tags close nothing."""
    page = Page([Element("", "", 0)], [])
    stack = [0]
    open_counts = Counter()
    parts = iter(_MARKUP_PATTERN.split(html))
    text_buffer, link_chars, in_link = [unescape(next(parts))], 0, False

    def flush_block() -> None:
        if words := "".join(text_buffer).split():
            page.blocks.append(Block(" ".join(words), stack[-1], link_chars))

    def close_innermost() -> str:
        closed_tag = page.elements[stack.pop()].tag
        open_counts[closed_tag] -= 1
        return closed_tag

    for _, is_end_tag, tag, attributes, text in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1)
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag
        elif tag and tag not in _INLINE_TAGS:
            flush_block()
            text_buffer, link_chars = [], 0
            if is_end_tag:
                while open_counts[tag] and close_innermost() != tag:
                    pass
            elif tag not in _VOID_TAGS:
                while page.elements[stack[-1]].tag in (
                    "p",
                    *_IMPLIED_END_TAGS.get(tag, ()),
                ):
                    close_innermost()
                page.elements.append(Element(tag, attributes, stack[-1]))
                stack.append(len(page.elements) - 1)
                open_counts[tag] += 1
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text) if in_link else 0
    flush_block()
    return page


def extract_visible_text(html: Column) -> Column:
    """Return all visible text of a page, one block per line. ``html`` must not be null."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = (
            "\n".join(block.text for block in parse_page(page.as_py()).blocks)
            for page in pages
        )
        return pa.array(texts, pa.string())

    return arrow_udf(extract_batch, "string")(html)
