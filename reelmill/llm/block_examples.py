"""Generate training examples for the block labeller from unlabelled pages.

Weak labels for each block are inferred from the page's markup. The article is then also embedded in synthetic
layouts with known labels, with and without semantic tags and class names. These teach the labeller to rely on
context when the markup is uninformative.
"""

from __future__ import annotations

import random
from collections import Counter
from html import escape
from itertools import compress

from reelmill.llm.block_features import (
    ARTICLE,
    ARTICLE_NAMES,
    FURNITURE,
    BOILERPLATE_NAMES,
    MAIN,
    MAIN_NAMES,
    PageOutline,
)
from reelmill.llm.page_blocks import Page, parse_page

# An HTML snippet and one label per block in it.
Fragment = tuple[str, list[bool]]


def infer_weak_labels(page: Page) -> list[bool]:
    """Label non-boilerplate blocks as main content using the first heuristic that matches any of them.

    The heuristics, in priority order: article markup, a container with a headline and other blocks, main content
    markup, and the container with the most non-link text.
    """
    outline = PageOutline(page)
    is_candidate = [not path & FURNITURE for path in outline.paths]
    block_counts = Counter(compress(outline.containers, is_candidate))
    largest = max(block_counts, key=outline.prose.get, default=None)
    with_headline = {
        c
        for c in outline.headed
        if block_counts[c] > 1 and 4 * outline.prose[c] >= outline.prose[largest]
    }
    heuristics = [
        [
            path & ARTICLE and not is_teaser
            for path, is_teaser in zip(
                outline.paths, _flag_teaser_blocks(page, is_candidate)
            )
        ],
        [container in with_headline for container in outline.containers],
        [path & MAIN for path in outline.paths],
        [
            container == largest and outline.prose[largest]
            for container in outline.containers
        ],
    ]
    labellings = (
        [bool(match) and eligible for match, eligible in zip(matches, is_candidate)]
        for matches in heuristics
    )
    return next(filter(any, labellings), [False] * len(is_candidate))


def _flag_teaser_blocks(page: Page, is_candidate: list[bool]) -> list[bool]:
    """Flag blocks inside an ``article`` element that is not the longest and has no headline."""
    root_articles, text_lengths = [0], Counter()
    for index, element in enumerate(page.elements[1:], 1):
        root_articles.append(
            root_articles[element.parent] or index * (element.tag == "article")
        )
    for block in compress(page.blocks, is_candidate):
        text_lengths[root_articles[block.element]] += len(block.text)
    main_articles = {0, max(text_lengths, key=text_lengths.get, default=0)}
    main_articles.update(
        article
        for article, element in zip(root_articles, page.elements)
        if element.tag == "h1"
    )
    return [root_articles[block.element] not in main_articles for block in page.blocks]


def generate_synthetic_layout(
    article: list[str], rng: random.Random
) -> tuple[Page, list[bool]]:
    """Embed an article excerpt in random boilerplate built from its words, and return the page and block labels."""
    start = rng.randrange(len(article))
    article = article[start : start + rng.randint(1, 12)]
    words = " ".join(article).split()
    markup_dropout = rng.choice([0, 0.3, 1])
    container_tag = rng.choice(["div"] * 4 + ["section", "td"])
    paragraph_tag = rng.choice(["p"] * 4 + ["div"])

    def random_text(min_words: int, max_words: int) -> str:
        return escape(" ".join(rng.choices(words, k=rng.randint(min_words, max_words))))

    def make_leaf(tag: str, content: str, label: bool = False) -> Fragment:
        return f"<{tag}>{content}</{tag}>", [label]

    def maybe_include(fragment: Fragment, probability: float = 0.5) -> list[Fragment]:
        return [fragment] if rng.random() < probability else []

    def wrap(
        children: list[Fragment], tag: str = "div", class_name: str = ""
    ) -> Fragment:
        noise = "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.choice([0, 3, 5])))
        inner = "".join(html for html, _ in children)
        return f'<{tag} class="{class_name} {noise}">{inner}</{tag}>', [
            label for _, labels in children for label in labels
        ]

    def make_section(
        children: list[Fragment],
        tags: list[str],
        class_names: list[str],
        allow_dropout: bool = True,
    ) -> Fragment:
        if allow_dropout and rng.random() < markup_dropout:
            return (
                wrap([wrap([wrap(children, "td")], "tr")], "table")
                if container_tag == "td"
                else wrap(children, container_tag)
            )
        return (
            wrap(children, rng.choice(tags))
            if rng.random() < 0.5
            else wrap(children, class_name=rng.choice(class_names))
        )

    def make_links() -> list[Fragment]:
        items = [f"<a>{random_text(1, 4)}</a>" for _ in range(rng.randint(2, 6))]
        return [
            (
                wrap([make_leaf("li", item) for item in items], "ul")
                if rng.random() < 0.7
                else make_leaf("p", " ".join(items))
            )
        ]

    def make_notice() -> list[Fragment]:
        return [
            rng.choice(
                [make_leaf("p", random_text(2, 30)), (random_text(2, 30), [False])]
            )
        ]

    def make_comments() -> list[Fragment]:
        posts = [
            [
                *maybe_include(make_leaf("div", random_text(1, 4))),
                make_leaf("p", random_text(3, 80)),
            ]
            for _ in range(rng.randint(1, 4))
        ]
        tag = "div" if markup_dropout else rng.choice(["div", "article"])
        return [
            *maybe_include(make_leaf("h3", random_text(1, 3))),
            *[wrap(post, tag) for post in posts],
        ]

    def make_teasers() -> list[Fragment]:
        stories = [
            [
                make_leaf("h3", f"<a>{random_text(2, 12)}</a>"),
                make_leaf("p", random_text(3, 25)),
            ]
            for _ in range(rng.randint(2, 4))
        ]
        tag = rng.choice(["div", "article"])
        return [wrap(story, tag) for story in stories]

    def make_masthead() -> list[Fragment]:
        return [
            make_leaf("h1", rng.choice(["<a>{}</a>", "{}"]).format(random_text(1, 3))),
            *make_links(),
        ]

    def make_headline() -> Fragment:
        title = make_leaf(
            rng.choice(["h1", "h1", "h1", "h2"]), random_text(1, 12), True
        )
        return (
            wrap([title, *maybe_include(*make_notice())], "header", "entry-header")
            if rng.random() < 0.2
            else title
        )

    def make_boilerplate(
        factories: list, max_sections: int, allow_dropout: bool = True
    ) -> list[Fragment]:
        tags = ["aside", "footer", "form", "header", "nav"]
        sampled = rng.choices(factories, k=rng.randint(0, max_sections))
        return [
            make_section(factory(), tags, BOILERPLATE_NAMES, allow_dropout)
            for factory in sampled
        ]

    def make_paragraph(text: str) -> Fragment:
        content = f"{text} <a>{random_text(1, 4)}</a>" if rng.random() < 0.2 else text
        plain = make_leaf(
            rng.choice([paragraph_tag] * 7 + ["blockquote", "h2", "pre"]), content, True
        )
        outer_tag, inner_tag = rng.choice(
            [("ul", "li"), ("table", "td"), ("section", "p")]
        )
        return (
            plain
            if rng.random() < 0.8
            else wrap([make_leaf(inner_tag, content, True)], outer_tag)
        )

    body = []
    for text in article:
        body += [
            make_paragraph(escape(text)),
            *make_boilerplate(
                [make_links, make_notice, make_comments], int(rng.random() < 0.2), False
            ),
        ]
    body = [
        *maybe_include(make_headline(), 0.8),
        *([make_section(body, ["div"], MAIN_NAMES)] if rng.random() < 0.2 else body),
    ]
    main = [
        make_section(body, ["article"], ARTICLE_NAMES + MAIN_NAMES),
        *make_boilerplate([make_links, make_notice, make_comments, make_teasers], 3),
    ]
    if rng.random() < 0.4:
        main = [
            make_section(
                [*make_boilerplate([make_links, make_notice], 1), *main],
                ["main"],
                MAIN_NAMES,
            )
        ]
    header = [
        *make_boilerplate([make_masthead], int(rng.random() < 0.5)),
        *make_boilerplate([make_links, make_notice], 3),
    ]
    html, labels = wrap(
        [*header, *main, *make_boilerplate([make_links, make_notice], 3)], "body"
    )
    return parse_page(html), labels
