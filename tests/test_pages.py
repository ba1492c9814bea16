"""Test extraction from irregular and malformed HTML. The pages are synthetic."""

import random
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import col, struct

from reelmill.functions import responses as R
from tests.support.build import create_df, make_response

LINK_CLASS = "selection-film-item-meta__link"


def evaluate_expression(spark, expression, pages):
    responses_df = create_df(
        spark,
        "responses",
        [make_response(i, "reviews", page) for i, page in enumerate(pages)],
    )
    return [row[0] for row in responses_df.select(expression).collect()]


def assert_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_link_extraction_handles_tag_syntax_variants(spark):
    cases = {
        f"<a class={LINK_CLASS} href=/film/1/>": ["/film/1/"],
        f'<A HREF = "/a" CLASS = "{LINK_CLASS}">': ["/a"],
        f'<a title="a > b" class="{LINK_CLASS}"href="/it\'s">': ["/it's"],
        f'<a hidden class="{LINK_CLASS}" href="/a?x=1&amp;y=2"/>': ["/a?x=1&amp;y=2"],
        f'<a class="{LINK_CLASS}" href><a class="{LINK_CLASS}" href="">': ["", ""],
        f'<a class="{LINK_CLASS}" href="/first" href="/second">': ["/first"],
        f"""<a title=' href="/no"' class="{LINK_CLASS}" href="/yes">""": ["/yes"],
        f"""<a title=' class="{LINK_CLASS}"' href="/no">""": [],
        f'<a class="{LINK_CLASS.upper()}" href="/no"><a class=" {LINK_CLASS}" href="/no">': [],
        f'<!-- <a class="{LINK_CLASS}" href="/no"> --><a class="{LINK_CLASS}" href="/yes">': [
            "/yes"
        ],
        f"""<script>write('<a class="{LINK_CLASS}" href="/no">')</script>""": [],
        f'<a class="{LINK_CLASS}" href="/cut-off': [],
    }
    assert_cases(spark, R.extract_film_links(col("body")), cases)


def test_film_id_is_parsed_only_from_last_path_segment(spark):
    cases = {
        "/film/301/": 301,
        "301": 301,
        "/7/film/008//": 8,
        "/film/1/cast/": None,
        "/x1/": None,
        "/1\n": None,
    }
    assert_cases(
        spark,
        R.parse_film_id(col("body")),
        cases | {"/" + "9" * 18: 10**18 - 1, "/" + "1" * 19: None},
    )


def test_site_error_requires_h1_with_exact_error_class(spark):
    cases = {
        "<h1\nid='a'\nclass='error-message__title'\n>": "site_error",
        "<h1 class=error-message__title>": "site_error",
        '<h1 class="error-message__title">captcha': "captcha",
        '<h10 class="error-message__title">': "ok",
        '<h1>class="error-message__title"</h1>': "ok",
        '<style>/* <h1 class="error-message__title"> */</style>': "ok",
        "CAPTCHA": "ok",
    }
    assert_cases(spark, R.classify_response(), cases)


def test_page_count_is_parsed_from_last_paginator_link(spark):
    def make_page_link(label):
        return f'<a class="paginator__page-number">{label}</a>'

    cases = {
        make_page_link(1) + make_page_link("\n 42 "): 42,
        make_page_link("<span>7</span>"): 7,
    }
    cases |= dict.fromkeys(
        [make_page_link(5) + make_page_link("…"), make_page_link(""), ""]
    )
    assert_cases(spark, R.extract_page_count(col("body")), cases)


def test_review_items_are_direct_children_of_review_list(spark):
    def make_page(items):
        return f'<ul class="resp_type">{items}'

    cases = {
        make_page(
            '<li class="all"><b>3</b><li class="pos"><b>2</b></ul><li class="neg"><b>9</b>'
        ): (3, 2, 0, 0, ""),
        make_page(
            '<li class="all"><b>3</b><ul><li class="pos">x</ul></li><li class="neg"><b>1</b></ul>'
        ): (3, 0, 1, 0, ""),
        make_page('<li class="all"><ol><li><ul><li><b>4</b></ul></ol></li></ul>'): (
            4,
            0,
            0,
            0,
            "",
        ),
        make_page('<li class="all"><br><big>1</big><b><i>5</i></b></li><link></ul>'): (
            5,
            0,
            0,
            0,
            "",
        ),
        make_page(
            '<li class="all"><b>1</b></li><li class="all"><b>2</b></li><li><b>x</b>'
        ): (2, 0, 0, 0, ""),
        make_page('<li class="perc"><b> 5,5% </b></li></ul>'): (0, 0, 0, 0, " 5,5% "),
        make_page(
            '<li class="all"><b>x</b></li><li class="all"><b>2</b></li></ul>'
        ): None,
        make_page('<li class="more">нет</li><b>1</b></ul>'): None,
        make_page('<li class="all"><b></b></li></ul>'): None,
    }
    assert_cases(spark, R.build_review_struct(R.review_items()), cases)


@pytest.mark.parametrize("filler", ["я", "<br>", "<i a='1'>", "<!-- -->"])
def test_very_long_pages_are_fully_parsed(spark, filler):
    padding = filler * 100_000
    page = f'{padding}<ul class="resp_type"><li class="all">{padding}<b>8</b></ul>{padding}<a class="{LINK_CLASS}" href="/9">'
    expression = struct(
        R.build_review_struct(R.review_items())["reviewAllCount"],
        R.extract_film_links(col("body")),
    )
    assert evaluate_expression(spark, expression, [page]) == [(8, ["/9"])]


def test_markup_inside_attribute_values_is_ignored(spark):
    page = f'<a class="{LINK_CLASS}" href="/1"><img alt="<!--" title="<script>"><a class="{LINK_CLASS}" href="/2">'
    link_in_attribute = f"""<img alt='<a class="{LINK_CLASS}" href="/no">'>"""
    assert_cases(
        spark,
        R.extract_film_links(col("body")),
        {page: ["/1", "/2"], link_in_attribute: []},
    )


def test_extraction_handles_deep_nesting_and_decodes_html_entities(spark):
    nested_lists = "<ul><li>" * 50 + "</ul>" * 50
    cases = {
        f'<li class="pos"><b>2</b>{nested_lists}</li><li class="all"><b>7</b>': (
            7,
            2,
            0,
            0,
            "",
        ),
        '<li class="all"><b>&#49;0</b><li class="perc"><b>66.67&#37;</b>': (
            10,
            0,
            0,
            0,
            "66.67%",
        ),
        '<div><li class="pos">no value</li></div><li class="all"><b>1</b><div><li>nor here</div>': (
            1,
            0,
            0,
            0,
            "",
        ),
    }
    cases = {
        f'<ul class="resp_type">{items}</ul>': expected
        for items, expected in cases.items()
    }
    assert_cases(spark, R.build_review_struct(R.review_items()), cases)
    assert_cases(
        spark,
        R.extract_page_count(col("body")),
        {'<a class="paginator__page-number">&nbsp;42</a>': 42},
    )


def test_error_message_is_decoded_text_before_first_child_node(spark):
    cases = {
        " Сбой &amp;lt; &laquo;5 < 6&raquo; </h1>ещё": " Сбой &lt; «5 < 6» ",
        "&#x1F600;&#0001071;&#151;&#xFEFF;<!-- x -->нет": "😀Я—﻿",
        "&bogus; &amp &#; &#x110000; &#99999999999; &#xD800;": "&bogus; &amp &#; &#x110000; &#99999999999; &#xD800;",
        '<i>нет</i></h1><h1 class="error-message__title">второй': None,
    }
    title_tag = '<h1 class="error-message__title">'
    assert_cases(
        spark,
        R.error_message(),
        {title_tag + content: message for content, message in cases.items()},
    )


class ReferenceHtmlParser(HTMLParser):
    """Extract links and review items with the standard library parser. Assumes all elements are closed."""

    def __init__(self, page):
        super().__init__()
        self.path = [("", None, [])]
        self.links = []
        self.items = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        attrs, captured = dict(attrs), []
        if (tag, attrs.get("class")) == ("a", LINK_CLASS):
            self.links.append(captured := [attrs.get("href"), ""])
        elif tag == "li" and self.path[-1][:2] == ("ul", "resp_type"):
            self.items.append(captured := [attrs.get("class", ""), None])
        elif tag == "b":
            captured = [
                item
                for name, _, item in self.path
                if name == "li" and item and item[1] is None
            ]
            for item in captured:
                item[1] = ""
        if tag not in ("br", "img"):
            self.path.append((tag, attrs.get("class"), captured))

    def handle_endtag(self, tag):
        self.path.pop()

    def handle_data(self, data):
        for tag, _, captured in self.path:
            for entry in {"a": [captured] if captured else [], "b": captured}.get(
                tag, []
            ):
                entry[1] += data


def generate_random_page(rng, tags=("ul", "ul", "ol", "div", "a", "b", "i"), depth=4):
    parts = []
    for _ in range(rng.randint(1, 3)):
        decoy = rng.choice(
            [
                f"<a class={LINK_CLASS} href=/no>",
                "<ul class=resp_type><li>",
                "</ul>",
                "<!--",
                "<b>",
            ]
        )
        leaf_nodes = [
            "7",
            " я ",
            "&lt;b&gt;",
            "&#x41;&copy;",
            "1 < 2",
            "<br>",
            f"<!--{decoy}-->",
            f'<img alt="{decoy}">',
        ]
        parts.append(
            rng.choice(leaf_nodes + [f"<script>{decoy}</script>"] * ("div" in tags))
        )
        if depth:
            tag = rng.choice(tags)
            quote = rng.choice(['"', "'", ""])
            css_class = rng.choice(
                [{"a": LINK_CLASS, "ul": "resp_type"}.get(tag, "all")] * 3 + ["other"]
            )
            attributes = rng.sample(
                [
                    f"class={quote}{css_class}{quote}",
                    f"href='/{depth}'",
                    f'title="{decoy}"',
                ],
                2,
            )
            child_tags = dict.fromkeys(["ul", "ol"], ("li", "li", "li", "div")) | {
                "div": ("li", "ul", "a", "b")
            }
            inner_html = generate_random_page(
                rng,
                (child_tags | {"li": ("ul", "div", "a", "b", "b")}).get(tag, ("i",)),
                depth - 1,
            )
            parts.append(
                "<{} {}>{}</{}>".format(
                    rng.choice([tag, tag.upper()]),
                    "\n".join(attributes),
                    inner_html,
                    tag,
                )
            )
    return "".join(parts)


def test_extraction_matches_reference_parser_on_random_pages(spark):
    rng = random.Random(3)
    pages = [generate_random_page(rng) for _ in range(600)]
    expected = [ReferenceHtmlParser(page) for page in pages]
    assert (
        sum(len(parsed.items) for parsed in expected)
        > 500
        < sum(len(parsed.links) for parsed in expected)
    )
    expression = struct(
        R.extract_titled_film_links(col("body")),
        R.extract_film_links(col("body")),
        R.review_items(),
    )
    for parsed, (links, hrefs, items) in zip(
        expected, evaluate_expression(spark, expression, pages)
    ):
        assert (list(map(list, links)), list(map(list, items))) == (
            parsed.links,
            parsed.items,
        )
        assert hrefs == [href for href, _ in parsed.links if href is not None]
