"""All pages and reader comments in these tests are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.bilstm import BiLstm
from reelmill.llm.block_examples import generate_synthetic_layout
from reelmill.llm.block_features import extract_block_features
from reelmill.llm.corpus import read_pages
from reelmill.llm.main_text import extract_main_text, train_block_labeller
from reelmill.llm.page_blocks import parse_page
from tests.llm.support import (
    PAGES_SCHEMA,
    create_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

TITLE = prose(1, 6)
FIRST = prose(2, 70)
SECOND = prose(3, 40)
OTHER = prose(4, 25)
PARAGRAPHS_HTML = f"<p>{FIRST}<p>{SECOND}</p>"
BODY_HTML = f"<h1>{TITLE}</h1>{PARAGRAPHS_HTML}"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All news</a><li><a href='/about'>About</a></ul>"
LAYOUTS = {
    "tags": f"<header>{MENU_HTML}</header><main><article>{BODY_HTML}</article><aside><p>{OTHER}</aside></main><footer>Bye",
    "names": f"<div id=topNav>{MENU_HTML}</div><div class='page has-sidebar'><div class='entry-content'>{BODY_HTML}</div>"
    f"<div class='right-sidebar'><p>{OTHER}</div></div><div class='cookie_notice'>{OTHER}</div>",
    "inside": f"<article><h1>{TITLE}</h1><p>{FIRST}</p><div class='ad'>{OTHER}</div><p>{SECOND}</p>"
    f"<form><label>Mail</label></form><section id='comments'><article><p>{FIRST}</article></section></article>",
    "headline": f"<article><header><h1>{TITLE}</h1>By Nobody</header><p>{FIRST}<p>{SECOND}<footer>Tags</article>",
    "wrapped": f"<form><div class='content-sidebar-wrap'><div>{BODY_HTML}</div><div class='sidebar'>{OTHER}</div></form>",
    "teasers": f"<article>{BODY_HTML}</article><section>{f'<article><h3><a>{TITLE}</a></h3><p>{OTHER}</article>' * 3}",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>All rights reserved</table>",
    "divs": f"<div>{MENU_HTML}</div><div><h1>{TITLE}</h1><div>{FIRST}</div><div>{SECOND}</div></div><div>Bye</div>",
    "bare": f"<body><div class='x1'>{MENU_HTML}</div><div class='k9'>{BODY_HTML}</div><div class='q'>{MENU_HTML}</div>"
    "<div class='zz'>All rights reserved</div></body>",
    "topics": f"<div class=menu>{MENU_HTML}</div><article class='post category-legal tag-social'><header><h1>{TITLE}</h1>"
    f"</header><div class='entry-content'>{PARAGRAPHS_HTML}</div></article><div class=footer>Bye</div>",
    "states": f"<nav>{MENU_HTML}</nav><div class='post comments-open'><div class=title><h1>{TITLE}</h1></div>"
    f"<div class=text>{PARAGRAPHS_HTML}</div></div><footer>Bye",
    "columns": f"<div class='site sidebar-right'><div class=nav>{MENU_HTML}</div><article><header><h1>{TITLE}</h1></header>"
    f"<div class=body>{PARAGRAPHS_HTML}</div></article><div id=sidebar><p>{OTHER}</div></div>",
    "page form": f"<form><div id=header>{MENU_HTML}</div><div id=content><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</div>"
    f"<div id=footer>{OTHER}</div></form>",
    "hidden": f"<article><h1>{TITLE}</h1><p>{FIRST}<div hidden>{OTHER}</div><div style='display: none'>{OTHER}</div>"
    f"<p style='overflow: hidden'>{SECOND}</article>",
    "long comments": f"<article>{BODY_HTML}</article><div id=comments>{f'<div class=content><p>{prose(5, 300)}</div>' * 5}",
    "joined names": f"<div id=main><div class=commentary>{BODY_HTML}</div><ol class=commentlist>{f'<li><p>{OTHER}' * 3}</ol>"
    f"<div class=cookiebanner>{OTHER}</div></div><div id=sitefooter>{OTHER}</div>",
    "header in main": f"<header>{MENU_HTML}</header><main><header><h1>{TITLE}</h1></header>{PARAGRAPHS_HTML}</main><footer>Bye",
    "site name": f"<div class=a><h1><a>Site</a></h1>{MENU_HTML}</div><div class=b><h2>{TITLE}</h2>{PARAGRAPHS_HTML}</div>",
    "second level": f"<header><h1>Site</h1>{MENU_HTML}</header><article><header><h2>{TITLE}</h2></header>{PARAGRAPHS_HTML}",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(read_pages(spark, sample_dir))


def create_pages_df(spark, rows):
    return create_df(
        spark, [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def test_query_extracts_every_article_from_small_training_sample(
    spark, large_sample_dir
):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    texts = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_stored_rows(large_sample_dir, "pages")
    ]
    expected = Counter((*row, len(row[2])) for row in texts)
    assert (
        Counter(collect_sorted_tuples(queries.page_main_texts(spark, large_sample_dir)))
        == expected
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_layouts_absent_from_sample(spark, labeller, name):
    extracted_df = extract_main_text(
        create_pages_df(spark, [(1, name, LAYOUTS[name])]), labeller
    )
    assert extracted_df.first()["text"] == f"{TITLE} {FIRST} {SECOND}"


def test_boilerplate_only_page_has_no_main_text(spark, labeller):
    page = f"<header><h1>Site</h1><p>{OTHER}</header><nav>{MENU_HTML}</nav><div class=ad>{FIRST}</div><footer>{SECOND}"
    assert (
        extract_main_text(create_pages_df(spark, [(1, "u", page)]), labeller).first()[
            "text"
        ]
        == ""
    )


def test_sequence_context_improves_block_accuracy_on_unseen_layouts(labeller):
    rng = random.Random(1)
    article = [prose(i, rng.randint(3, 80)) for i in range(50)]
    pages, labels = zip(*[generate_synthetic_layout(article, rng) for _ in range(300)])
    features = extract_block_features(pages)
    true_labels = np.concatenate(labels)
    correct_with_context = (
        labeller.logits(
            features, np.array([len(page_labels) for page_labels in labels])
        )
        > 0
    ) == true_labels
    correct_without_context = (
        labeller.logits(features, np.ones(len(true_labels), int)) > 0
    ) == true_labels
    assert correct_with_context.mean() > max(0.97, correct_without_context.mean())


def test_extracts_article_between_long_menus_after_training_on_same_page(spark):
    pages = create_pages_df(
        spark,
        [
            (
                1,
                "u",
                f"<nav>{MENU_HTML * 30}</nav><article>{BODY_HTML}</article><footer>{MENU_HTML * 30}</footer>",
            )
        ],
    )
    labeller = train_block_labeller(pages, layouts=0, steps=40)
    assert (
        extract_main_text(pages, labeller).first()["text"]
        == f"{TITLE} {FIRST} {SECOND}"
    )


def test_long_page_is_one_untruncated_training_sequence(spark, monkeypatch):
    page = f"<nav>{MENU_HTML * 20}</nav><article>{PARAGRAPHS_HTML * 1_000}</article><footer>{MENU_HTML * 20}</footer>"
    monkeypatch.setattr(BiLstm, "trained", lambda self, examples, steps: examples)
    [(features, labels)] = train_block_labeller(
        create_pages_df(spark, [(1, "u", page)]), layouts=0
    )
    assert labels.tolist() == [False] * 60 + [True] * 2_000 + [False] * 60
    assert np.array_equal(features, extract_block_features([parse_page(page)]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(3, 4, 2)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    lengths = np.array([2, 0, 6, 1])

    def compute_loss(name, delta):
        logits = BiLstm(model.weights | {name: model.weights[name] + delta}).logits(
            inputs, lengths
        )
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        delta = rng.normal(size=model.weights[name].shape) * 1e-6
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a<B>b</b>\n c<br>d", ["ab c", "d"]),
        ("<p>x &amp;lt; &#1078;&nbsp;&copy; 1 < 2", ["x &lt; ж © 1 < 2"]),
        (
            '<img alt="<!--" title=\'a>b\'>one<!-- <p>no --><SCRIPT>"</p>"</script >two',
            ["onetwo"],
        ),
        ("<title>no</title></div><div>yes<style>never closed", ["yes"]),
        ("<p>an<svg><title>icon</title><path d='M0'/></svg>other", ["another"]),
        ('kept<a href="cut off', ["kept"]),
    ],
)
def test_parses_page_into_decoded_visible_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_returns_text_for_every_edge_case_row(spark, labeller):
    paragraphs = [prose(i, 12) for i in range(5_000)]
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<div>" * 20_000),
        *[(4, "u", LAYOUTS["tags"])] * 2,
        (
            5,
            "u",
            f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)} 😀</article><footer>Bye",
        ),
    ]
    expected_texts = [
        "",
        "",
        "",
        *[f"{TITLE} {FIRST} {SECOND}"] * 2,
        " ".join([*paragraphs, "😀"]),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows)), labeller
    )
    assert Counter(collect_sorted_tuples(extracted_df)) == Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (2, "u", "<p></p>")]])
def test_training_and_extraction_handle_input_without_text(spark, rows):
    pages = with_conflicting_columns(create_pages_df(spark, rows))
    assert [
        row.text
        for row in extract_main_text(pages, train_block_labeller(pages)).collect()
    ] == [""] * len(rows)
