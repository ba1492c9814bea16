from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import length

from reelmill.llm import boilerplate_lines, queries
from reelmill.llm.boilerplate_lines import drop_boilerplate_lines
from reelmill.llm.page_blocks import parse_page
from tests.llm.support import read_stored_rows, with_conflicting_columns, write_corpus
from tests.support.compare import collect_sorted_tuples


def run_boilerplate_removal(spark, rows, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, text string")
    )
    return Counter(
        collect_sorted_tuples(
            drop_boilerplate_lines(pages, **options).select(
                "page_id", "text", "n_dropped"
            )
        )
    )


def test_query_matches_brute_force(spark, large_sample_dir, as_if_large):
    pages = [
        (
            row["page_id"],
            urlsplit(row["url"]).hostname,
            [block.text for block in parse_page(row["html"]).blocks],
        )
        for row in read_stored_rows(large_sample_dir, "pages")
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    line_counts = Counter(
        (host, line) for _, host, lines in pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.005
    }
    expected = [
        (
            page_id,
            host,
            "\n".join(line for line in lines if (host, line) not in boilerplate),
            len(lines),
        )
        for page_id, host, lines in pages
    ]
    result = queries.pages_without_boilerplate(spark, large_sample_dir).select(
        "page_id", "host", "text", "n_lines"
    )
    assert boilerplate and Counter(collect_sorted_tuples(result)) == Counter(expected)


def test_drops_rotating_boilerplate_and_keeps_articles_on_large_host(spark, tmp_path):
    # The pages are synthetic. Boilerplate rotates through 60 variants, and five pages share each quotation.
    articles = [f"Story {n}\nQuotation {n // 5}" for n in range(3_000)]
    texts = [
        f"Menu {n % 60}\nAdvert {n % 60}\n{article}\nFooter {n % 60}"
        for n, article in enumerate(articles)
    ]
    rows = [(n, f"http://large.example/{n}", text) for n, text in enumerate(texts)]
    expected = Counter((n, article, 3) for n, article in enumerate(articles))
    assert run_boilerplate_removal(spark, rows) == expected

    pages = [
        {"page_id": n, "url": url, "html": text.replace("\n", "<p>")}
        for n, url, text in rows
    ]
    result = queries.pages_without_boilerplate(
        spark, write_corpus(tmp_path, pages=pages)
    )
    assert (
        Counter(collect_sorted_tuples(result.select("page_id", "text", "n_dropped")))
        == expected
    )


def test_line_frequency_is_computed_per_host(spark):
    small_host_rows = [
        (1, "http://Small.example/a", "Menu\none\n\n Menu\r\nHalf"),
        (2, "https://me@small.example:8080?b", "two\n\nMenu\nHalf"),
        (3, "//small.example", "Menu\n"),
        (4, "http://small.example/d", "four\nfour\nfour"),
    ]
    large_host_rows = [
        (10 + n, "http://large.example/", "Menu" if n < 4 else f"page {n}")
        for n in range(10)
    ]
    expected = [
        (1, "one\n\nHalf", 2),
        (2, "two\n\nHalf", 1),
        (3, "", 1),
        (4, "four\nfour\nfour", 0),
    ]
    assert run_boilerplate_removal(
        spark, small_host_rows + large_host_rows, ratio=0.5, min_pages=2
    ) == Counter(expected + [(n, t, 0) for n, _, t in large_host_rows])


def test_hash_collision_across_hosts_does_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(boilerplate_lines, "_line_hash", lambda: length("line"))
    rows = [*[(1, "http://a.example", "Menu")] * 3, (2, "http://b.example", "Poem")]
    assert run_boilerplate_removal(spark, rows) == {(1, "", 1): 3, (2, "Poem", 0): 1}


def test_returns_one_row_per_edge_case_row(spark):
    long_text = "\n".join(f"line {i}\nMenu" for i in range(50_000))
    rows = [
        *[(1, None, "Menu")] * 3,
        *[(2, "no address", "Menu")] * 3,
        *[(3, "http://a.example", "Menu\nown")] * 2,
        (None, "http://a.example", None),
        (5, "http://a.example", long_text),
        (6, "http://alone.example", "Menu"),
    ]
    assert run_boilerplate_removal(spark, rows) == {
        (1, "Menu", 0): 3,
        (2, "Menu", 0): 3,
        (3, "own", 1): 2,
        (None, "", 0): 1,
        (5, long_text.replace("\nMenu", ""), 50_000): 1,
        (6, "Menu", 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == {}
