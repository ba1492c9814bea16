"""Remove the lines that a site repeats across its pages, such as menus, footers and rotating ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from reelmill.llm.corpus import ASCII_WHITESPACE, stage_texts, text_or_empty
from reelmill.operators.joins import HotKeys
from reelmill.sources.workspace import stage_as_parquet

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def drop_boilerplate_lines(
    pages: DataFrame, ratio: float = 0.005, min_pages: int = 3
) -> DataFrame:
    """Drop ``text`` lines that appear on more than ``ratio`` of a host's pages and on at least ``min_pages`` of them.

    Text is split on line feeds. Lines are trimmed and compared by 64-bit hash within each host. A line counts once
    per page, and blank lines are always kept. Host matching is case-insensitive and ignores user info and port.

    Boilerplate that rotates through ``n`` variants appears on one page in ``n``, so set ``ratio`` well below that
    fraction. On small hosts, where one or two pages already exceed ``ratio``, ``min_pages`` protects real content.

    Returns one row per input row: ``page_id``, ``url``, ``host``, the cleaned ``text``, the original ``n_lines`` and
    ``n_dropped``. Null text is treated as one empty line. Pages whose URL is null or has no host keep all their
    lines. Duplicate rows count as separate pages, so deduplicate recrawls first. A line at exactly ``ratio`` is
    kept. Other columns are ignored, and empty input produces empty output.
    """
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit("")).alias("host")
    row_id = monotonically_increasing_id().alias("row")
    pages = stage_texts(
        pages.select(
            row_id, "page_id", url.alias("url"), host, text_or_empty().alias("text")
        ),
        "pages",
    )

    pages_with_host = pages.filter(col("host").isNotNull()).withColumn(
        "site", xxhash64("host")
    )
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE))
    )
    lines = pages_with_host.select(
        "row", "site", posexplode(trimmed).alias("place", "line")
    ).filter("line != ''")
    lines = stage_as_parquet(lines.withColumn("line", _line_hash()), "lines")

    boilerplate = stage_as_parquet(
        _find_boilerplate_lines(
            lines, pages_with_host.groupBy("site").count(), ratio, min_pages
        ),
        "boilerplate",
    )
    # Also join on site: each site has few boilerplate lines, but across all sites some would collide with content hashes.
    hot_keys = HotKeys.among(boilerplate, "line", "pages")
    dropped = hot_keys.join(
        lines, boilerplate, spread_by="row", how="left_semi", also_on=["site"]
    )
    dropped = dropped.groupBy("row").agg(collect_list("place").alias("dropped"))
    dropped_positions = coalesce("dropped", array())
    joined = pages.join(dropped, "row", "left").withColumn("lines", split("text", "\n"))
    return joined.select(
        "page_id",
        "url",
        "host",
        _remove_lines_at(col("lines"), dropped_positions).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
    )


def _line_hash() -> Column:
    """Hash each line together with its site, so that a line common to many sites does not become a hot key."""
    return xxhash64("site", "line")


def _find_boilerplate_lines(
    lines: DataFrame, site_counts: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each boilerplate ``line`` per ``site``, with the number of ``pages`` that contain it."""
    site_counts = stage_as_parquet(site_counts, "sites")
    line_counts = lines.groupBy("site", "line").agg(
        count_distinct("row").alias("pages")
    )
    frequent_lines = line_counts.filter(col("pages") >= min_pages)
    joined = HotKeys.among(site_counts, "site", "count").join(
        frequent_lines, site_counts, spread_by="line"
    )
    return joined.filter(col("pages") / col("count") > ratio).select(
        "site", "line", "pages"
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
    return array_join(transform(remaining, lambda pos: lines[pos]), "\n")
