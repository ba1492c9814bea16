"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from reelmill.llm.boilerplate_lines import drop_boilerplate_lines
from reelmill.llm.corpus import (
    limit_arrow_batches,
    read_documents,
    read_labels,
    read_pages,
    text_or_empty,
)
from reelmill.llm.exact_dedup import find_exact_duplicates
from reelmill.llm.main_text import extract_main_text, train_block_labeller
from reelmill.llm.mixing import plan_mix
from reelmill.llm.packing import PackingConfig, pack_documents, explode_pieces
from reelmill.llm.page_blocks import extract_visible_text
from reelmill.llm.personal_data import PII_TYPES, detect_pii
from reelmill.llm.quality import QualityModel, build_feature_views
from reelmill.llm.simhash import find_near_duplicates
from reelmill.llm.sketches import BottomKSketcher
from reelmill.llm.toxicity import ToxicityModel, score_toxicity
from reelmill.llm.training import is_held_out

# Increasing, constant and decreasing schedules, assigned to sources round-robin. Their mean weights are 5, 2 and 1.
CURRICULUM_SCHEDULES = ((3, 5, 7), (2,), (1.5, 1, 0.5))

PACKING_CONFIG = PackingConfig(window=1024, end_id=0, keep_powers_of_two=True)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out third."""
    return read_labels(spark, data_dir).filter(~is_held_out())


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    plan = plan_mix(
        read_documents(spark, data_dir), CURRICULUM_SCHEDULES, budget=1.0, max_epochs=3
    )
    return plan.drop("text_hash").orderBy(
        get("positions", 0).asc_nulls_last(), "doc_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule matches, plus all spans, including learned ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    detections = detect_pii(read_documents(spark, data_dir)).documents
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_rule_spans, PII_TYPES),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed sequences, with the CRC-32 of its token ids."""
    return explode_pieces(
        pack_documents(read_documents(spark, data_dir), rules=PACKING_CONFIG)
    ).drop("ids")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible lines, dropping those found on over 0.5% of its host's pages and on at least three."""
    limit_arrow_batches(spark)
    pages = read_pages(spark, data_dir).select(
        "page_id", "url", extract_visible_text(text_or_empty("html")).alias("text")
    )
    return drop_boilerplate_lines(pages, ratio=0.005, min_pages=3)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch of five-word shingles and its distinct shingle count."""
    return BottomKSketcher().of_documents(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents = read_documents(spark, data_dir)
    scored = score_toxicity(
        documents, ToxicityModel.fit(documents, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without menus, adverts, comments or markup."""
    pages = read_pages(spark, data_dir)
    return extract_main_text(pages, train_block_labeller(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, and whether its label was held out."""
    views = build_feature_views(read_documents(spark, data_dir))
    model = QualityModel.co_train(views, read_training_labels(spark, data_dir))
    return model.score(views).withColumn("held_out", is_held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance at most 2)."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
