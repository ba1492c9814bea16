"""Turn raw documents into packed training sequences: filter, deduplicate (exact and near), mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including extra ones. Null text is treated as empty; empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.corpus import kept_documents, read_documents, stage_texts
from reelmill.llm.exact_dedup import find_exact_duplicates
from reelmill.llm.mixing import apply_mix_plan, plan_mix
from reelmill.llm.packing import pack_documents, explode_pieces, get_storage_position
from reelmill.llm.queries import (
    CURRICULUM_SCHEDULES,
    PACKING_CONFIG,
    read_training_labels,
)
from reelmill.llm.simhash import find_near_duplicates
from reelmill.llm.toxicity import ToxicityModel, drop_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows get the same result.
    """
    return drop_toxic_documents(
        docs,
        ToxicityModel.fit(
            read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and return them in training order."""
    return apply_mix_plan(
        docs, plan_mix(docs, CURRICULUM_SCHEDULES, budget=1.0, max_epochs=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their token ids.

    Rows are packed in storage order, or by id if the input is not read from storage.
    """
    return explode_pieces(
        pack_documents(docs, get_storage_position(docs), PACKING_CONFIG)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in the shared workspace."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_texts(stage(spark, docs, sf_dir), name)
    return docs
