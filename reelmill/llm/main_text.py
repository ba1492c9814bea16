"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt et al., 2020).

A bidirectional LSTM processes all blocks of a page in order, so each prediction uses the whole page as context.
The model is trained on a bounded sample, and inference runs per partition with no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from reelmill.llm.batches import split_batches
from reelmill.llm.bilstm import BiLstm
from reelmill.llm.block_examples import generate_synthetic_layout, infer_weak_labels
from reelmill.llm.block_features import FEATURE_SIZE, extract_block_features
from reelmill.llm.corpus import limit_arrow_batches, text_or_empty
from reelmill.llm.page_blocks import parse_page
from reelmill.llm.training import bounded_sample
from reelmill.sources.workspace import materialize

_BATCH_BYTES = 4 << 20


def train_block_labeller(
    pages: DataFrame, sample_size: int = 300, layouts: int = 1_500, steps: int = 600
) -> BiLstm:
    """Train on at most ``sample_size`` pages, augmented with about ``layouts`` synthetic layouts of their articles.

    Each page is one sequence of all its blocks, as at inference time. Training is deterministic for a given set of
    pages. If they have no visible text, the model is returned untrained.
    """
    non_empty_pages = pages.select(
        text_or_empty("html").alias("html"), "page_id"
    ).filter("html != ''")
    sample = materialize(
        bounded_sample(non_empty_pages, ["page_id", "html"], sample_size)
    )
    generate_examples = partial(
        _generate_training_examples, layouts=-(-layouts // max(sample.count(), 1))
    )
    serialized = sample.mapInArrow(
        generate_examples, "vectors binary, labels binary"
    ).collect()
    examples = [
        (np.frombuffer(x, np.float32).reshape(-1, FEATURE_SIZE), np.frombuffer(y, bool))
        for x, y in serialized
    ]
    return BiLstm.untrained(FEATURE_SIZE).trained(examples, steps)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from the full ``html``, and its ``n_chars`` per row.

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined with spaces in
    page order. Null, empty and textless pages produce empty text, and malformed markup is parsed on a best-effort
    basis. Null ids and URLs are passed through, and duplicate rows each get the same text. Other columns are
    ignored, and empty input produces empty output.
    """
    limit_arrow_batches(pages.sparkSession)
    inputs = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extracted = inputs.mapInArrow(
        partial(_extract_text_batches, labeller=labeller),
        "page_id bigint, url string, text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch], layouts: int
) -> Iterator[pa.RecordBatch]:
    for html in (html.as_py() for batch in batches for html in batch["html"]):
        original, rng = parse_page(html), random.Random(html)
        weak_labels = infer_weak_labels(original)
        article = [block.text for block in compress(original.blocks, weak_labels)]
        variants = [
            generate_synthetic_layout(article, rng)
            for _ in range(layouts if article else 0)
        ]
        for page, labels in [(original, weak_labels), *variants] if weak_labels else []:
            features = extract_block_features([page])
            labels = np.array(labels)
            yield pa.record_batch(
                {"vectors": [features.tobytes()], "labels": [labels.tobytes()]}
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], labeller: BiLstm
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        lengths = np.array([len(page.blocks) for page in pages])
        is_main = np.split(
            labeller.logits(extract_block_features(pages), lengths) > 0,
            np.cumsum(lengths),
        )
        texts = [
            " ".join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(pages, is_main)
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )
