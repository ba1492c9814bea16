"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size score rank count position label fingerprint kept text_hash document shard host spans".split()


def prose(seed, num_words=60):
    """Generate sentences of random synthetic words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    syllables = "an be co du el fi go hu in ja ke lo mé nö or pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        " ".join(
            word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
        )
        + "."
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, source="web", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n"),
        make_document(4, prose(4), source=None, lang=None),
        make_document(None, prose(5)),
        make_document(6, prose(6)),
        make_document(6, prose(6)),
        make_document(7, prose(7), "books"),
        make_document(7, prose(8), "books"),
        make_document(-(2**63), prose(9, 40_000)),
        make_document(2**63 - 1, "x" * 100_000),
        make_document(11, "日本語 😀   İß\x00 é"),
        make_document(None, None, None, None),
    ]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(folder, documents=(), labels=(), pages=()):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
