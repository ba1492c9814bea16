"""Transfer full documents between a document database, the Parquet collection and snapshot files.

Each store has its own keys, so documents are matched on film id, never on ``_id``, to decide what to load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    raise_error,
    struct,
    to_json,
    when,
)

from reelmill.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    with_json_object,
    drop_json_member,
)
from reelmill.operators.joins import HotKeys
from reelmill.operators.ranking import with_global_row_number
from reelmill.plans.backup import (
    validate_snapshots,
    dump,
    get_new_documents,
    serialize_document,
)
from reelmill.plans.snapshots import SnapshotIndex
from reelmill.session import settings
from reelmill.sources import schemas
from reelmill.sources.document_store import KEYED_DOCUMENT_SCHEMA, DocumentStore
from reelmill.sources.film_table import (
    resolve_collection_name,
    get_distinct_film_ids,
    get_max_id,
    read_films_with_raw_json,
    stage_replacement,
)
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.tables import create_empty_table
from reelmill.sources.workspace import stage_as_parquet


def write_films_to_store(
    films_df: DataFrame,
    store: DocumentStore,
    *,
    clear: bool = False,
    force: bool = False,
) -> None:
    """Append the documents whose film id is not in the store, or overwrite the store if ``clear`` is set.

    Documents without a film id are matched on a hash of their declared fields, so the load is idempotent.
    Overwriting a non-empty store with empty input requires ``force``.
    """
    store.create(films_df.sparkSession)
    existing_df = store.read(films_df.sparkSession, schemas.DOCUMENT_SCHEMA)
    serialized_df = _serialize_films(films_df)
    if not (clear or existing_df.isEmpty()):
        serialized_df = serialized_df.join(
            existing_df.select(_dedup_key()).distinct(), "identity", "left_anti"
        )
    _load_into_store(serialized_df, store, clear, force)


def read_films_from_store(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Read the store in a single scan, keeping each full document except its key in ``raw_json``.

    Integer keys are preserved. Other keys, such as time-ordered object ids, are sorted and replaced with
    sequential ids that continue from the highest integer key.
    """
    parsed_df = with_json_object(
        store.read_texts(spark), "document", col("text"), KEYED_DOCUMENT_SCHEMA
    )
    raw_json = when(col("document").isNotNull(), drop_json_member(col("text"), "_id"))
    raw_json = raw_json.otherwise(
        raise_error("the store holds something that is no JSON document")
    )
    documents_df = stage_as_parquet(
        parsed_df.select("document.*", raw_json.alias("raw_json")), "store-scan"
    )
    keyed_df = documents_df.withColumns(
        {"key": col("_id"), "_id": col("_id").try_cast("bigint")}
    )
    numeric_df = keyed_df.filter(col("_id").isNotNull())
    non_numeric_df = keyed_df.filter(col("_id").isNull())
    numbered_df = with_global_row_number(non_numeric_df, "_id", ["key"]).withColumn(
        "_id", col("_id") + (get_max_id(numeric_df) or 0)
    )
    return numeric_df.unionByName(numbered_df).drop("key")


def back_up_store(
    spark: SparkSession,
    store: DocumentStore,
    results: ResultFolder,
    files: int | None = None,
) -> str:
    """Back up the store as a table of all inferred fields and as snapshot files, without modifying it.

    Returns the snapshot folder, which contains every document once, exactly as stored except for its key.
    """
    # Field names may differ only in case.
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        results.write(
            "documents_by_field", store.read_inferred(spark, {"_id": "string"})
        )
    dump(
        read_films_from_store(spark, store),
        results.location("snapshot"),
        files=files,
        overwrite=True,
    )
    return results.location("snapshot")


def restore_to_store(
    index: SnapshotIndex,
    store: DocumentStore,
    reports: ResultFolder,
    *,
    clear: bool = False,
    strict: bool = False,
    force: bool = False,
) -> None:
    """Validate snapshots as a regular restore does, then load the first record per film id into the store."""
    validate_snapshots(index, reports, strict)
    spark = index.lines.sparkSession
    deduped_df = index.winners()
    store.create(spark)
    if not clear:
        # Anti-join before fetching the record text to keep the text out of this join.
        deduped_df = deduped_df.join(
            get_distinct_film_ids(store.read(spark, schemas.DOCUMENT_KEY_SCHEMA)),
            "film_id",
            "left_anti",
        )
    _load_into_store(
        _serialize_films(
            get_new_documents(
                index.lines, deduped_df, create_empty_table(spark, schemas.FILMS_SCHEMA)
            )
        ),
        store,
        clear,
        force,
    )


def copy_document_store(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the collection into the document store, copy the store back to Parquet, and compare the two.

    Uses the store set in the session config, falling back to a compressed JSON folder in the output.
    Returns one row per document with its round-trip state: ``intact``, ``missing`` or ``only_in_store``.
    """
    films_df = read_films_with_raw_json(spark, data_dir)
    results = resolve_result_folder(spark, output)
    default_store = DocumentStore.json_folder(
        results.location("documents"), compressed=True
    )
    store = DocumentStore.from_settings(spark) or default_store
    collection_name = resolve_collection_name(spark, data_dir, results)
    write_films_to_store(films_df, store)
    copy_df = results.write(collection_name, read_films_from_store(spark, store))

    def compute_digests(documents_df: DataFrame, is_source: bool) -> DataFrame:
        id_cols = col("_id").alias("doc_id"), col("data.filmId").alias("film_id")
        return documents_df.select(
            *id_cols, _content_hash().alias("digest"), lit(is_source).alias("was_sent")
        )

    digests_df = stage_as_parquet(
        compute_digests(films_df, True).union(compute_digests(copy_df, False)),
        "digests",
    )
    counts_df = digests_df.groupBy("digest").agg(
        count("*").alias("copies"), count_if("was_sent").alias("sent")
    )
    compared_df = HotKeys.among(counts_df, "digest", "copies").join(
        digests_df, counts_df, spread_by="doc_id"
    )
    is_intact = col("copies") >= 2 * col("sent")
    state = (
        when(~col("was_sent"), "only_in_store")
        .when(is_intact, "intact")
        .otherwise("missing")
    )
    return compared_df.filter("was_sent or sent = 0").select(
        "doc_id", "film_id", state.alias("state")
    )


def _serialize_films(films_df: DataFrame) -> DataFrame:
    return films_df.select(
        col("_id").alias("position"),
        serialize_document(films_df).alias("text"),
        _dedup_key(),
    )


def _load_into_store(
    serialized_df: DataFrame, store: DocumentStore, clear: bool, force: bool
) -> None:
    """Write the documents, staging them first if the store is non-empty. An empty store has no data to lose."""
    existing_df = store.read(serialized_df.sparkSession, schemas.DOCUMENT_KEY_SCHEMA)
    if not existing_df.isEmpty():
        serialized_df = (
            stage_replacement(serialized_df, existing_df, force)
            if clear
            else stage_as_parquet(serialized_df, "new")
        )
    store.write_texts(serialized_df, clear=clear)


def _content_hash() -> Column:
    return md5(to_json(struct(*schemas.DOCUMENT_FIELDS), KEEP_NULLS_OPTIONS))


def _dedup_key() -> Column:
    return coalesce(col("data.filmId").cast("string"), _content_hash()).alias(
        "identity"
    )
