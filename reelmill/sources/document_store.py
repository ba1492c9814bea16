"""Read and write a document database collection through the database's Spark connector."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    trim,
)
from pyspark.sql.types import StructType

from reelmill.functions.json_text import prepend_json_member
from reelmill.session import settings
from reelmill.sources import schemas
from reelmill.sources.inference import (
    TypeOverrides,
    infer_schema,
    override_types,
    merge_schemas,
)
from reelmill.sources.tables import create_empty_table

# Session config keys with this prefix configure the store: ``format`` plus the connector's options.
CONFIG_PREFIX = "spark.reelmill.store."

KEYED_DOCUMENT_SCHEMA = schemas.build_struct(
    schemas.build_struct(_id=schemas.STRING), schemas.DOCUMENT_SCHEMA
)

# Options that make each connector infer the schema from all documents instead of a sample.
_FULL_INFERENCE_OPTIONS = {
    "mongodb": {"sampleSize": str(2**31 - 1)},
    "orc": {"mergeSchema": "true"},
    "parquet": {"mergeSchema": "true"},
}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Gzip files are not splittable, so the writer starts a new file after this many documents.
DOCUMENTS_PER_GZIP_FILE = 20_000


@dataclass(frozen=True)
class DocumentStore:
    """A connector's format and options. The connector partitions reads and batches writes across executors."""

    format: str
    # Excluded from the repr because a connection URI can contain a password.
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def mongodb(
        cls, uri: str, database: str, collection: str = "films"
    ) -> DocumentStore:
        """Return a MongoDB store. Requires MongoDB Spark connector 10 or later on the cluster's classpath."""
        return cls(
            "mongodb",
            {"connection.uri": uri, "database": database, "collection": collection},
        )

    @classmethod
    def json_folder(cls, path: str, *, compressed: bool = False) -> DocumentStore:
        """Return a store backed by JSON Lines files, the format that document databases import and export.

        Plain JSON is about ten times the size of the Parquet collection; ``compressed`` writes gzip files
        instead. Reads handle both plain and gzip files regardless of this flag.
        """
        compression_options = (
            {**_FAST_GZIP_OPTIONS, "maxRecordsPerFile": str(DOCUMENTS_PER_GZIP_FILE)}
            if compressed
            else {}
        )
        return cls("json", {"path": path, **compression_options})

    @classmethod
    def from_settings(cls, spark: SparkSession) -> DocumentStore | None:
        conf_items = spark.conf.getAll.items()
        options = {
            key.removeprefix(CONFIG_PREFIX): value
            for key, value in conf_items
            if key.startswith(CONFIG_PREFIX)
        }
        if options and "format" not in options:
            raise ValueError(f"{CONFIG_PREFIX}format is not set")
        return cls(options.pop("format"), options) if options else None

    def create(self, spark: SparkSession) -> None:
        """Create the collection if it does not exist by appending an empty DataFrame."""
        self._write(create_empty_table(spark, KEYED_DOCUMENT_SCHEMA), "append")

    def read(
        self, spark: SparkSession, schema: StructType | str = schemas.FILMS_SCHEMA
    ) -> DataFrame:
        return (
            spark.read.format(self.format).options(**self.options).schema(schema).load()
        )

    def read_inferred(
        self, spark: SparkSession, overrides: TypeOverrides | None = None
    ) -> DataFrame:
        """Read with the connector's inferred schema, overriding the types at the dotted paths in ``overrides``."""
        reader = spark.read.format(self.format).options(
            **_FULL_INFERENCE_OPTIONS.get(self.format, {}) | self.options
        )
        try:
            schema = reader.load().schema
        except AnalysisException as error:
            if (self.format, error.getCondition()) != ("json", "COLUMN_ALREADY_EXISTS"):
                raise
            # Spark's JSON schema inference fails if any document has a duplicate key.
            with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
                schema = infer_schema(self.read_texts(spark), "text")
        return self.read(spark, override_types(schema, overrides or {}))

    def read_texts(self, spark: SparkSession) -> DataFrame:
        """Read each full document as a JSON string in the ``text`` column.

        A JSON folder is read verbatim. Other connectors return typed rows, in which null and missing
        fields are indistinguishable, so both are omitted.
        """
        if self.format == "json":
            return (
                replace(self, format="text")
                .read(spark, "text string")
                .filter(trim("text") != "")
            )
        return self.read_inferred(spark).select(
            to_json(struct("*"), {"ignoreNullFields": "true"}).alias("text")
        )

    def write_texts(self, documents: DataFrame, *, clear: bool = False) -> None:
        """Append each JSON ``text`` with a newly generated key, or overwrite the collection if ``clear`` is set.

        Keys sort by load time, then by each document's unique ``position``.
        """
        unsigned_position = col("position").bitwiseXOR(lit(-(2**63)))
        key = format_string(f"k{time.time_ns():016x}%016x", unsigned_position)
        single_line_json = regexp_replace("text", "[\r\n]", " ")
        keyed_df = documents.select(
            prepend_json_member(single_line_json, "_id", key).alias("text")
        )
        mode = "overwrite" if clear else "append"
        if self.format == "json":
            replace(self, format="text")._write(keyed_df, mode)
        else:
            schema = merge_schemas(
                KEYED_DOCUMENT_SCHEMA, infer_schema(keyed_df, "text")
            )
            self._write(keyed_df.select(inline(array(from_json("text", schema)))), mode)

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format(self.format).options(**self.options).mode(mode).save()
