"""A plain Parquet table with one row per key, maintained by streaming upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from reelmill.sources.schemas import LONG, build_struct
from reelmill.sources.tables import read_or_empty
from reelmill.sources.versioned import VersionedTable
from reelmill.sources.workspace import materialize

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table partitioned by the micro-batch that first inserted each key.

    Inserts only add a partition. An update, detected by comparing the ``revision`` columns, rewrites only
    the partition that contains the row. The new contents of those partitions are first written to
    ``journal_path``, so a batch that fails during the overwrite can be replayed without data loss.
    """

    spark: SparkSession
    path: str
    journal_path: str
    schema: StructType
    key: str
    revision: tuple[str, ...]

    def read(self) -> DataFrame:
        return self._partitions().drop(BATCH_COLUMN)

    def upsert(self, source_df: DataFrame, batch_id: int) -> None:
        journal = VersionedTable(self.spark, self.journal_path, self._stored_schema())
        if journal.has(batch_id):
            output_df = journal.read(batch_id)
        else:
            existing_df = self._partitions().filter(col(BATCH_COLUMN) < batch_id)
            output_df = materialize(self._changes(source_df, existing_df, batch_id))
            # Safe to collect: there is at most one id per batch.
            updated_partitions = [
                row[BATCH_COLUMN]
                for row in output_df.select(BATCH_COLUMN).distinct().collect()
                if row[BATCH_COLUMN] != batch_id
            ]
            if updated_partitions:
                unchanged_df = existing_df.filter(
                    col(BATCH_COLUMN).isin(updated_partitions)
                ).join(output_df, self.key, "left_anti")
                output_df = journal.commit(
                    output_df.unionByName(unchanged_df), batch_id
                )
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", BATCH_COLUMN
        )

    def _changes(
        self, source_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the new and updated rows of ``source_df``, each with its target partition."""
        revision = struct(*self.revision)
        stored_revisions = existing_df.select(
            self.key, revision.alias("_stored"), BATCH_COLUMN
        )
        changed_df = stored_revisions.join(source_df, self.key, "right").filter(
            ~revision.eqNullSafe(col("_stored"))
        )
        return changed_df.drop("_stored").fillna({BATCH_COLUMN: batch_id})

    def _partitions(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self._stored_schema())

    def _stored_schema(self) -> StructType:
        return build_struct(self.schema, **{BATCH_COLUMN: LONG})
