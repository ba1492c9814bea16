"""Versioned tables whose commits can be retried safely after a failure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.sources.storage import join_path, list_complete_subfolders, is_complete
from reelmill.sources.tables import align_to_schema, create_empty_table, write_parquet

_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as Parquet folders ``version=0``, ``version=1``, ... Only complete versions are read.

    Each update reads earlier versions and writes its own, so readers never see a partial write and a
    failed update leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def versions(self, before: int | None = None) -> list[int]:
        folder_names = list_complete_subfolders(self.spark, self.path)
        all_versions = sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in folder_names
            if name.startswith(_VERSION_PREFIX)
        )
        return [
            version for version in all_versions if before is None or version < before
        ]

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.read(*self.versions(before)[-1:])

    def accumulated(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions, for tables where each version is an incremental append."""
        return self.read(*self.versions(before))

    def read(self, *versions: int) -> DataFrame:
        if not versions:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._location, versions)
        )

    def has(self, version: int) -> bool:
        return is_complete(self.spark, self._location(version))

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version, by default the next one, and return that version read back."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        write_parquet(align_to_schema(df, self.schema), self._location(version))
        return self.read(version)

    def _location(self, version: int) -> str:
        return join_path(self.path, f"{_VERSION_PREFIX}{version}")
