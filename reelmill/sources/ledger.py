"""Streaming state, partitioned so that each micro-batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelmill.sources.schemas import LONG, build_struct
from reelmill.sources.storage import join_path, list_subfolders
from reelmill.sources.tables import align_to_schema, create_empty_table


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned as ``part=P/batch=B``, where ``part`` is an integer such as a day or an id range.

    A batch reads only rows from earlier batches and overwrites only its own partitions, so replays are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column

    def parts_of(self, df: DataFrame) -> list[int]:
        return [part for (part,) in df.select(self.part).distinct().collect()]

    def stored_parts(self) -> set[int]:
        return {
            int(name.removeprefix("part="))
            for name in list_subfolders(self.spark, self.path, "part=*")
        }

    def read(self, partitions: Iterable[int], before: int) -> DataFrame:
        """Read the rows in ``partitions`` whose batch id is less than ``before``."""
        partition_paths = [
            join_path(self.path, f"part={part}")
            for part in sorted(self.stored_parts().intersection(partitions))
        ]
        if not partition_paths:
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(
            build_struct(self.schema, part=LONG, batch=LONG)
        ).option("basePath", self.path)
        return (
            reader.parquet(*partition_paths)
            .filter(col("batch") < before)
            .select(*self.schema.names)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        batch_df = align_to_schema(df, self.schema).withColumns(
            {"part": self.part, "batch": lit(batch_id)}
        )
        writer = batch_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite", ["part", "batch"])
