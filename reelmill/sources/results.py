"""Output locations and writers for job result tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from reelmill.session import run_concurrently
from reelmill.sources.storage import join_path
from reelmill.sources.tables import write_parquet
from reelmill.sources.workspace import new_folder, materialize

# Standard CSV quoting with no trimming, since names that differ in leading or trailing spaces are distinct.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "header": "true"},
    "json": {"ignoreNullFields": "false"},
}


@dataclass(frozen=True)
class ResultFolder:
    """An output folder with one subfolder per table. Writing a table overwrites only that table."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {sorted(FORMAT_OPTIONS)}, not {self.format!r}"
            )

    def location(self, name: str) -> str:
        return join_path(self.path, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` preserving row order, and return a materialized DataFrame to avoid recomputation."""
        location = self.location(name)
        if self.format == "parquet":
            return write_parquet(df, location)
        df = materialize(df)
        output_df = _serialize_nested_columns(df) if self.format == "csv" else df
        output_df.write.mode("overwrite").format(self.format).options(
            **FORMAT_OPTIONS[self.format]
        ).save(location)
        return df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the results keyed by table name."""
        spark = next(iter(tables.values())).sparkSession
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, *[partial(self.write, *table) for table in tables.items()]
                ),
            )
        )


Output = ResultFolder | str | None


def resolve_result_folder(spark: SparkSession, output: Output) -> ResultFolder:
    """Resolve a job's ``output`` argument. A path is written as Parquet; the default is a new workspace folder."""
    if isinstance(output, ResultFolder):
        return output
    return ResultFolder(str(output) if output else new_folder(spark, "results"))


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return df.withColumns({name: to_json(name) for name in nested_cols})
