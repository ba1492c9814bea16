"""Read and write a small table as one transposed CSV file, with a line per column and a cell per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelmill.sources import schemas
from reelmill.sources.results import CSV_DIALECT
from reelmill.sources.tables import create_empty_table

_CELLS_SCHEMA = schemas.build_struct(
    row_no=schemas.INT, position=schemas.INT, cell=schemas.STRING
)


def write_wide_csv(df: DataFrame, path: str) -> int:
    """Sort ``df`` by its first column, write it transposed to one file in ``path`` and return the file's width."""
    width = df.count()
    collected_df = df.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    lines = array(*[col("rows")[name].cast("array<string>") for name in df.columns])
    cells_df = collected_df.filter(lit(width > 0)).select(explode(lines).alias("cells"))
    wide_df = cells_df.selectExpr(
        *[f"cells[{index}] AS c{index}" for index in range(max(width, 1))]
    )
    wide_df.write.mode("overwrite").options(**CSV_DIALECT, maxRecordsPerFile=0).csv(
        path
    )
    return width


def read_wide_csv(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read the file's cells as ``(row_no, position, cell)``. ``row_no`` is 1-based and ``position`` is 0-based."""
    if width == 0:
        return create_empty_table(spark, _CELLS_SCHEMA)
    columns = [f"c{index}" for index in range(width)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    # multiLine reads the file as a single partition, so the generated ids are consecutive line numbers.
    lines_df = reader.options(**CSV_DIALECT, multiLine=True, maxColumns=width + 1).csv(
        path
    )
    return (
        lines_df.withColumn("row_no", (monotonically_increasing_id() + 1).cast("int"))
        .selectExpr(
            "row_no", f"posexplode(array({', '.join(columns)})) AS (position, cell)"
        )
        .fillna({"cell": ""})
    )
