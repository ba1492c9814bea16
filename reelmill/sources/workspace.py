"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.storage import join_path
from reelmill.sources.tables import write_parquet

WORKSPACE_CONFIG_KEY = "spark.checkpoint.dir"


def get_workspace_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get(WORKSPACE_CONFIG_KEY, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {WORKSPACE_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="reelmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the workspace."""
    return join_path(
        get_workspace_root(spark), "reelmill", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving partitions and the row order within them."""
    get_workspace_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so later scans prune columns and the planner gets accurate sizes."""
    return write_parquet(df, new_folder(df.sparkSession, label), "errorifexists")
