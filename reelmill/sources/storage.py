"""Path utilities backed by the Hadoop file system that each path resolves to."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Write option that forces the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(folder: str, *names: str) -> str:
    """Join path segments with slashes, which works for both local paths and object store URIs."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, such as a relative path and a full URI, resolve to the same location."""
    resolved = (_resolve_hadoop_path(spark, path) for path in (first, second))
    return (
        len(
            {
                file_system.makeQualified(hadoop_path).toString()
                for file_system, hadoop_path in resolved
            }
        )
        == 1
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` completed, based on its success marker."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_subfolders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the direct children of ``folder`` that match the glob ``pattern``."""
    file_system, glob_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    ]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a signature built from a file's size and modification time, or ``None`` for a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else None
    )


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct subfolders of ``folder`` that contain a success marker."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, join_path(folder, "*", SUCCESS_MARKER)
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(glob_path) or []
    ]
