"""File system helpers for any storage that Spark supports: local disk, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark ignores files that start with an underscore, so the marker can be stored alongside data files.
COMPLETE_MARKER = "_COMPLETE"


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and folders matching a path or glob."""
    fs, hadoop_path = resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve ``path`` for output that a rerun may overwrite, and return it.

    A hidden marker file next to the path records ownership. An existing path without a marker was not written by this
    library, so ``FileExistsError`` is raised to prevent overwriting it.
    """
    fs, hadoop_path = resolve(spark, path)
    _, marker_path = resolve(
        spark,
        join_path(
            hadoop_path.getParent().toString() or ".",
            f".{hadoop_path.getName()}.starsift",
        ),
    )
    if not fs.exists(marker_path):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} was not written by starsift; choose another output folder."
            )
        fs.create(marker_path).close()
    return path


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *resolve(spark, source),
        *resolve(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a marker file indicating that ``folder`` was fully written."""
    fs, marker_path = resolve(spark, join_path(folder, COMPLETE_MARKER))
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by :func:`mark_complete`."""
    return exists(spark, join_path(folder, COMPLETE_MARKER))
