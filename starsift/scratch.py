"""Materialise intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs and jobs that reuse a result write it here and read it back. This truncates the lineage,
tolerates executor loss, and gives the optimiser actual size statistics instead of estimates.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift import files
from starsift.frames import create_literal_df
from starsift.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dirs: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starsift-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_dirs:
            _scratch_dirs[app_id] = files.join_path(
                get_checkpoint_dir(spark), f"starsift-{uuid.uuid4().hex}"
            )
        return files.join_path(_scratch_dirs[app_id], f"{label}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, label: str = "table", read_as: StructType | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with its own schema, or with ``read_as`` if given."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(read_as or df.schema).parquet(path)
    with _lock:
        _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path is not None:
            fs, resolved_path = files.resolve(df.sparkSession, path)
            fs.delete(resolved_path, True)


def prompt_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    Useful for a series of large steps with materialised results: only one step's shuffle files are on disk at a time.
    """
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def materialize_split(
    df: DataFrame, column: str, num_partitions: int, label: str = "table"
) -> list[DataFrame]:
    """Materialise ``df`` once, returning a DataFrame with its own size statistics per ``column`` value (0, 1, ...)."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(column).parquet(path)
    schema = df.drop(column).schema

    def read_partition(partition_id: int) -> DataFrame:
        partition_dir = files.join_path(path, f"{column}={partition_id}")
        if not files.exists(spark, partition_dir):
            return create_literal_df(spark, [], schema)
        return spark.read.schema(schema).parquet(partition_dir)

    return [read_partition(partition_id) for partition_id in range(num_partitions)]


def remove_scratch_dir(spark: SparkSession) -> None:
    """Delete only this application's scratch directory. DataFrames backed by it can no longer be read."""
    with _lock:
        scratch_dir = _scratch_dirs.pop(spark.sparkContext.applicationId, None)
    if scratch_dir is not None:
        fs, resolved_path = files.resolve(spark, scratch_dir)
        fs.delete(resolved_path, True)
