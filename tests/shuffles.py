"""Measure shuffle disk usage."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffle_bytes(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of bytes per shuffle ID, populated on exit from new shuffle files still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_sizes = Counter()
    yield shuffle_sizes
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_sizes[path.name.split("_")[1]] += path.stat().st_size
