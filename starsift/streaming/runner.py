"""Read directories as streaming sources and write streams to result tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starsift import files, schemas
from starsift.scratch import drop_materialized, materialize
from starsift.sources.database import Source, as_database
from starsift.sources.keyed_table import KeyedTable

CHECKPOINTS = "checkpoints"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning settings for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped; otherwise it processes the available
    data and terminates. ``files_per_batch`` limits the input files per batch. ``state_partitions`` overrides the
    session's shuffle partition count. It is fixed on the first run and adds overhead to every batch, so choose it
    based on the state size.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and a callable that reads its result as of the last completed batch."""

    queries: Sequence[StreamingQuery]
    current: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the job to terminate and return its result. If one query fails, the others are stopped."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.current()

    def stop(self) -> None:
        """Stop the job. It can be resumed later from the same output directory."""
        for query in self.queries:
            query.stop()


def stream_collection(
    spark: SparkSession, source: Source, name: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream existing and new files from a collection's directory using its declared schema."""
    database = as_database(source)
    reader = spark.readStream.format(database.format).schema(schemas.COLLECTIONS[name])
    return reader.load(**database.address(name), **_build_read_options(config))


def stream_lines(
    spark: SparkSession, input_dir: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from plain or gzipped text files as they arrive in ``input_dir``."""
    lines = spark.readStream.options(**_build_read_options(config)).text(input_dir)
    return lines.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line")
    )


def start(
    stream: DataFrame,
    output: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    config: Pace,
    checkpoint_name: str = "main",
) -> StreamingQuery:
    """Start a query that passes each batch and its ID to ``write_batch``, resuming from ``checkpoint_name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when a batch is evaluated, so force full evaluation even if the writer skips a replay.
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(stream.sparkSession, config.state_partitions):
        return writer.option(
            "checkpointLocation", files.join_path(output, CHECKPOINTS, checkpoint_name)
        ).start()


def add_to_totals(totals: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's ``deltas`` to the running totals. Only the affected keys are shuffled and upserted."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*totals.key).agg(
            *[F.sum(name).alias(name) for name in df.drop(*totals.key).columns]
        )

    batch_totals = materialize(sum_by_key(deltas), "changes")
    totals.upsert(
        sum_by_key(
            batch_totals.unionByName(totals.read(before=batch_id, keys=batch_totals))
        ),
        batch_id,
    )
    drop_materialized(batch_totals)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the shuffle partition count only during query startup, when the query copies the session config."""
    with _query_start_lock:
        original_partitions = spark.conf.get(PARTITIONS_SETTING)
        spark.conf.set(PARTITIONS_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original_partitions)


def _build_read_options(config: Pace) -> dict[str, object]:
    rate_limit = (
        {"maxFilesPerTrigger": config.files_per_batch} if config.files_per_batch else {}
    )
    return {"recursiveFileLookup": True, **rate_limit}
