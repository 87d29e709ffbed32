"""Tests that streaming results match batch results across multiple micro-batches, a crash and a restart."""

import gzip
import json
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift import files
from starsift.plans.shared_sql import HAS_VALID_TIMESTAMP, REVIEW_DATE, TABLES
from starsift.streaming.ratings import track_product_ratings
from starsift.streaming.runner import Pace, stream_collection
from tests import samples
from tests.comparison import connect, rows

STREAM_CONFIG = Pace(files_per_batch=1, state_partitions=2)


def write_input_batch(input_dir, collection, batch_id, records):
    collection_dir = input_dir / f"{collection}.parquet"
    collection_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        samples.create_arrow_table(collection, records), collection_dir / "_uploading"
    )
    (collection_dir / "_uploading").rename(collection_dir / f"{batch_id}.parquet")


def crash_after(monkeypatch, module, func_name):
    """Patch a function to raise after it completes, simulating a crash before the micro-batch is committed."""
    original_func = getattr(module, func_name)

    def call_then_raise(*args, **kwargs):
        original_func(*args, **kwargs)
        raise RuntimeError("simulated crash")

    monkeypatch.setattr(module, func_name, call_then_raise)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Run a job on three batches of randomly ordered records, crashing after the second batch's output is written."""

    def run(job, collection, **job_kwargs):
        records = samples.with_ids(samples.make_dirty_collections()[collection])
        random.Random(3).shuffle(records)
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        write_input_batch(input_dir, collection, 0, records[0::3])
        job(spark, input_dir, output_dir, STREAM_CONFIG, **job_kwargs)
        write_input_batch(input_dir, collection, 1, records[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            crash_after(patch, files, "mark_complete")
            job(spark, input_dir, output_dir, STREAM_CONFIG, **job_kwargs)
        write_input_batch(input_dir, collection, 2, records[2::3])
        return job(spark, input_dir, output_dir, STREAM_CONFIG, **job_kwargs)

    return run


@pytest.fixture(scope="module")
def reviews(unruly_shop):
    enriched_reviews_sql = f"""{TABLES}
        SELECT rated.* REPLACE (helpful::VARCHAR AS helpful), brand,
               CASE WHEN {HAS_VALID_TIMESTAMP} THEN date_trunc('week', {REVIEW_DATE})::DATE::VARCHAR END AS week
        FROM rated LEFT JOIN filled USING (asin)"""
    return connect(unruly_shop).sql(enriched_reviews_sql).df()


def to_row_lists(pdf):
    return [
        [None if value != value else value for value in row]
        for row in pdf.reset_index().to_numpy().tolist()
    ]


def test_running_stream_updates_after_each_micro_batch(spark, tmp_path):
    config = Pace(interval="100 milliseconds", state_partitions=2)
    write_input_batch(tmp_path, "reviews", 0, [{"asin": "A", "overall": 5.0}])
    job = track_product_ratings(
        stream_collection(spark, tmp_path, "reviews", config),
        str(tmp_path / "output"),
        config,
    )
    try:
        job.queries[0].processAllAvailable()
        assert rows(job.current()) == [("A", 1, 5.0, 1, 0)]
        write_input_batch(
            tmp_path,
            "reviews",
            1,
            [{"asin": "A", "overall": 2.0}, {"asin": "A", "overall": math.nan}],
        )
        job.queries[0].processAllAvailable()
        assert rows(job.current()) == [("A", 3, 3.5, 1, 1)]
    finally:
        job.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
