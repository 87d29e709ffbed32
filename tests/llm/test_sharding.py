"""Test that shards include every row, have contiguous slots and are balanced by size."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from starsift.llm import jobs
from starsift.llm.sharding import shard_documents, write_shards
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def assert_valid_sharding(sharded_rows, num_shards, tolerance=0.001):
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * num_shards
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = sum(shard_sizes) / num_shards
    max_deviation = max(
        tolerance * mean_size, max(row.size for row in sharded_rows) / 2
    )
    assert all(
        abs(cumulative_size - shard_number * mean_size) <= max_deviation
        for shard_number, cumulative_size in enumerate(accumulate(shard_sizes), 1)
    )


def test_boundaries_are_within_tolerance_for_skewed_input(spark, as_if_large):
    texts = [
        generate_text(0, 9) if doc_id % 3 == 0 else generate_text(doc_id, doc_id % 17)
        for doc_id in range(6_000)
    ]
    sharded_rows = shard_documents(
        create_documents_df(spark, enumerate(texts)), 12, tolerance=0.005
    ).collect()
    assert sorted(row.doc_id for row in sharded_rows) == list(range(6_000))
    assert_valid_sharding(sharded_rows, 12, 0.005)


def test_small_duplicate_groups_are_colocated_regardless_of_partitioning(spark):
    records = [(doc_id, generate_text(doc_id % 300, 5)) for doc_id in range(900)] + [
        (900, generate_text(900, 40))
    ]
    single_partition_rows, multi_partition_rows = (
        shard_documents(
            create_documents_df(spark, records, num_partitions), 25
        ).collect()
        for num_partitions in (1, 7)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    assert len({(row.text, row.shard) for row in single_partition_rows}) == 301
    assert_valid_sharding(single_partition_rows, 25)


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_unique_slots_to_edge_case_rows(spark, shards):
    sharded_rows = collect_with_clutter(
        shard_documents(
            with_extra_columns(create_documents_df(spark, make_edge_case_rows())),
            shards,
        )
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(
        make_edge_case_rows()
    )
    assert all(row.size == len((row.text or "").encode()) + 16 for row in sharded_rows)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert_valid_sharding(sharded_rows, shards)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(create_documents_df(spark, []), 4).collect() == []


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shard_documents(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 8)) for doc_id in range(50)]
        ),
        3,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        rows(spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns),
        rows(sharded_df),
    )


def test_manifest_uses_one_exchange_and_no_python_udfs(spark, small_shop):
    manifest_df = jobs.balanced_shards(spark, small_shop)
    assert get_physical_plan(manifest_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(manifest_df)
    sharded_rows = manifest_df.collect()
    texts = dict(rows(jobs.read_table(spark, small_shop), "doc_id", "text"))
    assert {row.doc_id: row.text_crc32 for row in sharded_rows} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert_valid_sharding(sharded_rows, 40)
