"""Tests for database sources, CSV reports, keyed tables and the scratch directory."""

import csv
import dataclasses
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, struct, try_element_at

from starsift import Database, scratch
from starsift.functions.catalog import MAIN_CATEGORY
from starsift.plans import cleaning, text_mining
from starsift.sources.database import read_collection, write_collection
from starsift.sources.report_csv import read_report_csv, write_report_csv
from tests.comparison import assert_same_rows, rows


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_collections_round_trip_in_other_formats(
    spark, unruly_shop, tmp_path, file_format
):
    target_db = Database(str(tmp_path), "shop", file_format)
    for name in ("reviews", "meta"):
        source_df = read_collection(spark, unruly_shop, name)
        write_collection(source_df, target_db, name)
        assert_same_rows(rows(read_collection(spark, target_db, name)), rows(source_df))


def test_prepare_catalog_accepts_struct_sales_rank(spark, unruly_shop, tmp_path):
    meta_df = read_collection(spark, unruly_shop, "meta")
    rank_struct = struct(
        *[
            try_element_at("salesRank", lit(key)).alias(key)
            for key in ("Toys", MAIN_CATEGORY)
        ]
    )
    write_collection(meta_df.withColumn("salesRank", rank_struct), tmp_path, "meta")
    assert_same_rows(
        rows(cleaning.prepare_catalog(spark, tmp_path)),
        rows(cleaning.prepare_catalog(spark, unruly_shop)),
    )


def test_json_source_does_not_require_ids_or_word_lists(spark, tmp_path, caplog):
    (tmp_path / "meta.json").write_text(
        '{"asin": "007", "title": "the rope and the Rope", "salesRank": {"Toys": 1}}'
    )
    (tmp_path / "reviews.json").write_text(
        '{"asin": "007", "overall": 5}\n{"asin": "007", "overall": 1}'
    )
    terms_df = text_mining.product_feature_terms(
        spark, Database(str(tmp_path), format="json")
    )
    assert rows(terms_df) == [("007", 1, "rope", 1, 2)]
    assert "stop_words" in caplog.text and "tag_lexicon" in caplog.text


def test_mongodb_options_are_forwarded_and_repr_hides_password():
    # The URI and password are dummy values.
    uri = "mongodb://user:secret@db.invalid"
    database = Database(uri, "shop", "mongodb", {"partitioner": "p"})
    assert database.address("meta") == {
        "partitioner": "p",
        "connection.uri": uri,
        "database": "shop",
        "collection": "meta",
    }
    assert "secret" not in repr(database)


def test_report_csv_round_trips_as_single_sorted_file(spark, tmp_path):
    brands = [
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        "#1",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "null",
        "é\U0001f3d5",
        "",
        None,
    ]
    report_df = spark.createDataFrame(
        list(enumerate(brands, 1))[::-1], "place int, brand string"
    ).withColumn("n", lit(1))
    path = tmp_path / "report.csv"
    write_report_csv(report_df, str(path), 2)
    write_report_csv(report_df, str(path), len(brands))
    assert [
        row.brand
        for row in read_report_csv(spark, str(path), "brand string, n int").collect()
    ] == brands
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["brand", "n"],
            *([brand or "", "1"] for brand in brands),
        ]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    (checkpoint_dir / "someone-elses").write_text("keep")
    scratch_file = Path(
        scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    assert checkpoint_dir in scratch_file.parents
    scratch.remove_scratch_dir(spark)
    assert not scratch_file.exists() and (checkpoint_dir / "someone-elses").exists()


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(fake_spark)
