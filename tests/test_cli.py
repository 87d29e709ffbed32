"""Test the command-line interface."""

import pytest

from starsift import Database, cli
from starsift.sources.database import write_collection
from tests.comparison import rows
from tests.samples import create_collection_df


def test_job_reads_named_json_database_and_saves_result(spark, tmp_path, capsys):
    reviews_df = create_collection_df(
        spark, "reviews", [{"asin": asin} for asin in ("007", "007", "B")]
    )
    write_collection(reviews_df, Database(str(tmp_path), "shop", "json"), "reviews")
    source_args = [
        str(tmp_path),
        "--database",
        "shop",
        "--format",
        "json",
        "--option",
        "mode=FAILFAST",
    ]
    cli.run_job(
        spark,
        cli.parse_args(
            [
                "most_reviewed_products",
                *source_args,
                "--n",
                "1",
                "--save",
                str(tmp_path / "out"),
            ]
        ),
    )
    assert "007" in capsys.readouterr().out
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "most_reviewed_products.parquet"))
    ) == [(1, "007", 2)]


def test_reads_collection_with_custom_or_inferred_schema(spark, tmp_path):
    (tmp_path / "reviews.json").write_text('{"asin": "A", "mood": {"stars": 4}}')

    def read(*options):
        return cli.run_job(
            spark,
            cli.parse_args(
                ["read_collection", str(tmp_path), "--format", "json", *options]
            ),
        )

    assert "mood" not in read().columns
    assert rows(read("--schema", "inferred")) == [("A", (4,))]
    assert rows(read("--schema", "mood map<string, double>")) == [({"stars": 4.0},)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
