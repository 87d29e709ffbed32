"""Model persistence on any storage Spark can write to. A model is a directory of Parquet tables and one JSON record."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from starsift import files
from starsift.frames import create_literal_df

FIELDS_PATH_NAME = "fields"


def write_model(
    spark: SparkSession, path: str, kind: str, fields: dict, **tables: DataFrame
) -> None:
    """Write small ``fields`` (arrays allowed) as JSON and ``tables`` of any size as Parquet to a new directory."""
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; a model is saved to a new folder."
        )
    for name, table in tables.items():
        table.write.parquet(files.join_path(path, name))
    fields_json = json.dumps(
        {"kind": kind, **fields}, default=lambda array: array.tolist()
    )
    create_literal_df(spark, [(fields_json,)], "value string").write.text(
        files.join_path(path, FIELDS_PATH_NAME)
    )
    files.mark_complete(spark, path)


def read_fields(spark: SparkSession, path: str, kind: str) -> dict:
    """Read the fields of a fully saved model of the given ``kind``. Arrays are returned as lists."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no completely saved model.")
    fields = json.loads(
        spark.read.text(files.join_path(path, FIELDS_PATH_NAME)).first().value
    )
    if (saved_kind := fields.pop("kind")) != kind:
        raise ValueError(f"{path} holds a {saved_kind} model, not a {kind} model.")
    return fields
