"""Locate, read and write stored collections using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import MapType, StructType

from starsift import files, schemas
from starsift.functions.catalog import MAIN_CATEGORY
from starsift.functions.columns import quoted
from starsift.operators.cleaning import struct_to_map

DOCUMENT_STORE = "mongodb"
SELF_DESCRIBING_FORMATS = ("parquet", "orc")
INFERRED = "inferred"


@dataclass(frozen=True)
class Database:
    """A set of collections in any Spark data source.

    For file formats, collection ``c`` is the file or directory ``location[/name]/c.format``. For the ``mongodb``
    format, ``location`` is the connection URI, ``name`` is the database name, and the MongoDB connector must be on
    the classpath. The location and options may contain credentials, so they are excluded from ``repr``.

    ``category`` selects which of the catalogue's sales ranks the jobs use.
    """

    location: str = field(repr=False)
    name: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    category: str = MAIN_CATEGORY

    def address(self, collection: str) -> dict[str, str]:
        """Return the reader or writer options for ``collection``."""
        if self.format == DOCUMENT_STORE:
            database_option = {"database": self.name} if self.name else {}
            return {
                **self.options,
                "connection.uri": self.location,
                **database_option,
                "collection": collection,
            }
        base_dir = (
            files.join_path(self.location, self.name) if self.name else self.location
        )
        return {
            **self.options,
            "path": files.join_path(base_dir, f"{collection}.{self.format}"),
        }


Source = Database | str | os.PathLike


def as_database(source: Source) -> Database:
    """Convert ``source`` to a :class:`Database`, treating a path as a directory of Parquet collections."""
    return source if isinstance(source, Database) else Database(os.fspath(source))


def read_collection(
    spark: SparkSession,
    source: Source,
    name: str,
    spread: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a collection with its declared schema. Map fields stored as structs are converted to maps.

    ``schema`` overrides the declared schema; pass ``"inferred"`` to infer it from the source. Collections with no
    declared schema use inference by default.

    Set ``spread`` for expensive per-row processing: a scan with fewer partitions than the cluster has cores is
    repartitioned to use all of them. Large collections are never shuffled.
    """
    database = as_database(source)
    schema = schema or schemas.COLLECTIONS.get(name, INFERRED)
    reader = spark.read.format(database.format).options(**database.address(name))
    if isinstance(schema, str):
        target_schema = (
            reader.load().schema if schema == INFERRED else StructType.fromDDL(schema)
        )
    else:
        target_schema = schema
    map_types = {
        f.name: f.dataType for f in target_schema if isinstance(f.dataType, MapType)
    }
    struct_fields = {}
    if map_types and database.format in SELF_DESCRIBING_FORMATS:
        source_schema = reader.load().schema
        struct_fields = {
            f.name: f
            for f in source_schema
            if f.name in map_types and isinstance(f.dataType, StructType)
        }
    df = reader.schema(
        StructType([struct_fields.get(f.name, f) for f in target_schema])
    ).load()
    for column in struct_fields:
        df = struct_to_map(df, column, map_types[column])
    parallelism = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, col(quoted(target_schema.names[0])))
    return df


def has_collection(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the collection exists. In MongoDB, an empty collection is treated as missing."""
    database = as_database(source)
    if database.format == DOCUMENT_STORE:
        return not read_collection(spark, database, name).isEmpty()
    return files.exists(spark, database.address(name)["path"])


def write_collection(df: DataFrame, target: Source, name: str) -> None:
    """Write ``df`` as a file-based collection, overwriting any version previously written by this function."""
    database = as_database(target)
    if database.format == DOCUMENT_STORE:
        raise ValueError("The document store is only read, never written.")
    files.reserve_output_path(df.sparkSession, database.address(name)["path"])
    df.write.format(database.format).options(**database.address(name)).mode(
        "overwrite"
    ).save()


def save_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Create or overwrite the Parquet table ``name`` in ``output_dir`` with ``df``, and read it back."""
    write_collection(df, output_dir, name)
    return df.sparkSession.read.schema(df.schema).load(
        format="parquet", **Database(output_dir).address(name)
    )
