"""Readers of the raw tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of files). Readers
apply the declared schema, so Spark skips schema inference, prunes unread columns and
pushes filters on ``time`` into the Parquet scan.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.sources.schemas import SCHEMAS

SHOWN = 100


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path a file stream watches for a table: its folder, or a glob of its files.

    A streaming file source needs a folder or a glob; a table stored as one file is matched
    by ``<name>*.parquet`` so that later files with the same prefix are picked up too.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return f"{data_dir.rstrip('/')}/{name}*.parquet"
    return path


def _strip_nullability(schema: T.StructType) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


# For each type, a value that no log holds (SQL literal). Its position outside the usual range lets a
# Parquet reader rule out whole row groups by their statistics.
NOWHERE = {
    "bigint": "-9223372036854775807", "int": "-2147483647", "string": f"'{chr(0x10FFFF)}'", "timestamp": "TIMESTAMP '0001-01-01 00:00:00'",
}


def _files_lacking_columns(spark: SparkSession, path: str, declared: T.StructType) -> list[str]:
    """Files with rows in which a declared column is missing.

    Missing columns are read with a default value instead of null, and rows with that value are
    looked for. Tasks open every file, but read only its footer unless a column is missing.
    """
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": NOWHERE[f.dataType.simpleString()]})
                           for f in declared.fields])
    missing = reduce(or_, (F.col(f.name) == F.expr(NOWHERE[f.dataType.simpleString()]) for f in declared.fields))
    rows = spark.read.schema(marked).parquet(path).where(missing).select("_metadata.file_path").distinct()
    # A value could still be real, so the few files found are looked at one by one.
    names = {f.name for f in declared.fields}
    return sorted(r[0] for r in rows.limit(SHOWN).collect() if names - set(spark.read.parquet(r[0]).columns))


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when any stored file differs from the declared schema in names or types.

    The schemas of all files are merged, which finds columns that are new or have another type in
    any file; files that lack a column are looked for apart. Tasks read the files' footers for both.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    if _strip_nullability(found) != _strip_nullability(declared):
        raise ValueError(
            f"schema mismatch at {path}: expected {declared.simpleString()}, "
            f"found {found.simpleString()}")
    if lacking := _files_lacking_columns(spark, path, declared):
        raise ValueError(f"schema mismatch at {path}: columns of {declared.simpleString()} are missing in {', '.join(lacking)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_table(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: one row per message sent."""
    return read_table(spark, data_dir, "message_actions")


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment registry."""
    return read_table(spark, data_dir, "experiments")


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages already sent to team chats."""
    return read_table(spark, data_dir, "notifications")


def timed(df: DataFrame) -> DataFrame:
    """Rows with an event time (rows without one belong to no day or bucket)."""
    return df.where(F.col("time").isNotNull())
