"""Scans of the postings and landing tables, with declared schemas."""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import (CLEANED_SCHEMA, FETCHES_SCHEMA, POSTING_FIELDS,
                       POSTINGS_SCHEMA, POSTINGS_TABLES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_postings_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported postings table: seq and the eleven fields."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(table_path(folder, name))


def read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table, one row per fetch."""
    return spark.read.schema(FETCHES_SCHEMA).parquet(table_path(folder, "fetches"))


def tag_source(df: DataFrame, name: str, order: int) -> DataFrame:
    """Add source_table (the table's name) and table_order (its append rank)."""
    return df.withColumns({"source_table": F.lit(name),
                           "table_order": F.lit(order)})


def union_tagged(frames) -> DataFrame:
    """Append (name, frame) pairs, aligned by column name, tagging each row."""
    tagged = [tag_source(df, name, i) for i, (name, df) in enumerate(frames)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def read_all_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The three postings tables appended, with source_table and table_order.

    Rows keep their own seq; (table_order, seq) is the global append order.
    """
    return union_tagged([(name, read_postings_table(spark, folder, name))
                         for name in POSTINGS_TABLES])


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Append the three postings tables aligned by name; nothing is changed."""
    return read_all_postings(spark, folder).select("seq", *POSTING_FIELDS)


def _readable(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        # Without a given schema Spark reads a footer here, so a file that isn't
        # Parquet shows now and not in the middle of a later job.
        spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if re.search("PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER|is not a Parquet file", str(error)):
            return None
        raise


def source_fallback(spark: SparkSession, folder: str, cleaned_path: str,
                    tables=POSTINGS_TABLES) -> DataFrame:
    """The three postings sources, or the stored cleaned table.

    If any source path is missing or unreadable, all three are discarded and
    the stored cleaned table is read instead (it then carries source_table
    'cleaned'). Errors other than a missing path still fail.
    """
    frames = []
    for name in tables:
        df = _readable(spark, table_path(folder, name), POSTINGS_SCHEMA)
        if df is None:
            stored = spark.read.schema(CLEANED_SCHEMA).parquet(cleaned_path)
            return tag_source(stored, "cleaned", 0)
        frames.append((name, df))
    return union_tagged(frames)
