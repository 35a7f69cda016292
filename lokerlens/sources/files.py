"""CSV and JSON Lines sinks for postings, and their declared-schema readers.

Output is a folder of part files written in parallel, not one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import POSTING_FIELDS, POSTINGS_SCHEMA

# Whole-cell values that pandas reads as missing by default and that are
# nulled after a CSV scan.
CSV_MISSING_MARKERS = ["NA", "N/A", "NULL", "null", "n/a", "#N/A", "NaN", "nan", ""]

# CSV options that keep doubled quotes, embedded line breaks and padding.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_postings_csv(df: DataFrame, path: str, columns=None) -> None:
    """Write postings as header CSV (seq then the eleven fields) to the new
    folder ``path``; an existing folder is never replaced."""
    columns = columns or ["seq", *POSTING_FIELDS]
    (df.select(*columns).write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("quoteAll", "true").csv(path))


def read_postings_csv(spark: SparkSession, path: str, schema=POSTINGS_SCHEMA,
                      null_markers=CSV_MISSING_MARKERS) -> DataFrame:
    """Read header CSV postings with a declared schema, then null the
    whole-cell missing markers in the text columns."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    text_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).isin(null_markers), F.lit(None).cast("string"))
                           .otherwise(F.col(c)) for c in text_cols})


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write any flat table as header CSV to the new folder ``path`` and return
    what it holds when read back with the same columns."""
    write_postings_csv(df, path, df.columns)
    return read_postings_csv(df.sparkSession, path, df.schema)


def write_postings_json(df: DataFrame, path: str, columns=None) -> None:
    """Write postings as UTF-8 JSON Lines to the new folder ``path``; every
    field present, null as null."""
    columns = columns or ["seq", *POSTING_FIELDS]
    (df.select(*columns).write.mode("errorifexists")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_postings_json(spark: SparkSession, path: str, schema=POSTINGS_SCHEMA,
                       array: bool = False) -> DataFrame:
    """Read postings from JSON Lines, or from files that each hold one JSON
    array of posting objects (``array=True``)."""
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if array:
        reader = reader.option("multiLine", "true")
    return reader.json(path)
