"""Export, round-trip and incremental-merge jobs for postings."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import derive_fields, trim_and_null
from ..operators.dedupe import dedupe_exact
from ..schemas import CLEANED_COLUMNS, POSTING_FIELDS
from ..session import output_dir
from ..sources.files import (read_postings_csv, read_postings_json,
                             write_postings_csv, write_postings_json)
from ..sources.tables import union_sources


def postings_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the postings as header CSV and read them back with a schema."""
    path = f"{output_dir(spark)}/postings_csv/{uuid.uuid4().hex}"
    write_postings_csv(union_sources(spark, folder), path)
    return read_postings_csv(spark, path)


def postings_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the postings as JSON Lines and read them back with a schema."""
    path = f"{output_dir(spark)}/postings_json/{uuid.uuid4().hex}"
    write_postings_json(union_sources(spark, folder), path)
    return read_postings_json(spark, path)


# Incremental merge -----------------------------------------------------------

def raw_key(fields=POSTING_FIELDS):
    """Fingerprint of the raw (uncleaned) field values; null differs from ''."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields]),
                            {"ignoreNullFields": "false"}), 256)


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """Committed batches: batch id -> the folder of its first committed attempt."""
    try:
        log = spark.read.json(f"{store}/batches")
    except AnalysisException as error:
        # Only a log that was never begun means that nothing is committed.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    out: dict[str, str] = {}
    for r in log.select("batch", "path", "at").orderBy("at").collect():
        out.setdefault(r["batch"], r["path"])
    return out


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: str, store: str) -> bool:
    """Merge one batch of tagged raw postings into the stored cleaned table.

    New rows equal in all eleven raw fields to a stored row, or to an earlier
    row of the batch, are dropped; the others are cleaned and written as a
    new attempt folder of the batch. The batch is logged (with its folder)
    only after the folder is complete, so a restart writes a fresh attempt
    and a logged batch is skipped; an unlogged attempt is simply never read.
    Nothing is deleted. Returns whether the batch was applied.
    """
    if batch_id in _committed(spark, store):
        return False
    rows = batch.select("source_table", "table_order", "seq", *POSTING_FIELDS) \
        .withColumn("_raw_key", raw_key())
    rows = dedupe_exact(rows)
    stored = stored_table(spark, store, include_raw=True)
    if stored is not None:
        rows = rows.join(stored.select("_raw_key"), "_raw_key", "left_anti")
    cleaned = derive_fields(trim_and_null(rows))
    path = f"{store}/cleaned/batch={batch_id}/attempt={uuid.uuid4().hex}"
    (cleaned.select("source_table", "table_order", *CLEANED_COLUMNS, "_raw_key")
     .write.mode("errorifexists").parquet(path))
    entry = spark.createDataFrame([(batch_id, path, time.time())], "batch string, path string, at double")
    entry.coalesce(1).write.mode("append").json(f"{store}/batches")
    return True


def stored_table(spark: SparkSession, store: str, include_raw: bool = False):
    """The committed part of the stored cleaned table, or None if empty."""
    done = _committed(spark, store)
    if not done:
        return None
    df = spark.read.parquet(*[done[b] for b in sorted(done)])
    cols = ["source_table", "table_order", *CLEANED_COLUMNS]
    return df.select(*cols, "_raw_key") if include_raw else df.select(*cols)
