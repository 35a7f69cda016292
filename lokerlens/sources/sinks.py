"""Writing tables as new versions, never replacing existing files.

A job run writes each output table into a folder of its own (a run id under
the table's base folder) and never deletes anything: the newest complete
version is the current table. Writes use Spark's default error-if-exists
mode, so an existing folder is never replaced by mistake.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    """A folder name that sorts by creation time and is unique."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parquet_tables(tables: dict[str, DataFrame], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write each (path -> frame) to its new folder, submitting up to
    ``max_parallel`` Spark jobs at a time, and return the stored tables.

    Report tables are small and independent; running their jobs side by
    side keeps the cluster busy instead of waiting on one small job at a
    time. Any failure is raised after the others finish.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {path: pool.submit(write_parquet, df, path) for path, df in tables.items()}
        return {path: f.result() for path, f in futures.items()}


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder under ``base`` (one holding a
    _SUCCESS marker), or None when there is none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/_SUCCESS")):
            return f"{base.rstrip('/')}/{name}"
    return None
