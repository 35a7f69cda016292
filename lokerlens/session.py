"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lokerlens.outputDir"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 200) -> Iterator[None]:
    """Python steps of the jobs started meanwhile get at most ``rows`` rows at once.

    Spark's default of 10,000 landed pages can fill the memory of the Python
    workers, of which a task has one for each step. A smaller limit stays.
    """
    before = spark.conf.get(BATCH_ROWS)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def build_session(master: str | None = None, app_name: str = "lokerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster, pass no master and let spark-submit decide; the shuffle
    partition count is then left to the cluster configuration and AQE
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Page bodies can be tens of kilobytes; smaller Arrow batches keep the
        # Python workers of the page-parsing steps within memory.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.ui.enabled": "false",
        # Landed JSON may repeat a key; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    Where the session names none, a folder under the SQL warehouse
    directory is used and set, so checkpoint() has a shared home.
    """
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        value = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir() or value


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write.

    Taken from spark.lokerlens.outputDir, else a subfolder of the folder that
    spark.checkpoint.dir names, where later sessions find it again.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/lokerlens-output"
