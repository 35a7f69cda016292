"""Skill-family demand kept current over streams of exported postings.

The three postings feeds are file streams. Exact repeats are dropped with
streaming state keyed by a fingerprint of the eleven raw fields, so a repeat
arriving in a later micro-batch than its first copy is not counted again.
The family counts are a running aggregate; each micro-batch writes the full
current table as a new version folder (a replayed batch after a restart
writes the same table again; the newest complete version is current and
nothing is deleted). Progress and state live in the checkpoint folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import presets
from ..functions.text import lower_text, null_placeholders
from ..operators.skills import family_flags, family_rows
from ..schemas import POSTING_FIELDS, POSTINGS_SCHEMA, POSTINGS_TABLES
from ..session import output_dir
from ..sources.sinks import latest_version, new_run_id

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def stream_glob(path: str) -> str:
    """A path usable by the file stream source for a single file or a
    folder: the last character becomes a one-character class, which makes
    the path a glob that matches exactly itself."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large deduplication state off the JVM heap unless the cluster
    chose a state store already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def raw_fingerprint():
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in POSTING_FIELDS]),
                            {"ignoreNullFields": "false"}), 256)


def demand_stream(spark: SparkSession, sources: list[str], families=presets.DASHBOARD_FAMILIES,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running totals: one row with one count per family."""
    streams = []
    for path in sources:
        reader = spark.readStream.schema(POSTINGS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(path))
    rows = reduce(lambda a, b: a.unionByName(b), streams)
    unique = rows.withColumn("_fp", raw_fingerprint()).dropDuplicates(["_fp"])
    text = lower_text(null_placeholders("job_requirements"))
    flags = family_flags(families, text)
    flagged = unique.select(*[c.alias(f"_flag{i}") for i, c in enumerate(flags.values())])
    return flagged.agg(*[F.sum(f"_flag{i}").alias(f"_s{i}") for i in range(len(families))])


def long_form(totals: DataFrame, families=presets.DASHBOARD_FAMILIES) -> DataFrame:
    rows = family_rows(families, lambda i, n: [
        F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint").alias("jumlah")])
    return totals.select(F.inline(rows)).select("skill", "jumlah")


def start_skill_demand(spark: SparkSession, sources: list[str], checkpoint: str, out_path: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming job; each micro-batch writes the current 16-row
    demand table as a new version under ``out_path``."""
    use_rocksdb_state(spark)
    totals = demand_stream(spark, sources, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        long_form(batch).write.mode("errorifexists").parquet(f"{out_path}/{new_run_id()}")

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_skill_demand(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Consume the three postings tables of ``folder`` as streams to the end
    and return the demand table."""
    run_dir = run_dir or f"{output_dir(spark)}/streaming_skill_demand/{uuid.uuid4().hex}"
    sources = [stream_glob(f"{folder.rstrip('/')}/{t}.parquet") for t in POSTINGS_TABLES]
    q = start_skill_demand(spark, sources, f"{run_dir}/checkpoint", f"{run_dir}/demand")
    q.awaitTermination()
    return spark.read.parquet(latest_version(spark, f"{run_dir}/demand"))
