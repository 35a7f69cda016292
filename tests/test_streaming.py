"""Streaming jobs give the batch answer whatever the micro-batch boundaries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from lokerlens.plans import reports
from lokerlens.schemas import POSTINGS_TABLES
from lokerlens.sources.sinks import latest_version
from lokerlens.sources.tables import read_postings_table
from lokerlens.streaming.skill_demand import start_skill_demand


def split_into_files(df, order_col, path, pieces=3):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one per batch."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.parquet(f"{path}/part{i}")
    return [f"{path}/part{i}" for i in range(1, pieces + 1)]


def test_streaming_skill_demand_matches_batch(spark, sf0001, scratch):
    sources = []
    for t in POSTINGS_TABLES:
        df = read_postings_table(spark, sf0001, t)
        # Repeat every row in a later batch: repeats must not be counted twice.
        doubled = df.unionByName(df.withColumn("seq", F.col("seq") + 10**15))
        split_into_files(doubled, "seq", f"{scratch}/{t}")
        sources.append(f"{scratch}/{t}/part*")
    q = start_skill_demand(spark, sources, f"{scratch}/cp", f"{scratch}/out",
                           max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(latest_version(spark, f"{scratch}/out")).collect())
    want = sorted(tuple(r) for r in reports.skill_demand(spark, sf0001).collect())
    assert got == want
    # A restart from the checkpoint with no new files changes nothing.
    q = start_skill_demand(spark, sources, f"{scratch}/cp", f"{scratch}/out")
    q.awaitTermination()
    latest = latest_version(spark, f"{scratch}/out")
    assert sorted(tuple(r) for r in spark.read.parquet(latest).collect()) == want
