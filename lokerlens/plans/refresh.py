"""Brings postings, the cleaned table and the nine reports up to date after new fetches landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean
from ..operators.karir import site_postings
from ..operators.skills import skill_mentions
from ..schemas import POSTING_FIELDS
from ..session import small_batches
from ..sources.sinks import latest_version, new_run_id, write_parquet, write_parquet_tables
from ..sources.tables import union_tagged
from ..streaming.landing import committed_parts, landed, process_batch, write_snapshot
from .reports import city_tables, salary_tables, skill_tables

BOARDS = {"glints": "Glints", "linkedin": "LinkedIn", "karir": "Karir.com"}


def posting_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows by fetch_seq and position that are only in one table or differ in
    any other column, with ``change``: added, removed or changed."""
    key = ["fetch_seq", "position"]
    rest = [c for c in after.columns if c not in key]
    old, new = (df.select(*key, F.struct(*rest).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, key, "full").select(*key, change.alias("change"), F.coalesce("new", "old").alias("row"))
            .where("change is not null").select(*key, "change", "row.*"))


def refresh_reports(spark: SparkSession, fetches: DataFrame, store: str) -> DataFrame:
    """Process the fetches that ``store`` does not know yet and write its tables anew.

    Only new pages are parsed. They are committed as one batch, so a run that is
    stopped and started again neither skips nor repeats any; the tables are then
    derived from all committed pages. Karir.com postings come from its site where
    the API gives none. Returns what changed since the last complete refresh.
    """
    known = landed(spark, store)
    new = fetches if known is None else fetches.join(known, "fetch_seq", "left_anti")
    if known is None or not new.isEmpty():
        last = [int(part.split("/")[0].split("=")[1]) for part in committed_parts(spark, store)[-1:]]
        process_batch(new, last[0] + 1 if last else 0, store, snapshot_every=None)
    postings = write_snapshot(spark, store)
    boards = {name: postings.where(F.col("source_platform") == platform) for name, platform in BOARDS.items()}
    if boards["karir"].isEmpty():
        boards["karir"] = site_postings(fetches).select(
            "fetch_seq", F.col("ordinal").alias("position"), *POSTING_FIELDS)
    run = new_run_id()
    with small_batches(spark):
        stored = write_parquet_tables({f"{store}/{name}_postings/{run}": df for name, df in boards.items()})
    tagged = union_tagged([(name, stored[f"{store}/{name}_postings/{run}"]) for name in boards])
    # The cleaned table is published last, after its reports: what it holds is complete.
    cleaned = write_parquet(clean(tagged, ids=("fetch_seq", "position")), f"{store}/runs/{run}/cleaned")
    rows = cleaned.withColumnRenamed("fetch_seq", "seq")
    mentions = write_parquet(skill_mentions(rows), f"{store}/runs/{run}/skill_mentions")
    reports = salary_tables(rows) | skill_tables(mentions) | city_tables(rows)
    write_parquet_tables({f"{store}/reports/{name}/{run}": df for name, df in reports.items()})
    before = latest_version(spark, f"{store}/cleaned")
    previous = spark.read.parquet(before) if before else cleaned.limit(0)
    changes = write_parquet(posting_changes(previous, cleaned), f"{store}/changes/{run}")
    write_parquet(cleaned, f"{store}/cleaned/{run}")
    return changes
