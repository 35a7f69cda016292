"""Vacancies over time: reposts joined into hiring periods, and every version of a posting that crawls have seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import POSTING_FIELDS
from . import glints, karir, linkedin
from .dedupe import keep_first
from .pages import fetches_of

VACANCY = ["source_platform", "job_title", "company_name", "location"]
#: The fields whose changes make a new version of a posting.
DESCRIPTIVE = [c for c in POSTING_FIELDS if c != "source_platform"]


def hiring_periods(cleaned: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """One row per run of postings of the same vacancy without a gap above ``max_gap_days``.

    A vacancy is a title, company and location on one board, ignoring case.
    Postings without a title, a company or a date of the calendar are left out.
    Dates are counted before they are put in order, so a vacancy posted very
    often takes one row per day to its task.
    """
    day = F.when(F.col("posted_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(F.col("posted_date"), "yyyy-MM-dd"))
    days = (cleaned.where("job_title is not null and company_name is not null")
            .select("source_platform", *[F.lower(c).alias(c) for c in VACANCY[1:]], day.alias("day"))
            .where("day is not null").groupBy(*VACANCY, "day").agg(F.count(F.lit(1)).alias("postings")))
    in_order = Window.partitionBy(*VACANCY).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > max_gap_days, F.lit(True))
    periods = days.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    return periods.groupBy(*VACANCY, "period").agg(
        F.min("day").alias("first_posted"), F.max("day").alias("last_posted"),
        F.sum("postings").alias("postings")).drop("period")


def sightings(fetches: DataFrame) -> DataFrame:
    """Every posting that a landed page shows, under the id that its board gives it."""
    found = [glints.listing_items(fetches).withColumnRenamed("job_id", "posting_id"),
             linkedin.merge_card_detail(linkedin.cards(fetches), linkedin.details(fetches))
             .withColumnRenamed("job_url", "posting_id").where("posting_id <> ''")]
    objects = karir.page_objects(fetches_of(fetches, "karir", "detail"), keep=["url"])
    pages = karir.item_postings(objects.withColumnsRenamed({"object": "item"}).withColumn("fallback_url", F.col("url")),
                                keep=["url", "fetch_seq", "payload_index", "ordinal"])
    found.append(keep_first(pages, ["fetch_seq"], ["payload_index", "ordinal"])
                 .withColumnsRenamed({"url": "posting_id"}).withColumn("position", F.lit(0)))
    rows = reduce(DataFrame.union, [f.select("source_platform", "posting_id", "fetch_seq", "position", *[
        F.coalesce(c, F.lit("")).alias(c) for c in DESCRIPTIVE]) for f in found])
    return rows.join(fetches.select("fetch_seq", "fetched_on"), "fetch_seq")


def posting_history(seen: DataFrame) -> DataFrame:
    """One row per version of each posting, with the days from and to which it held.

    ``seen`` has the columns of ``sightings``, which are put in order by the day of
    their fetch, so that pages landed late take their place. A value that comes
    back starts another version.
    """
    posting = Window.partitionBy("source_platform", "posting_id")
    in_order = posting.orderBy("fetched_on", "fetch_seq", "position")
    content = F.sha2(F.to_json(F.struct(*DESCRIPTIVE)), 256)
    marked = seen.withColumn("content", content)
    marked = marked.withColumn("changed", F.coalesce(F.col("content") != F.lag("content").over(in_order), F.lit(True)))
    marked = marked.withColumn("version", F.sum(F.col("changed").cast("int")).over(in_order).cast("int"))
    versions = marked.groupBy("source_platform", "posting_id", "version").agg(
        F.min("fetched_on").alias("valid_from"), F.count(F.lit(1)).alias("sightings"),
        *[F.first(c).alias(c) for c in DESCRIPTIVE])
    return versions.select("source_platform", "posting_id", "version", "valid_from",
                           F.lead("valid_from").over(posting.orderBy("version")).alias("valid_to"), "sightings", *DESCRIPTIVE)
