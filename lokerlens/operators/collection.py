"""Health of the collection: what is still to fetch, what each day's pages gave
and how old the postings were when fetched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import glints, karir, linkedin
from ..functions.text import strip_ws
from .pages import last_path_segment, next_data


def detail_backlog(fetches: DataFrame) -> DataFrame:
    """Known postings without a detail page below status 400 that has a body.

    Glints postings meet their attempts by job id, the others by exact URL.
    Both sides of the join have one row per posting.
    """
    jobs = glints.dedupe_by_id(glints.listing_items(fetches))
    cards = linkedin.cards(fetches).where("job_url <> ''").groupBy("job_url").agg(F.min("fetch_seq").alias("first_seen"))
    sites = karir.first_seen_urls(fetches)
    known = (jobs.select(F.lit("glints").alias("source"), F.col("job_id").alias("key"), F.col("job_url").alias("url"),
                         F.col("fetch_seq").alias("first_seen"))
             .union(cards.select(F.lit("linkedin"), "job_url", "job_url", "first_seen"))
             .union(sites.select(F.lit("karir"), "url", "url", "fetch_seq")))
    key = F.when(F.col("source") == "glints", last_path_segment(F.col("url"))).otherwise(F.col("url"))
    tried = (fetches.where("kind = 'detail'").groupBy("source", key.alias("key"))
             .agg(F.count(F.lit(1)).alias("attempts"), F.max_by("status", "fetch_seq").alias("last_status"),
                  F.bool_or((F.col("status") < 400) & F.col("body").isNotNull()).alias("landed")))
    return (known.join(tried, ["source", "key"], "left").where("not coalesce(landed, false)")
            .select("source", "url", "first_seen", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))


def collection_yield(fetches: DataFrame, boards: list[DataFrame]) -> DataFrame:
    """Pages, failures and postings per board and day of its listing pages.

    ``boards`` are the postings tables of the boards, by fetch_seq; their rows
    count as new on the page that they come from.
    """
    pages = fetches.where("(source in ('glints', 'linkedin') and kind = 'listing') or (source = 'karir' and kind = 'api')")
    found = [glints.listing_items(fetches), linkedin.cards(fetches).where("job_title <> ''"), karir.api_postings(fetches)]

    def per_page(frames: list[DataFrame], name: str) -> DataFrame:
        rows = reduce(DataFrame.union, [f.select("fetch_seq") for f in frames])
        return rows.groupBy("fetch_seq").agg(F.count(F.lit(1)).alias(name))

    failed = F.col("status") >= 400
    return (pages.select("fetch_seq", "source", "fetched_on", "status")
            .join(per_page(found, "found"), "fetch_seq", "left").join(per_page(boards, "new"), "fetch_seq", "left")
            .groupBy("source", "fetched_on")
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if(failed).alias("failed_pages"),
                 F.count_if(~failed & F.col("found").isNull()).alias("empty_pages"),
                 F.coalesce(F.sum("found"), F.lit(0)).alias("postings"),
                 F.coalesce(F.sum("new"), F.lit(0)).alias("new_postings")))


def posting_freshness(fetches: DataFrame, boards: list[DataFrame]) -> DataFrame:
    """Days from each posting's date to the day its page was fetched, per board.

    Dates that are empty or not in the calendar give no age.
    """
    postings = reduce(DataFrame.union, [b.select("fetch_seq", "source_platform", "posted_date") for b in boards])
    date = F.when(F.col("posted_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("posted_date").try_cast("date"))
    age = F.date_diff("fetched_on", date)
    return (postings.join(fetches.select("fetch_seq", "fetched_on"), "fetch_seq")
            .select("source_platform", age.alias("age")).groupBy("source_platform")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("age").alias("dated_postings"),
                 F.avg("age").alias("avg_days"), F.median("age").alias("median_days"),
                 F.min("age").alias("min_days"), F.max("age").alias("max_days")))


def unreadable_pages(fetches: DataFrame) -> DataFrame:
    """Fetches below status 400 whose page can't be read, with the first reason that applies.

    ``replaced`` tells whether the same page was also landed readably. Each page is
    read by the extraction that its board's postings come from, so a page is
    listed exactly if that extraction gets nothing from it.
    """
    ok = fetches.where("status < 400")
    of = lambda source, kind: ok.where((F.col("source") == source) & (F.col("kind") == kind))
    is_page = "(source = 'glints' or source = 'karir' and kind = 'detail')"
    plain = ok.where("not (source = 'linkedin' and kind in ('listing', 'detail')) or body is null").select(
        "fetch_seq", F.when(F.expr(is_page) & next_data(F.col("body")).isNull(), "bad_json")
        .when((F.col("kind") == "sitemap") & ~F.coalesce(F.col("body").rlike(karir.LOC_ELEMENT), F.lit(False)), "no_urls")
        .alias("reason"))
    judged = [
        plain,
        glints.descriptions(of("glints", "detail")).where("description is null").select("fetch_seq", F.lit("bad_description")),
        karir.api_responses(ok).where("reject_reason is not null").select("fetch_seq", F.lit("rejected")),
        of("linkedin", "listing").select("fetch_seq").join(linkedin.cards(ok), "fetch_seq", "left_anti")
        .select("fetch_seq", F.lit("no_cards")),
        linkedin.descriptions(ok).where(strip_ws("desc") == "").select("fetch_seq", F.lit("no_description")),
    ]
    # Reasons come in order of precedence: a page without readable JSON has no description either.
    found = reduce(DataFrame.union, [f.withColumn("order", F.lit(i)) for i, f in enumerate(judged)]).where(
        "reason is not null").groupBy("fetch_seq").agg(F.min_by("reason", "order").alias("found"))
    blank = F.coalesce(strip_ws("body") == "", F.lit(True))
    pages = ok.select("fetch_seq", "source", "kind", "url", blank.alias("blank")).join(found, "fetch_seq", "left")
    reason = F.when(F.col("blank"), "no_body").otherwise(F.col("found"))
    return (pages.withColumn("reason", reason).groupBy("source", "kind", "url")
            .agg(F.bool_or(F.col("reason").isNull()).alias("replaced"),
                 F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("fetch_seq", "reason"))).alias("bad"))
            .select("source", "kind", "url", "replaced", F.explode("bad").alias("b"))
            .select("b.fetch_seq", "source", "kind", "url", "b.reason", "replaced"))
