"""Collection health and the flow from landed fetches to reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lokerlens.operators import collection as C
from lokerlens.plans import ingest, reports
from lokerlens.schemas import FETCHES_SCHEMA
from lokerlens.sources.tables import read_fetches

SITE = "https://kr.jobs.test/opportunities/"


def test_backlog_of_sitemap_urls(spark):
    """Made-up sitemaps and attempts: 1 landed at the second try, 2 failed
    twice, 3 has an empty body and 4 was never tried."""
    day = dt.date(2026, 1, 5)
    pages = "".join(f"<loc>{SITE}{i}</loc>" for i in (1, 2, 3, 4))
    tries = [(3, 1, 500, None), (4, 1, 200, "<p>"), (5, 2, 503, None), (6, 2, 404, "gone"), (7, 3, 200, None), (8, 9, 200, "x")]
    fetches = spark.createDataFrame(
        [(i, "karir", "sitemap", "https://kr.jobs.test/map", 200, pages, day) for i in (1, 2)]
        + [(i, "karir", "detail", f"{SITE}{job}", status, body, day) for i, job, status, body in tries], FETCHES_SCHEMA)
    url = F.regexp_extract("url", r"\d+$", 0)
    found = C.detail_backlog(fetches).select(url, "first_seen", "attempts", "last_status").collect()
    assert sorted(map(tuple, found)) == [("2", 1, 2, 404), ("3", 1, 1, 200), ("4", 1, 0, None)]


def test_yield_and_freshness_agree_with_the_boards(spark, sf001):
    days = ingest.collection_yield(spark, sf001).collect()
    boards = {"Glints": ingest.glints_ingest(spark, sf001).count(),
              "LinkedIn": ingest.linkedin_ingest(spark, sf001, min_filled=0).count(),
              "Karir.com": ingest.karir_api_ingest(spark, sf001).count()}
    for source, platform in (("glints", "Glints"), ("linkedin", "LinkedIn"), ("karir", "Karir.com")):
        assert sum(r.new_postings for r in days if r.source == source) == boards[platform]
    assert all(r.new_postings <= r.postings and r.failed_pages + r.empty_pages <= r.pages for r in days)
    ages = {r.source_platform: r for r in ingest.posting_freshness(spark, sf001).collect()}
    assert {k: r.postings for k, r in ages.items()} == boards
    assert all(r.min_days <= r.median_days <= r.max_days for r in ages.values() if r.dated_postings)


def test_flow_takes_the_site_where_the_api_gives_nothing(spark, sf001, scratch):
    whole = reports.landing_to_reports(spark, sf001)
    assert {r[0] for r in whole.select("source_platform").distinct().collect()} == {"Glints", "LinkedIn", "Karir.com"}
    assert whole.count() == whole.select("fetch_seq", "position").distinct().count()
    read_fetches(spark, sf001).where("source = 'karir' and kind <> 'api'").write.parquet(f"{scratch}/fetches.parquet")
    site = reports.landing_to_reports(spark, scratch)
    assert site.columns == whole.columns
    assert site.count() == ingest.karir_site_ingest(spark, scratch, use_api=True).count() > 0
    assert ingest.karir_site_ingest(spark, sf001, use_api=True).isEmpty()


def test_csv_export_equals_the_reports(spark, sf0001, scratch):
    export = reports.reports_csv_export(spark, sf0001).collect()
    values = {(r.report, r.name, r.detail, r.measure): r.value for r in export}
    assert len(values) == len(export) and len({r.report for r in export}) == 10
    assert values["jobs_cleaned", "", "", "rows"] == reports.posting_preview(spark, sf0001).count()
    for r in reports.salary_by_city(spark, sf0001).collect():
        assert values["salary_by_city", r.city, "", "median_salary"] == r.median_salary
    # Without its sources, the export uses the stored cleaned table.
    again = reports.reports_csv_export(spark, scratch).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, export))
