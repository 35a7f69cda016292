"""One bad row must neither end a job nor change the rows beside it.

All pages, dates and payloads here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from lokerlens.functions.labels import absolute_date, relative_date
from lokerlens.operators.pages import embedded_json, json_kind
from lokerlens.sources.tables import source_fallback


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "OBJECT"), ("[1, 2]", "ARRAY"), ('{"a": 1} xx', ""), ('{"a": 1}, {"b": 2}', ""),
    ('{"a": 1, "a": 2}', "OBJECT"), ("{'a': 1}", ""), ("", ""), ("null", "VOID")])
def test_json_kind_reads_exactly_one_value(spark, text, kind):
    assert spark.createDataFrame([(text,)], "t string").select(json_kind(F.col("t"))).first()[0] == kind


def test_scripts_by_whole_attributes_outside_comments(spark):
    body = ('<!-- <script type="application/ld+json">{"n": 0}</script> -->'
            '<script type=application/ld+json>{"n": 1}</script>'
            '<script data-id="__NEXT_DATA__">{"n": 2}</script>'
            "<script id='__NEXT_DATA__'>{\"n\": 3}</script>")
    found = embedded_json(spark.createDataFrame([(1, body)], "fetch_seq long, body string")).collect()
    assert [r.payload for r in found] == ['{"n": 3}', '{"n": 1}']


def test_relative_dates_out_of_the_calendar(spark):
    rows = spark.createDataFrame([("999999999 bulan lalu",), ("2 hari lalu",)], "t string")
    day = F.lit("2026-01-10").cast("date")
    assert [r[0] for r in rows.select(relative_date("t", day)).collect()] == ["", "2026-01-08"]


def test_unreadable_source_falls_back_to_the_stored_table(spark, sf0001, scratch):
    from lokerlens.plans.cleaning import cleaned_postings
    cleaned_postings(spark, sf0001).write.parquet(f"{scratch}/cleaned")
    with open(f"{scratch}/glints_postings.parquet", "w") as bad:
        bad.write("not parquet")
    found = source_fallback(spark, scratch, f"{scratch}/cleaned")
    assert found.count() == spark.read.parquet(f"{scratch}/cleaned").count()


def test_dates_without_dashes(spark):
    texts = ["20260303", "20260303T010000+0700", "20260230", "2026-0303", "2026030", "202603031", "2026-03-03"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(absolute_date("t")).collect()
    assert [r[0] for r in found] == ["2026-03-03", "2026-03-03", "", "", "", "", "2026-03-03"]
