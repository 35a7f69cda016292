"""Refreshing the stored tables after new fetches equals collecting everything at once."""

from pyspark.sql import functions as F

from lokerlens.plans.refresh import posting_changes, refresh_reports
from lokerlens.plans.reports import landing_to_reports
from lokerlens.sources.sinks import latest_version
from lokerlens.sources.tables import read_fetches


def test_refresh_in_two_runs(spark, sf0001, scratch):
    fetches, store = read_fetches(spark, sf0001), f"{scratch}/store"
    middle = fetches.agg(F.median("fetch_seq")).first()[0]
    first = refresh_reports(spark, fetches.where(F.col("fetch_seq") < middle), store)
    assert {r[0] for r in first.select("change").distinct().collect()} == {"added"}
    before = spark.read.parquet(latest_version(spark, f"{store}/cleaned"))
    changes = refresh_reports(spark, fetches, store)
    cleaned = spark.read.parquet(latest_version(spark, f"{store}/cleaned"))
    whole = landing_to_reports(spark, sf0001)
    assert cleaned.exceptAll(whole).isEmpty() and whole.exceptAll(cleaned).isEmpty()
    expected = posting_changes(before, whole)
    assert changes.count() == expected.count() > 0 and changes.exceptAll(expected).isEmpty()
    assert refresh_reports(spark, fetches, store).isEmpty()


def test_kinds_of_change(spark):
    table = lambda rows: spark.createDataFrame(rows, "fetch_seq long, position int, a string, b string")
    found = posting_changes(table([(1, 0, "x", None), (2, 0, "x", None), (3, 0, None, None)]),
                            table([(1, 0, "x", None), (2, 0, "x", "y"), (4, 0, None, None)]))
    assert sorted(map(tuple, found.collect())) == [(2, 0, "changed", "x", "y"), (3, 0, "removed", None, None),
                                                   (4, 0, "added", None, None)]
