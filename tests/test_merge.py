"""The incremental merge applies each batch exactly once, ignores attempts
that were never committed, and equals cleaning everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lokerlens.operators.clean import clean
from lokerlens.plans.io import merge_batch, stored_table
from lokerlens.schemas import CLEANED_COLUMNS, POSTINGS_TABLES
from lokerlens.sources.tables import read_postings_table, union_tagged


def halves(spark, folder):
    lower, upper = [], []
    for name in POSTINGS_TABLES:
        df = read_postings_table(spark, folder, name)
        cut = df.select(F.percentile_approx("seq", 0.4)).scalar()
        lower.append((name, df.filter(F.col("seq") <= cut)))
        upper.append((name, df.filter(F.col("seq") > cut)))
    return union_tagged(lower), union_tagged(upper)


def test_merge_exactly_once(spark, sf0001, scratch):
    store = f"{scratch}/store"
    first, second = halves(spark, sf0001)
    assert merge_batch(spark, first, "b1", store)
    # A crashed attempt of b2: its folder exists but was never committed.
    (first.limit(3).select("source_table", "table_order", "seq")
     .write.parquet(f"{store}/cleaned/batch=b2/attempt=crashed"))
    assert merge_batch(spark, second, "b2", store)
    assert not merge_batch(spark, second, "b2", store)
    merged = stored_table(spark, store).select(*CLEANED_COLUMNS)
    whole = clean(union_tagged([(n, read_postings_table(spark, sf0001, n))
                                for n in POSTINGS_TABLES])).select(*CLEANED_COLUMNS)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
