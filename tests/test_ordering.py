"""Distributed consecutive ranks equal the positions of a full sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lokerlens.operators.ordering import global_ordinal


def test_global_ordinal_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(50), i, f"r{i}") for i in range(5000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b int, tag string").repartition(16)
    ranked = {r.tag: r.ordinal for r in global_ordinal(df, ["a", "b"]).collect()}
    want = {tag: i for i, (_, _, tag) in enumerate(sorted(rows))}
    assert ranked == want


def test_global_ordinal_on_empty_and_single(spark):
    empty = spark.createDataFrame([], "a int")
    assert global_ordinal(empty, ["a"]).count() == 0
    one = spark.createDataFrame([(5,)], "a int")
    assert global_ordinal(one, ["a"]).select(F.col("ordinal")).first()[0] == 0
