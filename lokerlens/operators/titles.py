"""Near-identical job titles of the same employer and place: typos and added words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def trigrams(title: Column) -> Column:
    """The different runs of three characters of each word, with its ends marked."""
    text = F.concat(F.lit("  "), F.replace(title, F.lit(" "), F.lit("   ")), F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    return F.array_distinct(F.filter(runs, lambda r: ~r.endswith("  ")))


def similar_pairs(titles: DataFrame, alike: float) -> DataFrame:
    """Pairs ``a`` and ``b`` of titles in one ``block`` that have ``alike`` of their trigrams in common.

    With trigrams in a common order, rarest first, two such titles already share
    one among the first few of each; only titles that do are compared.
    """
    cut = titles.select("block", "title", F.explode(trigrams(F.col("title"))).alias("gram"))
    rarity = cut.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    whole = cut.join(rarity, "gram").groupBy("block", "title").agg(
        F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    size = F.size("grams")
    prefix = F.slice("grams", F.lit(1), (size - F.ceil(size * F.lit(alike)) + 1).cast("int"))
    keyed = whole.select("block", "title", "grams", F.explode(prefix).alias("gram"))
    a, b = (keyed.select("block", "gram", F.col("title").alias(x), F.col("grams").alias(f"{x}_grams")) for x in "ab")
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    enough = both >= alike * (F.size("a_grams") + F.size("b_grams") - both)
    near = F.size("a_grams").between(F.size("b_grams") * F.lit(alike), F.size("b_grams") / F.lit(alike))
    return a.join(b, ["block", "gram"]).where("a < b").where(near & enough).select("block", "a", "b").distinct()


def title_groups(titles: DataFrame, alike: float = 0.6) -> DataFrame:
    """``block``, ``title`` and ``group``, the first title that it is near-identical to, directly or through others.

    Titles like no other are absent. Every round hands the least title on to all
    neighbours and to whoever has one of them as its group, so that the number of
    rounds grows slowly with the length of a chain.
    """
    checkpoint_dir(titles.sparkSession)
    pairs = similar_pairs(titles, alike)
    links = pairs.union(pairs.select("block", "b", "a")).checkpoint()
    groups = links.select("block", F.col("a").alias("title"), F.col("a").alias("group")).distinct()
    while True:
        heard = links.join(groups.withColumnRenamed("title", "b"), ["block", "b"]).select(
            "block", F.col("a").alias("title"), "group")
        least = heard.union(groups).groupBy("block", "title").agg(F.min("group").alias("group"))
        further = least.select("block", F.col("title").alias("group"), F.col("group").alias("next"))
        new = least.join(further, ["block", "group"]).select("block", "title", F.col("next").alias("group")).checkpoint()
        if new.exceptAll(groups).isEmpty():
            return new
        groups = new
