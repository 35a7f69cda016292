"""Provinces of postings, with place names learned from locations that state the whole hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WORD_CHAR, strip_ws


def learned_places(cleaned: DataFrame) -> DataFrame:
    """``name`` and ``province``, lower-cased, of every city and province in structured Glints locations.

    Those have three parts: district, city and province. A city belongs to the
    province it is listed with most often, of equal ones the first by name. A
    province is also known without a leading 'dki' or 'di'. A name that is both
    city and province means the province.
    """
    parts = F.transform(F.split(F.lower("location"), ","), lambda p: strip_ws(p))
    listed = (cleaned.where("source_platform = 'Glints'").select(parts.alias("p"))
              .where((F.size("p") == 3) & ~F.array_contains("p", ""))
              .groupBy(F.get("p", F.lit(1)).alias("city"), F.get("p", F.lit(2)).alias("province")).agg(F.count(F.lit(1)).alias("n")))
    full = listed.select("province").distinct()
    short = full.select(F.regexp_extract("province", r"^(?:dki|di) (.+)$", 1).alias("name"), "province").where("name <> ''")
    cities = listed.groupBy(F.col("city").alias("name")).agg(F.min(F.struct(-F.col("n"), "province")).alias("best"))
    # Full names of provinces count before short ones, and both before cities.
    ranked = (full.select(F.col("province").alias("name"), F.lit(0).alias("order"), "province")
              .union(short.select("name", F.lit(1), "province"))
              .union(cities.select("name", F.lit(2), "best.province")))
    return ranked.groupBy("name").agg(F.min(F.struct("order", "province")).alias("first")).select("name", "first.province")


def whole_words(text: Column, longest: Column) -> Column:
    """Every stretch of the text, up to ``longest`` characters, with no word running on at either end.

    Each is a struct of its ``name``, ``ends`` and ``length``.
    """
    is_word = lambda at: F.coalesce(F.substring(text, at, F.lit(1)).rlike(WORD_CHAR), F.lit(False))
    solid = lambda at: strip_ws(F.substring(text, at, F.lit(1))) != ""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    starts = F.filter(places, lambda i: solid(i) & ((i == 1) | ~is_word(i - 1)))
    ends = F.filter(places, lambda i: solid(i) & ~is_word(i + 1))
    return F.flatten(F.transform(ends, lambda e: F.transform(
        F.filter(starts, lambda s: (s <= e) & (e - s < longest)),
        lambda s: F.struct(F.substring(text, s, e - s + 1).alias("name"), e.alias("ends"), (e - s).alias("length")))))


def province_report(cleaned: DataFrame) -> DataFrame:
    """Postings and exact median salary per province.

    The place name that ends last in a location decides, of several ending there
    the longest. Rows without a location are 'Unknown', those without a known
    name 'Lainnya'. Rows of equal location and salary are counted first, so each
    different location is looked up once and a very common one is a few rows.
    """
    places = learned_places(cleaned)
    counted = cleaned.groupBy(F.lower("location").alias("location"), "salary_avg_numeric").agg(F.count(F.lit(1)).alias("n"))
    longest = F.broadcast(places.agg(F.coalesce(F.max(F.length("name")), F.lit(0)).alias("longest")))
    stretches = (counted.where("location is not null").select("location").distinct().join(longest)
                 .select("location", F.inline(whole_words(F.col("location"), F.col("longest")))))
    found = stretches.join(places, "name").groupBy("location").agg(
        F.max_by("province", F.struct("ends", "length")).alias("province"))
    province = F.when(F.col("location").isNull(), F.lit("Unknown")).otherwise(F.coalesce("province", F.lit("Lainnya")))
    return (counted.join(found, "location", "left").groupBy(province.alias("province"))
            .agg(F.sum("n").alias("postings"), F.percentile("salary_avg_numeric", 0.5, F.col("n")).alias("median_salary")))
