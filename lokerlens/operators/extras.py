"""Further analyses of the cleaned postings: trends, sketches, a regression
and cross-board duplicate clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import round_half_even, strip_ws
from .clean import city_analysis
from .skills import family_rows, with_family_flags
from .titles import title_groups

MILLION = 1_000_000.0


def skill_demand_by_month(cleaned: DataFrame, families=presets.SALARY_FAMILIES) -> DataFrame:
    """Postings per month and family, with the share of that month's postings.

    Months come from valid yyyy-MM-dd dates; other rows are left out.
    """
    valid = (F.col("posted_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
             & F.try_to_date(F.col("posted_date"), "yyyy-MM-dd").isNotNull())
    df = with_family_flags(cleaned.filter(valid).select(
        F.substring("posted_date", 1, 7).alias("month"), "job_requirements"), families)
    aggs = [F.count(F.lit(1)).alias("month_postings")] + [
        F.sum(f"_flag{i}").alias(f"_s{i}") for i in range(len(families))]
    per_month = df.groupBy("month").agg(*aggs)
    rows = family_rows(families, lambda i, n: [F.col(f"_s{i}").cast("bigint").alias("postings")])
    return (per_month.select("month", "month_postings", F.inline(rows))
            .filter(F.col("postings") > 0)
            .select("month", "skill", "postings", "month_postings",
                    (F.col("postings") / F.col("month_postings")).alias("share"))
            .orderBy("month", "skill"))


def city_skill_salary(cleaned: DataFrame, families=presets.SALARY_FAMILIES) -> DataFrame:
    """Mean and exact median salary per analysis city and salary family."""
    df = with_family_flags(cleaned.filter(F.col("salary_avg_numeric").isNotNull()).select(
        city_analysis("location").alias("city"), "job_requirements", "salary_avg_numeric"),
        families)
    names = F.array(*[F.when(F.col(f"_flag{i}") == 1, F.lit(n))
                      for i, (n, _) in enumerate(families)])
    long = df.select("city", "salary_avg_numeric",
                     F.explode(F.filter(names, lambda x: x.isNotNull())).alias("skill"))
    s = F.col("salary_avg_numeric")
    return (long.groupBy("city", "skill")
            .agg(F.avg(s).alias("_avg"), F.median(s).alias("_med"),
                 F.count(F.lit(1)).alias("jumlah"))
            .select("city", "skill", round_half_even(F.col("_avg")).alias("avg_salary"),
                    round_half_even(F.col("_med")).alias("median_salary"), "jumlah")
            .orderBy("city", "skill"))


def approx_distinct_companies(cleaned: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased companies per platform,
    in one pass with fixed memory per platform (relative error ``rsd``)."""
    return (cleaned.filter(F.col("source_platform").isNotNull())
            .groupBy("source_platform")
            .agg(F.approx_count_distinct(F.lower("company_name"), rsd).cast("double")
                 .alias("distinct_companies"))
            .orderBy("source_platform"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_salary_quantiles(cleaned: DataFrame, probabilities=QUANTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Salary quantiles per experience group from a bounded-memory sketch.

    percentile_approx keeps a Greenwald-Khanna summary whose rank error is
    at most n/accuracy, and always returns a value of the data.
    """
    s = F.col("salary_avg_numeric")
    agg = (cleaned.filter(s.isNotNull()).groupBy("experience_group")
           .agg(F.percentile_approx(s, probabilities, accuracy).alias("_q")))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (agg.select("experience_group", F.inline(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))))
            .select("experience_group", F.col("p").cast("double"), F.col("value").cast("double"))
            .orderBy("experience_group", "p"))


def skill_salary_regression(cleaned: DataFrame, families=presets.SALARY_FAMILIES) -> DataFrame:
    """Ordinary least squares of salary on the family flags plus an intercept.

    The normal equations (X'X and X'y, one aggregate pass over the rows)
    are the only thing brought to the driver; their size depends on the
    number of families, not on the data. Constant flags are left out with a
    null coefficient, and the pseudo-inverse gives the minimum-norm solution
    when columns are still collinear.
    """
    df = with_family_flags(cleaned.filter(F.col("salary_avg_numeric").isNotNull())
                           .select("job_requirements", "salary_avg_numeric"), families)
    k = len(families)
    x = [F.lit(1.0)] + [F.col(f"_flag{i}").cast("double") for i in range(k)]
    y = F.col("salary_avg_numeric")
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in range(k + 1):
        aggs.append(F.sum(x[a] * y).alias(f"xy{a}"))
        for b in range(a, k + 1):
            aggs.append(F.sum(x[a] * x[b]).alias(f"xx{a}_{b}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    spark = cleaned.sparkSession
    terms = ["intercept"] + [name for name, _ in families]
    if n == 0:
        return spark.createDataFrame([(t, None, 0) for t in terms],
                                     "term string, coefficient double, n_rows bigint")
    xtx = np.zeros((k + 1, k + 1))
    xty = np.zeros(k + 1)
    for a in range(k + 1):
        xty[a] = row[f"xy{a}"] or 0.0
        for b in range(a, k + 1):
            xtx[a, b] = xtx[b, a] = row[f"xx{a}_{b}"] or 0.0
    # A flag is constant when it is set in no row or in every row.
    keep = [0] + [i + 1 for i in range(k) if 0 < xtx[0, i + 1] < n]
    sub = xtx[np.ix_(keep, keep)]
    beta = np.linalg.pinv(sub) @ xty[keep]
    coef = {idx: float(b) for idx, b in zip(keep, beta)}
    rows = [(terms[i], coef.get(i), n) for i in range(k + 1)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def company_posting_volume(cleaned: DataFrame) -> DataFrame:
    """Postings per platform and company, with the company's share of the
    platform's postings that name a company.

    Platform totals are a separate grouped count joined back; adaptive
    execution broadcasts it when it is small, instead of a window that
    would put a whole platform into one task.
    """
    named = cleaned.filter(F.col("company_name").isNotNull())
    per_company = named.groupBy("source_platform", "company_name").agg(
        F.count(F.lit(1)).alias("postings"))
    per_platform = named.groupBy("source_platform").agg(F.count(F.lit(1)).alias("_total"))
    return (per_company.join(per_platform, per_company["source_platform"].eqNullSafe(
        per_platform["source_platform"]))
        .select(per_company["source_platform"], "company_name", "postings",
                (F.col("postings") / F.col("_total")).alias("share"))
        .orderBy("source_platform", F.col("postings").desc(), "company_name"))


def _normalize_name(c) -> F.Column:
    """Lower-cased letters and digits only, words separated by one space."""
    t = F.lower(F.coalesce(strip_ws(c), F.lit("")))
    return F.btrim(F.regexp_replace(t, r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def _normalize_company(c) -> F.Column:
    t = _normalize_name(c)
    t = F.regexp_replace(t, r"^(pt|cv)\s+", "")
    return F.regexp_replace(t, r"\s+tbk$", "")


def _title_words(c) -> F.Column:
    """The title's different words, sorted, without an English plural's s."""
    singular = F.regexp_replace(_normalize_name(c), r"(?<=\w{3}[^s\s])s\b", "")
    return F.array_join(F.array_sort(F.array_distinct(F.split(singular, r"\s+"))), " ")


def cross_platform_duplicates(cleaned: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Cluster postings of the same job across boards.

    Two postings are linked when their normalised company (case, padding,
    punctuation and the PT/CV/Tbk affixes ignored) and their analysis city, or the
    location itself where it is none of the listed cities, are equal, their titles
    are near-identical (word order, plurals, a typo or an added word) and their
    dates are at most ``max_gap_days`` apart; postings without a title or company
    link to none; clusters are the transitive closure of those links. Within a
    block of near-identical titles, company and city, the closure is a run of dates
    with no gap above the limit, so it is found on the block's distinct
    dates (bounded by the calendar, however many rows share them) and then
    joined back, without comparing pairs of postings. Rows without a valid
    date form clusters per block of their own. One row per cleaned posting:
    its cluster, the cluster's size and number of boards, and whether it
    spans more than one board.
    """
    base = cleaned.select(
        "source_platform", "seq",
        _title_words("job_title").alias("_t"), _normalize_company("company_name").alias("_c"),
        F.when(city_analysis("location") == "Lainnya", _normalize_name("location"))
        .otherwise(city_analysis("location")).alias("_city"),
        F.try_to_date(F.col("posted_date"), "yyyy-MM-dd").alias("_d"))
    known = (F.length("_t") > 0) & (F.length("_c") > 0)
    alone = F.when(~F.coalesce(known, F.lit(False)), F.concat_ws(":", "source_platform", "seq"))
    base = base.withColumn("_alone", alone).withColumn("_employer", F.sha2(F.concat_ws("\u0001", "_c", "_city"), 256))
    titles = base.where("_alone is null").select(F.col("_employer").alias("block"), F.col("_t").alias("title")).distinct()
    groups = title_groups(titles).select(F.col("block").alias("_employer"), F.col("title").alias("_t"), "group")
    block = F.sha2(F.concat_ws("\u0001", F.coalesce("group", "_t"), "_employer", "_alone"), 256)
    base = base.join(groups, ["_employer", "_t"], "left").withColumn("_block", block)
    dates = base.groupBy("_block", "_d").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_block").orderBy(F.col("_d").asc_nulls_first())
    gap = F.datediff(F.col("_d"), F.lag("_d").over(w))
    new_run = F.when(F.col("_d").isNull() | gap.isNull() | (gap > max_gap_days), 1).otherwise(0)
    runs = dates.withColumn("_start", new_run)
    runs = runs.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.select("_block", "_d", F.concat_ws(
        "-", "_block", F.col("_run").cast("string")).alias("cluster_id"))
    tagged = base.join(runs, (base["_block"] == runs["_block"])
                       & base["_d"].eqNullSafe(runs["_d"]))
    tagged = tagged.select("source_platform", "seq", "cluster_id")
    sizes = tagged.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_distinct("source_platform").alias("platforms"))
    return tagged.join(sizes, "cluster_id").select(
        "cluster_id", "source_platform", "seq", "cluster_size", "platforms",
        (F.col("platforms") > 1).alias("cross_board"))


def salary_by_job_type(cleaned: DataFrame) -> DataFrame:
    """Mean, exact median (whole rupiah, half to even) and count of salary
    per standardised job type; null job types form their own group."""
    s = F.col("salary_avg_numeric")
    return (cleaned.filter(s.isNotNull()).groupBy("job_type")
            .agg(F.avg(s).alias("_avg"), F.median(s).alias("_med"),
                 F.count(F.lit(1)).alias("jumlah"))
            .select("job_type", round_half_even(F.col("_avg")).alias("avg_salary"),
                    round_half_even(F.col("_med")).alias("median_salary"), "jumlah")
            .orderBy(F.col("jumlah").desc(), F.col("job_type").asc_nulls_first()))


def postings_per_month(cleaned: DataFrame) -> DataFrame:
    """Cleaned postings per month of a valid yyyy-MM-dd posted_date and
    platform; rows without a valid date are left out."""
    valid = (F.col("posted_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
             & F.try_to_date(F.col("posted_date"), "yyyy-MM-dd").isNotNull())
    return (cleaned.filter(valid)
            .groupBy(F.substring("posted_date", 1, 7).alias("month"), "source_platform")
            .agg(F.count(F.lit(1)).alias("postings"))
            .orderBy("month", "source_platform"))
