"""Report aggregates and top-k tables over the cleaned postings.

Every report is one aggregation pass: per-family numbers are conditional
aggregates in a single ``agg`` and are turned into rows afterwards with
``inline``, so a dictionary of N families never scans the table N times.
Groups with fixed value lists (experience groups, education levels) become
fixed columns instead of a pivot, which keeps schemas stable and avoids the
extra pass a pivot needs to discover its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import pct_one_decimal, round_half_even
from .clean import city_analysis, city_dashboard
from .skills import family_rows, token_frequency, with_family_flags

MILLION = 1_000_000.0


def salaried(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with a salary, with the salary in millions."""
    return (cleaned.filter(F.col("salary_avg_numeric").isNotNull())
            .select("seq", "source_platform", "experience_group", "education_min",
                    "salary_avg_numeric",
                    (F.col("salary_avg_numeric") / F.lit(MILLION)).alias("salary_millions")))


def posting_preview(cleaned: DataFrame) -> DataFrame:
    """The six columns a dashboard reader sees."""
    return cleaned.select("job_title", "company_name", "location", "salary_range",
                          "experience_level", "education_min")


def salary_by(cleaned: DataFrame, key: str, key_expr: Column | None = None,
              millions: bool = False) -> DataFrame:
    """Mean, exact median and count of salary per key, salaried rows only.

    Whole rupiah, rounded half to even; with ``millions`` the unrounded
    values in millions. Sorted by the unrounded mean, descending.
    """
    df = cleaned.filter(F.col("salary_avg_numeric").isNotNull())
    if key_expr is not None:
        df = df.withColumn(key, key_expr)
    s = F.col("salary_avg_numeric")
    agg = df.groupBy(key).agg(F.avg(s).alias("_avg"), F.median(s).alias("_median"),
                              F.count(F.lit(1)).alias("jumlah"))
    if millions:
        avg_col = F.col("_avg") / F.lit(MILLION)
        med_col = F.col("_median") / F.lit(MILLION)
    else:
        avg_col = round_half_even(F.col("_avg"))
        med_col = round_half_even(F.col("_median"))
    return (agg.orderBy(F.col("_avg").desc(), F.col(key))
            .select(key, avg_col.alias("avg_salary"), med_col.alias("median_salary"),
                    "jumlah"))


def salary_by_experience(cleaned: DataFrame, millions: bool = False) -> DataFrame:
    return salary_by(cleaned, "experience_group", millions=millions)


def salary_by_education(cleaned: DataFrame, millions: bool = False) -> DataFrame:
    return salary_by(cleaned, "education_min", millions=millions)


def salary_by_city(cleaned: DataFrame) -> DataFrame:
    """Salary per city of the analysis gazetteer; every city, however small."""
    return salary_by(cleaned, "city", key_expr=city_analysis("location"))


def skill_premium(cleaned: DataFrame, families=presets.SALARY_FAMILIES,
                  min_count: int = 3) -> DataFrame:
    """Mean salary with and without each family, and the difference.

    One pass over the salaried rows computes, per family, the count and mean
    on each side. The difference is taken before rounding. Families with
    fewer than ``min_count`` salaried postings are left out; with no posting
    lacking the skill, the 'without' mean and the difference are null.
    """
    df = with_family_flags(cleaned.filter(F.col("salary_avg_numeric").isNotNull())
                           .select("job_requirements", "salary_avg_numeric"), families)
    s = F.col("salary_avg_numeric")
    aggs = []
    for i in range(len(families)):
        f = F.col(f"_flag{i}") == 1
        aggs += [F.avg(F.when(f, s)).alias(f"_a{i}"), F.avg(F.when(~f, s)).alias(f"_b{i}"),
                 F.count_if(f).alias(f"_cw{i}"), F.count_if(~f).alias(f"_cn{i}")]
    wide = df.agg(*aggs)
    rows = family_rows(families, lambda i, n: [
        F.col(f"_a{i}").alias("a"), F.col(f"_b{i}").alias("b"),
        F.col(f"_cw{i}").alias("count_with"), F.col(f"_cn{i}").alias("count_without")])
    long = wide.select(F.inline(rows))
    return (long.filter(F.col("count_with") >= min_count)
            .select("skill",
                    round_half_even(F.col("a")).cast("bigint").alias("avg_salary_with"),
                    round_half_even(F.col("b")).cast("bigint").alias("avg_salary_without"),
                    round_half_even(F.col("a") - F.col("b")).cast("bigint").alias("salary_diff"),
                    "count_with", "count_without")
            .orderBy(F.col("salary_diff").desc_nulls_last(), "skill"))


def top_premiums(premium: DataFrame, k: int = 10) -> DataFrame:
    """The k families with the largest salary_diff (ties by skill)."""
    w = Window.orderBy(F.col("salary_diff").desc_nulls_last(), F.col("skill"))
    return (premium.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "skill", "avg_salary_with", "salary_diff",
                    "count_with"))


def _snake(label: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in label.lower())


def mention_crosstab(mentions: DataFrame, key: str, values) -> DataFrame:
    """Mentions per skill and key value, one fixed column per value, plus total."""
    cols = [F.count_if(F.col(key) == v).alias(_snake(v)) for v in values]
    names = [_snake(v) for v in values]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return (mentions.groupBy("skill").agg(*cols)
            .withColumn("total", total)
            .orderBy(F.col("total").desc(), "skill"))


def skill_vs_experience(mentions: DataFrame) -> DataFrame:
    return mention_crosstab(mentions, "experience_group", presets.EXPERIENCE_GROUPS)


def skill_vs_education(mentions: DataFrame) -> DataFrame:
    return mention_crosstab(mentions, "education_min", presets.EDUCATION_LEVELS)


def hard_soft_ratio(mentions: DataFrame) -> DataFrame:
    """Hard and soft mentions per experience group, with shares to one decimal."""
    agg = mentions.groupBy("experience_group").agg(
        F.count_if(F.col("skill_type") == "Hard Skill").alias("hard_skill"),
        F.count_if(F.col("skill_type") == "Soft Skill").alias("soft_skill"))
    total = F.col("hard_skill") + F.col("soft_skill")
    return (agg.withColumn("total", total)
            .withColumn("hard_pct", pct_one_decimal(F.col("hard_skill"), F.col("total")))
            .withColumn("soft_pct", pct_one_decimal(F.col("soft_skill"), F.col("total")))
            .orderBy("experience_group"))


def top_skills_by(mentions: DataFrame, key: str, groups, k: int = 10) -> DataFrame:
    """The k most mentioned skills per group value (ties by skill)."""
    counts = (mentions.filter(F.col(key).isin(list(groups)))
              .groupBy(key, "skill").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(key).orderBy(F.col("count").desc(), F.col("skill"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(key, F.col("rank").cast("int"), "skill", "count"))


def top_skills_by_experience(mentions: DataFrame, k: int = 10) -> DataFrame:
    return top_skills_by(mentions, "experience_group", presets.FOUR_GROUPS, k)


def top_skills_by_education(mentions: DataFrame, k: int = 10) -> DataFrame:
    return top_skills_by(mentions, "education_min", presets.FOUR_EDUCATION_LEVELS, k)


def jobs_per_city(cleaned: DataFrame) -> DataFrame:
    """Cleaned postings per analysis city ('Unknown' and 'Lainnya' included)."""
    return (cleaned.groupBy(city_analysis("location").alias("city"))
            .agg(F.count(F.lit(1)).alias("jumlah_lowongan"))
            .orderBy(F.col("jumlah_lowongan").desc(), "city"))


def top_skills_by_city(cleaned: DataFrame, n_cities: int = 5, k: int = 8,
                       families=presets.GEO_FAMILIES) -> DataFrame:
    """Top k geo families in each of the n cities with most postings.

    One aggregate per city carries the row count and every family count;
    the ranking windows then run over at most one row per gazetteer city.
    """
    df = with_family_flags(cleaned.select(city_analysis("location").alias("city"),
                                          "job_requirements"), families)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(f"_flag{i}").alias(f"_s{i}") for i in range(len(families))]
    per_city = df.groupBy("city").agg(*aggs)
    top_cities = (per_city.withColumn("_crank", F.row_number().over(
        Window.orderBy(F.col("_n").desc(), F.col("city"))))
        .filter(F.col("_crank") <= n_cities))
    rows = family_rows(families, lambda i, n: [F.col(f"_s{i}").alias("count")])
    long = (top_cities.select("city", "_n", F.inline(rows))
            .filter(F.col("count") > 0))
    w = Window.partitionBy("city").orderBy(F.col("count").desc(), F.col("family_index"))
    return (long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
            .select("city", "skill", F.col("count").cast("bigint"),
                    pct_one_decimal(F.col("count"), F.col("_n")).alias("percentage"))
            .orderBy("city", F.col("count").desc()))


# Columns whose value counts include null as a value of its own.
NULL_COUNTED = ("education_req", "experience_level", "job_type")


def value_counts(cleaned: DataFrame, c: str = "education_req") -> DataFrame:
    """Frequency of each value of one column; null counted only for the
    education, experience and job type columns."""
    df = cleaned.select(F.col(c).cast("string").alias("value"))
    if c not in NULL_COUNTED:
        df = df.filter(F.col("value").isNotNull())
    return (df.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value").asc_nulls_first()))


def column_profile(cleaned: DataFrame) -> DataFrame:
    """Row count, nulls per column and duplicate rows of the cleaned table.

    Duplicates are rows equal in every column but seq to an earlier row:
    the row count minus the number of distinct rows. Rows are grouped by a
    SHA-256 fingerprint of their values (null kept distinct from ''), so the
    shuffle carries 64 characters and the null counts per row instead of every
    text column, and repeated rows combine before it. The input is read once.
    """
    cols = cleaned.columns
    others = [c for c in cols if c != "seq"]
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in others]),
                                   {"ignoreNullFields": "false"}), 256)
    different = cleaned.groupBy(fingerprint.alias("_fp")).agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    totals = different.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_rows"), F.count(F.lit(1)).alias("_different"),
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}") for i in range(len(cols))])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    return totals.select(F.inline(rows), F.col("_rows").alias("row_count"),
                         (F.col("_rows") - F.col("_different")).alias("duplicate_rows"))


def top_titles(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent job titles (exact, case-sensitive; ties by title)."""
    counts = (cleaned.filter(F.col("job_title").isNotNull())
              .groupBy("job_title").agg(F.count(F.lit(1)).alias("count")))
    w = Window.orderBy(F.col("count").desc(), F.col("job_title"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "job_title", "count"))


def top_terms(freq: DataFrame, hard, soft, k: int, labels=("hard", "soft")) -> DataFrame:
    """The k most frequent tokens of each lexicon class (ties by token)."""
    classed = (freq.filter(F.col("token").isin(list(hard) + list(soft)))
               .withColumn("skill_type", F.when(F.col("token").isin(list(hard)),
                                                F.lit(labels[0])).otherwise(F.lit(labels[1]))))
    w = Window.partitionBy("skill_type").orderBy(F.col("count").desc(), F.col("token"))
    return (classed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("skill_type", F.col("rank").cast("int"), "token", "count"))


def top_terms_eda(cleaned: DataFrame, k: int = 20) -> DataFrame:
    return top_terms(token_frequency(cleaned), presets.EDA_HARD_SKILLS,
                     presets.EDA_SOFT_SKILLS, k)


def top_terms_main(cleaned: DataFrame, k: int = 12) -> DataFrame:
    return top_terms(token_frequency(cleaned), presets.MAIN_HARD_SKILLS,
                     presets.MAIN_SOFT_SKILLS, k, labels=("Hard Skill", "Soft Skill"))


def category_share(cleaned: DataFrame, c: str = "experience_group") -> DataFrame:
    """Count and percentage of each experience group (Unknown removed) or
    dashboard city (every row)."""
    if c == "city":
        df = cleaned.select(city_dashboard("location").alias("value"))
    elif c == "experience_group":
        df = (cleaned.filter(F.col("experience_group") != "Unknown")
              .select(F.col("experience_group").alias("value")))
    else:
        df = cleaned.select(F.col(c).cast("string").alias("value"))
    counts = df.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("pct", F.lit(100.0) * F.col("count") / total)
            .orderBy(F.col("count").desc(), "value"))


def overview_kpis(cleaned: DataFrame) -> DataFrame:
    """Postings, distinct companies, mean salary in millions and platforms."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_postings"),
        F.count_distinct("company_name").alias("total_companies"),
        (F.avg("salary_avg_numeric") / F.lit(MILLION)).alias("avg_salary_millions"),
        F.count_distinct("source_platform").alias("platforms"))


def skill_demand(cleaned: DataFrame, families=presets.DASHBOARD_FAMILIES) -> DataFrame:
    """Postings asking for each family, zero counts kept, ascending."""
    df = with_family_flags(cleaned.select("job_requirements"), families)
    wide = df.agg(*[F.sum(f"_flag{i}").alias(f"_s{i}") for i in range(len(families))])
    rows = family_rows(families, lambda i, n: [
        F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint").alias("jumlah")])
    return wide.select(F.inline(rows)).select("skill", "jumlah").orderBy("jumlah", "skill")


def salary_by_skill(cleaned: DataFrame, families=presets.CHART_FAMILIES,
                    min_count: int = 3, ascending: bool = True) -> DataFrame:
    """Mean salary in millions of salaried postings flagged for each family,
    for families with at least ``min_count`` of them."""
    df = with_family_flags(cleaned.filter(F.col("salary_avg_numeric").isNotNull())
                           .select("job_requirements", "salary_avg_numeric"), families)
    s = F.col("salary_avg_numeric")
    aggs = []
    for i in range(len(families)):
        f = F.col(f"_flag{i}") == 1
        aggs += [F.avg(F.when(f, s)).alias(f"_a{i}"), F.count_if(f).alias(f"_c{i}")]
    rows = family_rows(families, lambda i, n: [
        (F.col(f"_a{i}") / F.lit(MILLION)).alias("avg_salary"), F.col(f"_c{i}").alias("count")])
    out = (df.agg(*aggs).select(F.inline(rows)).filter(F.col("count") >= min_count)
           .select("skill", "avg_salary", "count"))
    order = F.col("avg_salary").asc() if ascending else F.col("avg_salary").desc()
    return out.orderBy(order, "skill")


def salary_by_skill_dashboard(cleaned: DataFrame) -> DataFrame:
    return salary_by_skill(cleaned, presets.DASHBOARD_FAMILIES, min_count=1, ascending=False)


def _group_family_sums(cleaned: DataFrame, families, groups) -> DataFrame:
    """Per experience group of ``groups``: row count and family flag sums,
    with zero rows for groups that have no postings."""
    df = with_family_flags(cleaned.filter(F.col("experience_group").isin(list(groups)))
                           .select("experience_group", "job_requirements"), families)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(f"_flag{i}").alias(f"_s{i}") for i in range(len(families))]
    per_group = df.groupBy("experience_group").agg(*aggs)
    spark = cleaned.sparkSession
    all_groups = spark.createDataFrame([(g, i) for i, g in enumerate(groups)],
                                       "experience_group string, _gi int")
    # The group list is fixed and tiny, so it drives the join.
    joined = all_groups.join(per_group, "experience_group", "left")
    fill = {c: 0 for c in ["_n"] + [f"_s{i}" for i in range(len(families))]}
    return joined.fillna(fill)


def skill_prevalence(cleaned: DataFrame, families=presets.CHART_FAMILIES,
                     groups=presets.FOUR_GROUPS) -> DataFrame:
    """Share of each group's postings flagged for each chart family."""
    sums = _group_family_sums(cleaned, families, groups)
    rows = family_rows(families, lambda i, n: [F.col(f"_s{i}").alias("_s")])
    long = sums.select("experience_group", "_gi", "_n", F.inline(rows))
    pct = F.when(F.col("_n") > 0, pct_one_decimal(F.col("_s"), F.col("_n"))).otherwise(F.lit(0.0))
    return (long.select("experience_group", "skill", pct.alias("pct"), "_gi", "family_index")
            .orderBy("_gi", "family_index").drop("_gi", "family_index"))


def hard_soft_totals(cleaned: DataFrame, families=presets.CHART_FAMILIES,
                     groups=presets.FOUR_GROUPS,
                     soft_families=presets.CHART_SOFT_FAMILIES) -> DataFrame:
    """Summed hard and soft family flags per group."""
    sums = _group_family_sums(cleaned, families, groups)
    hard = [F.col(f"_s{i}") for i, (n, _) in enumerate(families) if n not in soft_families]
    soft = [F.col(f"_s{i}") for i, (n, _) in enumerate(families) if n in soft_families]
    return (sums.select("experience_group", "_gi",
                        sum(hard[1:], hard[0]).cast("bigint").alias("hard"),
                        sum(soft[1:], soft[0]).cast("bigint").alias("soft"))
            .orderBy("_gi").drop("_gi"))


def salary_histogram(cleaned: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of salary in millions, empty bins kept.

    A first aggregate gives the range, mean and median (one row, brought to
    the driver as five numbers). Each value is then binned by its offset
    and checked against the bin edges, so a value equal to an edge goes to
    the bin that starts there and the maximum goes to the last bin. A
    constant salary widens the range by 0.5 on each side.
    """
    v = (cleaned.filter(F.col("salary_avg_numeric").isNotNull())
         .select((F.col("salary_avg_numeric") / F.lit(MILLION)).alias("v")))
    stats = v.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"),
                  F.avg("v").alias("mean"), F.median("v").alias("median"),
                  F.count(F.lit(1)).alias("n")).first()
    spark = cleaned.sparkSession
    schema = ("bin int, lo double, hi double, count bigint, mean_millions double, "
              "median_millions double")
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["vmin"]), float(stats["vmax"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    m, w = F.lit(lo), F.lit(width)

    def edge(i):
        return m + i * w

    raw = F.floor((F.col("v") - m) / w).cast("int")
    fixed = (F.when(F.col("v") < edge(raw), raw - 1)
             .when(F.col("v") >= edge(raw + 1), raw + 1).otherwise(raw))
    b = F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.lit(float(stats["mean"])).alias("mean_millions"),
                    F.lit(float(stats["median"])).alias("median_millions"))
            .orderBy("bin"))


def salary_box_stats(cleaned: DataFrame, groups=presets.FOUR_GROUPS) -> DataFrame:
    """Box-plot numbers of salary in millions per experience group.

    Quartiles interpolate linearly at p*(n-1). Whiskers are the furthest
    values within 1.5 IQR of the box; values beyond the fences are
    outliers. The quartiles (at most one row per group of a fixed list) are
    broadcast back to the rows for the second, conditional aggregate.
    """
    v = (cleaned.filter(F.col("salary_avg_numeric").isNotNull()
                        & F.col("experience_group").isin(list(groups)))
         .select("experience_group", (F.col("salary_avg_numeric") / F.lit(MILLION)).alias("v")))
    q = (v.groupBy("experience_group")
         .agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("n"))
         .select("experience_group", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"), "n"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    j = v.join(F.broadcast(q), "experience_group")
    out = j.groupBy("experience_group", "q1", "median", "q3", "n").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_hi"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"))
    order = F.array_position(F.array(*[F.lit(g) for g in groups]), F.col("experience_group"))
    return (out.select("experience_group", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                       F.col("outliers").cast("bigint"), F.col("n").cast("bigint"))
            .orderBy(order))
