"""Report jobs over a folder holding the three postings tables.

Single-report jobs compute the cleaned postings lazily and return one
report. The composite jobs (salary, skill category, geography, exploration,
charts, dashboard) first store the cleaned table once, so their several
reports read Parquet instead of re-cleaning, then write each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extras as X
from ..operators import market as M
from ..operators import places as P
from ..operators import reports as R
from ..operators import vacancies as V
from ..operators.clean import clean
from ..operators.clean import city_analysis as city_analysis_expr
from ..operators.clean import city_dashboard as city_dashboard_expr
from ..operators.karir import site_postings
from ..operators.pay import misread_salaries, with_true_salary
from ..operators.skills import skill_flags as skill_flags_op
from ..operators.skills import skill_mentions as skill_mentions_op
from ..operators.skills import token_frequency as token_frequency_op
from ..session import output_dir
from ..sources.files import export_csv
from ..sources.sinks import new_run_id, write_parquet, write_parquet_tables
from ..sources.tables import read_all_postings, read_fetches, union_tagged
from . import ingest
from .cleaning import cleaned_postings, run_clean_postings


def _cleaned(spark, folder):
    return cleaned_postings(spark, folder)


def salaried(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned postings that have a salary, with the salary in millions."""
    return R.salaried(_cleaned(spark, folder))


def posting_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The six columns of every cleaned posting that a dashboard reader sees."""
    return R.posting_preview(_cleaned(spark, folder))


def city_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned posting's city from the analysis gazetteer (bare 'Jakarta' is 'Lainnya')."""
    c = _cleaned(spark, folder)
    return c.select("source_platform", "seq", "location",
                    city_analysis_expr("location").alias("city"))


def city_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned posting's city from the smaller dashboard gazetteer."""
    c = _cleaned(spark, folder)
    return c.select("source_platform", "seq", "location",
                    city_dashboard_expr("location").alias("city"))


def skill_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Salary-dictionary family flags of each cleaned posting, one row per family."""
    return skill_flags_op(_cleaned(spark, folder))


def skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned posting and distinct lexicon skill in its requirements."""
    return skill_mentions_op(_cleaned(spark, folder))


def token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence in the cleaned requirements, counted."""
    return token_frequency_op(_cleaned(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column, row count and duplicate rows of the cleaned table."""
    return R.column_profile(_cleaned(spark, folder))


def value_counts(spark: SparkSession, folder: str, c: str = "education_req") -> DataFrame:
    """Frequency of each value of one cleaned column (education_req by default)."""
    return R.value_counts(_cleaned(spark, folder), c)


def jobs_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned postings per analysis city."""
    return R.jobs_per_city(_cleaned(spark, folder))


def category_share(spark: SparkSession, folder: str, c: str = "experience_group") -> DataFrame:
    """Count and share of each experience group (or dashboard city)."""
    return R.category_share(_cleaned(spark, folder), c)


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: postings, companies, mean salary in millions, platforms."""
    return R.overview_kpis(_cleaned(spark, folder))


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned postings asking for each of the sixteen dashboard families."""
    return R.skill_demand(_cleaned(spark, folder))


def salary_by_experience(spark: SparkSession, folder: str, millions: bool = False) -> DataFrame:
    """Mean, exact median and count of salary per experience group."""
    return R.salary_by_experience(_cleaned(spark, folder), millions)


def salary_by_education(spark: SparkSession, folder: str, millions: bool = False) -> DataFrame:
    """Mean, exact median and count of salary per education level."""
    return R.salary_by_education(_cleaned(spark, folder), millions)


def salary_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median and count of salary per analysis city."""
    return R.salary_by_city(_cleaned(spark, folder))


def skill_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary with and without each salary family, and the difference."""
    return R.skill_premium(_cleaned(spark, folder))


def salary_by_skill(spark: SparkSession, folder: str, min_count: int = 3) -> DataFrame:
    """Mean salary in millions per chart family with enough salaried postings."""
    return R.salary_by_skill(_cleaned(spark, folder), min_count=min_count)


def salary_by_skill_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary in millions per dashboard family with a salaried posting."""
    return R.salary_by_skill_dashboard(_cleaned(spark, folder))


def skill_vs_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Skill mentions by experience group, with a row total."""
    return R.skill_vs_experience(skill_mentions_op(_cleaned(spark, folder)))


def skill_vs_education(spark: SparkSession, folder: str) -> DataFrame:
    """Skill mentions by minimum education, with a row total."""
    return R.skill_vs_education(skill_mentions_op(_cleaned(spark, folder)))


def hard_soft_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hard and soft skill mentions and shares per experience group."""
    return R.hard_soft_ratio(skill_mentions_op(_cleaned(spark, folder)))


def skill_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each experience group's postings asking for each chart family."""
    return R.skill_prevalence(_cleaned(spark, folder))


def hard_soft_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summed hard and soft chart-family flags per experience group."""
    return R.hard_soft_totals(_cleaned(spark, folder))


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width salary bins in millions, with mean and median."""
    return R.salary_histogram(_cleaned(spark, folder))


def salary_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of salary per experience group."""
    return R.salary_box_stats(_cleaned(spark, folder))


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent job titles."""
    return R.top_titles(_cleaned(spark, folder))


def top_terms_eda(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent hard and soft words of the exploration lexicon."""
    return R.top_terms_eda(_cleaned(spark, folder))


def top_terms_main(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve most frequent hard and soft words of the main lexicon."""
    return R.top_terms_main(_cleaned(spark, folder))


def top_skills_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned skills in each of the four experience groups."""
    return R.top_skills_by_experience(skill_mentions_op(_cleaned(spark, folder)))


def top_skills_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most mentioned skills for each of four education levels."""
    return R.top_skills_by_education(skill_mentions_op(_cleaned(spark, folder)))


def top_skills_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The top eight geo families in each of the five largest cities."""
    return R.top_skills_by_city(_cleaned(spark, folder))


def top_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """The ten salary families with the largest premium."""
    return R.top_premiums(R.skill_premium(_cleaned(spark, folder)))


def skill_demand_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly postings per salary family and their share of the month."""
    return X.skill_demand_by_month(_cleaned(spark, folder))


def city_skill_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median salary per analysis city and salary family."""
    return X.city_skill_salary(_cleaned(spark, folder))


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct companies per platform (HyperLogLog++)."""
    return X.approx_distinct_companies(_cleaned(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated salary deciles and quartiles per experience group."""
    return X.approx_salary_quantiles(_cleaned(spark, folder))


def skill_salary_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares salary premium of each salary family, adjusted for the others."""
    return X.skill_salary_regression(_cleaned(spark, folder))


def company_posting_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per company and platform, with the company's share of the platform."""
    return X.company_posting_volume(_cleaned(spark, folder))


def salary_by_job_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median and count of salary per standard job type."""
    return X.salary_by_job_type(_cleaned(spark, folder))


def postings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned postings per month of posting and platform."""
    return X.postings_per_month(_cleaned(spark, folder))


def cross_platform_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of postings that describe the same job, across boards."""
    return X.cross_platform_duplicates(_cleaned(spark, folder))


def hiring_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Reposts of the same vacancy joined into hiring periods."""
    return V.hiring_periods(_cleaned(spark, folder))


def province_report(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and median salary per province on all boards."""
    return P.province_report(_cleaned(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that ask for both skills of each pair."""
    return M.skill_cooccurrence(_cleaned(spark, folder))


def skill_lexicon_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Listed skill names that the skill lexicon never finds."""
    return M.skill_lexicon_gaps(_cleaned(spark, folder))


def salary_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Salary per band of company posting volume."""
    return M.salary_by_company_size(_cleaned(spark, folder))


def title_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and spellings per normalised job title."""
    return M.title_normalisation(_cleaned(spark, folder))


def salary_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated salary of every posting; shows the error on salaries hidden
    from the fit. The inputs are stored once, since fitting reads them often."""
    base = _job_dir(spark, "salary_estimate")
    features = _write(M.salary_features(_cleaned(spark, folder)), f"{base}/features")
    estimates = _write(M.salary_estimate(features), f"{base}/estimates")
    M.estimate_error(estimates).show()
    return estimates


# Composite report jobs -----------------------------------------------------

def _job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for this run of a composite job; nothing is replaced."""
    return f"{output_dir(spark)}/{job}/{new_run_id()}"


def _stored_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The shared cleaned table: a new version, or the newest stored one where
    a source is missing."""
    return run_clean_postings(spark, folder, f"{output_dir(spark)}/cleaned", verbose=False)


def _write(df: DataFrame, path: str) -> DataFrame:
    return write_parquet(df, path)


def salary_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The three salary reports by name."""
    return {"salary_vs_skill": R.skill_premium(cleaned),
            "salary_by_experience": R.salary_by_experience(cleaned),
            "salary_by_education": R.salary_by_education(cleaned)}


def skill_tables(mentions: DataFrame) -> dict[str, DataFrame]:
    """The three reports on skill categories by name."""
    return {"skill_vs_experience": R.skill_vs_experience(mentions),
            "skill_vs_education": R.skill_vs_education(mentions),
            "hardsoft_ratio_by_experience": R.hard_soft_ratio(mentions)}


def city_tables(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The three geography reports by name."""
    return {"jobs_per_city": R.jobs_per_city(cleaned),
            "skill_by_city": R.top_skills_by_city(cleaned),
            "salary_by_city": R.salary_by_city(cleaned)}


def _publish(tables: dict[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Write the tables under ``base`` and return them as stored, by name."""
    stored = write_parquet_tables({f"{base}/{name}": df for name, df in tables.items()})
    return {name: stored[f"{base}/{name}"] for name in tables}


def salary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write salary_vs_skill, salary_by_experience and salary_by_education;
    show the ten largest premiums; return the premium rows."""
    stored = _publish(salary_tables(_stored_cleaned(spark, folder)), _job_dir(spark, "salary_report"))
    R.top_premiums(stored["salary_vs_skill"]).show(truncate=False)
    return stored["salary_vs_skill"]


def salary_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three salary reports from true amounts; return the postings
    whose salary text the other reports misread."""
    base = _job_dir(spark, "salary_correction")
    corrected = _write(with_true_salary(clean(read_all_postings(spark, folder), keep_source=True)), f"{base}/cleaned")
    _publish(salary_tables(corrected.withColumn("salary_avg_numeric", F.col("salary_true"))), base)
    return misread_salaries(corrected)


def skill_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the two skill crosstabs and the hard/soft mix; show the top
    skills per experience group and per education level; return the mix."""
    base = _job_dir(spark, "skill_category_report")
    mentions = _write(skill_mentions_op(_stored_cleaned(spark, folder)), f"{base}/skill_mentions")
    stored = _publish(skill_tables(mentions), base)
    R.top_skills_by_experience(mentions).show(40, truncate=False)
    R.top_skills_by_education(mentions).show(40, truncate=False)
    return stored["hardsoft_ratio_by_experience"]


def geographic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write jobs_per_city, skill_by_city and salary_by_city; return the
    postings per city."""
    return _publish(city_tables(_stored_cleaned(spark, folder)), _job_dir(spark, "geographic_report"))["jobs_per_city"]


def reports_csv_export(spark: SparkSession, folder: str, min_salaried: int = 3) -> DataFrame:
    """Export the cleaned table and the nine reports as CSV.

    Everything is computed from the stored cleaned table. Shows the salaries of
    cities with at least ``min_salaried`` salaried postings. Returns what the
    exports hold when read back: one row per report row and number, and the
    record count of jobs_cleaned.
    """
    base = _job_dir(spark, "reports_csv_export")
    cleaned = _stored_cleaned(spark, folder)
    mentions = _write(skill_mentions_op(cleaned), f"{base}/skill_mentions")
    tables = salary_tables(cleaned) | skill_tables(mentions) | city_tables(cleaned)
    exports = {name: export_csv(df, f"{base}/{name}.csv") for name, df in ({"jobs_cleaned": cleaned} | tables).items()}
    exports["salary_by_city"].where(F.col("jumlah") >= min_salaried).show(100, truncate=False)
    total = exports.pop("jobs_cleaned").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    out = total.select(F.lit("jobs_cleaned").alias("report"), F.lit("").alias("name"), F.lit("").alias("detail"),
                       F.lit("rows").alias("measure"), F.col("rows").alias("value"))
    for report, df in exports.items():
        name, *detail = [c for c, kind in df.dtypes if kind == "string"]
        numbers = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                            for c, kind in df.dtypes if kind != "string"])
        out = out.union(df.select(F.lit(report), name, F.col(detail[0]) if detail else F.lit(""), F.inline(numbers)))
    return out


def landing_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """From landed fetches to published reports: collect the three boards,
    clean their postings, write the nine reports; returns the cleaned postings.

    Each posting keeps the fetch and position that it came from. Karir.com
    postings come from its site where the API gives none.
    """
    base = _job_dir(spark, "landing_to_reports")
    glints, linkedin = ingest.glints_ingest(spark, folder), ingest.linkedin_ingest(spark, folder)
    karir = ingest.karir_api_ingest(spark, folder)
    if karir.isEmpty():
        karir = ingest.karir_site_table(spark, site_postings(read_fetches(spark, folder))).drop("url")
    landed = union_tagged([("glints", glints), ("linkedin", linkedin), ("karir", karir)])
    cleaned = _write(clean(landed, ids=("fetch_seq", "position")), f"{base}/cleaned")
    postings = cleaned.withColumnRenamed("fetch_seq", "seq")
    mentions = _write(skill_mentions_op(postings), f"{base}/skill_mentions")
    _publish(salary_tables(postings) | skill_tables(mentions) | city_tables(postings), base)
    return cleaned


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the cleaned table: write the value counts of four columns and the
    token counts, show the top titles and exploration terms; return the profile."""
    base = _job_dir(spark, "exploration_report")
    cleaned = _stored_cleaned(spark, folder)
    profile = _write(R.column_profile(cleaned), f"{base}/column_profile")
    for c in ("education_req", "experience_level", "job_type", "source_platform"):
        _write(R.value_counts(cleaned, c), f"{base}/value_counts_{c}")
    R.top_titles(cleaned).show(truncate=False)
    freq = _write(token_frequency_op(cleaned), f"{base}/token_frequency")
    R.top_terms(freq, R.presets.EDA_HARD_SKILLS, R.presets.EDA_SOFT_SKILLS, 20).show(
        40, truncate=False)
    return profile


def chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the numbers behind the eight static charts; return an index of
    the written tables with their row counts."""
    base = _job_dir(spark, "chart_tables")
    cleaned = _stored_cleaned(spark, folder)
    freq = token_frequency_op(cleaned)
    tables = {
        "top_terms_main": R.top_terms(freq, R.presets.MAIN_HARD_SKILLS,
                                      R.presets.MAIN_SOFT_SKILLS, 12,
                                      labels=("Hard Skill", "Soft Skill")),
        "experience_counts": R.value_counts(cleaned, "experience_group"),
        "experience_share": R.category_share(cleaned, "experience_group"),
        "salary_by_skill": R.salary_by_skill(cleaned),
        "skill_prevalence": R.skill_prevalence(cleaned),
        "hard_soft_totals": R.hard_soft_totals(cleaned),
        "salary_histogram": R.salary_histogram(cleaned),
        "salary_box_stats": R.salary_box_stats(cleaned),
    }
    return _write_index(spark, base, tables)


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's tables; return an index of them with row counts."""
    base = _job_dir(spark, "dashboard_tables")
    cleaned = _stored_cleaned(spark, folder)
    tables = {
        "overview_kpis": R.overview_kpis(cleaned),
        "skill_demand": R.skill_demand(cleaned),
        "salary_by_experience": R.salary_by_experience(cleaned, millions=True),
        "salary_by_education": R.salary_by_education(cleaned, millions=True),
        "salary_by_skill": R.salary_by_skill_dashboard(cleaned),
        "experience_share": R.category_share(cleaned, "experience_group"),
        "city_share": R.category_share(cleaned, "city"),
        "posting_preview": R.posting_preview(cleaned),
    }
    return _write_index(spark, base, tables)


def _write_index(spark: SparkSession, base: str, tables: dict) -> DataFrame:
    stored = write_parquet_tables({f"{base}/{name}": df for name, df in tables.items()})
    rows = [(name, f"{base}/{name}", stored[f"{base}/{name}"].count()) for name in tables]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
