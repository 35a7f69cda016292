"""Per-row field jobs over the three postings tables.

Each job reads the appended postings (tagged with source_table), applies one
cleaning step and returns it keyed by (source_table, seq). These are the
building blocks of the cleaning job, exposed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.markup import with_bullets
from ..operators import clean as C
from ..operators import dedupe as D
from ..operators import filters as FL
from ..schemas import POSTING_FIELDS
from ..sources.tables import (read_all_postings, read_postings_table,
                              source_fallback as source_fallback_read)
from ..sources.tables import union_sources as union_sources_read
from ..session import output_dir
from ..sources.sinks import latest_version

KEYED = ["source_table", "seq"]


def _trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return C.trim_and_null(read_all_postings(spark, folder))


def trim_and_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row, text trimmed and placeholders nulled."""
    return _trimmed(spark, folder).select(*KEYED, *POSTING_FIELDS)


def job_type_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Standard job-type label of every trimmed input row."""
    return _trimmed(spark, folder).select(*KEYED, C.job_type_standard().alias("job_type"))


def education_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest accepted education of every trimmed input row."""
    return _trimmed(spark, folder).select(*KEYED, C.education_min().alias("education_min"))


def salary_midpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Salary midpoint of every trimmed input row."""
    return _trimmed(spark, folder).select(
        *KEYED, C.salary_midpoint().alias("salary_avg_numeric"))


def experience_group(spark: SparkSession, folder: str) -> DataFrame:
    """Seniority bucket of every trimmed input row."""
    return _trimmed(spark, folder).select(*KEYED, C.experience_group().alias("experience_group"))


def requirement_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The four requirement flags of every trimmed input row."""
    flags = C.requirement_flags()
    return _trimmed(spark, folder).select(*KEYED, *[c.alias(n) for n, c in flags.items()])


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The three postings tables appended, nothing changed."""
    return union_sources_read(spark, folder)


def dedupe_exact(spark: SparkSession, folder: str) -> DataFrame:
    """First of each group of rows equal in all eleven raw fields."""
    kept = D.dedupe_exact(read_all_postings(spark, folder))
    return kept.select(*KEYED, *POSTING_FIELDS)


def dedupe_postings(spark: SparkSession, folder: str) -> DataFrame:
    """First posting per platform, title, company, location and date."""
    kept = D.dedupe_postings(read_all_postings(spark, folder))
    return kept.select(*KEYED, *POSTING_FIELDS)


def source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The appended sources, or the newest stored cleaned table if one is
    unreadable."""
    base = f"{output_dir(spark)}/cleaned"
    df = source_fallback_read(spark, folder, latest_version(spark, base) or f"{base}/missing")
    return df.select(*KEYED, *POSTING_FIELDS)


def normalize_bullets(spark: SparkSession, folder: str) -> DataFrame:
    """Responsibilities of every posting as a de-duplicated ' | ' list."""
    df = read_all_postings(spark, folder)
    return with_bullets(df, "job_responsibilities", "bullets").select(
        "source_platform", "seq", "bullets")


def completeness_filter(spark: SparkSession, folder: str, min_filled: int = 8) -> DataFrame:
    """LinkedIn postings with at least ``min_filled`` of ten fields filled."""
    return FL.completeness_filter(read_postings_table(spark, folder, "linkedin_postings"),
                                  min_filled)


def keyword_filter(spark: SparkSession, folder: str, keyword: str = "admin") -> DataFrame:
    """Karir.com postings mentioning ``keyword`` in five fields."""
    return FL.keyword_filter(read_postings_table(spark, folder, "karir_postings"), keyword)


def first_postings(spark: SparkSession, folder: str, pages: int = 1,
                   page_size: int = 30) -> DataFrame:
    """The first pages x page_size distinct Karir.com postings by seq."""
    return FL.first_postings(read_postings_table(spark, folder, "karir_postings"),
                             pages, page_size)
