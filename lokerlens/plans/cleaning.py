"""The cleaning job: three postings tables to the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import clean
from ..schemas import CLEANED_COLUMNS
from ..session import output_dir
from ..sources.sinks import latest_version, new_run_id, write_parquet
from ..sources.tables import read_all_postings, source_fallback


def cleaned_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned postings computed from the three tables in ``folder``.

    Lazy: nothing is written. Every report takes this frame (or the stored
    cleaned table) as its input.
    """
    return clean(read_all_postings(spark, folder))


def run_clean_postings(spark: SparkSession, folder: str, store: str,
                       verbose: bool = True) -> DataFrame:
    """Read the sources, clean them, store the result as a new version under
    ``store`` and return it read back.

    When a source is missing or unreadable, the newest stored version is
    returned instead. Reading the written Parquet back cuts the lineage, so
    reports that run after this job start from the stored table instead of
    re-cleaning.
    """
    previous = latest_version(spark, store)
    tagged = source_fallback(spark, folder, previous or f"{store}/missing")
    if "education_min" in tagged.columns:
        # A source was unreadable: the stored cleaned table stands.
        return tagged.select(*CLEANED_COLUMNS)
    if verbose:
        print(f"before cleaning: {tagged.count()} rows")
    stored = write_parquet(clean(tagged), f"{store}/{new_run_id()}")
    if verbose:
        stats = stored.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col("salary_avg_numeric").isNull()).alias("salary_nulls"),
                           F.count_if(F.col("education_min").isNull()).alias("education_nulls")
                           ).first()
        print(f"after cleaning: {stats['rows']} rows; missing salary_avg_numeric "
              f"{stats['salary_nulls']}, education_min {stats['education_nulls']}")
    return stored


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the postings in ``folder`` and store the cleaned table as a new
    version under the session's output folder, superseding earlier runs."""
    return run_clean_postings(spark, folder, f"{output_dir(spark)}/cleaned")
