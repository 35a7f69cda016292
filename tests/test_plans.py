"""Plan checks: cleaning and reports stay in the JVM, scan each table once,
combine before shuffling and cut top-k lists before the final task."""

from __future__ import annotations

import re

import pytest
from lokerlens.plans import fields, ingest, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = ["skill_premium", "salary_by_experience", "skill_vs_experience", "hard_soft_ratio",
            "top_skills_by_city", "skill_prevalence", "skill_demand", "column_profile",
            "token_frequency", "city_skill_salary", "company_posting_volume", "jobs_per_city"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_reports_have_no_python_steps(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_one_scan_per_table_for_all_families(spark, sf0001):
    df = reports.skill_premium(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Fourteen families, three postings tables: still one scan per table.
    assert final.count("FileScan parquet") == 3


def test_dedupe_combines_before_shuffle(spark, sf0001):
    text = plan_text(fields.dedupe_postings(spark, sf0001))
    assert "partial_min" in text


def test_top_titles_is_a_distributed_top_k(spark, sf0001):
    df = reports.top_titles(spark, sf0001)
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, scans", [("linkedin_details", 1), ("jsonld_postings", 1)])
def test_pages_are_read_once_and_never_joined_to_themselves(spark, sf0001, job, scans):
    text = plan_text(getattr(ingest, job)(spark, sf0001))
    assert text.count("FileScan parquet") == scans and "Join" not in text


def test_the_profile_reads_its_input_once(spark, sf0001):
    df = reports.column_profile(spark, sf0001)
    df.collect()
    assert plan_text(df).split("== Initial Plan ==")[0].count("FileScan parquet") == 3
