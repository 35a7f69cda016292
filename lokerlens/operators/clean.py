"""Cleaning and enrichment of postings: projections over built-in functions.

Each derived field is a Column expression, so cleaning is one projection
after the exact-duplicate shuffle. The rules are deliberately literal:
education and experience use substring tests, salary ignores units. Those
quirks define the reports and are pinned by tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.text import (blank_to_empty, col_of, has_whole_word,
                              null_placeholders)
from ..schemas import CLEANED_COLUMNS, POSTING_FIELDS
from .dedupe import dedupe_exact


def trim_and_null(df: DataFrame, fields=POSTING_FIELDS) -> DataFrame:
    """Strip Unicode whitespace from every text field, then null exactly
    '', 'nan', 'NaN' and 'None'."""
    return df.withColumns({c: null_placeholders(c) for c in fields})


# Job type codes and their standard labels; other values pass through.
JOB_TYPE_LABELS = [("FULL_TIME", "Full Time"), ("CONTRACTOR", "Contract"),
                   ("INTERN", "Internship")]


def job_type_standard(c="job_type") -> Column:
    """Map FULL_TIME, CONTRACTOR and INTERN to labels (exact, case-sensitive)."""
    c = col_of(c)
    out = c
    for code, label in reversed(JOB_TYPE_LABELS):
        out = F.when(c == code, F.lit(label)).otherwise(out)
    return out


# Education rules: (substrings of the upper-cased text, level); first hit wins.
EDUCATION_RULES = [
    (["APA SAJA", "ANY"], "Apa Saja"),
    (["SD", "PRIMARY"], "SD"),
    (["SMA", "SMK", "HIGH SCHOOL"], "SMA/SMK"),
    (["D3", "DIPLOMA"], "D3"),
    (["S1", "BACHELOR"], "S1"),
    (["S2", "MASTER"], "S2"),
]


def _first_contains(text: Column, rules, default: str) -> Column:
    out = F.lit(default)
    for needles, label in reversed(rules):
        cond = None
        for n in needles:
            hit = text.contains(n)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def education_min(c="education_req") -> Column:
    """Lowest accepted education: first substring rule on the upper-cased text.

    'Hanya S1' contains ANY and so is 'Apa Saja'; null or no hit is 'Unknown'.
    """
    c = col_of(c)
    return F.when(c.isNull(), F.lit("Unknown")).otherwise(
        _first_contains(F.upper(c), EDUCATION_RULES, "Unknown"))


def salary_midpoint(c="salary_range") -> Column:
    """Mean of the first two digit runs after deleting '.' and ','.

    Units are ignored ('Rp 5jt - 6jt' is 5.5) and a trailing '.0' joins its
    digits ('5000000.0 - 7000000.0' is 60000000). No digits gives null.
    """
    c = col_of(c)
    nums = F.regexp_extract_all(F.translate(c, ".,", ""), F.lit("[0-9]+"), 0)
    a = F.try_element_at(nums, F.lit(1)).try_cast("double")
    b = F.try_element_at(nums, F.lit(2)).try_cast("double")
    n = F.size(nums)
    value = (F.when(n >= 2, (a + b) / F.lit(2.0))
             .when(n == 1, a))
    return F.when(c.isNull() | (c == "Tidak Disebutkan"),
                  F.lit(None).cast("double")).otherwise(value)


# Experience rules: characters of the lower-cased text, first hit wins.
EXPERIENCE_RULES = [
    (["0", "fresh"], "Fresh Graduate"),
    (["1", "2"], "Junior"),
    (["3", "4", "5"], "Mid"),
    (["8"], "Senior"),
]


def experience_group(c="experience_level") -> Column:
    """Seniority bucket from the characters of the experience text.

    Character tests, not numbers: '10-50 tahun' is Fresh Graduate,
    '18 tahun' Junior and '6 tahun' Unknown.
    """
    c = col_of(c)
    return F.when(c.isNull() | (c == "Unknown"), F.lit("Unknown")).otherwise(
        _first_contains(F.lower(c), EXPERIENCE_RULES, "Unknown"))


def requirement_text(df_cols=("job_requirements", "job_responsibilities")) -> Column:
    """Lower-cased requirements and responsibilities joined by a space."""
    return F.lower(F.concat(blank_to_empty(df_cols[0]), F.lit(" "),
                            blank_to_empty(df_cols[1])))


def requirement_flags(text: Column | None = None) -> dict[str, Column]:
    """The four 0/1 requirement flags, whole words in requirements and
    responsibilities."""
    text = requirement_text() if text is None else text
    return {name: has_whole_word(text, words)
            for name, words in presets.REQUIREMENT_FLAGS}


def derive_fields(df: DataFrame) -> DataFrame:
    """Add the seven derived columns to trimmed postings and standardise job type."""
    cols = {"job_type": job_type_standard("job_type"),
            "education_min": education_min("education_req"),
            "salary_avg_numeric": salary_midpoint("salary_range"),
            "experience_group": experience_group("experience_level")}
    cols.update(requirement_flags())
    return df.withColumns(cols)


def clean(tagged: DataFrame, keep_source: bool = False, ids=("seq",)) -> DataFrame:
    """Cleaned postings from appended, tagged postings.

    Drops exact repeats of the raw values (first in table order, then by
    ``ids``), trims and nulls placeholders, then derives the seven columns. With
    ``keep_source`` the source_table and table_order columns are kept.
    """
    kept = dedupe_exact(tagged.select("source_table", "table_order", *ids, *POSTING_FIELDS),
                        order=("table_order", *ids))
    out = derive_fields(trim_and_null(kept))
    extra = ["source_table", "table_order"] if keep_source else []
    return out.select(*extra, *ids, *[c for c in CLEANED_COLUMNS if c != "seq"])


def city_analysis(c="location") -> Column:
    """City from the analysis gazetteer: first keyword contained, ignoring case.

    Bare 'Jakarta' matches no keyword and is 'Lainnya'; 'Sumedang' contains
    'medan'. Null is 'Unknown'.
    """
    c = col_of(c)
    low = F.lower(c)
    out = F.lit("Lainnya")
    for keyword, city in reversed(presets.ANALYSIS_GAZETTEER):
        out = F.when(low.contains(keyword.lower()), F.lit(city)).otherwise(out)
    return F.when(c.isNull(), F.lit("Unknown")).otherwise(out)


def city_dashboard(c="location") -> Column:
    """City from the smaller dashboard gazetteer, which knows bare 'jakarta'."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit("Unknown")).otherwise(
        _first_contains(F.lower(c), presets.DASHBOARD_GAZETTEER, "Lainnya"))
