"""Edge cases of the cleaning, labelling and text rules.

The expected values pin deliberately literal rules: substring tests for
education and experience, unit-blind salary parsing, and so on.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lokerlens.functions import labels, text
from lokerlens.operators import clean


def evaluate(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v")).alias("out")).collect()]


def test_trim_and_null(spark):
    got = evaluate(spark, text.null_placeholders,
                   [" nan ", "none", "　x\t", "NaN", "None", "", None, "N/A", "\x1c y \xa0"])
    assert got == [None, "none", "x", None, None, None, None, "N/A", "y"]


def test_job_type_standard(spark):
    got = evaluate(spark, clean.job_type_standard,
                   ["CONTRACTOR", "PART_TIME", "FULL_TIME", "INTERN", "full_time", None, "Full-time"])
    assert got == ["Contract", "PART_TIME", "Full Time", "Internship", "full_time", None, "Full-time"]


def test_education_min(spark):
    got = evaluate(spark, clean.education_min,
                   ["D3, S1", "Primary School", "Hanya S1", "S3", None, "Vocational High School",
                    "Master Degree", "Bachelor Degree", "Apa Saja", "Diploma Degree"])
    assert got == ["D3", "SD", "Apa Saja", "Unknown", "Unknown", "SMA/SMK", "S2", "S1",
                   "Apa Saja", "D3"]


def test_salary_midpoint(spark):
    got = evaluate(spark, clean.salary_midpoint,
                   ["Rp 5.729.875 - Rp 5.729.876", "Rp 4.000.000", "Rp 5jt - 6jt",
                    "5000000.0 - 7000000.0", "Tidak Disebutkan", "RP,", None, "Negotiable",
                    "Rp 1", "Rp 150.000.000"])
    assert got == [5729875.5, 4000000.0, 5.5, 60000000.0, None, None, None, None, 1.0,
                   150000000.0]


def test_experience_group(spark):
    got = evaluate(spark, clean.experience_group,
                   ["0-1 tahun", "10-50 tahun", "1-3 tahun", "18 tahun", "3-5 tahun", "8 tahun",
                    "6 tahun", "Entry level", None, "Unknown", "Fresh Graduate"])
    assert got == ["Fresh Graduate", "Fresh Graduate", "Junior", "Junior", "Mid", "Senior",
                   "Unknown", "Unknown", "Unknown", "Unknown", "Fresh Graduate"]


def test_cities(spark):
    places = ["Jakarta", "Sumedang", "Beji, Depok", None, "Kuningan, Jawa Barat",
              "Kebayoran Baru, Jakarta Selatan", "Kab. Bekasi"]
    assert evaluate(spark, clean.city_analysis, places) == [
        "Lainnya", "Medan", "Depok", "Unknown", "Jakarta", "Jakarta", "Bekasi"]
    assert evaluate(spark, clean.city_dashboard, places) == [
        "Jakarta", "Medan", "Lainnya", "Unknown", "Jakarta", "Jakarta", "Bekasi"]


def test_whole_words(spark):
    def java(c):
        return text.has_whole_word(F.lower(c), ["java"])

    def sales(c):
        return text.has_whole_word(F.lower(c), ["sales", "marketing"])

    def design(c):
        return text.has_whole_word(F.lower(c), ["design", "desain", "figma", "ui", "ux"])

    assert evaluate(spark, java, ["JavaScript", "Java, SQL", "java_dev", None]) == [0, 1, 0, 0]
    assert evaluate(spark, sales, ["éSales", "Sales-Marketing", "salesman"]) == [0, 1, 0]
    assert evaluate(spark, design, ["UI/UX", "guide"]) == [1, 0]


def test_tokens(spark):
    got = evaluate(spark, lambda c: text.tokens(F.lower(c)),
                   ["SQL, sql, C++, UI/UX, Node.js", "éfoo bar", None])
    assert got == [["sql", "sql", "c", "ui/ux", "node.js"], ["bar"], []]


def test_salary_label(spark):
    df = spark.createDataFrame([(None, 5000000), (None, None), (5000000, 7000000), (4400000, 4400000),
                                (-1500, None)], "lo bigint, hi bigint")
    got = [r[0] for r in df.select(labels.salary_label(F.col("lo"), F.col("hi"))).collect()]
    assert got == ["Rp 5.000.000", "", "Rp 5.000.000 - Rp 7.000.000", "Rp 4.400.000", "Rp -1.500"]


def test_experience_label(spark):
    df = spark.createDataFrame([("0", "1"), ("2", "2"), (None, "3"), ("5", None), (None, None)],
                               "a string, b string")
    got = [r[0] for r in df.select(labels.experience_label(F.col("a"), F.col("b"))).collect()]
    assert got == ["0-1 tahun", "2 tahun", "<= 3 tahun", ">= 5 tahun", ""]


def test_absolute_date(spark):
    got = evaluate(spark, labels.absolute_date,
                   ["2026-03-03T01:00:00+07:00", "2026-02-30", "2025-03-25T07:57:00.000Z",
                    "2025-03-23", "2025-03-23 06:38:00", "", None, "yesterday"])
    assert got == ["2026-03-03", "", "2025-03-25", "2025-03-23", "2025-03-23", "", "", ""]


def test_relative_date(spark):
    rows = [(t, dt.date(2026, 3, 4)) for t in
            ["2 minggu lalu", "1 month ago", "5 hours ago", "2026-03-01", "Baru saja", "3 hari", ""]]
    df = spark.createDataFrame(rows, "t string, d date")
    got = [r[0] for r in df.select(labels.relative_date(F.col("t"), F.col("d"))).collect()]
    assert got == ["2026-02-18", "2026-02-02", "", "", "2026-03-04", "2026-03-01", ""]


def test_infer_education_and_salary(spark):
    assert evaluate(spark, labels.infer_education, ["smart S1 graduate", "Mastering", None]) == [
        "SMA, S1", "Master", ""]
    assert evaluate(spark, labels.infer_salary,
                    ["ERP, SAP", "Gaji Rp 5.000.000 - IDR 7jt", "Rp 10 k then rp 2m and rp 3", None]) == [
        "RP,", "Rp 5.000.000 - IDR 7", "Rp 10 k - rp 2m", ""]


def test_slug(spark):
    assert evaluate(spark, labels.slug, ["Backend Developer (Node.js)", "!!!", "  Café  "]) == [
        "backend-developer-node-js", "job", "caf"]


@pytest.mark.parametrize("part,whole,expected", [(5, 16, 31.2), (17, 2000, 0.8), (1, 8, 12.5),
                                                  (1, 3, 33.3)])
def test_percentages_round_half_even(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p bigint, w bigint")
    assert df.select(text.pct_one_decimal(F.col("p"), F.col("w"))).first()[0] == expected
