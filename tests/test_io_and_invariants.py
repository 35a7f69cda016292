"""Sinks round-trip exactly; operators keep their invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from lokerlens.operators import dedupe, reports, skills
from lokerlens.operators.clean import clean
from lokerlens.plans import io as io_jobs
from lokerlens.schemas import POSTING_FIELDS, POSTINGS_SCHEMA
from lokerlens.sources.files import (read_postings_csv, read_postings_json,
                                     write_postings_csv, write_postings_json)
from lokerlens.sources.tables import read_all_postings, union_tagged

# Made-up postings with awkward text: quotes, commas, line breaks, padding,
# Unicode, and values a CSV reader would take for missing.
AWKWARD = [
    (1, 'He said "hi", ok', "PT A, Tbk", "  padded  ", "\tTab", "line1\nline2", "✔ é â",
     "NA", "", None, "N/A", "Glints"),
    (2, "x" * 500, None, "Jakarta", "FULL_TIME", "1-3 tahun", "S1", "Rp 5.000.000",
     "SQL | C++ | UI/UX", "• a\r\nb", "2025-01-01", "LinkedIn"),
]


def test_csv_roundtrip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, POSTINGS_SCHEMA)
    write_postings_csv(df, f"{scratch}/csv")
    back = sorted(tuple(r) for r in read_postings_csv(spark, f"{scratch}/csv").collect())
    markers = {"NA", "N/A", "NULL", "null", "n/a", "#N/A", "NaN", "nan", ""}
    want = sorted(tuple(None if (isinstance(v, str) and v in markers) else v for v in r)
                  for r in AWKWARD)
    assert back == want


def test_json_roundtrip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, POSTINGS_SCHEMA)
    write_postings_json(df, f"{scratch}/json")
    text = "".join(spark.read.text(f"{scratch}/json").toPandas()["value"])
    assert "✔" in text and '"job_responsibilities":null' in text.replace(" ", "")
    back = sorted(tuple(r) for r in read_postings_json(spark, f"{scratch}/json").collect())
    assert back == sorted(AWKWARD)
    # The same rows written as one JSON array are read back unchanged too.
    import json
    keys = ["seq", *POSTING_FIELDS]
    with open(f"{scratch}/array.json", "w", encoding="utf-8") as fh:
        json.dump([dict(zip(keys, r)) for r in AWKWARD], fh, ensure_ascii=False, indent=2)
    arr = sorted(tuple(r) for r in read_postings_json(spark, f"{scratch}/array.json", array=True).collect())
    assert arr == sorted(AWKWARD)


def test_roundtrip_jobs_on_tables(spark, sf0001):
    src = read_all_postings(spark, sf0001).select("seq", *POSTING_FIELDS)
    assert io_jobs.postings_json_roundtrip(spark, sf0001).exceptAll(src).count() == 0
    assert io_jobs.postings_csv_roundtrip(spark, sf0001).count() == src.count()


def test_dedupe_is_idempotent_and_partition_free(spark, sf001):
    tagged = read_all_postings(spark, sf001)
    once = dedupe.dedupe_postings(tagged)
    twice = dedupe.dedupe_postings(once)
    shuffled = dedupe.dedupe_postings(tagged.repartition(7, "job_title"))
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()
    assert once.exceptAll(shuffled).count() == 0 and shuffled.count() == once.count()
    exact = dedupe.dedupe_exact(tagged)
    assert dedupe.dedupe_exact(exact).count() == exact.count()


def test_report_totals_agree(spark, sf001):
    cleaned = clean(read_all_postings(spark, sf001)).cache()
    mentions = skills.skill_mentions(cleaned)
    n_mentions = mentions.count()
    assert reports.skill_vs_experience(mentions).agg(F.sum("total")).first()[0] == n_mentions
    assert reports.skill_vs_education(mentions).agg(F.sum("total")).first()[0] == n_mentions
    assert reports.hard_soft_ratio(mentions).agg(F.sum("total")).first()[0] == n_mentions
    salaried = cleaned.filter(F.col("salary_avg_numeric").isNotNull()).count()
    for r in reports.skill_premium(cleaned).collect():
        assert r.count_with + r.count_without == salaried
    assert reports.salary_by_experience(cleaned).agg(F.sum("jumlah")).first()[0] == salaried
    assert reports.jobs_per_city(cleaned).agg(F.sum("jumlah_lowongan")).first()[0] == cleaned.count()
    hist = reports.salary_histogram(cleaned).collect()
    assert len(hist) == 20 and sum(r["count"] for r in hist) == salaried
    cleaned.unpersist()


def test_premium_needs_three_postings(spark):
    # Two made-up salaried postings ask for Python: below the minimum of three.
    rows = [(i, f"T{i}", "PT X", "Jakarta", None, "2 tahun", "S1", "Rp 5.000.000",
             "python" if i < 2 else "excel", None, "2025-01-01", "Glints") for i in range(6)]
    df = union_tagged([("glints_postings", spark.createDataFrame(rows, POSTINGS_SCHEMA))])
    got = {r.skill for r in reports.skill_premium(clean(df)).collect()}
    assert "Python" not in got and "Excel/Office" in got


def test_box_stats_against_numpy(spark):
    import numpy as np
    values = [1.0, 2.0, 2.5, 3.0, 4.0, 100.0]
    rows = [(i, "T", "PT X", "Bandung", None, "1 tahun", "S1", str(int(v * 1e6)), None, None,
             "2025-01-01", "Glints") for i, v in enumerate(values)]
    df = clean(union_tagged([("glints_postings", spark.createDataFrame(rows, POSTINGS_SCHEMA))]))
    r = reports.salary_box_stats(df).first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    assert (r.q1, r.median, r.q3) == (q1, med, q3)
    assert r.whisker_lo == min(v for v in values if v >= q1 - 1.5 * iqr)
    assert r.whisker_hi == max(v for v in values if v <= q3 + 1.5 * iqr)
    assert r.outliers == 1 and r.n == 6
