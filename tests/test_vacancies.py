"""Hiring periods, posting versions, provinces and true salaries on made-up postings.

The stored tables are checked against the same rules written out row by row.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import pytest

from lokerlens.operators import pay, places, vacancies
from lokerlens.plans.cleaning import cleaned_postings

from test_market import cleaned, found


@pytest.fixture(scope="module")
def stored(spark, sf001):
    rows = cleaned_postings(spark, sf001).cache()
    yield rows
    rows.unpersist()


def test_reposts_extend_a_hiring_period(spark):
    post = lambda day, **other: {"job_title": "Sales", "company_name": "PT A", "posted_date": day} | other
    rows = [post("2025-01-31"), post("2025-01-01", job_title="SALES"), post("2025-01-31"), post("2025-03-03"),
            post("2025-03-03", location="Bogor"), post("2025-02-30"), post(None), post("2025-01-01", company_name=None)]
    assert found(vacancies.hiring_periods(cleaned(spark, rows)).select("location", "first_posted", "last_posted", "postings")
                 .na.fill("-")) == [("-", date(2025, 1, 1), date(2025, 1, 31), 3), ("-", date(2025, 3, 3), date(2025, 3, 3), 1),
                                    ("bogor", date(2025, 3, 3), date(2025, 3, 3), 1)]


def test_values_that_come_back_start_another_version(spark):
    fields = vacancies.DESCRIPTIVE
    rows = [(seq, day, 0, pay, *[""] * (len(fields) - 1)) for seq, day, pay in
            [(1, "2025-01-01", "5"), (9, "2025-01-02", "5"), (2, "2025-01-03", "6"), (3, "2025-01-04", "5")]]
    seen = spark.createDataFrame(rows, "fetch_seq long, day string, position int, salary_range string, "
                                 + ", ".join(f"{c} string" for c in fields if c != "salary_range"))
    seen = seen.selectExpr("*", "cast(day as date) fetched_on", "'Glints' source_platform", "'x' posting_id")
    got = vacancies.posting_history(seen).orderBy("version").select("valid_from", "valid_to", "sightings", "salary_range")
    day = lambda d: date(2025, 1, d)
    assert [tuple(r) for r in got.collect()] == [(day(1), day(3), 2, "5"), (day(3), day(4), 1, "6"), (day(4), None, 1, "5")]


def test_history_covers_every_sighting(spark, sf001):
    from lokerlens.sources.tables import read_fetches
    seen = vacancies.sightings(read_fetches(spark, sf001))
    assert {r[0] for r in seen.select("source_platform").distinct().collect()} == {"Glints", "LinkedIn", "Karir.com"}
    versions = vacancies.posting_history(seen).collect()
    assert sum(v.sightings for v in versions) == seen.count()


@pytest.mark.parametrize("text, amount", [
    ("Rp 5.000.000", 5e6), ("5jt", 5e6), ("5 - 6 jt", 5.5e6), ("5000000.0 - 7000000.0", 6e6), ("Rp 5,5 Juta", 5.5e6),
    ("750 ribu - 1 jt", 875e3), ("5 jam", 5.0), ("4,500.50", 4500.5), ("1.500 - 2 m", 1_000_750.0), ("RP,", None), (None, None),
    ("5 k, 6 k, 7 k", 5500.0), ("5jt2", 3.5)])
def test_true_salary(spark, text, amount):
    assert spark.createDataFrame([(text,)], "salary_range string").select(pay.true_salary()).first()[0] == amount


def test_places_in_locations(spark):
    at = lambda place, salary=None, board="Glints": {"location": place, "salary_avg_numeric": salary, "source_platform": board}
    rows = [at("Coblong, Bandung, Jawa Barat", 4.0), at("Menteng, Jakarta Pusat, DKI Jakarta", 1.0), at("x, Kota, B"),
            at("y, Kota, A"), at("a, , b"), at("Greater Bandung Area", 7.0, "LinkedIn"), at("Jakarta", 2.0, "Karir.com"),
            at("Bandungan", 1.0, "LinkedIn"), at("Bandung, Jakarta", None, "LinkedIn"), at(None), at("", 3.0),
            at("kota (Kota)", 3.0, "LinkedIn")]
    assert found(places.province_report(cleaned(spark, rows)).na.fill(-1.0)) == [
        ("Lainnya", 2, 2.0), ("Unknown", 1, -1.0), ("a", 2, 3.0), ("b", 2, -1.0), ("dki jakarta", 3, 1.5),
        ("jawa barat", 2, 5.5)]


def test_provinces_row_by_row(spark, stored):
    rows = [(r.source_platform, r.location and r.location.lower(), r.salary_avg_numeric) for r in stored.collect()]
    listed = defaultdict(Counter)
    for board, place, _ in rows:
        parts = [p.strip() for p in (place or "").split(",")]
        if board == "Glints" and len(parts) == 3 and all(parts):
            listed[parts[1]][parts[2]] += 1
    provinces = {p for c in listed.values() for p in c}
    names = {city: min(c, key=lambda p: (-c[p], p)) for city, c in listed.items()}
    names |= {m[1]: p for p in sorted(provinces, reverse=True) if (m := re.match(r"(?:dki|di) (.+)$", p))}
    names |= {p: p for p in provinces}
    known = {}
    for place in {place for _, place, _ in rows if place}:
        hits = [(m.end(), len(n), names[n]) for n in names for m in re.finditer(rf"(?<!\w){re.escape(n)}(?!\w)", place)]
        known[place] = max(hits)[2] if hits else "Lainnya"
    pay_of, count = defaultdict(list), Counter()
    for _, place, salary in rows:
        province = "Unknown" if place is None else known.get(place, "Lainnya")
        count[province] += 1
        pay_of[province] += [salary] if salary is not None else []
    got = {r.province: (r.postings, r.median_salary) for r in places.province_report(stored).collect()}
    assert got == {p: (n, median(pay_of[p]) if pay_of[p] else None) for p, n in count.items()}
