"""Statistical queries against exact computations on the collected rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lokerlens import presets
from lokerlens.operators import extras
from lokerlens.operators.clean import clean
from lokerlens.operators.skills import with_family_flags
from lokerlens.sources.tables import read_all_postings


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return clean(read_all_postings(spark, sf001)).cache()


def test_regression_matches_least_squares(cleaned):
    fams = presets.SALARY_FAMILIES
    rows = (with_family_flags(cleaned.filter("salary_avg_numeric IS NOT NULL"), fams)
            .select("salary_avg_numeric", *[f"_flag{i}" for i in range(len(fams))]).collect())
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0] + [float(v) for v in r[1:]] for r in rows])
    keep = [0] + [j for j in range(1, x.shape[1]) if 0 < x[:, j].sum() < len(rows)]
    beta, *_ = np.linalg.lstsq(x[:, keep], y, rcond=None)
    want = {(["intercept"] + [n for n, _ in fams])[j]: b for j, b in zip(keep, beta)}
    got = {r.term: r for r in extras.skill_salary_regression(cleaned).collect()}
    assert set(got) == {"intercept", *[n for n, _ in fams]}
    for term, r in got.items():
        assert r.n_rows == len(rows)
        if term in want:
            assert r.coefficient == pytest.approx(want[term], rel=1e-6, abs=1e-3)
        else:
            assert r.coefficient is None
    fitted = x[:, keep] @ np.array([got[t].coefficient for t in
                                    [(["intercept"] + [n for n, _ in fams])[j] for j in keep]])
    assert fitted.mean() == pytest.approx(y.mean(), rel=1e-9)


def test_quantiles_within_rank_tolerance(cleaned):
    values = {}
    for r in cleaned.filter("salary_avg_numeric IS NOT NULL").select(
            "experience_group", "salary_avg_numeric").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in extras.approx_salary_quantiles(cleaned).collect():
        vals = sorted(values[r.experience_group])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        target = math.ceil(r.p * n)
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_distinct_companies_within_error(cleaned):
    exact = {}
    for r in cleaned.filter("company_name IS NOT NULL").select("source_platform", "company_name").collect():
        exact.setdefault(r[0], set()).add(r[1].lower())
    got = {r.source_platform: r.distinct_companies for r in extras.approx_distinct_companies(cleaned).collect()}
    assert set(got) == set(exact)
    for platform, names in exact.items():
        assert abs(got[platform] - len(names)) <= 0.1 * len(names)


def test_cross_platform_clusters_are_transitive(spark):
    from lokerlens.schemas import POSTINGS_SCHEMA
    from lokerlens.sources.tables import union_tagged
    # Made-up postings: a-b are 5 days apart and b-c 6 days, so a, b, c form
    # one chain across three boards; d is 30 days later and stands alone.
    def row(seq, title, company, date, platform):
        return (seq, title, company, "Jakarta Selatan", None, None, None, None, None, None, date, platform)
    g = [row(1, "Data Analyst", "PT Maju", "2025-01-01", "Glints"),
         row(2, "Data Analyst", "PT Maju", "2025-02-10", "Glints")]
    li = [row(1, "data analyst ", "PT MAJU Tbk", "2025-01-06", "LinkedIn")]
    k = [row(1, "Data-Analyst", "CV Maju", "2025-01-12", "Karir.com")]
    df = union_tagged([("glints_postings", spark.createDataFrame(g, POSTINGS_SCHEMA)),
                       ("linkedin_postings", spark.createDataFrame(li, POSTINGS_SCHEMA)),
                       ("karir_postings", spark.createDataFrame(k, POSTINGS_SCHEMA))])
    got = {(r.source_platform, r.seq): r for r in extras.cross_platform_duplicates(clean(df)).collect()}
    chain = {got[("Glints", 1)].cluster_id, got[("LinkedIn", 1)].cluster_id, got[("Karir.com", 1)].cluster_id}
    assert len(chain) == 1 and got[("Glints", 1)].cluster_size == 3 and got[("Glints", 1)].cross_board
    assert got[("Glints", 2)].cluster_id not in chain and not got[("Glints", 2)].cross_board


def test_cross_platform_links_need_a_company_and_a_place(spark):
    # Made-up postings, the same on two boards but for the fields named here.
    pairs = [("Data Analyst", "Data Analysts", "PT Maju", "Jakarta", "Jakarta", True),
             ("Staff Admin", "Staff Admin", None, "Jakarta", "Jakarta", False),
             ("Kasir", "Kasir", "PT Jaya", "Solo", "Padang", False),
             ("Sopir", "Sopir", "PT Jaya", "Solo", "solo", True)]
    rows = [(board, i, title, company, place, "2025-01-01")
            for i, (a, b, company, here, there, _) in enumerate(pairs)
            for board, title, place in (("Glints", a, here), ("LinkedIn", b, there))]
    df = spark.createDataFrame(rows, "source_platform string, seq long, job_title string, company_name string, "
                                     "location string, posted_date string")
    got = {r.seq: r.cross_board for r in extras.cross_platform_duplicates(df).collect()}
    assert got == {i: p[-1] for i, p in enumerate(pairs)}
