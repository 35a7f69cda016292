"""Market views over a few made-up cleaned postings, with hand-worked results."""

from __future__ import annotations

import pytest

from lokerlens.operators import market as M
from lokerlens.schemas import CLEANED_SCHEMA


def cleaned(spark, rows):
    base = dict.fromkeys(CLEANED_SCHEMA.names) | {"source_platform": "Glints", "education_min": "Unknown",
                                                  "experience_group": "Unknown"}
    return spark.createDataFrame([tuple((base | {"seq": i} | r).values()) for i, r in enumerate(rows)], CLEANED_SCHEMA)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_skill_pairs(spark):
    rows = [{"job_requirements": "SQL, Python, sql"}, {"job_requirements": "python | Excel"}, {"job_requirements": "SQL"}, {}]
    assert found(M.skill_cooccurrence(cleaned(spark, rows))) == [("excel", "python", 1, 1, 2), ("python", "sql", 1, 2, 2)]


def test_lexicon_gaps(spark):
    rows = [{"job_requirements": "C++,  power \t BI , Microsoft Excel,c++,,"}, {"job_requirements": "UI/UX|POWER BI|Node.js"},
            {"job_requirements": "Perakitan", "source_platform": "LinkedIn"}, {}]
    assert found(M.skill_lexicon_gaps(cleaned(spark, rows))) == [("c++", 1), ("power bi", 2), ("ui/ux", 1)]


def test_salary_by_company_size(spark):
    rows = ([{"company_name": "A", "salary_avg_numeric": v} for v in (1.0, 1.0, 4.0, None)]
            + [{"company_name": "B", "salary_avg_numeric": 9.0}, {"company_name": "C"}, {"salary_avg_numeric": 5.0},
               {"company_name": "D", "salary_avg_numeric": 10.0}, {"company_name": "a"}, {"company_name": "a"}])
    assert found(M.salary_by_company_size(cleaned(spark, rows))) == [("1", 2, 10.0, 10.0, 2), ("2-9", 1, 2.0, 1.0, 3)]


def test_title_normalisation(spark):
    titles = ["Backend Developer (Node.js)", " BACKEND  developer", "UI/UX Designer", "C++ (a [b {c}] d) Dev", "C# Dev )",
              "(remote)", "--", None, "Café (", "UI/UX Designer"]
    result = found(M.title_normalisation(cleaned(spark, [{"job_title": t} for t in titles])))
    assert result == [("", 2, 2), ("backend developer", 2, 2), ("c# dev", 1, 1), ("c++ dev", 1, 1), ("café", 1, 1),
                      ("ui ux designer", 2, 1)]


def test_salary_estimates_follow_the_one_input_that_decides(spark):
    pay = {"Fresh Graduate": 4e6, "Junior": 6e6, "Mid": 9e6, "Senior": 3e7}
    groups = list(pay)
    rows = [{"experience_group": groups[i % 4], "location": ["Bandung", "Medan", None][i % 3],
             "salary_avg_numeric": None if i % 7 == 0 else pay[groups[i % 4]]} for i in range(600)]
    estimates = M.salary_estimate(M.salary_features(cleaned(spark, rows))).collect()
    assert len(estimates) == 600
    for r in estimates:
        assert r.salary_estimate == pytest.approx(pay[groups[r.seq % 4]], rel=0.1)


@pytest.mark.parametrize("salaries, expected", [
    ([5.0, None], [None, None]), ([4.0, 8.0, None], [8.0, 4.0, 6.0]), ([3.0, 3.0], [3.0, 3.0])])
def test_salary_estimates_from_few_salaries(spark, salaries, expected):
    rows = cleaned(spark, [{"salary_avg_numeric": s} for s in salaries])
    assert [r.salary_estimate for r in M.salary_estimate(M.salary_features(rows)).orderBy("seq").collect()] == expected


def test_near_identical_titles_are_the_same_job(spark):
    from lokerlens.operators.extras import cross_platform_duplicates
    post = lambda title, board="Glints", **other: {"job_title": title, "company_name": "PT Maju", "source_platform": board,
                                                   "location": "Bandung", "posted_date": "2025-03-01"} | other
    rows = [post("Backend Developer"), post("Backend Devloper", "LinkedIn"), post("Backend Developer Junior", "Karir.com"),
            post("Frontend Developer", "LinkedIn"), post("Backend Developer", company_name="PT Lain"),
            post("Backend Developer", posted_date="2025-06-01"), post("Staff Accounting"), post("Staff Marketing", "LinkedIn")]
    got = {r.seq: r.cluster_id for r in cross_platform_duplicates(cleaned(spark, rows)).collect()}
    assert got[0] == got[1] == got[2] and len(set(got.values())) == 6


def test_similar_titles_by_all_pairs(spark):
    from itertools import combinations
    from lokerlens.operators.titles import similar_pairs
    titles = [f"{a} {b}{c}" for a in ("staf", "staff", "admin", "senior admin") for b in ("gudang", "gudan", "pajak", "")
              for c in ("", " malam", " 2")]
    grams = lambda t: {w[i:i + 3] for word in t.split() for w in [f"  {word} "] for i in range(len(w) - 2)}
    titles = sorted({" ".join(t.split()) for t in titles})
    expected = {(a, b) for a, b in combinations(titles, 2) if len(grams(a) & grams(b)) >= 0.6 * len(grams(a) | grams(b))}
    rows = spark.createDataFrame([("x", t) for t in titles] + [("y", titles[0])], "block string, title string")
    assert {(r.a, r.b) for r in similar_pairs(rows, 0.6).collect()} == expected
