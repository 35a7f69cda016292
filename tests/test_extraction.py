"""Extraction from landed pages, on small made-up fetches.

Every page, host, company and posting below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lokerlens.operators import glints as G
from lokerlens.operators.pages import embedded_json
from lokerlens.schemas import FETCHES_SCHEMA

DAY = dt.date(2026, 3, 4)


def next_data(obj) -> str:
    return ('<html><body><script id="__NEXT_DATA__" type="application/json">'
            + json.dumps(obj) + "</script></body></html>")


def fetches(spark, rows):
    full = [(seq, src, kind, url, status, body, DAY) for seq, src, kind, url, status, body in rows]
    return spark.createDataFrame(full, FETCHES_SCHEMA)


def glints_item(job_id, title, **extra):
    item = {"id": job_id, "title": title, "type": "FULL_TIME", "educationLevel": "BACHELOR_DEGREE",
            "updatedAt": "2026-03-03T01:00:00+07:00", "minYearsOfExperience": 0,
            "maxYearsOfExperience": 1, "company": {"name": "PT Contoh Satu"},
            "location": {"formattedName": "Kebayoran Baru", "parents": [
                {"level": 3, "formattedName": "Jakarta Selatan"},
                {"level": 2, "formattedName": "DKI Jakarta"},
                {"level": 1, "formattedName": "Indonesia"}]},
            "salaries": [{"salaryType": "BONUS", "minAmount": 1, "maxAmount": 2},
                         {"salaryType": "BASIC", "minAmount": 5000000, "maxAmount": 7000000.9}],
            "skills": [{"skill": {"name": "SQL"}}, {"skill": {"name": "Excel"}},
                       {"skill": {"name": "SQL"}}, {"skill": {"name": ""}}]}
    item.update(extra)
    return item


def listing_page(items):
    return next_data({"props": {"pageProps": {"initialJobs": {"jobsInPage": items}}}})


def detail_page(job_id, blocks):
    desc = json.dumps({"blocks": [{"text": b} for b in blocks]})
    return next_data({"props": {"apolloCache": {f"Job:{job_id}": {"descriptionJsonString": desc}}}})


@pytest.fixture(scope="module")
def glints_fetches(spark):
    base = "https://gl.example.test/id/opportunities/jobs/"
    return fetches(spark, [
        (1, "glints", "listing", base + "explore?page=1", 200, listing_page([
            glints_item("a1", "Data Analyst"),
            glints_item("  ", "No Id"),
            glints_item("a2", "  Staff Admin  ", type="PART_TIME", minYearsOfExperience=None,
                        maxYearsOfExperience=3, salaries=[], location=None, updatedAt="2026-02-30"),
        ])),
        (2, "glints", "listing", base + "explore?page=2", 200, listing_page([
            glints_item("a1", "Data Analyst (again)"),
            glints_item("a3", "DATA ANALYST", company={"name": "pt contoh satu"}),
        ])),
        (3, "glints", "listing", base + "explore?page=3", 200,
         '<script id="__NEXT_DATA__" type="application/json">{"props": {"pageP'),
        (4, "glints", "detail", base + "data-analyst/a1", 200, detail_page("a1", [
            "Tentang kami", "Tanggung Jawab:", "•  Membuat   laporan", "2. Analisis data",
            "Kualifikasi:", "Tidak ikut"])),
        (5, "glints", "detail", base + "data-analyst/a1", 200, detail_page("a1", ["Job Description", "Lain"])),
        (6, "glints", "detail", base + "staff-admin/a2", 503, detail_page("a2", ["Jobdesc", "Tidak"])),
    ])


def test_glints_listing_items(glints_fetches):
    rows = {(r.fetch_seq, r.position): r for r in G.listing_items(glints_fetches).collect()}
    assert sorted(rows) == [(1, 0), (1, 2), (2, 0), (2, 1)]
    a1 = rows[(1, 0)]
    assert a1.job_id == "a1" and a1.job_title == "Data Analyst"
    assert a1.location == "Kebayoran Baru, Jakarta Selatan, DKI Jakarta"
    assert a1.job_type == "Full Time" and a1.education_req == "Bachelor Degree"
    assert a1.experience_level == "0-1 tahun"
    assert a1.salary_range == "Rp 5.000.000 - Rp 7.000.000"
    assert a1.job_requirements == "SQL, Excel"
    assert a1.posted_date == "2026-03-03"
    assert a1.job_url == "https://gl.jobs.test/id/opportunities/jobs/data-analyst/a1"
    a2 = rows[(1, 2)]
    assert a2.job_title == "Staff Admin" and a2.location == "" and a2.salary_range == ""
    assert a2.experience_level == "<= 3 tahun" and a2.posted_date == "" and a2.job_type == "Part Time"


def test_glints_responsibilities(glints_fetches):
    got = {r.fetch_seq: r.job_responsibilities for r in G.responsibilities(glints_fetches).collect()}
    assert got[4] == "Membuat laporan | Analisis data"
    assert got[5] == "Lain"
    assert got[6] == "Tidak"


def test_glints_postings(glints_fetches):
    got = {(r.fetch_seq, r.position): r for r in G.glints_postings(glints_fetches).collect()}
    # a1 is kept from page 1; a3 differs from a1 only in title and company case -> same key.
    assert sorted(got) == [(1, 0), (1, 2)]
    assert got[(1, 0)].job_responsibilities == "Membuat laporan | Analisis data"
    # The only detail of a2 failed with 503, so its responsibilities stay empty.
    assert got[(1, 2)].job_responsibilities == ""
    assert all(v is not None for r in got.values() for v in r)


def api_body(items, **envelope):
    body = {"code": 200, "message": "OK", "error": "", "data": {"opportunities": items}}
    body.update(envelope)
    return json.dumps(body)


@pytest.fixture(scope="module")
def karir_fetches(spark):
    api = "https://api.kr.example.test/v2/opportunities"
    items = [
        {"job_position": " Admin Gudang ", "company": {"name": "PT Contoh Dua"},
         "branch_location_names": ["Surabaya", " Surabaya ", "Tegalsari"], "min_experience": 0,
         "min_years_of_experience": 2, "max_years_of_experience": 5,
         "degree_name": ["S1", "D3", "S1"], "salary_lower": "6200000", "salary_upper": None,
         "requirements": ["Minimal pengalaman 3 tahun", "Excel"], "job_desc": "<p>A</p><p>a</p><p>B</p>",
         "updated_at": "2026-03-01T10:00:00Z", "opportunities_link": "/opportunities/9"},
        {"data": {"title": "Kasir", "min_experience": "0", "salary_lower": 3000000,
                  "salary_upper": 3000000.7, "location": "Cikokol<br>Tangerang\nBanten", "id": 10}},
        {"title": "Tanpa Sinyal", "company_name": "PT Contoh Tiga"},
        {"headline": "Barista", "min_experience": 2.9, "posted_at": "2026-02-30", "job_type": "Kontrak"},
        {"job_position": "", "title": "", "updated_at": "2026-03-01"},
        "not an object",
    ]
    return fetches(spark, [
        (10, "karir", "api", api + "?page=1", 200, api_body(items)),
        (11, "karir", "api", api + "?page=2", 500, None),
        (12, "karir", "api", api + "?page=3", 200, api_body([], code=401, error="token expired")),
        (13, "karir", "api", api + "?page=4", 200, "<html>oops</html>"),
        (14, "karir", "api", api + "?page=5", 200, json.dumps({"code": "200", "data": None})),
        (15, "karir", "api", api + "?page=6", 200, json.dumps({"data": {"opportunities": None}})),
        (16, "karir", "api", api + "?page=7", 200, json.dumps({"data": {"opportunities": {"x": 1}}})),
        (17, "karir", "api", api + "?page=8", 200, json.dumps({"error": "", "data": {"opportunities": []}})),
    ])


def test_embedded_json_order_and_invalid(spark):
    body = ('<script type="application/ld+json">[{"@type": "A"}, 3, {"@type": "B"}]</script>'
            '<script id="__NEXT_DATA__">{"n": 1}</script>'
            '<script type="application/ld+json">{bad json</script>'
            '<script type="application/ld+json"> {"@type": "C"} </script>')
    df = fetches(spark, [(40, "karir", "detail", "https://kr.example.test/p", 200, body),
                         (41, "karir", "detail", "https://kr.example.test/q", 200, "<p>none</p>")])
    got = [(r.payload_index, json.loads(r.payload)) for r in
           embedded_json(df).orderBy("fetch_seq", "payload_index").collect()]
    assert got == [(0, {"n": 1}), (1, {"@type": "A"}), (2, {"@type": "B"}), (3, {"@type": "C"})]


LISTING = """<ul class="jobs-search__results-list">
<li><div class="base-card"><a class="base-card__full-link" href="/jobs/view/1?a=1&amp;b=2"></a>
<h3 class="base-search-card__title">  Data
  Analyst </h3><h4 class="base-search-card__subtitle"><a class="hidden-nested-link">PT Contoh Empat</a></h4>
<span class="job-search-card__location">Jakarta Selatan, DKI Jakarta</span>
<time datetime="">2 minggu lalu</time></div></li>
<li><div class="base-card"><h3 class="base-search-card__title">Kasir</h3>
<time datetime="2026-03-01">Baru saja</time><a class="base-card__full-link" href="https://li.jobs.test/jobs/view/2"></a></div></li>
<li><div class="base-card"><span>Tanpa judul</span></div></li>
</ul>"""

DETAIL = """<html><head><script type="application/ld+json">{"@type": ["JobPosting"],
"employmentType": "FULL_TIME", "datePosted": "2026-02-20T08:00:00Z",
"hiringOrganization": {"name": " PT  Contoh Lima "},
"baseSalary": {"value": {"minValue": 5000000, "maxValue": 7000000.0}},
"description": "&lt;p&gt;ignored&lt;/p&gt;"}</script></head><body>
<div class="show-more-less-html__markup"><p>Kami mencari S1.</p><p><strong>Kualifikasi:</strong></p>
<ul><li>&bull; Menguasai Excel</li><li>Good communication</li><li>Pengalaman 2 tahun di bidang sales</li></ul>
<p>Tanggung Jawab</p><ul><li>Membuat laporan harian untuk tim.</li><li>&bull; menguasai excel</li></ul></div>
<ul><li class="description__job-criteria-item"><h3>Seniority level</h3><span class="description__job-criteria-text">Entry level</span></li>
<li class="description__job-criteria-item"><h3>Employment type</h3><span class="description__job-criteria-text">Contract</span></li>
<li class="description__job-criteria-item"><h3>Employment type</h3><span class="description__job-criteria-text"> </span></li></ul>
</body></html>"""


@pytest.fixture(scope="module")
def linkedin_fetches(spark):
    return fetches(spark, [
        (50, "linkedin", "listing", "https://li.jobs.test/jobs/search?start=0", 200, LISTING),
        (51, "linkedin", "detail", "https://li.jobs.test/jobs/view/1?a=1&b=2", 200, DETAIL),
        (52, "linkedin", "detail", "https://li.jobs.test/jobs/view/1?a=1&b=2", 200, "<html></html>"),
    ])
