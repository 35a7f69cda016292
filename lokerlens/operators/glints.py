"""Glints: listing pages to postings, detail pages to responsibilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import absolute_date, experience_label, salary_label, slug, title_enum
from ..functions.text import strip_ws
from ..schemas import POSTING_FIELDS
from .dedupe import dedupe_by_id, dedupe_postings
from .pages import embedded_json, fetches_of, json_kind, last_path_segment, next_data

JOB_BASE_URL = "https://gl.jobs.test/id/opportunities/jobs/"

# Every leaf is read as text: numbers keep the form written in the JSON.
LISTING_ITEM_SCHEMA = (
    "struct<id:string,title:string,type:string,educationLevel:string,updatedAt:string,"
    "minYearsOfExperience:string,maxYearsOfExperience:string,company:struct<name:string>,"
    "location:struct<formattedName:string,parents:array<struct<level:string,formattedName:string>>>,"
    "salaries:array<struct<salaryType:string,minAmount:string,maxAmount:string>>,"
    "skills:array<struct<skill:struct<name:string>>>>")
LISTING_PAGE_SCHEMA = ("struct<props:struct<pageProps:struct<initialJobs:"
                       "struct<jobsInPage:array<string>>>>>")

# Section markers that start the responsibilities of a description.
RESPONSIBILITY_MARKERS = ["tanggung jawab", "job description", "jobdesc", "job desk",
                          "deskripsi pekerjaan", "uraian tugas"]
# Section markers that start the requirements.
REQUIREMENT_MARKERS = ["kualifikasi", "persyaratan", "requirement", "qualification", "must have"]


def hierarchy_location(loc: Column) -> Column:
    """Own name, then names of parents at level 2 or 3; blanks and repeats
    dropped; joined by ', '."""
    parents = F.filter(loc["parents"], lambda p: p["level"].try_cast("double").isin(2.0, 3.0))
    names = F.concat(F.array(loc["formattedName"]),
                     F.coalesce(F.transform(parents, lambda p: p["formattedName"]),
                                F.array().cast("array<string>")))
    kept = F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))
    return F.coalesce(F.array_join(kept, ", "), F.lit(""))


def salaries_label(salaries: Column) -> Column:
    """Label of the first BASIC salary entry, else of the first entry."""
    basic = F.filter(salaries, lambda s: s["salaryType"] == "BASIC")
    entry = F.coalesce(F.try_element_at(basic, F.lit(1)), F.try_element_at(salaries, F.lit(1)))
    lo = entry["minAmount"].try_cast("decimal(38,6)")
    hi = entry["maxAmount"].try_cast("decimal(38,6)")
    return F.when(entry.isNull(), F.lit("")).otherwise(salary_label(lo, hi))


def skills_list(skills: Column) -> Column:
    names = F.transform(skills, lambda s: s["skill"]["name"])
    kept = F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != "")))
    return F.coalesce(F.array_join(kept, ", "), F.lit(""))


def listing_items(fetches: DataFrame) -> DataFrame:
    """One posting row per listed job of Glints listing pages (repeats kept).

    Items with a blank id or title are dropped; a page whose embedded JSON
    is invalid gives no rows.
    """
    pages = embedded_json(fetches_of(fetches, "glints", "listing"))
    pages = pages.filter(F.col("origin") == "next_data")
    items = F.from_json("payload", LISTING_PAGE_SCHEMA)["props"]["pageProps"]["initialJobs"]["jobsInPage"]
    rows = pages.select("fetch_seq", F.posexplode(items).alias("position", "_raw"))
    it = F.from_json("_raw", LISTING_ITEM_SCHEMA)
    rows = rows.select("fetch_seq", F.col("position").cast("int"), it.alias("it"))
    job_id = F.coalesce(strip_ws(F.col("it.id")), F.lit(""))
    title = F.coalesce(strip_ws(F.col("it.title")), F.lit(""))
    out = rows.select(
        "fetch_seq", "position",
        job_id.alias("job_id"),
        title.alias("job_title"),
        F.coalesce(F.col("it.company.name"), F.lit("")).alias("company_name"),
        hierarchy_location(F.col("it.location")).alias("location"),
        title_enum(F.col("it.type")).alias("job_type"),
        experience_label(F.col("it.minYearsOfExperience"),
                         F.col("it.maxYearsOfExperience")).alias("experience_level"),
        title_enum(F.col("it.educationLevel")).alias("education_req"),
        F.coalesce(salaries_label(F.col("it.salaries")), F.lit("")).alias("salary_range"),
        skills_list(F.col("it.skills")).alias("job_requirements"),
        F.lit("").alias("job_responsibilities"),
        absolute_date(F.col("it.updatedAt")).alias("posted_date"),
        F.lit("Glints").alias("source_platform"),
        F.concat(F.lit(JOB_BASE_URL), slug(title), F.lit("/"), job_id).alias("job_url"))
    return out.filter((F.col("job_id") != "") & (F.col("job_title") != ""))


DESCRIPTION_SCHEMA = "struct<blocks:array<struct<text:string>>>"


def section_items(texts: Column, markers=RESPONSIBILITY_MARKERS) -> Column:
    """Blocks after a marker block, up to the next block ending in ':'.

    A marker block starts the capture and is dropped; the first non-marker
    block ending in ':' during capture ends it for good. Captured blocks
    have whitespace collapsed and leading bullets and digits stripped.
    """
    init = F.struct(F.lit(False).alias("on"), F.lit(False).alias("done"),
                    F.array().cast("array<string>").alias("items"))

    def step(acc, raw):
        text = F.coalesce(strip_ws(raw), F.lit(""))
        low = F.lower(text)
        is_marker = None
        for m in markers:
            hit = low.contains(m)
            is_marker = hit if is_marker is None else (is_marker | hit)
        cleaned = strip_ws(F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "),
                                            r"(?U)^[\-•\d.)\s]+", ""))
        skip = acc["done"] | (text == "")
        return (F.when(skip, acc)
                .when(is_marker, F.struct(F.lit(True).alias("on"), acc["done"].alias("done"),
                                          acc["items"].alias("items")))
                .when(acc["on"] & low.endswith(":"),
                      F.struct(acc["on"].alias("on"), F.lit(True).alias("done"),
                               acc["items"].alias("items")))
                .when(acc["on"] & (cleaned != ""),
                      F.struct(acc["on"].alias("on"), acc["done"].alias("done"),
                               F.concat(acc["items"], F.array(cleaned)).alias("items")))
                .otherwise(acc))

    return F.array_join(F.aggregate(texts, init, step)["items"], " | ")


def responsibilities(fetches: DataFrame) -> DataFrame:
    """Responsibilities section of each Glints detail page."""
    return section(fetches, RESPONSIBILITY_MARKERS, "job_responsibilities")


def requirements(fetches: DataFrame) -> DataFrame:
    """Requirements section of each Glints detail page."""
    return section(fetches, REQUIREMENT_MARKERS, "job_requirements")


def descriptions(fetches: DataFrame) -> DataFrame:
    """fetch_seq, job_id and ``description`` of each Glints detail page.

    The description is the JSON string at apolloCache['Job:<id>'] of the
    page's __NEXT_DATA__, the id being the URL's last path segment; null where
    it is missing or no JSON object.
    """
    details = fetches.filter((F.col("source") == "glints") & (F.col("kind") == "detail"))
    details = details.select("fetch_seq", F.coalesce(last_path_segment(F.col("url")),
                                                     F.lit("")).alias("job_id"),
                             next_data(F.col("body")).alias("_payload"))
    cache = F.from_json("_payload", "struct<props:struct<apolloCache:map<string,string>>>")
    job = F.try_element_at(cache["props"]["apolloCache"], F.concat(F.lit("Job:"), F.col("job_id")))
    desc = F.from_json(job, "struct<descriptionJsonString:string>")["descriptionJsonString"]
    return details.select("fetch_seq", "job_id", F.when(json_kind(desc) == "OBJECT", desc).alias("description"))


def section(fetches: DataFrame, markers: list[str], name: str) -> DataFrame:
    """The section of each Glints detail page that the markers start, as
    ``name``; a missing or invalid description gives ''."""
    blocks = F.from_json("description", DESCRIPTION_SCHEMA)["blocks"]
    texts = F.transform(blocks, lambda b: b["text"])
    return descriptions(fetches).select("fetch_seq", "job_id",
                          F.coalesce(section_items(texts, markers), F.lit("")).alias(name))


def ok_details(fetches: DataFrame) -> DataFrame:
    """Glints detail fetches below status 400."""
    return fetches.filter((F.col("source") == "glints") & (F.col("kind") == "detail")
                          & (F.col("status") < 400))


def attach_responsibilities(items: DataFrame, resp: DataFrame) -> DataFrame:
    """Left join listing items to detail-page responsibilities on job_id.

    ``resp`` holds the responsibilities of detail pages below status 400;
    they are first reduced to the lowest fetch_seq per job id, so a page
    landed twice cannot multiply rows. Items without one keep ''.
    """
    first = resp.groupBy("job_id").agg(F.min(F.struct("fetch_seq", "job_responsibilities"))
                                       .alias("_f"))
    first = first.select("job_id", F.col("_f.job_responsibilities").alias("_resp"))
    return (items.drop("job_responsibilities").join(first, "job_id", "left")
            .withColumn("job_responsibilities", F.coalesce(F.col("_resp"), F.lit("")))
            .drop("_resp"))


def postings_from(items: DataFrame, resp: DataFrame) -> DataFrame:
    """Listing items, first per job id, with responsibilities attached, then
    first per posting key, in (fetch_seq, position) order."""
    with_resp = attach_responsibilities(dedupe_by_id(items), resp)
    kept = dedupe_postings(with_resp, order=("fetch_seq", "position"))
    return kept.select("fetch_seq", "position", *POSTING_FIELDS)


def glints_postings(fetches: DataFrame) -> DataFrame:
    """Glints postings of landed listing and detail pages."""
    return postings_from(listing_items(fetches), responsibilities(ok_details(fetches)))
