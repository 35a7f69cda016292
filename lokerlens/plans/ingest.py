"""Extraction jobs over the landing table (``fetches``) of a data folder.

The three board jobs turn landed pages into postings tables and write them;
the other jobs expose each extraction step on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import infer_education as infer_education_expr
from ..functions.labels import infer_salary as infer_salary_expr
from ..functions.labels import relative_date as relative_date_expr
from ..operators import collection as C
from ..operators import glints as G
from ..operators import karir as K
from ..operators import linkedin as L
from ..operators import vacancies as V
from ..operators.dedupe import dedupe_by_id as dedupe_by_id_op
from ..operators.pages import embedded_json as embedded_json_op
from ..schemas import POSTING_FIELDS
from ..session import output_dir
from ..sources.sinks import new_run_id, write_parquet, write_parquet_tables
from ..sources.tables import read_fetches
from ..functions.markup import html_to_text as html_to_text_expr

SITE_POSTINGS_SCHEMA = "url string, ordinal int, " + ", ".join(f"{c} string" for c in POSTING_FIELDS)


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_fetches(spark, folder)


def _write(df: DataFrame, path: str) -> DataFrame:
    return write_parquet(df, path)


def _new_table(spark: SparkSession, table: str, out_path: str | None) -> str:
    """``out_path``, or a new version folder of ``table`` under the output
    folder; earlier versions are kept and superseded, not replaced."""
    return out_path or f"{output_dir(spark)}/{table}/{new_run_id()}"


# Shared steps -------------------------------------------------------------------

def embedded_json(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded JSON payloads of every landed page, in page order."""
    return embedded_json_op(_fetches(spark, folder)).select("fetch_seq", "payload_index", "payload")


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Karir.com posting pages as plain text with line breaks kept."""
    f = _fetches(spark, folder).filter((F.col("source") == "karir") & (F.col("kind") == "detail"))
    return f.select("fetch_seq", html_to_text_expr(F.col("body")).alias("text"))


# Glints -----------------------------------------------------------------------------

def glints_listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """One posting row per job listed on Glints listing pages."""
    return G.listing_items(_fetches(spark, folder))


def glints_responsibilities(spark: SparkSession, folder: str) -> DataFrame:
    """Responsibilities section of each Glints detail page."""
    return G.responsibilities(_fetches(spark, folder))


def glints_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Requirements section of each Glints detail page."""
    return G.requirements(_fetches(spark, folder))


def dedupe_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """First Glints listing item per job id across listing pages."""
    items = G.listing_items(_fetches(spark, folder))
    return dedupe_by_id_op(items).select("job_id", "fetch_seq", "position")


def attach_responsibilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each Glints listing item with its detail page's responsibilities."""
    fetches = _fetches(spark, folder)
    items = G.listing_items(fetches)
    resp = G.responsibilities(G.ok_details(fetches))
    return G.attach_responsibilities(items, resp).select(
        "fetch_seq", "position", "job_id", "job_responsibilities")


def experience_label(spark: SparkSession, folder: str) -> DataFrame:
    """Experience label of each Glints listing item."""
    return G.listing_items(_fetches(spark, folder)).select("fetch_seq", "position",
                                                            "experience_level")


def glints_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Glints postings from landed pages, written to a new folder (``out_path``
    or a new version of the Glints postings table)."""
    out_path = _new_table(spark, "glints_postings", out_path)
    return _write(G.glints_postings(_fetches(spark, folder)), out_path)


# Karir.com ---------------------------------------------------------------------------

def api_items(spark: SparkSession, folder: str) -> DataFrame:
    """Karir.com API items of accepted responses, and rejected responses with a reason."""
    return K.api_items(_fetches(spark, folder)).select("fetch_seq", "position", "item",
                                                       "reject_reason")


def karir_item_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Karir.com API items mapped to postings by key alias."""
    return K.api_postings(_fetches(spark, folder)).select(
        "fetch_seq", "position", *POSTING_FIELDS, "job_url")


def min_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum experience resolved for each Karir.com API item."""
    return K.api_postings(_fetches(spark, folder)).select("fetch_seq", "position",
                                                          "min_experience")


def karir_api_ingest(spark: SparkSession, folder: str, out_path: str | None = None,
                     rejected_path: str | None = None) -> DataFrame:
    """Karir.com postings from API responses, written to a new folder;
    rejected responses go to a table of their own with their reason."""
    rejected_path = _new_table(spark, "karir_rejected_responses", rejected_path)
    out_path = _new_table(spark, "karir_postings", out_path)
    fetches = _fetches(spark, folder)
    rejected = K.api_items(fetches).filter(F.col("reject_reason").isNotNull())
    stored = write_parquet_tables({
        rejected_path: rejected.select("fetch_seq", "url", "reject_reason"),
        out_path: K.karir_postings(fetches).withColumn("url", F.lit(None).cast("string"))})
    return stored[out_path].drop("url")


def sitemap_urls(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Distinct canonical posting URLs of Karir.com sitemaps, first-seen order."""
    return K.sitemap_urls(_fetches(spark, folder), target)


def json_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON object nested in Karir.com posting pages, in pre-order."""
    return K.json_objects(_fetches(spark, folder))


def karir_site_table(spark: SparkSession, postings: DataFrame, out_path: str | None = None) -> DataFrame:
    """Postings of the site written as the current Karir.com table. It has the
    columns that postings of the API have; only those of the site fill ``url``."""
    rows = postings.select("fetch_seq", F.col("ordinal").alias("position"), *POSTING_FIELDS, "url")
    return _write(rows, _new_table(spark, "karir_postings", out_path))


def karir_site_ingest(spark: SparkSession, folder: str, keyword: str = "",
                      target: int | None = None, out_path: str | None = None,
                      use_api: bool = False) -> DataFrame:
    """Karir.com postings from sitemaps and posting pages, written to a new
    folder. With ``use_api`` they are the fallback of the API: the result is
    empty where the API yields any posting."""
    fetches = _fetches(spark, folder)
    if use_api and not K.api_postings(fetches).isEmpty():
        return spark.createDataFrame([], SITE_POSTINGS_SCHEMA)
    stored = karir_site_table(spark, K.site_postings(fetches, keyword, target), out_path)
    return stored.select("url", F.col("position").alias("ordinal"), *POSTING_FIELDS)


# LinkedIn ----------------------------------------------------------------------------

def linkedin_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per LinkedIn search-result card."""
    return L.cards(_fetches(spark, folder)).drop("fetched_on")


def jsonld_postings(spark: SparkSession, folder: str) -> DataFrame:
    """First JobPosting JSON-LD payload of each LinkedIn detail page."""
    return L.jsonld_postings(_fetches(spark, folder))


def linkedin_details(spark: SparkSession, folder: str) -> DataFrame:
    """Posting attributes read from LinkedIn detail pages."""
    return L.details(_fetches(spark, folder))


def split_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement and responsibility lists split from LinkedIn descriptions."""
    return L.details(_fetches(spark, folder)).select("fetch_seq", "job_requirements",
                                                     "job_responsibilities")


def merge_card_detail(spark: SparkSession, folder: str) -> DataFrame:
    """LinkedIn cards with their detail-page fields overlaid."""
    fetches = _fetches(spark, folder)
    return L.merge_card_detail(L.cards(fetches), L.details(fetches))


def relative_date(spark: SparkSession, folder: str) -> DataFrame:
    """Posting dates of LinkedIn cards counted back from the fetch day."""
    c = L.cards(_fetches(spark, folder))
    return c.select("fetch_seq", "position",
                    relative_date_expr(F.col("date_raw"), F.col("fetched_on")).alias("posted_date"))


def infer_education(spark: SparkSession, folder: str) -> DataFrame:
    """Education levels mentioned in each LinkedIn description."""
    d = L.descriptions(_fetches(spark, folder))
    return d.select("fetch_seq", infer_education_expr(F.col("desc_text")).alias("education_req"))


def infer_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Rupiah amounts found in each LinkedIn description."""
    d = L.descriptions(_fetches(spark, folder))
    return d.select("fetch_seq", infer_salary_expr(F.col("desc_text")).alias("salary_range"))


def linkedin_ingest(spark: SparkSession, folder: str, min_filled: int = 8,
                    out_path: str | None = None) -> DataFrame:
    """LinkedIn postings from landed pages, written to a new folder."""
    out_path = _new_table(spark, "linkedin_postings", out_path)
    return _write(L.linkedin_postings(_fetches(spark, folder), min_filled), out_path)


# Health of the collection --------------------------------------------------------------

def _boards(fetches: DataFrame) -> list[DataFrame]:
    """All three boards' postings, sparsely filled LinkedIn ones included."""
    return [G.glints_postings(fetches), L.linkedin_postings(fetches, 0), K.karir_postings(fetches)]


def detail_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Known postings whose detail page still has to be fetched."""
    return C.detail_backlog(_fetches(spark, folder))


def collection_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, failures and postings per board and day."""
    fetches = _fetches(spark, folder)
    return C.collection_yield(fetches, _boards(fetches))


def posting_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the postings of each board when their page was fetched."""
    fetches = _fetches(spark, folder)
    return C.posting_freshness(fetches, _boards(fetches))


def unreadable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Successful fetches whose page can't be read, to be fetched again."""
    return C.unreadable_pages(_fetches(spark, folder))


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each posting that repeated crawls have seen."""
    return V.posting_history(V.sightings(_fetches(spark, folder)))


# Per-field views over both item kinds -------------------------------------------------

def _item_field(spark: SparkSession, folder: str, field: str, kinds=("glints", "karir")) -> DataFrame:
    """One field of Glints listing items and Karir.com API items, one row per item."""
    fetches = _fetches(spark, folder)
    parts = []
    if "glints" in kinds:
        parts.append(G.listing_items(fetches).select("fetch_seq", "position", field))
    if "karir" in kinds:
        parts.append(K.api_postings(fetches).select("fetch_seq", "position", field))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

def normalize_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location of Glints (hierarchy) and Karir.com (free text) items."""
    return _item_field(spark, folder, "location")


def salary_label(spark: SparkSession, folder: str) -> DataFrame:
    """Salary label of Glints and Karir.com items."""
    return _item_field(spark, folder, "salary_range")


def absolute_date(spark: SparkSession, folder: str) -> DataFrame:
    """Posting date of Glints and Karir.com items, as written."""
    return _item_field(spark, folder, "posted_date")


def posting_url(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute posting URL of Glints and Karir.com items."""
    return _item_field(spark, folder, "job_url")

