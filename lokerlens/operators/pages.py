"""Embedded JSON payloads of landed HTML pages.

Script elements are found with a regex and their JSON is validated with
``try_parse_json``, all inside one projection; invalid payloads are skipped
without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

# Comments match first, so that scripts inside them are passed over.
SCRIPT_ELEMENT = r"(?is)<!--.*?-->|<script\b([^>]*)>(.*?)</script\s*>"
NEXT_DATA_ATTR = r"""(?i)(?:^|\s)id\s*=\s*(["']?)__NEXT_DATA__\1(?:\s|/|$)"""
JSON_LD_ATTR = r"""(?i)(?:^|\s)type\s*=\s*(["']?)application/ld\+json\1(?:\s|/|$)"""


def json_kind(text: Column) -> Column:
    """'OBJECT', 'ARRAY', another variant type name, or '' if not JSON.

    Spark's parser ignores what follows the first value, so the text is read as
    the only element of an array: further text then makes it invalid or longer.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    kind = F.regexp_extract(F.schema_of_variant(F.try_element_at(alone, F.lit(1))), r"^[A-Z]+", 0)
    return F.when(F.size(alone) == 1, F.coalesce(kind, F.lit(""))).otherwise(F.lit(""))


def _ld_payloads(text: Column) -> Column:
    kind = json_kind(text)
    elements = F.from_json(text, "array<string>")
    objects = F.filter(elements, lambda e: json_kind(e) == "OBJECT")
    return (F.when(kind == "OBJECT", F.array(text))
            .when(kind == "ARRAY", F.coalesce(objects, F.array().cast("array<string>")))
            .otherwise(F.array().cast("array<string>")))


def with_payloads(fetches: DataFrame, keep: list[str]) -> DataFrame:
    """fetch_seq, the ``keep`` columns and ``_payloads``, the JSON payloads of
    each page in page order; null for a page without a body."""
    pages = fetches.select("fetch_seq", *keep,
                           F.regexp_extract_all("body", F.lit(SCRIPT_ELEMENT), 1).alias("_attrs"),
                           F.regexp_extract_all("body", F.lit(SCRIPT_ELEMENT), 2).alias("_texts"))
    scripts = F.transform("_attrs", lambda a, i: F.struct(
        a.alias("attrs"), strip_ws(F.col("_texts")[i]).alias("text")))
    pages = pages.withColumn("_scripts", scripts)
    next_text = F.try_element_at(F.filter("_scripts", lambda s: s["attrs"].rlike(NEXT_DATA_ATTR)),
                                 F.lit(1))["text"]
    next_part = F.when(json_kind(next_text) == "OBJECT",
                       F.array(F.struct(next_text.alias("payload"),
                                        F.lit("next_data").alias("origin"))))
    ld = F.filter("_scripts", lambda s: s["attrs"].rlike(JSON_LD_ATTR))
    ld_parts = F.flatten(F.transform(ld, lambda s: F.transform(
        _ld_payloads(s["text"]),
        lambda p: F.struct(p.alias("payload"), F.lit("json_ld").alias("origin")))))
    empty = F.array().cast("array<struct<payload:string,origin:string>>")
    payloads = F.concat(F.coalesce(next_part, empty), F.coalesce(ld_parts, empty))
    return pages.select("fetch_seq", *keep, F.when(F.col("_attrs").isNotNull(), payloads).alias("_payloads"))


def embedded_json(fetches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per embedded JSON payload of each page, in page order.

    The first ``__NEXT_DATA__`` script comes first when its content is a JSON
    object; then every ``application/ld+json`` script, an array giving one
    payload per object element. Columns: fetch_seq, payload_index, payload,
    origin ('next_data' or 'json_ld') and the ``keep`` columns.
    """
    keep = keep or []
    return (with_payloads(fetches, keep)
            .select("fetch_seq", *keep, F.posexplode("_payloads").alias("payload_index", "_p"))
            .select("fetch_seq", F.col("payload_index").cast("int"), F.col("_p.payload").alias("payload"),
                    F.col("_p.origin").alias("origin"), *keep))


def next_data(body) -> Column:
    """The page's first __NEXT_DATA__ script content if it is a JSON object,
    else null; a per-row expression, so no explode or join is needed."""
    attrs = F.regexp_extract_all(body, F.lit(SCRIPT_ELEMENT), 1)
    texts = F.regexp_extract_all(body, F.lit(SCRIPT_ELEMENT), 2)
    i = F.array_position(F.transform(attrs, lambda a: a.rlike(NEXT_DATA_ATTR)), F.lit(True))
    text = strip_ws(F.try_element_at(texts, i.cast("int")))
    return F.when((i > 0) & (json_kind(text) == "OBJECT"), text)


def fetches_of(fetches: DataFrame, source: str, kind: str | None = None,
               ok_only: bool = True) -> DataFrame:
    """Fetches of one source (and kind), optionally only those below 400."""
    cond = F.col("source") == source
    if kind:
        cond = cond & (F.col("kind") == kind)
    if ok_only:
        cond = cond & (F.col("status") < 400)
    return fetches.filter(cond)


def last_path_segment(url: Column) -> Column:
    """The last non-empty segment of a URL's path."""
    path = F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    return F.try_element_at(parts, F.lit(-1))
