"""De-duplication and append operators.

"Keep the first row per key" is written as a grouped min over a struct whose
leading fields are the ordering columns. Unlike a row_number window, the
aggregate combines rows on the map side before the shuffle, so a key that
holds a third of the table is reduced in every task instead of landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..schemas import POSTING_FIELDS


def keep_first(df: DataFrame, keys: dict[str, Column] | list[str],
               order: list[str]) -> DataFrame:
    """Keep, per key, the row that is smallest in the order columns.

    ``keys`` are column names or named key expressions; the order columns
    must be unique per row so the kept row is well defined. Output columns
    are those of ``df``, in the same order.
    """
    if isinstance(keys, dict):
        key_exprs = [e.alias(f"_k{i}") for i, e in enumerate(keys.values())]
    else:
        key_exprs = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    rest = [c for c in df.columns if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return (df.groupBy(*key_exprs).agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in df.columns]))


def dedupe_exact(df: DataFrame, fields=POSTING_FIELDS,
                 order=("table_order", "seq")) -> DataFrame:
    """Drop rows equal in every field (null equal to null), keeping the first.

    Rows are grouped by a SHA-256 fingerprint of all fields. So the shuffle
    carries only the fields that are used later, not the text of every one.
    """
    order = list(order)
    extra = [c for c in df.columns if c not in fields and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + extra])).alias("_first")
    # Lengths keep neighbouring values apart, and null differs from empty text.
    sized = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields]
    out = df.groupBy(F.sha2(F.concat(*sized), 256).alias("_fingerprint")).agg(
        first, *[F.any_value(c).alias(c) for c in fields])
    return out.select(*[F.col(f"_first.{c}").alias(c) if c not in fields else F.col(c)
                        for c in df.columns])


def posting_key(df: DataFrame) -> dict[str, Column]:
    """Business key of a posting: exact platform, and trimmed lower-cased
    title, company, location and date with null as ''."""
    def norm(c):
        return F.lower(F.coalesce(strip_ws(c), F.lit("")))
    return {
        "source_platform": F.col("source_platform"),
        "job_title": norm("job_title"),
        "company_name": norm("company_name"),
        "location": norm("location"),
        "posted_date": norm("posted_date"),
    }


def dedupe_postings(df: DataFrame, order=("table_order", "seq")) -> DataFrame:
    """Keep the first posting per platform, title, company, location and date,
    ignoring case and padding. The same job on two platforms stays twice."""
    return keep_first(df, posting_key(df), list(order))


def dedupe_by_id(df: DataFrame, id_col: str = "job_id",
                 order=("fetch_seq", "position")) -> DataFrame:
    """Keep the first row per (trimmed) source id in landing order."""
    return keep_first(df, {id_col: strip_ws(id_col)}, list(order))
