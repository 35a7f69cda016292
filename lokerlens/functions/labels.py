"""Field formatting: salary and experience labels, dates, slugs and the
education and salary guesses made from description text. All JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, collapse_ws, strip_ws


def title_enum(c) -> Column:
    """FULL_TIME -> Full Time: underscores to spaces, words capitalised;
    null or '' gives ''."""
    c = col_of(c)
    return F.coalesce(F.initcap(F.replace(c, F.lit("_"), F.lit(" "))), F.lit(""))


def rupiah(amount: Column) -> Column:
    """'Rp ' and the integer part (truncated toward zero) grouped by '.'."""
    n = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount)).cast("decimal(38,0)")
    return F.concat(F.lit("Rp "), F.replace(F.format_number(n, 0), F.lit(","), F.lit(".")))


def salary_label(lo: Column, hi: Column) -> Column:
    """'Rp a - Rp b'; one bound or equal bounds give one amount, none ''."""
    return (F.when(lo.isNull() & hi.isNull(), F.lit(""))
            .when(lo.isNull(), rupiah(hi))
            .when(hi.isNull(), rupiah(lo))
            .when(lo == hi, rupiah(lo))
            .otherwise(F.concat(rupiah(lo), F.lit(" - "), rupiah(hi))))


def number_text_equal(a: Column, b: Column) -> Column:
    """Two JSON number texts denote the same number."""
    na, nb = a.try_cast("double"), b.try_cast("double")
    return F.when(na.isNotNull() & nb.isNotNull(), na == nb).otherwise(a == b)


def experience_label(a: Column, b: Column) -> Column:
    """Year bounds (as written in the JSON text) to 'a-b tahun', 'a tahun',
    '>= a tahun', '<= b tahun' or ''. Zero is a real bound."""
    return (F.when(a.isNull() & b.isNull(), F.lit(""))
            .when(a.isNull(), F.concat(F.lit("<= "), b, F.lit(" tahun")))
            .when(b.isNull(), F.concat(F.lit(">= "), a, F.lit(" tahun")))
            .when(number_text_equal(a, b), F.concat(a, F.lit(" tahun")))
            .otherwise(F.concat(a, F.lit("-"), b, F.lit(" tahun"))))


# An ISO 8601 calendar date, with or without dashes, optionally followed by a time (hours, minutes,
# seconds and a fraction, each optional after the hour) and a UTC offset.
ISO_DATETIME = (r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
                r"(?:[T ](?:[01][0-9]|2[0-3])(?::?[0-5][0-9](?::?[0-5][0-9](?:[.,][0-9]+)?)?)?"
                r"(?:[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9](?::?[0-5][0-9](?:\.[0-9]+)?)?)?)?)?$")


def absolute_date(c) -> Column:
    """The calendar date written in an ISO timestamp, with no zone
    conversion; anything else (including impossible dates) gives ''."""
    c = col_of(c)
    t = F.replace(c, F.lit("Z"), F.lit("+00:00"))
    day = F.replace(F.regexp_extract(t, ISO_DATETIME, 0).substr(1, 10), F.lit("-"), F.lit("")).substr(1, 8)
    parsed = F.try_to_date(day, "yyyyMMdd")
    ok = t.rlike(ISO_DATETIME) & parsed.isNotNull()
    return F.when(ok, F.date_format(parsed, "yyyy-MM-dd")).otherwise(F.lit(""))


RELATIVE_NOW = ["today", "hari ini", "just now", "baru saja"]


def relative_date(text, fetched_on) -> Column:
    """'2 minggu lalu' / '3 days ago' counted back from the fetch day; today
    words give the fetch day; hours, years and ISO dates give ''."""
    t = F.lower(strip_ws(col_of(text)))
    fetched = col_of(fetched_on)
    now = None
    for w in RELATIVE_NOW:
        hit = t.contains(w)
        now = hit if now is None else (now | hit)
    pattern = r"([0-9]+)\s*(day|week|month|hari|minggu|bulan)"
    n = F.regexp_extract(t, pattern, 1).try_cast("int").cast("long")
    unit = F.regexp_extract(t, pattern, 2)
    days = (F.when(unit.isin("day", "hari"), n)
            .when(unit.isin("week", "minggu"), n * 7)
            .when(unit.isin("month", "bulan"), n * 30))
    # Counts that lead out of the calendar give no date.
    near = F.when(days < F.datediff(fetched, F.lit("0001-01-01").cast("date")), days.cast("int"))
    back = F.date_format(F.date_sub(fetched, near), "yyyy-MM-dd")
    return (F.when(t.isNull() | (t == ""), F.lit(""))
            .when(now, F.date_format(fetched, "yyyy-MM-dd"))
            .when(unit != "", F.coalesce(back, F.lit("")))
            .otherwise(F.lit("")))


def slug(c) -> Column:
    """Lower-cased text with runs of other than a-z0-9 as '-', or 'job'."""
    s = F.btrim(F.regexp_replace(F.lower(strip_ws(col_of(c))), "[^a-z0-9]+", "-"), F.lit("-"))
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit("job")).otherwise(s)


# Education words looked for in description text, with their labels, in
# output order.
EDUCATION_WORDS = [("sma", "SMA"), ("smk", "SMK"), ("diploma", "Diploma"), ("d3", "D3"),
                   ("s1", "S1"), ("bachelor", "Bachelor"), ("s2", "S2"), ("master", "Master")]


def infer_education(text) -> Column:
    """Education labels whose word occurs anywhere (no word boundary) in the
    lower-cased text, in fixed order, joined by ', '."""
    t = F.lower(F.coalesce(col_of(text), F.lit("")))
    return F.concat_ws(", ", *[F.when(t.contains(w), F.lit(label)) for w, label in EDUCATION_WORDS])


SALARY_PATTERN = r"(?i)(?:rp|idr)\s?[0-9.,]+(?:\s?[kKmM])?"


def infer_salary(text) -> Column:
    """First two rupiah amounts found in the (whitespace-collapsed) text,
    joined by ' - '; one gives itself, none ''."""
    found = F.regexp_extract_all(F.coalesce(collapse_ws(col_of(text)), F.lit("")),
                                 F.lit(SALARY_PATTERN), 0)
    n = F.size(found)
    return (F.when(n == 0, F.lit(""))
            .when(n == 1, found[0])
            .otherwise(F.concat(found[0], F.lit(" - "), found[1])))
