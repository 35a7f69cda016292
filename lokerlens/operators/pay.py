"""True salary amounts: decimal marks and units of thousand and million read as written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of

UNITS = {"k": 1e3, "rb": 1e3, "ribu": 1e3, "m": 1e6, "jt": 1e6, "juta": 1e6}
#: Digits with marks between them, and a unit that no letter or digit follows.
AMOUNT = rf"(?i)([0-9](?:[0-9.,]*[0-9])?)(?:[\s\p{{Z}}]*({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?"


def number(text: Column) -> Column:
    """The last mark separates decimals, unless exactly three digits follow; others group digits."""
    grouped = ~text.rlike("[.,]") | text.rlike("[.,][0-9]{3}$")
    whole, decimals = (F.regexp_extract(text, r"^(.*)[.,]([0-9]+)$", i) for i in (1, 2))
    plain = lambda t: F.translate(t, ".,", "")
    return F.when(grouped, plain(text)).otherwise(F.concat(plain(whole), F.lit("."), decimals)).try_cast("double")


def true_salary(c="salary_range") -> Column:
    """Mean of the first two amounts, or the only one, in rupiah; null without any.

    A first amount below 1,000 without a unit takes the second's: '5 - 6 jt' is 5
    to 6 million.
    """
    amounts, units = (F.regexp_extract_all(col_of(c), F.lit(AMOUNT), i) for i in (1, 2))
    factor = lambda unit: F.coalesce(*[F.when(F.lower(unit) == u, F.lit(x)) for u, x in UNITS.items()], F.lit(1.0))
    first, second = (number(F.get(amounts, F.lit(i))) for i in (0, 1))
    own, other = (F.get(units, F.lit(i)) for i in (0, 1))
    shared = F.when((own == "") & (first < 1000) & second.isNotNull(), other).otherwise(own)
    return F.when(second.isNull(), first * factor(own)).otherwise(
        (first * factor(shared) + second * factor(other)) / 2)


def with_true_salary(cleaned: DataFrame) -> DataFrame:
    """``cleaned`` with ``salary_true``, null where there is no salary_avg_numeric."""
    return cleaned.withColumn("salary_true", F.when(F.col("salary_avg_numeric").isNotNull(), true_salary()))


def misread_salaries(corrected: DataFrame) -> DataFrame:
    """The postings whose salary_avg_numeric is off by a rupiah or more."""
    off = F.abs(F.col("salary_true") - F.col("salary_avg_numeric")) >= 1
    return corrected.where(off).select("source_table", "seq", "salary_range", "salary_avg_numeric", "salary_true")
