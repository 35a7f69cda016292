"""Text column expressions: trimming, placeholders, whole-word tests, tokens.

All of these compile to JVM expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.strip() removes: the Unicode White_Space
# set plus the four information separators U+001C..U+001F.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# Placeholder values that mean "missing" after trimming.
PLACEHOLDERS = ["", "nan", "NaN", "None"]

# A word character: a Unicode letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# A word boundary built from WORD_CHAR, equivalent to a Unicode-aware \b.
WORD_BOUNDARY = (rf"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})"
                 rf"|(?<!{WORD_CHAR})(?={WORD_CHAR}))")
# A skill token: a run of a-z, 0-9, + # . / between word boundaries.
TOKEN_PATTERN = WORD_BOUNDARY + r"[a-z0-9+#./]+" + WORD_BOUNDARY


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (like str.strip())."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def null_placeholders(c) -> Column:
    """Trim, then turn '', 'nan', 'NaN' and 'None' into null."""
    t = strip_ws(c)
    return F.when(t.isin(PLACEHOLDERS), F.lit(None).cast("string")).otherwise(t)


def blank_to_empty(c) -> Column:
    """Null as ''."""
    return F.coalesce(col_of(c), F.lit(""))


def whole_word_pattern(words) -> str:
    """Regex that finds any of the words as a whole word (Unicode-aware)."""
    alternatives = "|".join(re.escape(w) for w in words)
    return rf"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def has_whole_word(text: Column, words) -> Column:
    """1 if the text contains one of the words as a whole word, else 0."""
    return F.coalesce(text.rlike(whole_word_pattern(words)), F.lit(False)).cast("int")


def tokens(text: Column) -> Column:
    """Array of skill tokens of already lower-cased text (null gives [])."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def collapse_ws(c) -> Column:
    """Whitespace runs to one space, then trimmed."""
    return F.btrim(F.regexp_replace(col_of(c), r"[\s\p{Z}]+", " "), F.lit(" "))


def lower_text(c) -> Column:
    return F.lower(blank_to_empty(c))


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round half to even the way NumPy does: rint(x * 10^d) / 10^d."""
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half to even to one decimal."""
    x = F.lit(100.0) * part.cast("double") / whole.cast("double")
    return round_half_even(x, 1)
