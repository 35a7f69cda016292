"""Quality rules: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import bind, words

#: Frequent function words of English, German, French and Spanish, whose codes follow.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "with", "be", "by", "on",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "est",
    "el", "los", "las", "y", "en", "se", "con", "por", "para", "del",
)
LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """A measure's accepted range; either end may be open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: A document that breaks one of the first two is rejected whatever else holds.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "repeat_share", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbols_per_word", high=0.3),
    Rule("stop_words", "stop_word_share", low=0.02),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window found twice or more.

    Windows are sorted by hash, so equal ones become neighbours; the sorted
    starts of the repeated ones then tell how many words they cover together.
    Texts whose windows all differ, which are most, skip that second sort.
    """
    def windows(make) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: make(F.xxhash64(w[i], w[i + 1], w[i + 2]), i)))

    def starts(s: Column) -> Column:
        twice = lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)
        return F.sort_array(F.transform(F.filter(s, lambda x, k: F.coalesce(twice(x, k), F.lit(False))),
                                        lambda x: x.i))

    def covered(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                           lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    all_differ = F.size(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))) == F.size(w) - 2
    marked = windows(lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return (F.when(F.size(w) < 4, 0).when(all_differ, 0)
            .otherwise(bind(bind(marked, starts), covered)))


def measures(docs: DataFrame) -> DataFrame:
    """The counts and ratios that rules refer to, one row per document, with
    its doc_id and, as the struct ``row``, all its columns."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.transform(F.array(F.struct(words(text).alias("w"), lines.alias("lines"))), lambda x: F.struct(
        F.size(x.w).cast("long").alias("n_words"),
        F.char_length(F.array_join(x.w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(x.lines) - F.size(F.array_distinct(x.lines))).cast("long").alias("n_dup_lines"),
        repeated_words(x.w).cast("long").alias("n_repeat_words"),
        F.size(x.lines).alias("n_lines"),
        F.size(F.filter(x.w, lambda y: F.lower(y).isin(*STOP_WORDS))).alias("n_stop_words")))
    # Exploding the one-element array keeps Spark from copying these costly
    # expressions into every filter and column that refers to a count.
    counted = docs.select("doc_id", F.struct("*").alias("row"), F.inline(counts))
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    # Of a text in another language, a share of these words says nothing.
    foreign = ~F.lower(F.col("row.lang").cast("string").substr(1, 2)).isin(*LANGUAGES) if "lang" in docs.columns else F.lit(False)
    return counted.withColumns({
        "mean_word_chars": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"),
        "repeat_share": per_word("n_repeat_words"), "stop_word_share": F.when(~F.coalesce(foreign, F.lit(False)), per_word("n_stop_words")),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))})


def broken(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of ``measures`` breaks."""
    def breaks(r: Rule) -> Column:
        low = F.lit(False) if r.low is None else F.col(r.measure) < r.low
        return F.coalesce(low if r.high is None else low | (F.col(r.measure) > r.high), F.lit(False))

    return F.array_compact(F.array(*(F.when(breaks(r), F.lit(r.name)) for r in rules)))


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of each document, the rules it breaks and whether it is kept.

    One row per input row, repeated rows included. A null or empty text has no
    words and breaks the length rule. Ratios of such a text are 0. Where ``lang``
    names a language other than ``LANGUAGES``, the stop-word rule does not apply.
    """
    return (measures(docs).withColumn("broken", broken(rules)).withColumn("kept", F.size("broken") == 0)
            .drop("row"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that break no rule."""
    return measures(docs).where(F.size(broken(rules)) == 0).select("row.*")
