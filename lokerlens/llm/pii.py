"""Personal data: known formats, and identifiers that stand where known ones stand.

Four formats are found by their shape. Their occurrences are the seeds of a
bootstrapped search: the words just before them become patterns, a pattern is
trusted as far as what it introduces is trusted, and trusted patterns bring in
identifiers of other shapes, which in turn support more patterns. Everything
runs in Spark's own expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import bind, documents, stored

# Repetitions are possessive wherever what follows can't give anything back,
# and a run of characters is only tried from its start or from where the last
# match ended. Neither changes a match; both keep long runs linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: A word that could be an identifier: it has a digit, an @ or _ before
#: something, a dot between letters or a capital after a small letter. Every
#: known format has a digit or an @, so all its occurrences are candidates.
CANDIDATE = (r"(?:\G|(?<![^\x20\x09-\x0D]))[^\x20\x09-\x0D]*?"
             r"(?:[0-9]|@[^\x20\x09-\x0D]|_\p{L}|\p{L}\.\p{L}|\p{Ll}\p{Lu})[^\x20\x09-\x0D]*+")


def no_spans() -> Column:
    return F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    doubled = "0246813579"
    values = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(F.substring(F.lit(doubled), c.cast("int") + 1, F.lit(1)).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


#: Kind, pattern, a text that any match holds, and the test that a match must pass.
KINDS = (
    ("email", EMAIL, "@", lambda x: F.lit(True)),
    ("ip", IP, ".", lambda x: x.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    ("card", CARD, "", lambda x: F.length(digits(x)).between(13, 19) & luhn(digits(x))),
    ("phone", PHONE, "+", lambda x: F.length(digits(x)).between(9, 15)),
)


def matches(text: Column, pattern: str, passes=lambda value: F.lit(True)) -> Column:
    """The pattern's matches that pass, in order, with ``start`` and ``end`` in characters.

    The pieces between the matches give the positions. Their lengths are summed
    by blocks, so that thousands of matches don't each add up all before them.
    """
    block = 256
    none = F.array().cast("array<struct<value: string, start: int, end: int>>")
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda done, x: done + x)
    upto = lambda n: F.sequence(F.lit(0), n - 1)

    def place(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(gaps, found, lambda g, m: g + F.coalesce(F.char_length(m), F.lit(0)))
        in_blocks = lambda step: F.transform(upto(F.ceil(F.size(step) / block).cast("int")), lambda b: total(
            F.slice(step, b * block + 1, F.lit(block))))
        before = lambda sums: F.transform(upto(F.size(sums)), lambda b: total(F.slice(sums, F.lit(1), b)))

        def put(step: Column, done: Column) -> Column:
            numbered = F.filter(F.transform(found, lambda m, k: F.struct(m.alias("value"), k.alias("k"))),
                                lambda m: passes(m.value))
            start = lambda k: (F.get(done, F.floor(k / block).cast("int")) + F.get(gaps, k)
                               + total(F.slice(step, k - k % block + 1, k % block)))
            return F.transform(F.transform(numbered, lambda m: F.struct(m.value.alias("value"), start(m.k).alias("start"))),
                               lambda m: F.struct(m.value.alias("value"), m.start.alias("start"),
                                                  (m.start + F.char_length(m.value)).alias("end")))

        return bind(steps, lambda step: bind(bind(in_blocks(step), before), lambda done: put(step, done)))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, none).otherwise(bind(
            F.transform(F.split(text, pattern, -1), F.char_length), lambda gaps: place(found, gaps))))


def known_formats(text: Column) -> Column:
    """Spans of the four formats: kind, start, end and value, by kind and then start."""
    def spans(kind: str, pattern: str, sign: str, passes) -> Column:
        return F.when(F.contains(text, F.lit(sign)), F.transform(matches(text, pattern, passes), lambda x: F.struct(
            F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), x.value.alias("value"),
        ))).otherwise(no_spans())

    return F.concat(*(spans(*kind) for kind in KINDS))


def trusted_patterns(seen: DataFrame, rounds: int, least_values: int, trust: float) -> DataFrame:
    """The ``before`` words whose candidates are personal data with at least ``trust``.

    ``seen`` has one row per pattern and value, with ``seed`` where the value
    has a known format. In each round a pattern's trust is the mean of its
    values', and a value takes the trust of its best pattern; seeds keep 1.
    A pattern needs ``least_values`` different values.
    """
    scored = seen.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("before").agg(F.avg("score").alias("trust"), F.count("*").alias("n"),
                                                F.max("seed").alias("seeded"))
        patterns = patterns.where((F.col("n") >= least_values) & (F.col("trust") >= trust))
        values = (seen.join(patterns.select("before", "trust"), "before").groupBy("value")
                  .agg(F.max("trust").alias("best")))
        scored = stored(seen.join(values, "value", "left").select(
            "before", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
    return patterns.select("before")


def personal_data(docs: DataFrame, rounds: int = 2, least_values: int = 5, trust: float = 0.5) -> DataFrame:
    """doc_id, ``text_hash`` (XXH64 of the text), ``known`` and ``induced`` spans of each row.

    ``known`` holds the four formats; ``induced`` the other identifiers that
    trusted patterns introduce, with the kind ``other``. Null and empty texts
    have no spans. Repeated rows have equal results.
    """
    text = F.col("text")

    def last_word(x: Column) -> Column:
        """The word that only spaces and tabs separate from the end, lower-cased."""
        ends = F.rtrim(x, F.lit(" \t"))
        word = F.substring_index(F.translate(ends, "\t\n\x0b\x0c\r", "     "), " ", -1)
        return F.when(F.length(ends) < F.length(x), F.lower(word)).otherwise("")

    def candidates(x: Column, spans: Column) -> Column:
        gaps = F.split(x, CANDIDATE, -1)

        def lead(found: Column, g: Column, i: Column) -> Column:
            """What stands before a candidate; another one counts if it could be a plain word, such as WhatsApp."""
            last = F.get(found, i - 1)["value"]
            return F.concat(F.when(~last.rlike("[0-9@]"), last).otherwise(""), g[i])

        return bind(matches(x, CANDIDATE), lambda found: bind(gaps, lambda g: F.transform(found, lambda m, i: F.struct(
            last_word(lead(found, g, i)).alias("before"),
            F.coalesce(F.get(F.filter(spans, lambda s: s.start.between(m.start, m.end - 1)), F.lit(0)).value, m.value)
            .alias("value"), m.start.alias("start"), m.end.alias("end"),
            F.exists(spans, lambda s: (s.start < m.end) & (m.start < s.end)).alias("seed")))))

    rows = stored(documents(docs).select("doc_id", "text", known_formats(text).alias("known")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "known",
        F.filter(candidates(text, F.col("known")), lambda c: c.before != "").alias("near")))
    near = rows.select("doc_id", "text_hash", F.explode("near").alias("c")).select("doc_id", "text_hash", "c.*")
    seen = stored(near.groupBy("before", "value").agg(F.max("seed").alias("seed")))
    patterns = trusted_patterns(seen, rounds, least_values, trust)
    induced = (near.where("not seed").join(patterns, "before").groupBy("text_hash")
               .agg(F.sort_array(F.collect_set(F.struct(F.lit("other").alias("kind"), "start", "end", "value")))
                    .alias("induced")))
    return rows.select("doc_id", "text_hash", "known").join(induced, "text_hash", "left").select(
        "doc_id", "text_hash", "known", F.coalesce("induced", no_spans()).alias("induced"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; where spans
    overlap, the one that starts first counts."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("last"), s.kind.alias("kind"))))
    begun = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def put(state: Column, s: Column) -> Column:
        gap = F.substring(text, state.at + 1, s.start - state.at)
        return F.when(s.start < state.at, F.struct(state.done.alias("done"), F.greatest(state.at, -s["last"]).alias("at"))).otherwise(
            F.struct(F.concat(state.done, gap, F.lit("["), F.upper(s.kind), F.lit("]")).alias("done"),
                     (-s["last"]).alias("at")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, begun, put, lambda s: F.concat(s.done, F.substring(text, s.at + 1, F.char_length(text)))))


def redact(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` with personal data replaced by its kind in brackets.

    Null texts stay null. ``n_chars``, where there is one, follows the new text.
    """
    induced = personal_data(docs, **settings).where(F.size("induced") > 0).select(
        "text_hash", "induced").dropDuplicates(["text_hash"])
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    text = F.col("row.text")
    spans = F.concat(known_formats(text), F.coalesce("induced", no_spans()))
    new = F.transform(F.array(spans), lambda s: redacted(text, s))
    # Exploding the one-element array keeps Spark from computing it for each column that uses it.
    rows = rows.join(induced, "text_hash", "left").select("row", F.explode(new).alias("new"))
    changed = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("new").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
