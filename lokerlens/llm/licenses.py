"""Licences of files: from their own notices, else from the nearest directory above.

What a file says is compared, by TF-IDF cosine, with known licence texts and
notices: the comment that a file begins with as a whole, every line that speaks
of a licence and, in licence files, each paragraph and the whole text. SPDX
identifiers are taken as written. A licence file speaks for its directory and
for those below, down to the next licence file, also where it is not known.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import stored
from lokerlens.llm.license_texts import TEMPLATES

NOTICE = r"(?i)licen[sc]e|copyright|spdx"
SPDX = r"(?i)SPDX-License-Identifier:\s*([\w.+-]+)"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
#: Marks that begin a line of comment, or end one.
COMMENT = r"^\s*(#+|//+|/?\*+/?|--+|;+|%+|<!--|-->)"


def terms(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*[\p{L}\p{N}]|[\p{L}\p{N}]"), F.lit(0))


def directory(path: Column) -> Column:
    """The part before the last slash; empty at the top."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def passages(text: Column, path: Column) -> Column:
    """What may state the file's licence, each as one line of text."""
    lines = F.split(text, "\n")
    bare = lambda x: F.regexp_replace(x, COMMENT, "")
    plain = F.array_position(F.transform(lines, lambda x: x.rlike(COMMENT)), F.lit(False)).cast("int")
    header = F.slice(lines, F.lit(1), F.when(plain == 0, F.size(lines)).otherwise(plain - 1))
    said = F.transform(F.filter(lines, lambda x: x.rlike(NOTICE)), bare)
    said = F.concat(said, F.array(F.array_join(F.transform(header, bare), " ")))
    whole = F.transform(F.concat(F.split(text, r"\n\s*\n"), F.array(text)), lambda x: F.translate(x, "\n", " "))
    said = F.when(F.coalesce(path.rlike(LICENCE_FILE), F.lit(False)), F.concat(said, whole)).otherwise(said)
    return F.array_distinct(F.filter(said, lambda x: x.rlike(NOTICE + "|permission|redistribution")))


def proof(license: str, text: str) -> str:
    """What a passage must hold to state the licence: its version, or in a short notice its name."""
    if version := re.search(r"-(\d+)\.(\d+)$", license):
        minor = r"(\.0)?" if version[2] == "0" else rf"\.{version[2]}"
        return rf"(?<![\d.]){version[1]}{minor}(?!\d|\.\d)"
    return rf"\b{license.split('-')[0]}\b" if len(text) < 100 else ""


def matched_notices(lines: DataFrame, templates: list[tuple[str, str]], alike: float) -> DataFrame:
    """``id``, ``license`` and ``cosine`` of each line that is like a known text.

    ``lines`` has one ``id`` for each different ``line``. A line can be a whole text, so its terms are counted
    by id. Terms that all known texts use weigh little, as do those of many different lines.
    """
    # Long texts have more everyday words in common, so they must be more alike.
    known = lines.sparkSession.createDataFrame(
        [(i, *x, proof(*x), max(alike, 0.75) if len(x[1]) > 400 else alike) for i, x in enumerate(templates)],
        "template int, license string, line string, proof string, least double")
    vectors = lambda df, name: df.select(name, F.explode(terms(F.col("line"))).alias("term")).groupBy(name, "term").agg(
        F.count("*").alias("tf"))
    theirs = vectors(known, "template")
    weights = theirs.groupBy("term").agg((F.log(F.lit(1 + len(templates)) / F.count("*")) + 0.1).alias("idf"))
    rare = F.lit(1.0)
    length = lambda df, name: df.groupBy(name).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    weigh = lambda df: df.join(F.broadcast(weights), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", rare))
    ours, theirs = weigh(vectors(lines, "id")), weigh(theirs)
    theirs = theirs.join(length(theirs, "template").withColumnRenamed("length", "their_length"), "template")
    dots = (ours.join(F.broadcast(theirs.select("term", "template", "their_length", F.col("w").alias("v"))), "term")
            .groupBy("id", "template").agg((F.sum(F.col("w") * F.col("v")) / F.first("their_length")).alias("dot")))
    scored = dots.join(length(ours, "id"), "id").withColumn("cosine", F.round(F.col("dot") / F.col("length"), 6))
    scored = scored.join(F.broadcast(known.select("template", "license", "proof", "least")), "template").where(
        F.col("cosine") >= F.col("least"))
    best = scored.join(lines, "id").where(F.rlike("line", "proof")).groupBy("id").agg(
        F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("id", "best.license", "best.cosine")


def file_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, alike: float = 0.6) -> DataFrame:
    """doc_id, path, ``license``, its ``cosine`` and ``origin`` of each file.

    ``files`` has doc_id, path and text. ``origin`` is the file's own path or
    that of the licence file it inherits from; without either all three are
    null. Of several notices the most alike counts, of equal ones the last by
    name. A null path inherits nothing, and a null text has no notice. Below a
    licence file that is like none of ``templates``, files without a notice of
    their own have no licence. Every different line is compared once, however many
    files have it, and texts are read whole.
    """
    rows = files.select("doc_id", "path", passages(F.col("text"), F.col("path")).alias("lines"))
    rows = stored(rows.withColumn("key", F.xxhash64("doc_id", "path", "lines")))
    lines = rows.select("key", F.explode("lines").alias("line")).withColumn("id", F.md5("line"))
    different = stored(lines.groupBy("id").agg(F.any_value("line").alias("line")))
    named = F.regexp_extract("line", SPDX, 1)
    known = matched_notices(different.where(named == ""), templates, alike).union(
        different.where(named != "").select("id", named, F.lit(1.0)))
    own = lines.select("key", "id").join(known, "id").groupBy("key").agg(F.max(F.struct("cosine", "license")).alias("own"))
    rows = stored(rows.join(own, "key", "left").select("doc_id", "path", directory(F.col("path")).alias("dir"), "own"))
    granted = rows.where(F.col("path").rlike(LICENCE_FILE)).groupBy(
        F.col("dir").alias("above")).agg(F.max(F.struct("own", "path")).alias("grant"))
    above = F.transform(F.sequence(F.lit(0), F.size(F.split("dir", "/"))), lambda n: F.array_join(
        F.slice(F.split("dir", "/"), F.lit(1), n), "/"))
    nearest = (rows.where("dir is not null").select("dir").distinct()
               .select("dir", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
               .groupBy("dir").agg(F.max_by("grant", F.length("above")).alias("grant")))
    use = lambda field: F.coalesce(F.col(f"own.{field}"), F.col(f"grant.own.{field}"))
    return rows.join(nearest, "dir", "left").select(
        "doc_id", "path", use("license").alias("license"), use("cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).when(F.col("grant.own").isNotNull(), F.col("grant.path"))
        .alias("origin"))
