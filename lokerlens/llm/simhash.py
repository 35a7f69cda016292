"""SimHash fingerprints of word shingles, and near-duplicates by covering hashing.

Two fingerprints that differ in at most ``radius`` bits must agree, for some
table, on every bit that the table's mask keeps. The masks guarantee it: each
bit position gets a non-zero vector of ``radius + 1`` bits, and the table of a
vector v keeps the positions whose vector has an odd product with v. Up to
``radius`` differing positions never span the whole space, so some v is
orthogonal to all of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import documents, looked_up, stored
from lokerlens.llm.components import connected_components

BITS = 64


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``length`` words joined by spaces; a
    shorter text is one run, and a text without words has none."""
    if not words:
        return np.zeros(0, np.uint64)
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    return np.array([hashed(joined[a:b], 42) for a, b in zip(starts, (ends[length - 1:] - 1).tolist())]
                    or [hashed(joined, 42)], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of ``hashes`` have set, as a signed 64-bit integer."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, ``text_hash`` and ``fingerprint`` of each row. A-Z are lower-cased first."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(shingle_hashes(t.encode().lower().split(), shingle)) for t in texts],
                         dtype="int64")

    return documents(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """One mask per table, as signed 64-bit integers; 2 ** (radius + 1) - 1 of them."""
    size = 2 ** (radius + 1) - 1
    return [int(np.packbits([((i % size + 1) & v).bit_count() & 1 for i in range(BITS)],
                            bitorder="little").view("<i8")[0]) for v in range(1, size + 1)]


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def local_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members of a bucket just as all its close pairs would."""
    # Of a signed number, bitwise_count counts the bits of its absolute value.
    left, links = members.view(np.uint64), []
    while len(left):
        group, at = [left[0]], 0
        left = left[1:]
        while at < len(group):
            near = np.bitwise_count(left ^ group[at]) <= radius
            links += [(int(group[at].view(np.int64)), int(x)) for x in left[near].view(np.int64)]
            group += list(left[near])
            left, at = left[~near], at + 1
    return links


def links_by_flips(prints: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints ``f`` in time that grows with their number,
    not with its square.

    Two fingerprints are within ``radius`` bits exactly if some value lies
    within half the radius of one and within the other half of the other. So
    all that reach a value from one side link to the smallest that reaches it
    from the other.
    """
    def reach(far: int) -> DataFrame:
        flips = [sum(1 << i for i in bits) for k in range(far + 1) for bits in combinations(range(BITS), k)]
        signed = F.split(F.lit(",".join(str(x - (x >> 63 << 64)) for x in flips)), ",").cast("array<bigint>")
        return (prints.select("f", F.explode(signed).alias("flip"))
                .select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("at")))

    half = radius // 2
    least = reach(half).groupBy("at").agg(F.min("f").alias("b"))
    return reach(radius - half).join(least, "at").where("f <> b").select(F.col("f").alias("a"), "b").distinct()


def fingerprint_links(prints: DataFrame, radius: int, in_one_task: int = 8192) -> DataFrame:
    """Links that join the distinct fingerprints ``f`` just as all pairs within
    ``radius`` bits would."""
    tables = F.explode(F.array(*(F.struct(F.lit(t).cast("byte").alias("t"), F.col("f").bitwiseAND(F.lit(m)).alias("k"))
                                 for t, m in enumerate(covering_masks(radius)))))
    keyed = prints.select("f", tables.alias("key")).select("f", "key.t", "key.k")
    buckets = stored(keyed.groupBy("t", "k").agg(F.count("*").alias("n"), F.min("f").alias("a"), F.max("f").alias("b"))
                     .where("n > 1"))
    pairs = buckets.where("n = 2").select("a", "b").distinct().where(distance(F.col("a"), F.col("b")) <= radius)

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def close(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in local_links(np.asarray(g), radius)] for g in groups])

    larger = keyed.join(buckets.where("n > 2").select("t", "k", "n"), ["t", "k"])
    groups = (larger.where(F.col("n") <= in_one_task).groupBy("t", "k")
              .agg(F.sort_array(F.collect_list("f")).alias("members")).select("members").distinct())
    links = pairs.union(groups.select(F.explode(close("members")).alias("x")).select("x.a", "x.b"))
    if buckets.where(F.col("n") > in_one_task).head(1):
        links = links.union(links_by_flips(
            stored(larger.where(F.col("n") > in_one_task).select("f").distinct()), radius))
    return links


def grouped(marked: DataFrame, radius: int, in_one_task: int) -> DataFrame:
    """Each ``fingerprint`` of ``marked`` with its number of rows ``n``, its ``first`` row
    by doc_id, and ``group``, the same for all fingerprints in reach of each other."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = stored(marked.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min(order).alias("first")))
    links = fingerprint_links(prints.select(F.col("fingerprint").alias("f")), radius, in_one_task)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    return stored(prints.join(roots, "fingerprint", "left").select(
        *prints.columns, F.coalesce("root", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, in_one_task: int = 8192) -> DataFrame:
    """doc_id, ``fingerprint`` and ``component_id`` of each row.

    Rows link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest doc_id in reach, null where no row has one.
    Texts without words, null ones included, have fingerprint zero and link
    like any other. Repeated rows stay and share a component. Other columns of
    ``docs`` are ignored, whatever their names. Equal fingerprints are joined
    before the search, so a group of copies counts once. Buckets with more than
    ``in_one_task`` different fingerprints are linked across tasks.
    """
    marked = stored(fingerprints(docs, shingle))
    prints = grouped(marked, radius, in_one_task)
    least = stored(prints.groupBy("group").agg(F.count("*").alias("n"), F.min("first")["doc_id"].alias("component_id")))
    ids = stored(looked_up(prints.select("group", "fingerprint", F.col("n").alias("rows")), least, "group").select(
        "fingerprint", F.col("rows").alias("n"), "component_id"))
    return looked_up(marked, ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, in_one_task: int = 8192) -> DataFrame:
    """One row of ``docs``, with all its columns, from each group of near duplicates.

    The row with the smallest doc_id stays; rows without one only where their
    group has no other.
    """
    marked = stored(fingerprints(docs, shingle))
    first = stored(grouped(marked, radius, in_one_task).groupBy("group").agg(F.min("first").alias("kept")).select("kept"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                   F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key).alias("key"))
    kept = rows.join(first.select(F.xxhash64("kept").alias("key")), "key", "left_semi")
    repeated = (marked.select(F.xxhash64(order).alias("key")).groupBy("key").count().where("count > 1")
                .join(first.select(F.xxhash64("kept").alias("key")), "key", "left_semi").select("key"))
    if not repeated.head(1):
        return kept.select("row.*")
    return kept.join(repeated, "key", "left_anti").select("row.*").union(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
