"""Near-duplicate documents by the share of word shingles that they have in common.

Each text gets many minima of universal hashes over its shingles. Texts that
agree on all minima of a band meet in a bucket, where their whole signatures are
compared; those that look alike form a family. Only inside families are full
shingle sets compared, so no link rests on an estimate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import documents, mixed, stored
from lokerlens.llm.components import connected_components
from lokerlens.llm.simhash import shingle_hashes

#: Two texts of which 85 % is equal miss each other in all bands once in 10 ** 8 cases.
BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
_FACTORS, _OFFSETS = np.random.default_rng(7).integers(0, 2 ** 64, (2, MINIMA), np.uint64)
#: The copies of a text are dealt into so many parts where they are joined.
PARTS = 64


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash (multiply, add, shift) over the shingles' hashes."""
    least = np.full(MINIMA, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512, None] >> np.uint64(32)
        np.minimum(least, (part * _FACTORS + _OFFSETS).min(0), out=least)
    return least >> np.uint64(32)


def bands(least: np.ndarray) -> np.ndarray:
    """One hash of the minima of each band."""
    rows = least.reshape(BANDS, ROWS).T
    out = rows[0]
    for row in rows[1:]:
        out = mixed(out, row)
    return out.view(np.int64)


def spread(near, n: int) -> list[tuple[int, int]]:
    """Links that join ``n`` members just as all their close pairs would.

    ``near(i, left)`` says which of the members ``left`` are close to i. One
    that is reached is not looked for again, so there are fewer links than members.
    """
    left, links = np.arange(1, n), []
    reached = [0]
    while reached:
        at = reached.pop()
        close = near(at, left)
        links += [(at, int(i)) for i in left[close]]
        reached += left[close].tolist()
        left = left[~close]
        if not reached and len(left):
            reached, left = [int(left[0])], left[1:]
    return links


def families(texts: DataFrame, alike: int, in_one_task: int) -> DataFrame:
    """``node`` and ``root`` of texts whose signatures look alike, directly or through others.

    A signature passes if its agreement is at most six standard deviations below
    what ``alike`` per cent would give. A bucket of more than ``in_one_task`` texts is
    taken as one family unseen: that costs comparisons, but no links.
    """
    keyed = texts.select("key", F.posexplode("bands").alias("band", "value"))
    buckets = stored(keyed.groupBy("band", "value").agg(F.count("*").alias("n"), F.min("key").alias("least"))
                     .where("n > 1"))
    met = keyed.join(buckets, ["band", "value"])
    share = alike / 100
    enough = MINIMA * share - 6 * (MINIMA * share * (1 - share)) ** 0.5

    @F.pandas_udf("array<struct<a: binary, b: binary>>")
    def look_alike(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            cells = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), -1)
            signatures = cells[:, 16:]
            links = spread(lambda i, left: (signatures[left] == signatures[i]).sum(1) >= enough, len(group))
            out.append([{"a": group[a][:16], "b": group[b][:16]} for a, b in links])
        return pd.Series(out)

    groups = (met.where(F.col("n") <= in_one_task).join(texts.select("key", "signature"), "key")
              .groupBy("band", "value").agg(F.collect_list(F.concat("key", "signature")).alias("group")))
    links = groups.select(F.inline(look_alike("group"))).union(
        met.where(F.col("n") > in_one_task).select("least", "key"))
    return connected_components(links.toDF("a", "b"))


def confirmed(members: DataFrame, shingle: int, alike: int, cell_bytes: int) -> DataFrame:
    """Links that join the texts of each family just as all pairs with enough shingles in common would.

    ``members`` has ``root``, ``key`` and ``text``. A family of more than
    ``cell_bytes`` is dealt into blocks, and every two blocks meet in one cell.
    """
    sizes = members.groupBy("root").agg(
        (F.sum(F.octet_length("text")) / cell_bytes).cast("int").alias("others"))
    block = F.pmod(F.xxhash64("key"), F.col("others") + 1).cast("int")
    cells = F.when(F.col("others") == 0, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.array_remove(F.sequence(F.lit(0), F.col("others")), block),
                    lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))))

    @F.pandas_udf("array<struct<a: binary, b: binary>>")
    def compare(groups: pd.Series) -> pd.Series:
        out = []
        for group in groups:
            sets = [np.unique(shingle_hashes(bytes(x[16:]).lower().split(), shingle)) for x in group]
            size = np.array([len(s) for s in sets])
            starts = np.append(0, np.cumsum(size))
            distinct, at = np.unique(np.concatenate(sets), return_inverse=True)

            def near(i: int, left: np.ndarray) -> np.ndarray:
                mine = np.zeros(len(distinct), bool)
                mine[at[starts[i]:starts[i + 1]]] = True
                both = np.add.reduceat(mine[at], starts[:-1], dtype=np.int64)[left]
                return 100 * both >= alike * (size[i] + size[left] - both)

            out.append([{"a": group[a][:16], "b": group[b][:16]} for a, b in spread(near, len(group))])
        return pd.Series(out)

    return (members.join(sizes, "root").select("root", F.explode(cells).alias("cell"),
                                               F.concat("key", F.encode("text", "UTF-8")).alias("member"))
            .groupBy("root", "cell").agg(F.collect_list("member").alias("group"))
            .select(F.inline(compare("group"))))


def near_duplicates(docs: DataFrame, shingle: int = 5, alike: int = 85, in_one_task: int = 4096,
                    cell_bytes: int = 4 << 20) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of each row.

    Rows link when at least ``alike`` per cent of the different shingles of both
    texts are common to both; component_id is the smallest doc_id in reach. A-Z are
    lower-cased. A text of fewer than ``shingle`` words is one shingle. Null, empty
    and blank texts have none, link with nothing and are their own component.
    Repeated rows stay and share a component, also those without a doc_id. Equal
    texts are compared once, however many there are, and whole, however long.
    """
    @F.pandas_udf("n_shingles long, bands array<long>, signature binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = np.unique(shingle_hashes(text.encode().lower().split(), shingle))
            least = minima(shingles)
            rows.append((len(shingles), bands(least), least.astype(np.uint8).tobytes()))
        return pd.DataFrame(rows, columns=["n_shingles", "bands", "signature"])

    rows = documents(docs).select("doc_id", "text", F.unhex(F.md5("text")).alias("key"),
                                  F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("byte").alias("part"))
    texts = stored(rows.groupBy("key").agg(F.first("text").alias("text"), F.min("doc_id").alias("least"),
                                           F.collect_set("part").alias("parts"))
                   .select("*", sign("text").alias("s")).select("key", "text", "least", "parts", "s.*"))
    found = families(texts.where("n_shingles > 0"), alike, in_one_task).withColumnRenamed("node", "key")
    # Families grow with the corpus, so none is small enough to be sent to every task.
    whole = found.join(texts.select("key", "text").hint("shuffle_merge"), "key")
    links = confirmed(whole, shingle, alike, cell_bytes)
    roots = connected_components(links).withColumnRenamed("node", "key")
    grouped = stored(texts.drop("text", "bands", "signature").join(roots, "key", "left")
                     .withColumn("root", F.coalesce("root", "key")))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    # A text's copies meet it in parts, so one with very many fills no single task.
    known = grouped.join(least, "root").select("key", "n_shingles", "component_id", F.explode("parts").alias("part"))
    return rows.select("doc_id", "key", "part").join(known, ["key", "part"]).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))
