"""Ranks all documents for each of a set of texts, exactly, without scoring all pairs.

Both sides form hierarchies: similar items are joined under one node, and so are
similar documents. A node of documents holds the most that any of them gains
from each term, a node of items all terms of its items. What the two reach
together bounds the score of every pair below them; where that is under the
weakest of the best scores that these items have so far, all those pairs are
passed over at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lokerlens.llm.common import documents, stored

#: ASCII letters and digits and all other characters make terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents in the lowest node of their hierarchy, and nodes under each higher one.
LEAF, FAN = 16, 4
NO_ID = 2 ** 63 - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def item_nodes(items: list[np.ndarray]) -> list[list[np.ndarray]]:
    """The terms of each node, level by level; the items themselves come first."""
    levels = [items]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([np.unique(np.concatenate(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return levels


class Documents:
    """A batch of documents as a hierarchy of the greatest gain from each term.

    Documents that gain most from the same terms lie side by side.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, gain: np.ndarray, n_docs: int, n_terms: int):
        by_gain = np.lexsort((-gain, doc))
        first = np.searchsorted(doc[by_gain], np.arange(n_docs))
        second = np.minimum(first + 1, len(doc) - 1)
        self.order = np.lexsort((term[by_gain[second]], term[by_gain[first]]))
        place = np.empty(n_docs, np.int64)
        place[self.order] = np.arange(n_docs)
        by_place = np.argsort(place[doc], kind="stable")
        self.place, self.term, self.gain = place[doc][by_place], term[by_place], gain[by_place]
        leaves = np.zeros((-(-n_docs // LEAF), n_terms), np.int64)
        np.maximum.at(leaves, (self.place // LEAF, self.term), self.gain)
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN)))

    def leaf(self, number: int) -> np.ndarray:
        """The gains of a leaf's documents, a row for each."""
        low, high = np.searchsorted(self.place, [number * LEAF, (number + 1) * LEAF])
        out = np.zeros((min(LEAF, len(self.order) - number * LEAF), self.levels[0].shape[1]), np.int64)
        out[self.place[low:high] - number * LEAF, self.term[low:high]] = self.gain[low:high]
        return out


class Best:
    """The ``limit`` highest scores of each item; of equal ones, those of the smaller ids."""

    def __init__(self, n_items: int, limit: int):
        self.limit = limit
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.weakest = np.ones(n_items, np.int64)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.weakest[item]
        if good.any():
            both = self.found[item] + list(zip((-scores[good]).tolist(), ids[good].tolist()))
            self.found[item] = sorted(both)[:self.limit]
            if len(self.found[item]) == self.limit:
                self.weakest[item] = -self.found[item][-1][0]


def search(items: list[list[np.ndarray]], docs: Documents, ids: np.ndarray, best: Best) -> int:
    """Adds the batch's documents to ``best``; returns how many pairs were scored."""
    ids, leaves, scored = ids[docs.order], {}, 0
    pairs = [(len(items) - 1, 0, len(docs.levels) - 1, 0, NO_ID)]
    while pairs:
        up, item, high, doc, reach = pairs.pop()
        if reach < best.weakest[item * FAN ** up:(item + 1) * FAN ** up].min():
            continue
        if up and up >= high:
            gains = docs.levels[high][doc]
            pairs += [(up - 1, i, high, doc, gains[items[up - 1][i]].sum())
                      for i in range(item * FAN, min((item + 1) * FAN, len(items[up - 1])))]
        elif high:
            below = docs.levels[high - 1][doc * FAN:(doc + 1) * FAN].take(items[up][item], 1).sum(1)
            # The most promising node is searched first, so that later ones have more to reach.
            pairs += [(up, item, high - 1, doc * FAN + d, below[d]) for d in np.argsort(below).tolist()]
        else:
            if doc not in leaves:
                leaves[doc] = docs.leaf(doc)
            scores = leaves[doc].take(items[0][item], 1).sum(1)
            best.add(item, scores, ids[doc * LEAF:(doc + 1) * LEAF])
            scored += len(scores)
    return scored


def indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms ``n``, and the numbers and counts of the wanted terms of each document with terms."""
    @F.pandas_udf("n long, terms binary, counts binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms(text)
            wanted = np.unique(np.array([numbers[t] for t in found if t in numbers], np.int32), return_counts=True)
            rows.append((len(found), wanted[0].tobytes(), wanted[1].astype(np.int32).tobytes()))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return documents(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), count("text").alias("c")).select(
        "doc_id", "c.*").where("n > 0")


def ranked(docs: DataFrame, items: list[tuple], limit: int) -> DataFrame:
    """The best documents for a block of items, given as (item_id, text)."""
    spark = docs.sparkSession
    words = [set(terms(text)) for _, text in items]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*words)))}
    index = stored(indexed(docs, numbers))

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(numbers), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=len(numbers))
        yield pd.DataFrame({"term": np.flatnonzero(total), "df": total[total > 0]})

    size = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    weight = np.zeros(len(numbers), np.int64)
    held = index.select("terms").mapInPandas(holding, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    for r in held.select("term", F.floor(1000 * F.log((2 * F.lit(size.docs) + 2) / (2 * F.col("df") + 1)))).collect():
        weight[r[0]] = r[1]

    # Items that share a rare term lie side by side.
    coded = [np.array(sorted(numbers[t] for t in w), np.int64) for w in words]
    order = sorted((i for i, c in enumerate(coded) if len(c)), key=lambda i: coded[i][np.argsort(-weight[coded[i]])].tolist())
    nodes = item_nodes([coded[i] for i in order])

    def find(batches: Iterator[pd.DataFrame], at_once: int = 1 << 22) -> Iterator[pd.DataFrame]:
        best = Best(len(order), limit)
        step = max(1, at_once // len(numbers)) * LEAF
        for whole in batches:
            whole = whole[whole["terms"].str.len() > 0]
            for batch in (whole[i:i + step] for i in range(0, len(whole), step)):
                doc = np.repeat(np.arange(len(batch)), batch["terms"].str.len() // 4)
                term = np.frombuffer(b"".join(batch["terms"]), np.int32).astype(np.int64)
                tf = np.frombuffer(b"".join(batch["counts"]), np.int32).astype(np.int64)
                length = 10 + 90 * batch["n"].to_numpy() * size.docs // size.terms
                gain = weight[term] * (10 ** 9 * tf // (1000 * tf + 8 * length[doc]))
                search(nodes, Documents(doc, term, gain, len(batch), len(numbers)), batch["doc_id"].to_numpy(), best)
        rows = [(order[i], doc_id, -score) for i, found in enumerate(best.found) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = index.mapInPandas(find, "item int, doc_id long, score long") if order else spark.createDataFrame(
        [], "item int, doc_id long, score long")
    # One row for each item of the block.
    names = spark.createDataFrame([(i, item[0]) for i, item in enumerate(items)], "item int, item_id long")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score"))


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 10, block_bytes: int = 1 << 19) -> DataFrame:
    """item_id, ``rank``, doc_id and ``score`` of the ``limit`` best documents for each item.

    A term counts by how rare it is among documents, how often a document holds it
    and how long that document is; an item's repeated terms count once. Equal scores
    rank by doc_id, rows without one last. Null and empty texts match nothing;
    repeated documents rank side by side, and items equal in item_id and text are
    one. Documents are read whole. Items are searched in blocks of about
    ``block_bytes`` of text, so that memory doesn't grow with their number.
    """
    different = items.select("item_id", "text").where("text is not null").distinct()
    total = different.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [ranked(docs, [tuple(r) for r in sorted(different.where(number == b).collect(), key=repr)], limit)
             for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
