"""Finds benchmark items, whole or lightly changed, inside documents.

Every window of a document that is as long as an item gets a SimHash
fingerprint of its word shingles. Fingerprints are cut into blocks; two that
differ in at most ``RADIUS`` bits must come within ``NEAR`` bits in one of the
blocks, so a table of such near values by block finds every item in that
radius. The weighted Jaccard similarity of the shingles then decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import documents, stored
from lokerlens.llm.simhash import shingle_hashes

BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and width
NEAR = 2
RADIUS = len(BLOCKS) * (NEAR + 1) - 1
PUNCTUATION = re.compile(r"[^\w\s]+")


def hashed(text: str, shingle: int) -> np.ndarray:
    """Hashes of the text's word shingles; case and punctuation don't count."""
    return shingle_hashes(PUNCTUATION.sub("", text.lower()).encode().split(), shingle)


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per hash."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def majority(ones: np.ndarray, of: int) -> np.ndarray:
    """Fingerprints from the counts of set bits among ``of`` hashes."""
    return np.packbits(2 * ones > of, axis=-1, bitorder="little").view("<u8")[..., 0]


class ItemIndex:
    """The items of one block of a benchmark, by size and by fingerprint."""

    def __init__(self, items: list[tuple[object, str]], shingle: int):
        self.shingle = shingle
        self.ids, self.hashes = [], []
        for item_id, text in items:
            if len(h := hashed(text or "", shingle)):
                self.ids.append(item_id)
                self.hashes.append(h)
        self.counts = [Counter(h.tolist()) for h in self.hashes]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.hashes]))
        self.prints = np.array([majority(set_bits(h).sum(0, dtype=np.int32), len(h)) for h in self.hashes], np.uint64)
        self.near: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, (h, p) in enumerate(zip(self.hashes, self.prints.tolist())):
            for b, (first, width) in enumerate(BLOCKS):
                value = p >> first & (1 << width) - 1
                for far in range(NEAR + 1):
                    for bits in combinations(range(width), far):
                        self.near[len(h)][b, value ^ sum(1 << i for i in bits)].append(k)

    def find(self, text: str, least: float) -> dict[int, tuple[float, int, int]]:
        """By item: similarity, first word and number of words of its best window.

        Windows without any shingle of an item have similarity 0 and are passed over.
        """
        h = hashed(text, self.shingle)
        if not len(h) or not len(self.known):
            return {}
        hits = np.nonzero(self.known[np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)] == h)[0]
        if not len(hits):
            return {}
        best: dict[int, tuple[float, int, int]] = {}
        for near_hits in np.split(hits, np.nonzero(np.diff(hits) > 4096)[0] + 1):
            longest = max(self.near)
            low, high = max(0, near_hits[0] - longest), min(len(h), near_hits[-1] + longest + 1)
            part, hit = h[low:high], near_hits - low
            sums = np.zeros((len(part) + 1, 64), np.int32)
            np.cumsum(set_bits(part), axis=0, out=sums[1:])
            touched = np.zeros(len(part) + 1, np.int32)
            touched[hit + 1] = 1
            touched = np.cumsum(touched)
            for size, near in self.near.items():
                n = min(size, len(part))
                starts = np.nonzero(touched[n:] > touched[:len(touched) - n])[0]
                for i, p in zip(starts.tolist(), majority(sums[starts + n] - sums[starts], n).tolist()):
                    around = {k for b, (first, width) in enumerate(BLOCKS)
                              for k in near.get((b, p >> first & (1 << width) - 1), ())}
                    for k in around:
                        if (p ^ int(self.prints[k])).bit_count() > RADIUS:
                            continue
                        both = sum((self.counts[k] & Counter(part[i:i + n].tolist())).values())
                        alike = both / (size + n - both)
                        if alike >= least and alike > best.get(k, (0,))[0]:
                            best[k] = (alike, low + i, n + self.shingle - 1)
        return best


def leak_columns(text: Column, benchmark: DataFrame, shingle: int = 5, least: float = 0.8,
                 items_at_once: int = 5000) -> list[Column]:
    """For each block of the benchmark, its items found in ``text``: an array of
    item_id, similarity, first_word and n_words.

    The items are dealt into blocks of about ``items_at_once`` by their id, and
    each block's index is built from a broadcast of that size; a larger
    benchmark means more blocks, which are meant to be read in separate passes.
    Items without words, null ones included, match nothing. Of an item's windows
    the most similar counts, of equal ones the first.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    n_blocks = items.count() // items_at_once + 1
    kind = "array<struct<item_id: string, similarity: double, first_word: int, n_words: int>>"

    def finder(block: int):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        sent = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.collect()])

        @F.pandas_udf(kind)
        def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(sent.value, shingle)
            for batch in texts:
                yield pd.Series([[dict(item_id=index.ids[k], similarity=s, first_word=i, n_words=n)
                                  for k, (s, i, n) in sorted(index.find(t, least).items())] for t in batch])

        return find

    return [finder(b)(F.coalesce(text, F.lit(""))) for b in range(n_blocks)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    similarity, first_word, n_words. Repeated rows give repeated results; null
    and empty texts give none. Each task holds one block of the benchmark."""
    passes = (documents(docs).select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
              for found in leak_columns(F.col("text"), benchmark, **settings))
    return reduce(DataFrame.union, passes)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item. What one block of the
    benchmark leaves is stored before the next one is read."""
    first, *more = leak_columns(F.col("text"), benchmark, **settings)
    left = docs.where(F.size(first) == 0)
    for found in more:
        left = stored(left).where(F.size(found) == 0)
    return left
