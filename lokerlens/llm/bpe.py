"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A piece of text is merged with a linked list of its parts and a queue of merge
ranks. The queue keeps a bucket of positions per rank and a hierarchical
bitmap of the non-empty buckets, so the next merge is found with a few
find-first-set steps however long the piece is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import documents

#: Splits a text into the pieces that are merged separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


BITS = [1 << i for i in range(256)]


class ByteBpe:
    """Encodes and decodes with the ranks of one vocabulary.

    Encoded pieces are remembered, up to ``memory`` of them; then the memory
    starts anew. It changes the speed, never the result.
    """

    def __init__(self, ranks: dict[bytes, int], memory: int = 1_000_000):
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.words = [0] * (max(ranks.values(), default=0) // 256 + 1)
        self.split = regex.compile(SPLIT).findall
        self.memory, self.known = memory, {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the pair of lowest rank merges first, of equals the leftmost.

        ``buckets`` holds the positions of each rank's pairs. A bit of
        ``words`` marks a rank with a bucket, and a bit of ``top`` a word with
        any bit. Growing parts leave stale positions behind; they are skipped
        when their turn comes. All three are empty again at the end.
        """
        rank_of = self.ranks.get
        if (whole := rank_of(piece)) is not None:
            return [whole]
        n, words, top, buckets, bits = len(piece), self.words, 0, {}, BITS
        after = list(range(1, n + 2))   # where the next part starts; 0 for a part that is gone
        before = list(range(-1, n))     # where the part before starts
        fresh = [(rank_of(piece[i:i + 2]), i) for i in range(n - 1)]
        while True:
            for rank, i in fresh:
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 8
                    words[word] |= bits[rank & 255]
                    top |= 1 << word
            if not top:
                break
            word = (top & -top).bit_length() - 1
            held = words[word]
            rank = (word << 8) + (held & -held).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                words[word] = held = held & (held - 1)
                if not held:
                    top &= top - 1
            fresh = ()
            j = after[i]
            if not j or j >= n or rank_of(piece[i:after[j]]) != rank:
                continue
            end = after[i] = after[j]
            after[j] = 0
            if end < n:
                before[end] = i
                fresh = ((rank_of(piece[i:after[end]]), i),)
            if i:
                k = before[i]
                fresh += ((rank_of(piece[k:end]), k),)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i:after[i]]))
            i = after[i]
        return ids

    def _learn(self, piece: str) -> bytes:
        if len(self.known) >= self.memory:
            self.known.clear()
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(ids) <= 256:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        known, learn = self.known.get, self._learn
        return b"".join([known(p) or learn(p) for p in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=1)
def coder(ranks: Broadcast) -> ByteBpe:
    """One coder for all tasks of a Python worker, so that they share its memory."""
    return ByteBpe(ranks.value)


def byte_bpe(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, the text's ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the bytes that these ids give back.

    One row per input row. A null or empty text has no ids and decodes to no
    bytes. Special tokens' strings are ordinary text. The vocabulary, a file of
    about a megabyte on the machine that submits the job, is sent to each
    executor once.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("ids binary, decoded binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = coder(ranks)
        for texts in batches:
            ids = [bpe.encode(text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    return documents(docs).select("doc_id", coded("text").alias("c")).select("doc_id", "c.ids", "c.decoded")
