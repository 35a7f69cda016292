"""Toxicity by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from the
weights of its words and their stems, and noisy-or combines them: a
document is toxic unless every sentence is clean. Only document labels are
needed to train, and the sentences' own probabilities then show where the
offence is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import documents

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"[^\W\d_]+")
N_WEIGHTS = 2 ** 18
STEMS = (4, 5, 6, 7, 8)


def features(word: str) -> list[int]:
    """Slots of a word and of its beginnings, which stand in for its stem."""
    parts = [word + ".", *(word[:n] for n in STEMS if n <= len(word))]
    return [crc32(p.encode()) % N_WEIGHTS for p in parts]


def sentences(text: str) -> list[str]:
    return [s for s in SENTENCE_END.split(text) if s] or [""]


def train(texts: list[str], toxic: np.ndarray, rounds: int = 150, step: float = 0.03,
          shrink: float = 1e-3, least_docs: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of the document labels.

    A slot counts by how differently toxic and clean documents use it, so that
    common offences, not accidents of single documents, explain the labels.
    Slots met in fewer than ``least_docs`` documents keep weight 0.
    """
    vocabulary: dict[str, int] = {}
    word_ids, word_at, bag_of = [], [], []
    for d, text in enumerate(texts):
        for s in sentences(text):
            found = {vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(s.lower())}
            word_ids += found
            word_at += [len(bag_of)] * len(found)
            bag_of.append(d)
    if not texts:
        return np.zeros(N_WEIGHTS, np.float32), -4.0
    word_ids, word_at, bag_of = (np.array(x, np.int64) for x in (word_ids, word_at, bag_of))
    slots = [features(w) for w in vocabulary]
    slot_of = np.fromiter((f for x in slots for f in x), np.int64)
    word_of = np.repeat(np.arange(len(slots)), [len(x) for x in slots]) if slots else slot_of
    total = lambda at, values, n: np.bincount(at, values, n)
    each = np.unique(word_ids * len(texts) + bag_of[word_at])
    docs_with = lambda label: total(slot_of, np.bincount(
        each[toxic[each % len(texts)] == label] // len(texts), minlength=len(slots))[word_of], N_WEIGHTS)
    offending, harmless = docs_with(1), docs_with(0)
    telling = np.log((offending + 1) / ((toxic > 0).sum() + 1)) - np.log((harmless + 1) / ((toxic == 0).sum() + 1))
    telling = np.abs(telling) ** 2 * (offending + harmless >= least_docs)
    weights, bias = np.zeros(N_WEIGHTS), -4.0
    mean, square = np.zeros(N_WEIGHTS + 1), np.zeros(N_WEIGHTS + 1)
    for t in range(1, rounds + 1):
        by_word = total(word_of, (telling * weights)[slot_of], len(slots))
        logit = np.clip(total(word_at, by_word[word_ids], len(bag_of)) + bias, -30, 30)
        clean = np.exp(-total(bag_of, np.logaddexp(0, logit), len(texts)))
        pull = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[bag_of] / (1 + np.exp(-logit)) / len(texts)
        by_word = total(word_ids, slope[word_at], len(slots))
        slope = np.append(telling * total(slot_of, by_word[word_of], N_WEIGHTS) + shrink * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = step * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return (telling * weights).astype(np.float32), float(bias)


class Scorer:
    """Sentence and document probabilities under trained weights."""

    def __init__(self, weights: np.ndarray, bias: float, memory: int = 500_000):
        self.weights, self.bias, self.memory, self.known = weights, bias, memory, {}

    def word(self, word: str) -> float:
        if len(self.known) >= self.memory:
            self.known.clear()
        self.known[word] = score = float(self.weights[features(word)].sum())
        return score

    def sentences(self, text: str) -> np.ndarray:
        known, learn = self.known, self.word
        logits = [sum([known[w] if w in known else learn(w) for w in set(WORD.findall(s))])
                  for s in sentences(text.lower())]
        return 1 / (1 + np.exp(-np.clip(np.array(logits) + self.bias, -30, 30)))


@lru_cache(maxsize=1)
def scorer(model: Broadcast) -> Scorer:
    """One scorer for all tasks of a Python worker."""
    return Scorer(*model.value)


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_label`` toxic and three times as many
    clean documents, chosen by a hash of their ids, up to ``max_chars`` characters."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order).limit(per_label)
              .union(known.where("toxic = 0").orderBy(order).limit(3 * per_label)))
    rows = documents(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic").toLocalIterator()
    texts, toxic, chars = [], [], 0
    for text, label in rows:
        if (chars := chars + len(text)) > max_chars:
            break
        texts.append(text)
        toxic.append(label)
    return texts, np.array(toxic, np.int64)


def toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 60_000_000,
             offence: float = 0.3) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and ``offending``, the sentences whose own
    probability is at least ``offence``, with their scores.

    Trains on a bounded sample of the labelled documents (``per_label``,
    ``max_chars``) and scores every row's whole text. Null and empty texts
    count as one sentence without words. Without any labels, all scores equal
    the prior.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(*training_sample(docs, labels, per_label, max_chars)))

    @F.pandas_udf("score double, offending array<struct<sentence: string, score: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = scorer(model)
        for texts in batches:
            each = [own.sentences(t) for t in texts]
            where = [[{"sentence": sentences(t)[i], "score": float(p[i])} for i in np.nonzero(p >= offence)[0]]
                     if p.max() >= offence and len(sentences(t)) == len(p) else [] for t, p in zip(texts, each)]
            yield pd.DataFrame({"score": [1 - float(np.exp(np.log1p(-p).sum())) for p in each], "offending": where})

    return documents(docs).select("doc_id", score("text").alias("s")).select("doc_id", "s.*")
