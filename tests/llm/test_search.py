"""Ranked search against scoring every pair.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lokerlens.llm import search

DOCS = "doc_id long, text string, item string, score string, n string"
ITEMS = "item_id long, text string, doc_id long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_all_pairs(docs, items, limit):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, c in counted for t in c)
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeé7", k=pick.randint(1, 5))) for _ in range(400)]
    common = [1 / (i + 1) for i in range(400)]
    text = lambda n: pick.choice([" ", ", ", "_", "\n"]).join(pick.choices(words, common, k=n))
    docs = [(i, text(pick.randint(1, 80))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, "?! ..."), (803, docs[5][1]), docs[6], (None, docs[5][1]), (804, "AB " * 9000)]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "-"), (42, "unheardof"), (43, docs[5][1]), (43, docs[5][1])]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 19, 500])
def test_equals_scoring_all_pairs(spark, tables, block_bytes):
    docs, items = tables
    found = search.best_documents(spark.createDataFrame([(*r, "i", "s", "n") for r in docs], DOCS),
                                  spark.createDataFrame([(*r, 1) for r in items], ITEMS), 10, block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == by_all_pairs(docs, items, 10)


def test_passes_over_documents_that_cannot_rank():
    n_docs, rare = 4096, np.arange(4096) // 8 + 1
    doc = np.repeat(np.arange(n_docs), 2)
    term = np.stack([np.zeros(n_docs, int), rare], 1).ravel()
    gain = np.where(term == 0, 1, 100)
    items = search.item_nodes([np.array([0, t]) for t in range(1, 65)])
    best = search.Best(64, 5)
    scored = search.search(items, search.Documents(doc, term, gain, n_docs, 513), np.arange(n_docs), best)
    assert [found for found in best.found] == [[(-101, 8 * i + k) for k in range(5)] for i in range(64)]
    assert scored < n_docs * 64 / 20


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one_doc, one_item = [(1, "a b", "i", "s", "n")], [(1, "a", 1)]
    assert search.best_documents(docs, items).collect() == []
    assert search.best_documents(docs, spark.createDataFrame(one_item, ITEMS)).collect() == []
    assert search.best_documents(spark.createDataFrame(one_doc, DOCS), items).collect() == []
