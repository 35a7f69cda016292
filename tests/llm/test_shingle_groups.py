"""Near-duplicate groups by common shingles against all pairs.

All texts are made up for the tests.
"""

import random

import pytest

from lokerlens.llm import minhash

SCHEMA = "doc_id long, text string, `key` string, part string, root string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows, alike):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= alike * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g] if s else i) for (i, _), s, g in zip(rows, sets, group)), key=repr)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(3, 6)))
    texts = []
    for base in range(4):
        words = [word() for _ in range(150)]
        for copy in range(45):
            changed = list(words)
            for at in pick.sample(range(150), pick.randint(0, 8)):
                changed[at] = word()
            texts.append(" ".join(changed).upper() if copy % 7 == 0 else "\n".join(changed))
    texts += [None, "", " \t", "one", "One", "two words", texts[0], texts[0], "é à" * 30, " ".join(["ha"] * 9000)]
    out = list(enumerate(texts, 5))
    return out + [out[3], (None, texts[1]), (None, "nobody's text")]


@pytest.mark.parametrize("in_one_task, cell_bytes", [(4096, 4 << 20), (10, 9000)])
def test_equals_all_pairs(spark, rows, in_one_task, cell_bytes):
    table = spark.createDataFrame([(*r, "k", "p", "r") for r in rows], SCHEMA)
    found = minhash.near_duplicates(table, in_one_task=in_one_task, cell_bytes=cell_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == by_all_pairs(rows, 85)


def test_no_rows(spark, rows):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
