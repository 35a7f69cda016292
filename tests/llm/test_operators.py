"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses, numbers and insults are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lokerlens.llm import bpe, classlm, decontaminate, licenses, pii, quality, repeats, simhash, toxicity
from lokerlens.llm.components import connected_components
from lokerlens.llm.queries import RANKS_FILE


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


def test_ids_equal_the_tokenizer_library():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    own = bpe.ByteBpe(ranks, memory=10)
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    texts = ["".join(pick.choices(["a", "the", "ing", " ", "\n", "é", "12", "!?", "日本", "<|endoftext|>"], k=40))
             for _ in range(300)] + ["a" * 5000, "".join(pick.choices("abcing", k=20_000))]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


@pytest.mark.parametrize("in_one_task", [8192, 3])
@pytest.mark.parametrize("radius", [1, 4])
def test_fingerprint_groups(spark, radius, in_one_task):
    pick = random.Random(radius)
    prints = [0]
    for _ in range(150):
        near = pick.choice(prints) if pick.random() < 0.7 else pick.getrandbits(64)
        prints.append(near ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, radius + 1))))
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    found = connected_components(simhash.fingerprint_links(
        spark.createDataFrame([(p,) for p in prints], "f long"), radius, in_one_task))
    found = {r.node: r.root for r in found.collect()}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if ((a ^ b) % 2 ** 64).bit_count() <= radius)
    assert {p: found.get(p, p) for p in prints} == root


def test_groups_with_many_copies(spark):
    """Most rows share one text, others are near copies of it, repeated rows or have no id."""
    words = prose(7, 400).split()
    near = [" ".join(words[:i] + ["other"] + words[i + 1:]) for i in range(0, 300, 10)]
    rows = [(i, " ".join(words)) for i in range(100, 2200)] + list(enumerate(near, 50)) + [(3, prose(8, 50))] * 2
    rows += [(None, " ".join(words)), (None, prose(9, 50)), (9, ""), (8, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(table).collect()
    prints = {r.fingerprint for r in found}
    least = {p: min((r.doc_id for r in found if r.fingerprint == p and r.doc_id is not None), default=None) for p in prints}
    for _ in prints:
        least = {p: min((least[q] for q in prints if ((p ^ q) % 2 ** 64).bit_count() <= 4 and least[q] is not None), default=None)
                 for p in prints}
    assert len(found) == len(rows) and all(r.component_id == least[r.fingerprint] for r in found)
    kept = [r.doc_id for r in simhash.one_per_group(table).collect()]
    assert sorted(kept, key=str) == sorted({*least.values()}, key=str)


def test_links_across_the_sign_bit():
    members = np.array([-2 ** 63 + 1, -2 ** 63 + 2, 0])
    assert {x for link in simhash.local_links(members, 2) for x in link} == set(members.tolist())


def test_repeats_by_brute_force(spark):
    pick, base = random.Random(5), [prose(k, 80) for k in range(4)]
    texts = ["".join(pick.choice(base)[a:a + pick.randint(50, 400)] for a in pick.sample(range(300), 3)) for _ in range(25)]
    texts += ["ab" * 300, "short", base[0], base[0]]
    data = [t.encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.remove_repeats(docs(spark, texts)).collect():
        d, gone = data[r.doc_id], set()
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone |= set(range(i, i + 200))
        assert bytes(r.kept) == bytes(c for i, c in enumerate(d) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_repeated_phrases(spark):
    texts = ["a b c a b c x", "a b c d", "a a a a", "x y z x y z x y", "a b"]
    found = quality.quality_rules(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in found] == [6, 0, 4, 8, 0]


def test_other_languages_need_no_listed_stop_words(spark):
    texts = [" ".join(f"kata{i} yang" for i in range(60))] * 2 + [" ".join(f"word{i} the" for i in range(60))]
    rows = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(zip(texts, ("id", "en", None)))],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(rows).collect()} == {0, 2}


def test_nothing_is_known_without_training_texts(spark):
    found = classlm.class_ngrams(docs(spark, ["a b", ""]), F.lit(True)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(3, 0, 0), (1, 0, 0)}


def test_a_long_word_before_an_identifier_is_one_pattern(spark):
    before = "x" * 80
    texts = [f"{before}{'y' * (i % 2)} user{i}@mail.example today" for i in range(20)] + [f"{before} ext55301 today"]
    found = {r.doc_id: [s.value for s in r.induced] for r in pii.personal_data(docs(spark, texts)).collect()}
    assert found[20] == ["ext55301"]


def test_benchmark_items_with_small_changes(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 40)) for i in range(3)], "item_id long, text string")
    words = prose(101, 40).split()
    changed = " ".join(words[:20] + ["changed"] + words[21:])
    other = " ".join(words[:12]) + " " + prose(8, 60)
    texts = [prose(1, 90) + " " + prose(100, 40).upper() + ". " + prose(2, 50), changed, other, prose(4, 300)]
    found = decontaminate.benchmark_leaks(docs(spark, texts), items, least=0.7, items_at_once=1)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, "0"), (1, "1")}


def test_texts_without_benchmark_items_stay_whole(spark):
    items = spark.createDataFrame([(i, prose(100 + i, 40)) for i in range(6)] + [(7, None), (8, "")], "item_id long, text string")
    texts = [f"{prose(i, 30)} {prose(100 + i, 40)}" if i < 6 else prose(i, 200) for i in range(12)] + [None, ""]
    table = docs(spark, texts).withColumn("item_id", F.lit("own"))
    for at_once in (2, 5000):
        left = decontaminate.without_leaks(table, items, items_at_once=at_once).collect()
        assert {tuple(r) for r in left} == {(i, t, "own") for i, t in enumerate(texts) if i >= 6}


def test_changed_items_by_brute_force(spark):
    """Every window of an item's length is compared with the item."""
    pick, items = random.Random(12), {i: prose(700 + i, 60).split() for i in range(60)}
    texts = []
    for i, words in items.items():
        at = pick.sample(range(60), i % 4)
        changed = [f"x{j}" if j in at else w for j, w in enumerate(words)]
        texts.append([*prose(i, 20).split(), *changed, *prose(i + 100, 20).split()])
    runs = lambda words: Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    alike = lambda a, b: (a & b).total() / (a | b).total()
    expected = {(d, str(i)) for d, t in enumerate(texts) for i, words in items.items()
                if max(alike(runs(t[k:k + 60]), runs(words)) for k in range(len(t) - 59)) >= 0.8}
    found = decontaminate.benchmark_leaks(docs(spark, map(" ".join, texts)), spark.createDataFrame(
        [(i, " ".join(words)) for i, words in items.items()], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= expected and len(found) >= 0.95 * len(expected) and len(expected) > 20


def test_patterns_bring_in_other_identifiers(spark):
    texts = [f"contact user{i}@mail.example today" for i in range(20)] + ["contact ext55301 today", "room 12 is free"]
    found = {r.doc_id: [s.value for s in r.induced] for r in pii.personal_data(docs(spark, texts)).collect()}
    assert found[20] == ["ext55301"] and found[21] == []


def test_toxicity_of_held_out_documents(spark):
    texts = [prose(i, 60) + (f". you dreadful{i % 3} {prose(i + 900, 4)}. " if i % 4 == 0 else ". ") + prose(i + 500, 60)
             for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs(spark, texts), labels).where("doc_id >= 160").collect()
    right = [(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found]
    assert sum(right) >= 0.95 * len(right)
    offending = [r.offending[0].sentence for r in found if r.doc_id % 4 == 0 and r.offending]
    assert offending and all("dreadful" in s for s in offending)


def test_class_model_beats_word_frequencies(spark):
    pick = random.Random(9)
    texts = [" ".join(pick.choice(["red", "blue", "green"]) + " " + pick.choice(["car", "house", "tree"]) for _ in range(50))
             for _ in range(60)]
    found = classlm.class_ngrams(docs(spark, texts), F.col("doc_id") % 5 == 0, n_classes=8).collect()
    assert all(r.score > r.base_score for r in found) and {r.n_tokens for r in found} == {101}


def test_word_frequencies_by_brute_force(spark):
    texts = [prose(i, 30) for i in range(20)] + ["A a\x0ba  Ä ä", "", None, "one", "one", "unseen only here"]
    train = [t for i, t in enumerate(texts) if i % 4]
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), "\n"]
    seen = Counter(w for t in train for w in split(t))
    for r in classlm.class_ngrams(docs(spark, texts), F.col("doc_id") % 4 == 0, n_classes=4).collect():
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), seen.total())
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words))
        assert r.score < 0


@pytest.fixture()
def large_batches(spark):
    """Python steps get up to 10,000 rows at once, as in a session without settings."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    yield
    spark.conf.set(name, before)


def test_rare_words_of_every_text_are_counted(spark, large_batches):
    texts = spark.range(5000).select(F.concat(F.lit("w"), "id").alias("text")).coalesce(1)
    found = classlm.other_words(texts, {classlm.END: 1}, np.array([0, 1]), np.zeros((2, 2)), 3)
    assert found.agg(F.sum("n"), F.count("*")).first() == (5000, 5000)


def test_words_of_many_texts_are_known(spark, large_batches):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text")).coalesce(1)
    found = classlm.class_ngrams(rows, F.lit(False), share=0.01, n_classes=4, rounds=1).collect()
    assert len(found) == 5000 and {(r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(2, 2, 10_000)}
    expected = math.log10(2 / 15_002) + math.log10(5001 / 15_002)
    assert all(r.base_score == pytest.approx(expected) for r in found)


def test_large_ids_stay_whole_beside_a_null_id(spark):
    ids = [None, 2 ** 53 + 1, 2 ** 62 + 1, 3]
    rows = spark.createDataFrame([(i, "one text") for i in ids], "doc_id long, text string")
    found = classlm.class_ngrams(rows, F.lit(False), n_classes=4, rounds=1)
    assert found.schema["doc_id"].dataType == rows.schema["doc_id"].dataType
    assert {r.doc_id for r in found.collect()} == set(ids)


def test_rarer_words_join_the_class_of_their_neighbours(spark):
    pick = random.Random(4)
    colours, things = ([f"{kind}{i}" for i in range(150)] for kind in ("colour", "thing"))
    phrase = "see the {} paint on old {} wheels".format
    texts = [" ".join(phrase(pick.choice(colours), pick.choice(things)) for _ in range(20)) for _ in range(80)]
    texts += [phrase(*pair) for pair in zip(colours, things)] + [phrase(*pair) for pair in zip(things, colours)]
    found = classlm.class_ngrams(docs(spark, texts), F.col("doc_id") >= 80, share=0.05, n_classes=6)
    mean = {r.swapped: r.mean for r in found.where("doc_id >= 80").groupBy((F.col("doc_id") >= 230).alias("swapped"))
            .agg(F.avg("score").alias("mean")).collect()}
    assert mean[False] > mean[True] + 1


def test_licence_texts_are_told_apart(spark):
    from lokerlens.llm.license_texts import TEMPLATES
    holder = "Copyright (c) 2020, Jane Roe. All rights reserved.\n\n"
    whole = {name: text for name, text in TEMPLATES if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause") and len(text) > 100}
    title = lambda name, version: f"   GNU {name} PUBLIC LICENSE\n      {version}\n\nEveryone is permitted to copy this document.\n"
    texts = {name: holder + text.replace("the copyright holder nor", "Roe Ltd nor").replace(". ", ".\n") for name, text in whole.items()}
    texts |= {"GPL-2.0": title("GENERAL", "Version 2, June 1991"), "GPL-3.0": title("GENERAL", "Version 3, 29 June 2007"),
              "LGPL-2.1": title("LESSER GENERAL", "Version 2.1, February 1999"),
              "LGPL-3.0": title("LESSER GENERAL", "Version 3, 29 June 2007"),
              "AGPL-3.0": title("AFFERO GENERAL", "Version 3, 19 November 2007"),
              "MPL-2.0": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
              "Apache-2.0": "    Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\nTERMS"}
    files = [(i, f"{name}/LICENSE", text) for i, (name, text) in enumerate(texts.items())]
    comment = "".join(f" * {line}\n" for line in texts["BSD-3-Clause"].split("\n"))
    files += [(90, "BSD-3-Clause/x.c", f"/*\n{comment} */\nint x;"), (91, "GPL-2.0-only/y.c", "// SPDX-License-Identifier: GPL-2.0-only\n"),
              (89, "none/LICENSE", title("GENERAL", "Version 1, February 1989")),
              (92, "MIT/none/LICENSE", "All rights reserved by their owners."), (93, "MIT/none/z.c", "int z;"), (94, "MIT/z.c", "int z;")]
    assert len(texts) == 11
    found = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.path: r.license for r in found} == {p: None if "none" in p else p.split("/")[0] for _, p, _ in files}


def test_licenses_come_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"),
             (3, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), (4, "a/y.txt", "text"),
             (5, "a/b/z.txt", "Licensed under CC BY-NC 4.0."), (6, "ab/w.txt", "text"), (7, None, "text")]
    found = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {
        1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "MIT", 5: "CC-BY-NC-4.0", 6: None, 7: None}


def test_no_text_is_repeated_for_each_of_its_terms(spark, monkeypatch):
    monkeypatch.setattr(licenses, "stored", lambda df: df)
    files = spark.createDataFrame([(1, "LICENSE", f"Released under the MIT License.\n\n{prose(1, 500)}")],
                                  "doc_id long, path string, text string")
    plan = licenses.file_licenses(files)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan and not re.search(r"hashpartitioning\([^)]*\bline#", plan)
