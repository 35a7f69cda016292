"""A class-based bigram language model in the manner of Brown and others.

Words are dealt into classes by exchange: a word moves to the class that makes
the training text likeliest. A text's probability is the product of class
transitions and of each word's share of its class. Words met too seldom to say
where they belong, unseen ones included, form one class with add-one shares.

Frequent words are exchanged in rounds until the classes have settled. They
count as frequent from a fixed share of the tokens, so their number has a bound
(one over that share) that no corpus exceeds, and tables over frequent words and
classes may go to every task. All other words, whose number grows with the
corpus, are then exchanged once among the settled classes. Their counts and
classes stay in Spark: documents are scored in blocks, and each block looks up
only its own distinct words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import stored

END = b"\n"  # no word holds white space


def tokens(text: str) -> list[bytes]:
    """Lower-cased words and one end."""
    return [*text.encode().lower().split(), END]


def word_counts(texts: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``word`` and ``n`` over all texts, summed in each task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > at_once:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(texts: DataFrame, frequent: dict[bytes, int]) -> DataFrame:
    """How often each frequent word ``a`` precedes ``b``; all others share the id 0."""
    ids, size = texts.sparkSession.sparkContext.broadcast(frequent), len(frequent) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        look, first = ids.value.get, ids.value[END]
        for batch in batches:
            seen = np.array([first, *(look(w, 0) for text in batch["text"] for w in tokens(text))], np.int64)
            pairs, n = np.unique(seen[:-1] * size + seen[1:], return_counts=True)
            yield pd.DataFrame({"a": pairs // size, "b": pairs % size, "n": n})

    return texts.select("text").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def best_classes(after: np.ndarray, before: np.ndarray, table: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """For each row of neighbours by class, the class of ``choice`` that makes them likeliest; ties go to the first."""
    logs = np.log(table + 0.1)
    gain = (after @ (logs - np.log(table.sum(1) + 1)[:, None]).T
            + before @ (logs - np.log(table.sum(0) + 1)[None, :]))
    return choice[gain[:, choice].argmax(1)]


def exchange(pairs: DataFrame, n_words: int, n_classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Each frequent word's class by its id, and the counts of class pairs.

    In each round Spark sums every word's neighbours by class, and half of the
    words move to the class that explains these neighbours best. Id 0 keeps
    class 0 to itself.
    """
    spark = pairs.sparkSession
    of = np.append(0, np.arange(n_words) % (n_classes - 1) + 1)
    for turn in range(rounds + 1):
        classes = F.broadcast(spark.createDataFrame(pd.DataFrame({"w": np.arange(n_words + 1), "c": of})))
        side = lambda word, other: (pairs.join(classes, F.col(other) == F.col("w")).groupBy(F.col(word).alias("x"), "c")
                                    .agg(F.sum("n").alias("n"), F.lit(word).alias("side")))
        found = side("a", "b").union(side("b", "a")).toPandas()
        after, before = np.zeros((n_words + 1, n_classes)), np.zeros((n_words + 1, n_classes))
        for into, name in ((after, "a"), (before, "b")):
            own = found[found["side"] == name]
            into[own["x"], own["c"]] = own["n"]
        table = np.zeros((n_classes, n_classes))
        np.add.at(table, of, after)
        if turn == rounds:
            return of, table
        moves = (np.arange(n_words + 1) % 2 == turn % 2) & (np.arange(n_words + 1) > 0)
        of = np.where(moves, best_classes(after, before, table, np.arange(1, n_classes)), of)


def other_words(texts: DataFrame, frequent: dict[bytes, int], of: np.ndarray, table: np.ndarray,
                least_count: int, at_once: int = 6_000_000) -> DataFrame:
    """``word``, ``n`` and ``class`` of all words that aren't frequent.

    Each makes one exchange: its neighbours' classes, summed over all texts,
    choose its own, one that frequent words have. Words met less than
    ``least_count`` times stay in class 0. Texts are counted in runs of about
    ``at_once`` bytes, which bounds the memory however long they are.
    """
    sent, size, settled = texts.sparkSession.sparkContext.broadcast((frequent, of.astype(np.int16))), len(table), np.unique(of[1:])

    def runs(batch: pa.RecordBatch) -> Iterator[list[str]]:
        run = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // at_once
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(run)]):
            yield batch["text"][start:end].to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per word of some texts. Each of its ``places`` is a number of times by ``2 * size``
        plus the class of the next word or, from ``size``, that of the word before."""
        ids, of = sent.value
        for run in (run for batch in batches for run in runs(batch)):
            local: dict[bytes, int] = {}
            w = np.fromiter((ids.get(x) or -1 - local.setdefault(x, len(local)) for texts in ([""], run)
                             for text in texts for x in tokens(text)), np.int32)
            c = of[np.maximum(w, 0)]
            at = np.nonzero(w < 0)[0]  # never the first or the last, which are ends
            word = (-1 - w[at]).astype(np.int64) * 2 * size
            codes, n = np.unique(np.concatenate([word + c[at + 1], word + size + c[at - 1]]), return_counts=True)
            first = np.searchsorted(codes, np.arange(len(local) + 1) * 2 * size)
            yield pa.RecordBatch.from_arrays([pa.array(list(local), pa.binary()), pa.ListArray.from_arrays(
                pa.array(first, pa.int32()), pa.array(codes % (2 * size) + n * 2 * size, pa.int64()))], ["word", "places"])

    @F.pandas_udf("int")
    def choose(places: pd.Series) -> pd.Series:
        sums, often = np.zeros((len(places), 2 * size)), places.notna()
        for row, found in zip(sums, places):
            if found is not None:
                row[found % (2 * size)] = found // (2 * size)
        return pd.Series(best_classes(sums[:, :size], sums[:, size:], table, settled)).where(often.to_numpy(), 0)

    # Words are dealt out once, with all their places; both sums then stay in their partitions.
    # No word here is frequent, so none is hot.
    dealt = texts.select("text").mapInArrow(count, "word binary, places array<bigint>").repartition("word")
    found = (dealt.select("word", F.explode("places").alias("x"))
             .select("word", (F.col("x") % (2 * size)).alias("place"), F.expr(f"x div {2 * size}").alias("n"))
             .groupBy("word", "place").agg(F.sum("n").alias("n")).groupBy("word")
             .agg(F.sum(F.when(F.col("place") < size, F.col("n"))).alias("n"),
                  F.collect_list(F.col("n") * 2 * size + F.col("place")).alias("places")))  # at most two for each class
    return found.select("word", "n", choose(F.when(F.col("n") >= least_count, F.col("places"))).alias("class"))


def class_pairs(scored: DataFrame, n_classes: int) -> np.ndarray:
    """How often a word of each class follows one of each class in the column ``classes``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_classes ** 2, np.int64)
        for batch in batches:
            for path in batch["classes"]:
                c = np.frombuffer(path, np.uint8).astype(np.int64)
                total += np.bincount(c[:-1] * n_classes + c[1:], minlength=n_classes ** 2)
        pair = np.nonzero(total)[0]
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    table = np.zeros(n_classes ** 2)
    for r in scored.select("classes").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r.pair] = r.n
    return table.reshape(n_classes, n_classes)


def class_ngrams(docs: DataFrame, held_out: Column, share: float = 5e-5, least_count: int = 3, n_classes: int = 64,
                 rounds: int = 8) -> DataFrame:
    """Scores every row's whole text with a model of those not ``held_out``.

    Returns doc_id, held_out, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word frequencies), ``score`` (under the class model) and its
    ``perplexity`` by token. Null and empty texts are one end. Repeated rows
    count each time. Without training texts every word is unseen. A word that
    several classes suit equally joins the first of them. Other columns of
    ``docs`` are ignored, whatever their names. ``n_classes`` is at most 256.
    """
    spark = docs.sparkSession
    # As text, since pandas would round whole numbers beside a null.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        held_out.alias("held_out"))
    train = texts.where("not held_out")
    counts = stored(word_counts(train))
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.where((F.col("n") >= share * total) | (F.col("word") == END)).collect()
    rows = sorted(((bytes(r.word), r.n) for r in rows), key=lambda r: (-r[1], r[0])) or [(END, 0)]
    ids = {word: i for i, (word, _) in enumerate(rows, 1)}
    of, table = exchange(stored(pair_counts(train, ids)), len(ids), n_classes, rounds)
    others = stored(other_words(train, ids, of, table, least_count))

    n = np.array([0, *(n for _, n in rows)], np.float64)
    members, n_rare = np.bincount(of, n, n_classes), 0
    for r in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        members[r["class"]] += r.n
        n_rare += r.words * (r["class"] == 0)
    model = spark.sparkContext.broadcast((ids, of, n, members))
    least = np.log10(total + vocabulary + 1)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document with its words' ids, packed since they are shuffled, and a row per other word of the
        block; these have ids below 0."""
        look = model.value[0].get
        for k, batch in enumerate(batches):
            block, other = (TaskContext.get().partitionId() << 32) + k, {}
            path = [zlib.compress(np.array([look(x) or -1 - other.setdefault(x, len(other)) for x in tokens(text)], "<i4"), 1)
                    for text in batch["text"]]
            yield batch[["doc_id", "held_out"]].assign(block=block, path=path, word=None, id=None)
            yield pd.DataFrame({"word": list(other), "id": range(len(other))}).assign(
                block=block, doc_id=None, held_out=None, path=None)

    parts = stored(texts.mapInPandas(
        numbered, "block long, doc_id string, held_out boolean, path binary, word binary, id int"))
    found = parts.where("word is not null").select("block", "word", "id").join(others, "word").select(
        F.col("block").alias("of_block"), "id", "n", "class")

    def classed(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """All of a score but the class transitions, whose counts need every word's class first."""
        ids, of, n, members = model.value
        paths = [np.frombuffer(zlib.decompress(path), "<i4") for path in block["path"]]
        size = -min((int(path.min()) for path in paths), default=0)
        # A negative id counts from the end, where the block's other words stand in reverse.
        n, of = np.append(n, np.zeros(max(size, 0))), np.append(of, np.zeros(max(size, 0), np.int64))
        n[-1 - found["id"]], of[-1 - found["id"]] = found["n"], found["class"]
        plain = np.log10(n + 1)
        in_class = np.where(of > 0, np.log10(np.maximum(n, 0.5) / np.maximum(members[of], 0.5)),
                            plain - np.log10(members[0] + n_rare + 1))
        return pd.DataFrame({
            "doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": [len(p) for p in paths],
            "n_known": [int((n[p] > 0).sum()) for p in paths],
            "base_score": [plain[p].sum() - least * len(p) for p in paths],
            "in_class": [in_class[p].sum() for p in paths],
            "classes": [of[np.append(ids[END], p)].astype(np.uint8).tobytes() for p in paths]})

    scored = stored(parts.where("word is null").select("block", "doc_id", "held_out", "path").groupBy("block").cogroup(
        found.groupBy("of_block")).applyInPandas(classed, "doc_id string, held_out boolean, n_tokens long, n_known long, "
                                                 "base_score double, in_class double, classes binary"))
    table = class_pairs(scored.where("not held_out"), n_classes)
    prior = (members + 1) / (members + 1).sum()
    moves = np.log10((table + 10 * prior) / (table.sum(1, keepdims=True) + 10))

    @F.pandas_udf("double")
    def transitions(classes: pd.Series) -> pd.Series:
        each = (np.frombuffer(path, np.uint8) for path in classes)
        return pd.Series([moves[c[:-1], c[1:]].sum() for c in each], dtype="float64")

    return scored.withColumns({"train_tokens": F.lit(total).cast("long"), "score": F.col("in_class") + transitions("classes")}).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
