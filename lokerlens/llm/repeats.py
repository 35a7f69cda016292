"""Removes byte strings that repeat anywhere in a corpus, by prefix-free parsing.

A rolling hash picks triggers: of all ``TRIGGER``-byte strings in a window of
``length`` bytes, the one with the least hash. Neighbouring windows with the
same trigger form a phrase, which reaches far enough to hold all of them. Equal
strings have equal triggers at equal offsets, so the dictionary of distinct
phrases decides most of a repetitive corpus: a phrase met twice repeats as a
whole. Only different phrases that share a trigger are compared further, aligned
at the trigger: first in runs of ``RUN`` windows, then, where the bytes that a
run's windows have in common repeat but the run does not, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import mixed, stored

TRIGGER = 32
RUN = 16
PLACE = np.uint64(2 ** 24 - 1)
AT_ONCE = 2 ** 17


def rolling(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending ``lengths``, a hash of every string that long:
    that of two strings, each a power of two long, that cover it."""
    part, size, out = data.astype(np.uint64), 1, []
    for length in lengths:
        while size * 2 <= length:
            part, size = mixed(part[:-size], part[size:]), size * 2
        rest = length - size
        out.append(mixed(part[:len(part) - rest], part[rest:]))
    return out


def phrases(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First window, number of windows, trigger's distance from the first window,
    trigger's hash and own hash of each phrase."""
    for low in range(0, max(0, len(data) - length + 1), AT_ONCE):
        part = np.frombuffer(data, np.uint8)[low:low + AT_ONCE + length - 1]
        hashes, strings = rolling(part, TRIGGER, length)
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        wide, size = length - TRIGGER + 1, 1
        while size * 2 <= wide:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - (wide - size)], least[wide - size:])
        first = np.append(0, np.nonzero(np.diff(least))[0] + 1)
        n = np.diff(np.append(first, len(least)))
        place = (least[first] & PLACE).astype(np.int64)
        # A phrase's first and last window cover it.
        own = mixed(mixed(strings[first], strings[first + n - 1]), n.astype(np.uint64))
        yield low + first, n, place - first, hashes[place].view(np.int64), own.view(np.int64)


def runs(phrases: pd.DataFrame, length: int) -> pd.DataFrame:
    """The runs of windows of each phrase, cut at multiples of ``RUN`` from its trigger.

    ``core`` hashes the bytes that all windows of a whole run have in common and
    ``run`` those of all windows that the phrase has of it.
    """
    data = np.frombuffer(b"".join(phrases["data"]), np.uint8)
    cores, strings = rolling(data, length - RUN + 1, length)
    n, at = phrases["n"].to_numpy(np.int64), phrases["at"].to_numpy(np.int64)
    begin = np.cumsum(n + length - 1) - (n + length - 1)
    nearest, farthest = (at - n + 1) // RUN, at // RUN
    of = np.repeat(np.arange(len(n)), farthest - nearest + 1)
    number = nearest[of] + np.arange(len(of)) - np.searchsorted(of, of)
    first = np.maximum(at[of] - number * RUN - RUN + 1, 0)
    last = np.minimum(at[of] - number * RUN, n[of] - 1)
    core = cores[begin[of] + at[of] - number * RUN]
    edges = (last - first + (at[of] - last) * 2 ** 16).astype(np.uint64)
    run = mixed(mixed(strings[begin[of] + first], strings[begin[of] + last]), edges)
    start = phrases["start"].to_numpy()[of]
    return pd.DataFrame({"key": phrases["key"].to_numpy()[of], "phrase": start, "start": start + first,
                         "n": last - first + 1, "core": core.view(np.int64), "run": run.view(np.int64)})


def cut(data: bytes, spans: list, length: int) -> tuple[bytes, int, int]:
    """What is left without the windows in ``spans``, bytes removed and runs removed."""
    edge = np.zeros(len(data) + 1, np.int32)
    for start, n in spans:
        edge[start] += 1
        edge[start + n + length - 1] -= 1
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, ``n_bytes``, ``kept`` (the bytes left), ``n_removed`` and
    ``n_spans`` (runs removed) of each row.

    Every byte that lies in a string of ``length`` bytes which also starts
    anywhere else in the input goes, the first occurrence included. Null texts
    count as empty; shorter texts than ``length`` stay whole. Repeated rows are
    repeats of each other. ``length`` must be at least ``TRIGGER + RUN``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.encode("text", "UTF-8").alias("data"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["start", "n", "at", "trigger", "phrase"]
        for batch in batches:
            found = [(key, part) for key, data in zip(batch["key"], batch["data"]) for part in phrases(bytes(data), length)]
            if found:
                columns = dict(zip(names, map(np.concatenate, zip(*(part for _, part in found)))))
                yield pd.DataFrame({"key": np.repeat([k for k, _ in found], [len(p[0]) for _, p in found]), **columns})

    parsed = stored(texts.select("key", "data").mapInPandas(
        parse, "key long, start int, n short, at short, trigger long, phrase long"))
    shared = parsed.groupBy("trigger").agg(F.count("*").alias("times")).where("times > 1").select("trigger")
    parsed = stored(parsed.join(shared, "trigger"))

    dictionary = stored(parsed.groupBy("trigger", "phrase").agg(
        F.count("*").alias("times"), F.max("key").alias("key"), F.max_by("start", "key").alias("start"),
        F.max("n").alias("n"), F.max("at").alias("at")))
    whole = parsed.join(dictionary.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(
        "key", "start", "n")

    # One occurrence, with its bytes, of each phrase that shares its trigger with another phrase.
    several = dictionary.groupBy("trigger").agg(F.count("*").alias("kinds")).where("kinds > 1").select("trigger")
    wanted = dictionary.join(several, "trigger").groupBy("key").agg(F.collect_set(F.struct("start", "n", "at")).alias("p"))
    bytes_of = lambda p: F.substring("data", p.start + 1, p.n + length - 1).alias("data")
    compared = stored(texts.join(wanted, "key").select("key", F.inline(F.transform(
        "p", lambda p: F.struct(p.start.alias("start"), p.n.alias("n"), p.at.alias("at"), bytes_of(p))))))

    cells = stored(compared.mapInPandas(
        lambda batches: (runs(b, length) for b in batches if len(b)),
        "key long, phrase int, start int, n short, core long, run long"))
    kinds = stored(cells.groupBy("core", "run").agg(
        F.count("*").alias("times"), F.max("key").alias("key"), F.max_by(F.struct("phrase", "start", "n"), "key").alias("r"))
        .select("core", "run", "times", "key", "r.*"))
    again = cells.join(kinds.where("times > 1").select("core", "run"), ["core", "run"]).select("key", "start", "n")

    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    open_runs = kinds.join(several, "core").groupBy("key", F.col("phrase").alias("start")).agg(
        F.collect_set(F.struct(F.col("start").alias("first"), F.col("n").alias("many"))).alias("runs"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, start, data, wanted in zip(batch["key"], batch["start"], batch["data"], batch["runs"]):
                strings, = rolling(np.frombuffer(data, np.uint8), length)
                at = np.concatenate([np.arange(r["first"], r["first"] + r["many"]) for r in wanted])
                rows.append((np.full(len(at), key), at, strings[at - start].view(np.int64)))
            if rows:
                yield pd.DataFrame(dict(zip(["key", "start", "window"], map(np.concatenate, zip(*rows)))))

    seen = stored(compared.join(open_runs, ["key", "start"]).select("key", "start", "data", "runs").mapInPandas(
        windows, "key long, start int, window long"))
    place = F.xxhash64("key", "start")
    repeated = seen.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("window")
    single = seen.join(repeated, "window").select("key", "start", F.lit(1).cast("short").alias("n"))
    spans = whole.union(again).union(single).groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(bytes(d), 0, 0) if s is None else cut(bytes(d), [(x["start"], x["n"]) for x in s], length)
                             for d, s in zip(data, spans)], columns=["kept", "n_removed", "n_spans"])

    return texts.join(spans, "key", "left").select(
        "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), remove("data", "spans").alias("r")).select(
        "doc_id", "n_bytes", "r.*")
