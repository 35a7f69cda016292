"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lokerlens.session import checkpoint_dir

#: White space that separates words: space, tab, line feed, vertical tab,
#: form feed and carriage return. Python's ``bytes.split()`` uses the same six.
SPACE = r"[\x20\x09-\x0D]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage and survives lost executors; nothing is kept in an
    executor's own memory or disk. What was shuffled for it is dropped at once,
    where Spark would keep it until the driver next collects garbage.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, table: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each ``key``
    and in ``n`` the number of ``rows`` that have it.

    No more than ``share`` keys can each have over one in ``share`` rows. Their
    part of the table goes to every task, so that rows of a hot key stay where
    they are; all others meet in a shuffle. Both tables are read twice.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * share > total
    few = F.broadcast(table.where(hot))
    return rows.join(few, key).union(
        rows.join(few.select(key), key, "left_anti").join(table.where(~hot), key))


def documents(docs: DataFrame) -> DataFrame:
    """The two columns every operator reads; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words, in order."""
    return F.array_remove(F.split(text, SPACE), "")


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    with np.errstate(over="ignore"):
        out = a * np.uint64(0x9E3779B97F4A7C15)
        out += b
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(29)
        return out
