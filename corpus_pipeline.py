"""Turns raw documents into token ids for training, in five stages.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lokerlens.llm import bpe, decontaminate, pii, quality, simhash
from lokerlens.llm.common import stored
from lokerlens.llm.queries import RANKS_FILE, table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_per_group(docs, shingle=4, radius=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return pii.redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers,
    their number, and the text that they decode to."""
    coded = bpe.byte_bpe(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", different_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", anonymous_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is written
    and read back before the next starts."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
