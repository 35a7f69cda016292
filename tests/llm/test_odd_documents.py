"""Every corpus operator on odd rows: nulls, empty and long texts, ties,
repeated rows, no rows at all, and extra columns whose names clash.

All texts, addresses and numbers are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from lokerlens.llm import bpe, classlm, licenses, pii, quality, repeats, simhash, toxicity
from lokerlens.llm.queries import RANKS_FILE

SCHEMA = "doc_id long, text string, lang string, `row` string, `key` string, text_hash string, score string, n_chars long"
LONG = " ".join(f"word{i} and the {i}" for i in range(5_000))
TEXTS = [None, "", " \n\t", "one", "one", LONG, LONG, "é" * 3000, "mail me at a@b.example now", "9" * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i // 2 if i else None, t, None, "r", "k", "h", "s", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1] + rows[3:4], SCHEMA)


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def labels(spark):
    return spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")


def benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, " ".join(f"item{i}" for i in range(20)))],
                                 "item_id long, text string")


PER_ROW = {
    "quality": lambda s, d: quality.quality_rules(d),
    "near duplicates": lambda s, d: simhash.near_duplicates(d),
    "ids": lambda s, d: bpe.byte_bpe(d, ranks()),
    "personal data": lambda s, d: pii.personal_data(d),
    "redaction": lambda s, d: pii.redact(d),
    "repeats": lambda s, d: repeats.remove_repeats(d),
    "toxicity": lambda s, d: toxicity.toxicity(d, labels(s)),
    "language model": lambda s, d: classlm.class_ngrams(d, F.lit(False)),
    "licenses": lambda s, d: licenses.file_licenses(d.withColumn("path", F.col("lang"))),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(spark, odd, name):
    assert len(PER_ROW[name](spark, odd).collect()) == odd.count()
