"""The corpus operators applied to the tables of a data folder.

Each query takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one row per document with counts and digests
of what its operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lokerlens.llm import (bpe, centroids, classlm, decontaminate, minhash, pii, quality, repeats, search,
                           simhash, toxicity)
from lokerlens.llm.common import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    base = [r.name for r in quality.BASE_RULES]
    return quality.quality_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken", F.array(*map(F.lit, base))).alias("base_failed"), "kept", "broken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of what they decode to."""
    coded = bpe.byte_bpe(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one id in ``parts``, by CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels that aren't held out."""
    labels = table(spark, folder, "labels").where(~held_out(4))
    return toxicity.toxicity(table(spark, folder, "documents"), labels).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "offending")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, and where."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each known format."""
    found = pii.personal_data(table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long")
    counts = {f"n_{kind}": of(kind) for kind, *_ in pii.KINDS}
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.concat("known", "induced")).alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that repeat."""
    left = repeats.remove_repeats(table(spark, folder, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a class-based model of those not held out."""
    return classlm.class_ngrams(table(spark, folder, "documents"), held_out(7))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document is in, by common shingles, and which one of it to keep."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle=5, alike=85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster, with how tight that cluster and the whole clustering are."""
    found = stored(centroids.clusters(table(spark, folder, "embeddings")))
    # One row for each cluster.
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(tight), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), limit=10)
