"""Consecutive ranks over a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_ordinal(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order`` (unique per row).

    The rows are range-partitioned and sorted within partitions, so
    monotonically_increasing_id numbers each partition's rows consecutively
    in order; the frame is checkpointed to freeze those ids. Each partition's
    offset is the running total of the partition sizes (one row per
    partition, broadcast back). No task ever holds more than its own range.
    """
    cols = [F.col(c) for c in order]
    ranked = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.checkpoint()
    ranked = ranked.withColumns({"_pid": F.shiftright("_mid", 33)})
    ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft("_pid", 33))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a broadcast whose size is bounded by the
    # partition count, not by the data.
    out = ranked.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return (out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_mid", "_pid", "_local", "_off"))
