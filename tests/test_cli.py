"""The job runner finds every job and stores a result as a new version."""

from __future__ import annotations

from lokerlens import cli


def test_runner_stores_result(spark, sf0001):
    first = cli.main(["skill_demand", sf0001, "--show", "0"])
    second = cli.main(["skill_demand", sf0001, "--show", "0"])
    assert first != second
    assert spark.read.parquet(first).count() == 16 == spark.read.parquet(second).count()
