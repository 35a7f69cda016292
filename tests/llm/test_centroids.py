"""Centroid clustering against a plain computation of the same rounds."""

import hashlib
import math
import random

import numpy as np
import pytest

from lokerlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, v string"


def plain(rows, k, rounds, seed, width):
    """The same clustering with every distance computed, in Python's own integers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in named[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(middle)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if mine:
                middle[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted(((i, c, d, middle[c]) for (i, _), (d, c) in zip(kept, assign())), key=repr)


@pytest.mark.parametrize("k, spread", [(5, 1.0), (3, 0.002), (40, 0.5)])
def test_equals_a_plain_clustering(spark, k, spread):
    pick = random.Random(k)
    rows = [(i, [pick.gauss(i % 4, spread) for _ in range(6)]) for i in range(120)]
    rows += [rows[3], rows[3], (None, rows[4][1]), (200, None), (201, []), (202, [1.0] * 5), (203, [1.0] * 5 + [None]),
             (204, [math.nan] * 6), (205, [math.inf] + [0.0] * 5)] + [(300 + i, [0.25] * 6) for i in range(50)]
    table = spark.createDataFrame([(*r, "c", "v") for r in rows], SCHEMA)
    found = centroids.clusters(table, n_clusters=k, rounds=4, width=6).collect()
    assert sorted(map(tuple, found), key=repr) == plain(rows, k, 4, 3, 6)


def test_nearest_settles_ties_by_number():
    middle = np.array([[4, 0], [0, 0], [0, 4], [0, 0]])
    cluster, distance = centroids.nearest(np.array([[2, 0], [0, 2], [0, 0], [9, 9]]), middle)
    assert cluster.tolist() == [0, 1, 1, 0] and distance.tolist() == [4, 4, 0, 106]


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "c", "v")], SCHEMA)
    assert centroids.clusters(table).collect() == []
    assert centroids.clusters(table.limit(0)).collect() == []
