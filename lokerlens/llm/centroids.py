"""Groups vectors around centroids; each vector's nearest centroid is found by the threshold algorithm.

For every dimension the centroids' values are sorted. From a vector's own value
the lists are walked outward, all at the same pace. A centroid not met yet is in
every dimension at least as far away as the last value met there, so the search
stops once these distances together exceed the best exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.common import stored

#: Vectors with a component of this size or more are left out, so that
#: squared distances fit into 64 bits.
LARGEST = 2.0 ** 17


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones, the first."""
    n, (k, width) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # The ends of each list are farther away than any value.
    end = np.full((1, width), 2 ** 40)
    values = np.concatenate([-end, np.take_along_axis(centroids, order, 0), end])
    dims = np.arange(width)
    up = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims], 1)
    down = up - 1
    best, cluster = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    seen = np.zeros((n, k), bool)
    active = np.arange(n)
    for _ in range(k):
        x = vectors[active]
        above, below = values[up[active], dims] - x, x - values[down[active], dims]
        upward = above < below
        met = order[np.where(upward, up[active], down[active]) - 1, dims]
        up[active] += upward
        down[active] -= ~upward
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], met] = True
        new &= ~seen[active]
        seen[active] |= new
        for c in np.flatnonzero(new.any(0)):
            rows = active[new[:, c]]
            far = ((vectors[rows] - centroids[c]) ** 2).sum(1)
            closer = (far < best[rows]) | (far == best[rows]) & (c < cluster[rows])
            best[rows[closer]], cluster[rows[closer]] = far[closer], c
        frontier = (np.minimum(above, below) ** 2).sum(1)
        active = active[(frontier <= best[active]) & ~seen[active].all(1)]
        if not len(active):
            break
    return cluster, best


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and ``v``, the components times ``scale`` rounded down, of each usable vector."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == width) & F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("int")).alias("v"))


def first_centroids(kept: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded hash of vec_id comes first; of repeated ids, the smaller vector."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(name, 256), "v").limit(n_clusters).select("v").collect()
    return np.array([r.v for r in first], np.int64)


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["v"]).astype(np.int64)
                cluster, _ = nearest(vectors, centroids)
                np.add.at(total, cluster, vectors)
                count += np.bincount(cluster, minlength=len(centroids))
        at = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"cluster": at[0], "dim": at[1], "total": total.ravel(), "n": np.repeat(count, total.shape[1])})

    sums = (kept.select("v").mapInPandas(add_up, "cluster int, dim int, total long, n long").where("n > 0")
            .groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    out = centroids.copy()
    for r in sums.collect():
        out[r.cluster, r.dim] = int(r.total) // r.n
    return out


def clusters(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, seed: int = 3, width: int = 64,
             scale: int = 1024) -> DataFrame:
    """vec_id, ``cluster``, squared ``distance`` to its centroid, and the ``centroid``, of each usable vector.

    ``vectors`` has vec_id and embedding. Components count in whole steps of 1 /
    ``scale``, so results are exact and don't depend on how rows are dealt. Left out
    are vectors that are null, don't have ``width`` components, or have one that is
    null, not finite or as large as ``LARGEST``. Repeated rows all count. Equally
    near centroids: the smaller number. Only sums per centroid and dimension reach
    the session's own process.
    """
    kept = stored(whole_vectors(vectors, width, scale))
    centroids = first_centroids(kept, n_clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(kept, centroids)
        if (before == centroids).all():
            break

    @F.pandas_udf("cluster int, distance long")
    def assign(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("cluster", "distance"), nearest(np.stack(batch).astype(np.int64), centroids))))

    found = kept.select("vec_id", assign("v").alias("found")).select("vec_id", "found.*")
    rows = [(i, [int(x) for x in c]) for i, c in enumerate(centroids)]
    # One row for each of the n_clusters centroids.
    table = kept.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "centroid")
