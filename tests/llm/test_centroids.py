"""Centroid clustering against a plain version that computes all distances."""

import hashlib
import math

import numpy as np
import pytest

from postlab.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, lead string, rest string, values string"


def plain_clusters(rows, k, rounds, dimensions):
    fit = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
           if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in fit if i is not None)[:k]
    centers = [v for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers)) for _, v in fit]

    for _ in range(rounds):
        now = assign()
        for j in range(len(centers)):
            own = [v for (_, v), (_, c) in zip(fit, now) if c == j]
            if own:
                centers[j] = [sum(x) // len(own) for x in zip(*own)]
    now = assign()
    return sorted(((i is None, i or 0), c, d, sum(e for e, other in now if other == c), sum(e for e, _ in now), centers[c])
                  for (i, _), (d, c) in zip(fit, now))


@pytest.mark.parametrize("n, k, dimensions", [(300, 7, 12), (300, 16, 3), (4, 9, 12), (1, 3, 12)])
def test_clusters_match_all_distances(spark, n, k, dimensions):
    rng = np.random.default_rng(n)
    base = rng.normal(size=(5, dimensions))
    rows = [(i, (base[i % 5] + 0.1 * (i % 3) * rng.normal(size=dimensions)).astype(np.float32).tolist()) for i in range(n)]
    odd = [(None, rows[0][1]), (n, rows[0][1]), (n, rows[0][1]), (n + 1, None), (n + 2, []), (n + 3, [1.0]),
           (n + 4, [float("nan")] * dimensions), (n + 5, [None] * dimensions), (n + 6, [float("inf")] * dimensions)]
    rows += odd if n > 1 else odd[3:]
    table = spark.createDataFrame([(i, v, 1, "a", "b", "c", "d") for i, v in rows], SCHEMA)
    got = centroids.cluster_vectors(table, k, 3, dimensions).collect()
    found = sorted(((r["vec_id"] is None, r["vec_id"] or 0), r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in got)
    assert found == plain_clusters(rows, k, 3, dimensions)
    assert centroids.cluster_vectors(table.where("false"), k, 3, dimensions).count() == 0


def test_bounds_rule_out_most_centroids_and_never_the_nearest():
    rng = np.random.default_rng(1)
    values = np.floor(rng.normal(size=(500, 64)) * np.geomspace(900, 1, 64)).astype(np.int64)
    axes = np.eye(64)[:, :centroids.LEADING]
    cluster, distance = centroids.nearest(values, *centroids.rotated(values.astype(float), axes), values[:40], axes)
    every = ((values[:, None] - values[None, :40]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
