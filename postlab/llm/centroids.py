"""Clustering of whole-number vectors around centroids, with most distances ruled out by a few coordinates.

A rotation along the principal axes puts most of a vector's length into its
first coordinates.  Those and the length of the rest are stored once.  The
squared distance of the stored coordinates plus the squared difference of the
rest lengths never exceeds the true squared distance, so only centroids whose
bound lies below the best distance so far are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.staging import stage

#: Rotated coordinates that are stored.
LEADING = 8

#: Largest whole-number component; squared distances of 64 such components fit into 64 bits.
LARGEST = 1 << 27

#: Vectors compared with all centroids at a time.
ROWS = 2048

#: Share of the squared lengths that rounding may add to a bound.
ROUNDING = 1e-9


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``values``, floor(scale * x) of each component, of vectors without null or non-finite components."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fit = (F.size("embedding") == dimensions) & F.forall(
        F.col("embedding").cast("array<double>"), lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    return vectors.where(fit).select("vec_id", scaled.cast("array<int>").alias("values"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the least hashes of seed and ``vec_id``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.where("vec_id is not null").orderBy(order, "values").limit(clusters).collect()
    return np.array([r["values"] for r in rows], dtype=np.int64)


def leading_axes(whole: DataFrame, dimensions: int) -> np.ndarray:
    """The principal axes of all vectors, one per column."""
    model = PCA(k=min(LEADING, dimensions), inputCol="vector", outputCol="turned").fit(whole.select(array_to_vector("values").alias("vector")))
    return model.pc.toArray()


def rotated(values: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates along ``axes`` and the length of what they leave."""
    lead = values @ axes
    return lead, np.linalg.norm(values - lead @ axes.T, axis=1)


def nearest(values: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance, both exact."""
    other_lead, other_rest = rotated(centroids.astype(np.float64), axes)
    length, other_length = (lead ** 2).sum(axis=1) + rest ** 2, (other_lead ** 2).sum(axis=1) + other_rest ** 2
    bound = length[:, None] + other_length - 2 * (lead @ other_lead.T + rest[:, None] * other_rest)
    bound -= ROUNDING * (1 + length[:, None] + other_length)
    first = bound.argmin(axis=1)
    best = ((values - centroids[first]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(bound <= best[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = ((values[row] - centroids[centroid]) ** 2).sum(axis=1)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(values)), cluster]


def _store(whole: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add the rotated coordinates ``lead`` and the length of the ``rest``."""
    dimensions, leading = axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            lead, rest = rotated(values.astype(np.float64), axes)
            ends = pa.array(np.arange(0, lead.size + 1, leading, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(lead.ravel())), pa.array(rest)],
                                             names=["vec_id", "values", "lead", "rest"])

    return whole.mapInArrow(run, "vec_id long, values array<int>, lead array<double>, rest double")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    """Ids, values, cluster and distance of a few vectors at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            values = part.column(1).flatten().to_numpy().reshape(len(part), -1).astype(np.int64)
            lead = part.column(2).flatten().to_numpy().reshape(len(part), -1)
            yield part.column(0), values, *nearest(values, lead, part.column(3).to_numpy(), centroids, axes)


def _moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; those without any stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, values, cluster, _ in _assigned(batches, centroids, axes):
            n += np.bincount(cluster, minlength=len(n))
            np.add.at(sums, cluster, values)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = stored.mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1]))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def _long(number: int) -> int | None:
    return number if number < 2**63 else None


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) after turning each component x into floor(scale * x).

    Centroids start at the vectors with the least seeded hashes of ``vec_id`` and
    move ``rounds`` times to the floor of their vectors' mean.  Returns ``vec_id,
    cluster, distance`` (squared), ``cluster_inertia``, ``inertia`` (sums of distances;
    null beyond 64 bits) and ``centroid``, one row per vector used.  Vectors of
    another length, or with null, non-finite or larger components than
    ``LARGEST`` are left out; those without ``vec_id`` are clustered but start no
    centroid.  Repeated rows count as often as they occur.  With fewer vectors
    than clusters each one starts a centroid; of equal centroids the first gets
    all.  An empty table gives an empty result.
    """
    whole = stage(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                         "cast(values as array<long>) as centroid")
    axes = leading_axes(whole, dimensions) if len(centroids) > 1 else np.eye(dimensions)[:, :LEADING]
    stored = stage(_store(whole, axes), "rotated-vectors")
    for _ in range(rounds):
        centroids = _moved(stored, centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stage(stored.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    total = sum(int(r["sum"]) for r in sums)
    about = assigned.sparkSession.createDataFrame(
        [(r["cluster"], _long(int(r["sum"])), _long(total), centroids[r["cluster"]].tolist()) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
