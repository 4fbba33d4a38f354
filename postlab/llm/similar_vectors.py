"""Similar vectors by cross-polytope hashing after fast Hadamard rotations.

A rotated vector hashes to its largest coordinate and that coordinate's sign,
the nearest corner of a cross-polytope.  A bucket joins several rotations; where
one of them was nearly a tie, the vector is also put into the bucket of the
second corner.  All pairs in a common bucket are then checked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.components import connected_components, whole_groups
from postlab.llm.hashing import mix
from postlab.llm.staging import shuffle_partitions, stage

#: Tables, rotations in each and buckets that a vector enters in each.
TABLES, ROTATIONS, PROBES = 12, 3, 3

#: Vectors of a bucket that one step compares with as many others.
BLOCK = 2048


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation: three times random signs and a Hadamard transform. Columns are a power of two."""
    out = vectors
    signs = np.random.default_rng([seed, vectors.shape[1]]).choice([-1.0, 1.0], size=(3, vectors.shape[1]))
    for flip in signs:
        out = out * flip
        step = 1
        while step < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
            step *= 2
    return out


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Keys of the ``TABLES`` x ``PROBES`` buckets of each vector."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    row = np.arange(len(vectors))
    keys = np.zeros((len(vectors), TABLES, PROBES), dtype=np.uint64)
    for table in range(TABLES):
        best, second, gap = [], [], []
        for k in range(ROTATIONS):
            turned = rotate(padded, table * ROTATIONS + k)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            top = size[row, first]
            size[row, first] = -1
            other = size.argmax(axis=1)
            gap.append((top - size[row, other]) / top)
            best.append(2 * first + (turned[row, first] > 0))
            second.append(2 * other + (turned[row, other] > 0))
        best, second, order = np.array(best), np.array(second), np.argsort(np.array(gap), axis=0)
        for probe in range(PROBES):
            corners = best.copy()
            if probe:
                corners[order[probe - 1], row] = second[order[probe - 1], row]
            key = np.full(len(vectors), table, dtype=np.uint64)
            for corner in corners:
                key = mix(key * np.uint64(2 * width + 1) + corner.astype(np.uint64) + np.uint64(1))
            keys[:, table, probe] = key
    return keys.reshape(len(vectors), -1)


def _hashed(embeddings: DataFrame) -> DataFrame:
    """``vec_id, digest`` of label and vector, unit ``vector`` and ``buckets``; nulls where nothing may link."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            digests, vectors, bucket_keys = ([None] * len(frame) for _ in range(3))
            sizes = frame["embedding"].map(lambda x: 0 if x is None else len(x)).to_numpy()
            for width in np.unique(sizes[(sizes > 0) & frame["label"].notna().to_numpy()]):
                at = np.flatnonzero((sizes == width) & frame["label"].notna().to_numpy())
                values = np.array([np.asarray(x, dtype=np.float64) for x in frame["embedding"].iloc[at]])
                with np.errstate(all="ignore"):
                    top = np.abs(values).max(axis=1)
                    fit = np.isfinite(top) & (top > 0)
                    at, values = at[fit], values[fit] / top[fit, None]
                if not len(at):
                    continue
                values /= np.sqrt((values * values).sum(axis=1, keepdims=True))
                labels = frame["label"].iloc[at].astype("int64").to_numpy()
                keys = mix(buckets(values) + mix(labels.astype(np.uint64) * np.uint64(4096) + np.uint64(width))[:, None])
                for i, value, label, key in zip(at.tolist(), values, labels.tolist(), keys.view(np.int64)):
                    vectors[i], bucket_keys[i] = value.tobytes(), key
                    digests[i] = hashlib.blake2b(vectors[i] + label.to_bytes(8, "little", signed=True), digest_size=16).digest()
            yield pd.DataFrame({"vec_id": frame["vec_id"], "digest": digests, "vector": vectors, "buckets": bucket_keys})

    return embeddings.select("vec_id", "embedding", "label").mapInPandas(
        run, "vec_id long, digest binary, vector binary, buckets array<long>")


def _check(cells: DataFrame, least: float) -> DataFrame:
    """Per cell, how many vectors each one links with (``id, n``) and links that connect them (``id, other``).

    Two vectors can share several buckets; they count in the one with the lowest key.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, ["group", "low", "high"]):
            if len(group) < 2:
                continue
            ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
            vectors = np.frombuffer(b"".join(group["vector"]), dtype=np.float64).reshape(len(group), -1)
            near = vectors @ vectors.T >= least
            np.fill_diagonal(near, False)
            if group["low"].iloc[0] != group["high"].iloc[0]:
                near &= group["block"].to_numpy()[:, None] != group["block"].to_numpy()[None, :]
            one, other = np.nonzero(np.triu(near))
            if not len(one):
                continue
            keys = np.stack(group["buckets"].to_numpy()).reshape(len(group), TABLES, PROBES)
            counts = np.zeros(len(group), dtype=np.int64)
            for at in range(0, len(one), 1 << 16):
                a, b = one[at:at + (1 << 16)], other[at:at + (1 << 16)]
                lowest = np.full(len(a), np.iinfo(np.int64).max)
                for i in range(PROBES):
                    for j in range(PROBES):
                        same = keys[a, :, i] == keys[b, :, j]
                        lowest = np.minimum(lowest, np.where(same, keys[a, :, i], lowest[:, None]).min(axis=1))
                mine = lowest == group["group"].iloc[0]
                np.add.at(counts, a[mine], weights[b[mine]])
                np.add.at(counts, b[mine], weights[a[mine]])
            rest, queue, found = np.arange(len(group)), [], []
            while len(rest):
                if not queue:
                    queue, rest = [int(rest[0])], rest[1:]
                    continue
                start = queue.pop()
                linked = near[start, rest]
                found.append(pd.DataFrame({"id": ids[start], "n": 0, "other": ids[rest[linked]]}))
                queue.extend(rest[linked].tolist())
                rest = rest[~linked]
            used = counts > 0
            found.append(pd.DataFrame({"id": ids[used], "n": counts[used], "other": ids[used]}))
            yield pd.concat(found)

    n = shuffle_partitions(cells)
    parts = cells.repartition(n, "group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    return parts.mapInPandas(run, "id long, n long, other long")


def similar_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors (``vec_id, embedding, label``) of equal label with a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept``, one row per vector.  Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do those without a label or of different length.
    Equal vectors are compared once and counted as often as they occur.  Large
    buckets are compared block by block.  Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = stage(_hashed(embeddings), "vectors")
    unique = stage(rows.where("digest is not null").groupBy("digest").agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("vec_id", "vector", "buckets")).alias("one")).select(
        "digest", "weight", F.col("one.vec_id").alias("id"), "one.vector", "one.buckets"), "vectors")
    keys = unique.select("id", F.explode(F.array_distinct("buckets")).alias("group"))
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "group", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = keys.join(shared, "group").join(unique.drop("digest"), "id").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks"))
    cells = members.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("with", "blocks")
    found = stage(_check(cells, least), "links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = unique.select("digest", "id", "weight").join(counts, "id", "left").join(linked, "id", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, "digest", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
