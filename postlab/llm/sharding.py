"""Uniform shuffle of rows into shards of exact size, with one exchange.

A communication matrix says how many rows each written file sends to each
shard.  Its rows are drawn one after another from the multivariate
hypergeometric distribution, which is the law these counts follow in a uniform
random permutation.  Each file then permutes its rows locally, the first ones
going to shard 0 and so on, and every shard permutes what it receives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.staging import shuffle_partitions, stage

#: numpy draws hypergeometric numbers up to this population.
NUMPY_POPULATION = 10**9

#: Rows of a shard that one task receives and orders.
BLOCK_ROWS = 10_000


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one at most and add up to ``rows``."""
    return np.array([rows // shards + (j < rows % shards) for j in range(shards)], dtype=np.int64)


def _weights_beyond(mode: int, step: int, good: int, bad: int, picks: int) -> np.ndarray:
    """Probabilities of the numbers above (``step`` 1) or below (-1) the mode, relative to the mode's, until they vanish."""
    parts, last, at = [np.zeros(0)], 1.0, mode
    while last > 1e-20:
        k = at + step * np.arange(4096.0)
        if step > 0:
            ratios = (good - k) * (picks - k) / ((k + 1) * (bad - picks + k + 1))
        else:
            ratios = k * (bad - picks + k) / ((good - k + 1) * (picks - k + 1))
        # The first impossible number has the ratio 0 and ends the row.
        parts.append(last * np.cumprod(np.maximum(ratios, 0)))
        last, at = parts[-1][-1], at + step * 4096
    return np.concatenate(parts)


def _draw(rng: np.random.Generator, good: int, bad: int, picks: int) -> int:
    """How many of ``picks`` draws without replacement are good.

    Beyond numpy's population the draw goes through the probabilities around the
    mode, each of which follows from its neighbour.
    """
    if good + bad < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, picks))
    mode = (picks + 1) * (good + 1) // (good + bad + 2)
    below, above = (_weights_beyond(mode, step, good, bad, picks) for step in (-1, 1))
    so_far = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return mode - len(below) + int(np.searchsorted(so_far, rng.random() * so_far[-1], side="right"))


def communication_matrix(counts: list[int], sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows sent from each source (``counts``) to each shard (``sizes``); both sums hold exactly."""
    rng = np.random.default_rng([seed, len(counts), len(sizes)])
    left = sizes.astype(np.int64).copy()
    matrix = np.zeros((len(counts), len(sizes)), dtype=np.int64)
    for i, picks in enumerate(counts):
        rest = int(left.sum())
        for j in range(len(sizes)):
            if not picks:
                break
            rest -= int(left[j])
            matrix[i, j] = _draw(rng, int(left[j]), rest, picks)
            picks -= int(matrix[i, j])
        left -= matrix[i]
    return matrix


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0..size-1 evaluated at ``index``, without storing it.

    A four-step Feistel network permutes the next even power of two; values that
    fall outside the range are sent through it again until they fall inside.
    """
    half = max(1, (max(1, int(size - 1).bit_length()) + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 2**63, size=4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``rows`` with its ``shard`` (0 to shards-1) and ``slot`` in the shard.

    Shard sizes differ by one row at most, slots run from 0 without gaps, and
    partitions of the result hold runs of slots in order, ready to be written.
    Values play no part: nulls, repeated rows and very long texts are placed
    like any other row.  Input columns named ``shard`` or ``slot`` are replaced.
    An empty table stays empty.
    """
    staged = stage(rows.drop("shard", "slot"), "to-shard")
    columns = staged.columns
    located = staged.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("_from"))
    files = sorted((r["file_name"], r["n"]) for r in
                   located.groupBy("_from.file_name").agg(F.count(F.lit(1)).alias("n")).collect())
    counts = [n for _, n in files]
    sizes = shard_sizes(sum(counts), shards)
    matrix = communication_matrix(counts, sizes, seed)
    number = {name: i for i, (name, _) in enumerate(files)}
    ends = np.cumsum(matrix, axis=1)
    earlier = np.cumsum(matrix, axis=0) - matrix

    @F.pandas_udf("shard int, slot long")
    def place(source: pd.DataFrame) -> pd.DataFrame:
        shard = np.zeros(len(source), dtype=np.int32)
        slot = np.zeros(len(source), dtype=np.int64)
        for name, at in source.groupby("file_name").indices.items():
            i = number[name]
            local = permute(source["row_index"].to_numpy()[at], counts[i], [seed, 1, i])
            to = np.searchsorted(ends[i], local, side="right")
            shard[at] = to
            slot[at] = earlier[i, to] + local - (ends[i, to] - matrix[i, to])
        for j in np.unique(shard):
            at = shard == j
            slot[at] = permute(slot[at], int(sizes[j]), [seed, 2, int(j)])
        return pd.DataFrame({"shard": shard, "slot": slot})

    placed = located.withColumn("_to", place("_from")).select(*columns, "_to.shard", "_to.slot")
    return (placed.repartition(shuffle_partitions(rows), "shard", F.floor(F.col("slot") / BLOCK_ROWS))
            .sortWithinPartitions("shard", "slot"))
