"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of the hash range gives two signature values, the least and
the greatest hash of a document's shingles; both agree between two documents
with a probability equal to their Jaccard similarity.  Bands of values put
similar documents into a common bucket.  Inside buckets whole signatures are
compared; the groups found that way are then compared by their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.components import connected_components, link_groups
from postlab.llm.hashing import WordHasher, mix, text_chunks
from postlab.llm.staging import stage

#: Words in a shingle.
SHINGLE = 5

#: Values per band, half of all minima, half maxima, and the probability with
#: which a pair right at the wanted similarity may miss every band.
BAND_VALUES, MISSED = 8, 4e-5

#: How far a signature's estimate may lie below the wanted similarity: five standard deviations.
SLACK = 0.11

_STEP = np.uint64(0xD6E8FEB86659FD93)


def bands_for(percent: int) -> int:
    """Bands that pairs of this similarity need: 32 for 85 percent, 56 for 80."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** BAND_VALUES))


@lru_cache
def _permutations(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors and shifts, and an order in which each band holds minima and maxima of different permutations."""
    random, n = np.random.default_rng(11), bands * BAND_VALUES // 2
    factor = random.integers(0, 2**32, size=(n, 1), dtype=np.uint32) | np.uint32(1)
    return factor, random.integers(0, 2**32, size=(n, 1), dtype=np.uint32), random.permutation(2 * n)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of one to four words, all of them as one shingle."""
    hasher = WordHasher()
    for _, data, offsets in text_chunks(texts):
        words, bounds = hasher(data, offsets)
        n = max(0, len(words) - SHINGLE + 1)
        joined = np.zeros(n, dtype=np.uint64)
        for k in range(SHINGLE):
            joined = (joined + words[k:k + n]) * _STEP
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= SHINGLE:
                yield np.unique(joined[a:b - SHINGLE + 1])
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def min_max_signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Least and greatest value of the set under every permutation, in band order."""
    factor, shift, order = _permutations(bands)
    low = np.full(factor.shape, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(factor.shape, dtype=np.uint32)
    for at in range(0, len(shingles), 4096):
        permuted = (shingles[at:at + 4096] >> np.uint64(32)).astype(np.uint32) * factor + shift
        low = np.minimum(low, permuted.min(axis=1, keepdims=True))
        high = np.maximum(high, permuted.max(axis=1, keepdims=True))
    return np.concatenate([low, high]).ravel()[order]


def signatures(documents: DataFrame, n_bands: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set, ``signature`` (a byte per value) and ``bands`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, short, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                n.append(len(shingles))
                if not len(shingles):
                    digests.append(None), short.append(None), bands.append(None)
                    continue
                values = min_max_signature(shingles, n_bands)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                short.append((values * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
                keys = np.arange(n_bands, dtype=np.uint64)
                for column in values.reshape(n_bands, BAND_VALUES).T:
                    keys = mix((keys + column) * _STEP)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(short, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>")


def _by_signature(least: float) -> Callable:
    def linker(group: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        values = np.frombuffer(b"".join(group["payload"]), dtype=np.uint8).reshape(len(group), -1)
        return lambda one, rest: (values[rest] == values[one]).sum(axis=1) >= least * values.shape[1]
    return linker


def _by_set(percent: int) -> Callable:
    """Links pairs whose intersection is at least ``percent`` of their union, by counting common shingles."""
    def linker(group: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = group["payload"].map(len).to_numpy() // 8
        _, codes = np.unique(np.frombuffer(b"".join(group["payload"]), dtype=np.uint64), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(codes.max() + 1, dtype=bool)
        state = {"rest": None}

        def links(one: int, rest: np.ndarray) -> np.ndarray:
            if state["rest"] is not rest:
                ends = np.cumsum(sizes[rest])
                inside = np.arange(ends[-1]) - np.repeat(ends - sizes[rest], sizes[rest])
                state.update(rest=rest, codes=codes[np.repeat(bounds[rest], sizes[rest]) + inside], at=ends - sizes[rest])
            own = codes[bounds[one]:bounds[one + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[state["codes"]].astype(np.int64), state["at"])
            marked[own] = False
            return 100 * common >= percent * (sizes[rest] + len(own) - common)
        return links
    return linker


def _sets(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in shingle_sets(batch.column(2))], pa.binary())],
                names=["group", "id", "payload"])

    return documents.mapInArrow(run, "group long, id long, payload binary")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per document;
    ``component_id`` is the smallest ``doc_id`` reachable by links and ``kept``
    marks that document.  A null or empty text has no shingles and links with
    nothing.  Rows that repeat a ``doc_id`` repeat its result.  A row without a
    ``doc_id`` belongs to the group of documents with its very set, and is kept in
    a group of its own otherwise.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = stage(signatures(documents, bands_for(percent)), "signatures")
    classes = rows.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "signature", "bands")).alias("one"))
    unique = stage(classes.select("digest", "one.doc_id", "one.signature", "one.bands"), "sets")
    keys = unique.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.explode("bands").alias("group"))
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    members = keys.join(shared, "group").join(
        unique.select(F.col("doc_id").alias("id"), F.col("signature").alias("payload")), "id")
    likely = connected_components(link_groups(members.select("group", "id", "payload"), _by_signature(percent / 100 - SLACK)))
    groups = stage(likely.select("component", "id").union(likely.select("component", "component").distinct()), "groups")
    texts = groups.join(documents.select("doc_id", "text"), F.col("id") == F.col("doc_id"))
    linked = connected_components(link_groups(_sets(texts.select("component", "id", "text")), _by_set(percent)))
    final = unique.select("digest", "doc_id").join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.join(final, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
