"""Detection and removal of word sequences that repeat with a fixed period.

A run is a stretch of words that equals itself shifted by its period.  Short
periods are found by comparing the words with their next neighbours.  For longer
ones, string synchronising sets pick positions by hash, at scales that double:
whether a position is picked depends only on the words right after it, so a run
has its picked positions one period apart.  Picked positions with equal words
after them propose their distance as a period.  Stretches of a much shorter
period hold no picked positions; their runs are known from smaller scales.

Texts are searched many at a time, as one sequence with a word of its own after
each text, the longest texts first: larger scales need only the front part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postlab.llm.hashing import mix

#: Periods below this are found by direct comparison; a power of two from 8 on.
SHORT = 8

#: Fewest periods in a run.
TIMES = 3

#: Characters of texts searched together; a longer text is searched by itself.
CHUNK = 1 << 19

_STEP = np.uint64(0xD6E8FEB86659FD93)
_NONE = np.iinfo(np.uint64).max


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of stretches made of one at a position and another ``shift`` words later."""
    n = len(right) - shift
    return mix(left[:n] * _STEP + right[shift:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def _short_runs(words: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) with periods below ``SHORT``."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    for period in range(1, SHORT):
        same = np.zeros(max(len(words) - period, 0) + 2, dtype=bool)
        same[1:-1] = words[:-period] == words[period:]
        start, end = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        long = end - start >= (TIMES - 1) * period
        found.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1))
    runs = np.concatenate(found)
    # A run also repeats with every multiple of its period; the first of equal stretches has the smallest.
    _, first = np.unique(runs[:, 0] * (len(words) + 1) + runs[:, 1], return_index=True)
    return runs[first]


def _picked(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: positions whose own hash or that ``scale`` words later is the least of all between them.

    Stretches of ``scale`` words that lie in a run of a period of a third of that or less do not take part.
    """
    inside = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] < len(hashes))]
    if len(inside):
        depth = np.zeros(len(hashes) + 1, dtype=np.int32)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, np.minimum(inside[:, 1] - scale + 1, len(hashes)), -1)
        hashes = np.where(np.cumsum(depth[:-1]) > 0, _NONE, hashes)
    least = _least(hashes, scale + 1)
    return np.flatnonzero((least != _NONE) & ((hashes[:-scale] == least) | (hashes[scale:] == least)))


def _equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two sequences share from their start."""
    n, at, size = min(len(one), len(other)), 0, 32
    while at < n:
        differ = one[at:min(at + size, n)] != other[at:min(at + size, n)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, size = at + size, 2 * size
    return n


def _proposed(words: np.ndarray, picked: np.ndarray, contexts: np.ndarray, width: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """Runs whose period, from ``low`` to ``high``, is the distance of neighbours among the picked positions with equal contexts."""
    picked = picked[picked < len(contexts)]
    picked = picked[np.argsort(contexts[picked], kind="stable")]
    keys = contexts[picked]
    distance = picked[1:] - picked[:-1]
    pair = np.flatnonzero((keys[1:] == keys[:-1]) & (distance >= low) & (distance <= high))
    if not len(pair):
        return
    start, period = picked[pair], distance[pair]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + width))
    firsts = np.flatnonzero(new)
    for a, b, q in zip(start[firsts].tolist(), start[np.append(firsts[1:], len(start)) - 1].tolist(), period[firsts].tolist()):
        begin = a - _equal_ahead(words[:a][::-1], words[:a + q][::-1])
        end = b + q + width
        end += _equal_ahead(words[end:], words[end - q:])
        if end - begin >= TIMES * q:
            yield begin, end, q


def repeated_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, end, smallest period) of ``TIMES`` periods or more.

    ``words`` are numbers; the texts in it, of falling ``sizes``, end with a number that occurs nowhere else.
    """
    runs, ends = _short_runs(words), np.cumsum(sizes)
    hashes, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while len(sizes) and sizes[0] > 2 * TIMES * scale:
        if 2 * scale >= SHORT:
            long = int(ends[np.count_nonzero(sizes > 2 * TIMES * scale) - 1])
            words, hashes = words[:long], hashes[:long - scale + 1]
            picked, double = _picked(hashes, scale, runs), _joined(hashes, hashes, scale)
            found = [*_proposed(words, picked, _joined(double, hashes, 2 * scale), 3 * scale, 2 * scale, 3 * scale),
                     *_proposed(words, picked, _joined(double, double, 2 * scale), 4 * scale, 3 * scale + 1, 4 * scale - 1)]
            runs = np.concatenate([runs, np.array(found, dtype=np.int64).reshape(-1, 3)])
            hashes = double
        else:
            hashes = _joined(hashes, hashes, scale)
        scale *= 2
    return runs


def _search(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """Per text (as words), its runs of ``least`` words or more as rows of start, length and period, in order."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]), reverse=True)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words: list[int] = []
    for k, i in enumerate(order):
        words.extend(map(numbers.__getitem__, texts[i]))
        words.append(-k - 2)
    sizes = np.array([len(texts[i]) + 1 for i in order])
    runs = repeated_runs(np.array(words, dtype=np.int64), sizes)
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    starts = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    out = [runs[:0]] * len(texts)
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        own = runs[bounds[k]:bounds[k + 1]]
        out[order[k]] = np.stack([own[:, 0] - starts[k], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if len(runs):
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(documents: DataFrame, least: int = 24) -> DataFrame:
    """Keep the first period of every stretch of words in ``text`` that repeats with a fixed period.

    A run has ``least`` words and three periods or more and cannot be extended.
    Words are runs of characters other than ASCII white space; those that stay
    are joined by single spaces.  Returns the columns of ``documents``, one row per
    input row, with ``text`` collapsed, and adds ``n_words`` (before) and ``runs``
    (start, length and smallest period, in words, by start and period); input columns of
    these names are replaced.  Null and empty texts have no words; an empty table
    gives an empty result.
    """
    def rows(batch: pa.RecordBatch, start: int, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = _search(texts, least)
        flat = np.concatenate(found)
        runs = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(flat[:, i].copy()) for i in range(3)], ["start", "length", "period"]))
        text = pa.array([_collapsed(words, own).decode() for words, own in zip(texts, found)], pa.string())
        return pa.RecordBatch.from_arrays(
            [*batch.slice(start, len(texts)).columns[:-1], text, pa.array([len(x) for x in texts], pa.int64()), runs],
            names=[*batch.schema.names, "n_words", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch.column(batch.num_columns - 1)):
                data = (text.as_py() or "").encode()
                if held and size + len(data) > CHUNK:
                    yield rows(batch, i - len(held), held)
                    held, size = [], 0
                held.append(data.split())
                size += len(data)
            if held:
                yield rows(batch, len(batch) - len(held), held)

    others = [c for c in documents.columns if c not in ("text", "n_words", "runs")]
    texts = documents.select(*others, "text")
    added = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>")
    schema = StructType([*texts.schema.fields, *added.fields])
    return texts.mapInArrow(run, schema)
