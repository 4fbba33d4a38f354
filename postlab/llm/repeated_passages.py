"""Removal of passages that occur more than once, by sorted suffixes.

Every window of ``least`` bytes belongs to the smallest hash of the short
strings inside it, so equal windows always meet under one key.  Neighbouring
windows with one key form a segment.  A segment that occurs twice is repeated as a
whole.  The others are cut out with all that share their key, one copy of each;
shards of them are sorted by suffix, and
windows that share all their bytes with a neighbour are repeated.  Keys with
more segments than a shard holds, as those of a very common line, spread over
all tasks instead: their windows are counted by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlab.llm.components import whole_groups
from postlab.llm.hashing import mix
from postlab.llm.staging import shuffle_partitions, stage
from postlab.llm.suffixes import sorted_suffixes

#: Bytes of the short strings whose hashes are the keys of windows.
SEED = 64

#: Bytes of segments sorted together; the windows of keys with more are counted one by one.
SHARD_BYTES = 3_000_000

#: Window starts of a text that are hashed at a time.
STEP = 1 << 18

#: The lowest bits of a hash give way to its place among those hashed together.
_PLACE = np.uint64(2 * STEP - 1)

_BYTE = np.random.default_rng(17).integers(0, 2**64, size=256, dtype=np.uint64)
_OTHER_BYTE = np.random.default_rng(18).integers(0, 2**64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values: running minima from both ends of blocks meet in every window."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


class Segmenter:
    """Splits the window starts of a text into segments of one key: first start, number of starts, key,
    fingerprint, and 2 if the key occurs more than once inside, else 1."""

    def __init__(self, least: int):
        self.least, self.seed = least, min(SEED, least)
        self.power, self.inverse = _powers(_BASE, STEP + least + 1), _powers(pow(_BASE, -1, 2**64), STEP + least + 1)

    def __call__(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for at in range(0, len(text) - self.least + 1, STEP):
            part = text[at:at + STEP + self.least - 1]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[part] * self.power[:len(part)], out=sums[1:])
            seeds = mix((sums[self.seed:] - sums[:-self.seed]) * self.inverse[:len(part) - self.seed + 1])
            place, width = np.arange(len(seeds), dtype=np.uint64), self.least - self.seed + 1
            left = _sliding_least(seeds & ~_PLACE | place, width)
            right = _sliding_least(seeds & ~_PLACE | (_PLACE - place), width)
            keys, left, right = left & ~_PLACE, left & _PLACE, _PLACE - (right & _PLACE)
            new = keys[1:] != keys[:-1]
            first = np.append(0, np.flatnonzero(new) + 1)
            n = np.diff(np.append(first, len(keys)))
            twice = left != right
            twice[1:] |= ~new & (left[1:] != left[:-1])
            whole = (sums[first + n + self.least - 1] - sums[first]) * self.inverse[first]
            yield at + first, n, keys[first], mix(whole + n.astype(np.uint64)), 1 + np.maximum.reduceat(twice, first)


def _segments(documents: DataFrame, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(least)
        for batch in batches:
            for doc_id, mark, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                for first, n, key, print_, times in segmenter(data):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc_id, len(first)), pa.repeat(mark, len(first)), pa.array(first, pa.int64()),
                         pa.array(n, pa.int64()), pa.array(key.view(np.int64)), pa.array(print_.view(np.int64)),
                         pa.array(times, pa.int64())],
                        names=["doc_id", "mark", "first", "n", "key", "print", "times"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in run(batches):
            held.append(batch)
            rows += len(batch)
            if rows >= 50_000:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, rows = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    return documents.mapInArrow(gathered, "doc_id long, mark long, first long, n long, key long, print long, times long")


def _cut(texts: DataFrame, least: int) -> DataFrame:
    """The bytes of the listed segments of each text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, parts in zip(frame["text"], frame["parts"]):
                data = text.encode()
                out += [(p["key"], p["print"], p["copies"], p["large"], data[p["first"]:p["first"] + p["n"] + least - 1]) for p in parts]
            yield pd.DataFrame(out, columns=["key", "print", "copies", "large", "bytes"])

    return texts.select("text", "parts").mapInPandas(run, "key long, print long, copies long, large boolean, bytes binary")


def repeated_starts(segments: list[bytes], least: int) -> list[np.ndarray]:
    """Per segment, the starts of windows of ``least`` bytes that occur more than once in all segments."""
    ends = np.cumsum([len(x) + 1 for x in segments])
    text = np.ones(int(ends[-1]) + 1, dtype=np.uint16)
    text[-1] = 0
    starts = ends - np.array([len(x) + 1 for x in segments])
    for start, data in zip(starts.tolist(), segments):
        text[start:start + len(data)] = np.frombuffer(data, dtype=np.uint8)
        text[start:start + len(data)] += 2
    repeated = np.zeros(len(text), dtype=bool)
    last = None
    for positions, common in sorted_suffixes(text, 258, least):
        same = common >= least
        repeated[positions[same]] = True
        repeated[positions[:-1][same[1:]]] = True
        if same[0] and last is not None:
            repeated[last] = True
        last = positions[-1]
    return [np.flatnonzero(repeated[a:a + len(x) - least + 1]) for a, x in zip(starts.tolist(), segments)]


def _sort_shards(cut: DataFrame, least: int) -> DataFrame:
    """Runs of repeated window starts of each segment without copies: ``key, print, spans`` (from, to)."""
    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in whole_groups(frames, ["key"]):
            held.append(group)
            size += int(group["bytes"].map(len).sum())
            if size >= SHARD_BYTES:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in shards(frames):
            spans = []
            for starts in repeated_starts(shard["bytes"].tolist(), least):
                cuts = np.flatnonzero(np.diff(starts) > 1)
                spans.append([{"from": int(a), "to": int(b)} for a, b in
                              zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, -1)])] if len(starts) else None)
            found = pd.DataFrame({"key": shard["key"].to_numpy(), "print": shard["print"].to_numpy(), "spans": spans})
            yield found[found["spans"].notna().to_numpy() & (shard["copies"] == 1).to_numpy()]

    sorted_ = cut.repartition(shuffle_partitions(cut), "key").sortWithinPartitions("key", "print")
    return sorted_.mapInPandas(run, "key long, print long, spans array<struct<from: long, to: long>>")


def _count_windows(cut: DataFrame, least: int) -> DataFrame:
    """The result of ``_sort_shards`` without bringing a key's segments together; windows with two equal fingerprints are equal."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        power, inverse = _powers(_BASE, STEP + least + 1), _powers(pow(_BASE, -1, 2**64), STEP + least + 1)

        def prints(data: bytes) -> np.ndarray:
            text = np.frombuffer(data, dtype=np.uint8)
            sums = np.zeros((2, len(text) + 1), dtype=np.uint64)
            np.cumsum(np.stack([_BYTE[text], _OTHER_BYTE[text]]) * power[:len(text)], axis=1, out=sums[:, 1:])
            return mix((sums[:, least:] - sums[:, :-least]) * inverse[:len(text) - least + 1])

        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at:at + 200]
                found = [prints(data) for data in part["bytes"]]
                n = [x.shape[1] for x in found]
                one, other = np.concatenate(found, axis=1).view(np.int64)
                yield pd.DataFrame({**{c: np.repeat(part[c].to_numpy(), n) for c in ("key", "print", "copies")},
                                    "at": np.concatenate([np.arange(k) for k in n]), "one": one, "other": other})

    windows = cut.select("key", "print", "copies", "bytes").mapInPandas(
        run, "key long, print long, copies long, at long, one long, other long")
    repeated = windows.groupBy("one", "other").agg(F.sum("copies").alias("all")).where("`all` > 1").select("one", "other")
    starts = windows.where("copies = 1").join(repeated, ["one", "other"]).groupBy("key", "print").agg(F.sort_array(F.collect_list("at")).alias("at"))
    first = F.filter("at", lambda x, i: F.coalesce(F.get("at", F.when(i > 0, i - 1)) < x - 1, F.lit(True)))
    last = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) > x + 1, F.lit(True)))
    return starts.select("key", "print", F.zip_with(first, last, lambda a, b: F.struct(a.alias("from"), b.alias("to"))).alias("spans"))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes under overlapping or touching spans."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted((x["from"], x["to"]) for x in spans or ()):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], b)
        else:
            merged.append((a, b))
    return merged


def _remove(texts: DataFrame) -> DataFrame:
    """Cut ``spans`` out of ``text``; ``row`` passes through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, at, parts, runs = text.as_py().encode(), 0, [], _merged(found.as_py())
                for a, b in runs:
                    parts.append(data[at:a])
                    at = b
                n_bytes.append(len(data))
                removed.append([{"from": a, "to": b} for a, b in runs])
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                 pa.array(kept, pa.binary()), pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())],
                names=["row", "n_bytes", "removed", "kept", "text"])

    schema = StructType([texts.schema["row"]]).add("n_bytes", "long").add(
        "removed", texts.schema["spans"].dataType).add("kept", "binary").add("text", "string")
    return texts.select("row", "text", "spans").mapInArrow(run, schema)


def text_mark(text: Column) -> Column:
    """Tells texts apart where rows repeat a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_spans(documents: DataFrame, least: int) -> DataFrame:
    """``doc_id, mark, spans``: bytes under windows of ``least`` bytes that also start elsewhere in the table."""
    marked = documents.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), text_mark(F.col("text")).alias("mark"), "text")
    segments = stage(_segments(marked.where(F.octet_length("text") >= least), least), "segments")
    unique = stage(segments.groupBy("key", "print").agg(
        F.count(F.lit(1)).alias("copies"), F.max("times").alias("times"), F.min(F.struct("doc_id", "mark", "first", "n")).alias("one")), "unique")
    open_ = unique.groupBy("key").agg(
        F.sum(F.col("copies") * F.col("times")).alias("all"), F.min("copies").alias("fewest"),
        F.sum(F.col("one.n") + least - 1).alias("size")).where("`all` > 1 and fewest = 1").select("key", (F.col("size") > SHARD_BYTES).alias("large"))
    parts = (unique.join(open_, "key").groupBy("one.doc_id", "one.mark").agg(
        F.collect_list(F.struct("key", "print", "copies", "large", "one.first", "one.n")).alias("parts")))
    cut = stage(_cut(marked.join(parts, ["doc_id", "mark"]), least), "cut")
    whole = unique.where("copies > 1").select("key", "print", F.array(F.struct(
        F.lit(0).cast("long").alias("from"), (F.col("one.n") - 1).alias("to"))).alias("spans"))
    spans = whole.union(stage(_sort_shards(cut.where("not large"), least).union(_count_windows(cut.where("large"), least)), "spans"))
    return (segments.join(spans, ["key", "print"])
            .select("doc_id", "mark", F.explode(F.transform("spans", lambda x: F.struct(
                (x["from"] + F.col("first")).alias("from"), (x["to"] + F.col("first") + least).alias("to")))).alias("span"))
            .groupBy("doc_id", "mark").agg(F.collect_list("span").alias("spans")))


def remove_repeats(documents: DataFrame, least: int = 400) -> DataFrame:
    """Remove from each text (``doc_id``, ``text``) all bytes covered by a repeated string of ``least`` bytes.

    Strings are compared as UTF-8 across and within documents, on the input,
    never over a document's end.  Returns the columns of ``documents``, one row per
    input row, with ``text`` cut (characters that a cut left incomplete go too),
    and adds ``n_bytes``, ``removed`` (maximal spans) and ``kept`` (the other
    bytes); input columns of these names are replaced.  Null texts count as empty;
    repeated rows remove each other; an empty table gives an empty result.
    """
    others = [documents[c] for c in documents.columns if c not in ("text", "n_bytes", "removed", "kept")]
    text = documents["text"]
    rows = documents.select(F.struct(*others).alias("row"), F.coalesce(text, F.lit("")).alias("text"),
                            F.coalesce(documents["doc_id"], F.lit(-1)).alias("doc_id"), text_mark(text).alias("mark"))
    return _remove(rows.join(repeated_spans(documents, least), ["doc_id", "mark"], "left")).select("row.*", "n_bytes", "removed", "kept", "text")
