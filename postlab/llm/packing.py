"""Packing tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, so it is
planned on at most ``capacity`` counts: pieces above a third of the capacity are
matched greedily, two to a sequence at most, and shorter ones go where they
leave the least room.  The plan names runs of equal pieces; every piece finds
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlab.llm.hashing import text_chunks
from postlab.llm.staging import stage

#: Words whose ids one worker keeps; beyond this it starts afresh.
KEPT_WORDS = 1_000_000

#: Bytes of text whose words are looked up together; a longer text is looked up by itself.
ENCODED_BYTES = 1 << 21


class WordEncoder:
    """Token ids of whole texts, with ids of seen words kept as little-endian 32-bit bytes.

    For a word tokenizer that drops white space and marks the last token of a
    word, a text's ids are those of its words in order.  Letters and the
    punctuation after them are encoded apart.  New words of letters alone are
    encoded many at a time and told apart by the marks.
    """

    def __init__(self, path: str, mark: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.kept: dict[str, bytes] = {}

    def _one(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        plain = {}
        for word in words:
            core = word.rstrip(string.punctuation)
            low = core.lower()
            if low.isalpha() and "Σ" not in core:
                plain[word] = low, word[len(core):]
            else:
                self.kept[word] = self._one(word)
        new = [*{low for low, _ in plain.values()}.difference(self.kept)]
        if new:
            ids = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(new):
                data, at = ids.tobytes(), 0
                for word, end in zip(new, (4 * ends).tolist()):
                    self.kept[word] = data[at:end]
                    at = end
            else:
                self.kept.update((word, self._one(word)) for word in new)
        for tail in {tail for _, tail in plain.values()}.difference(self.kept):
            self.kept[tail] = self._one(tail)
        for word, (low, tail) in plain.items():
            self.kept[word] = self.kept[low] + self.kept[tail]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offsets of each text's in them. Nulls have none.

        Each distinct word of the texts is looked up once.
        """
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.kept.get, words)]
        if None in found:
            self._learn([word for word, ids in zip(words, found) if ids is None])
            found = [*map(self.kept.__getitem__, words)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype="<i4")).take(places.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; it keeps the ids of words from one task to the next."""
    return WordEncoder(path)


def tokenize(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids, ids_crc32``.

    Each document's ids end with ``end_id``, so a null or empty text has one id.
    Only documents longer than ``capacity`` are cut, into pieces of that length
    and a last one that may be shorter.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            docs, texts = batch.columns
            for first, _, offsets in text_chunks(texts, ENCODED_BYTES):
                ids, starts = encoder.encode(texts.slice(first, len(offsets) - 1))
                ids = np.insert(ids, starts[1:], end_id)
                starts = (starts + np.arange(len(starts))).tolist()
                rows = [(doc_id, piece, at - start, min(capacity, end - at), zlib.crc32(ids[at:min(at + capacity, end)]))
                        for doc_id, start, end in zip(docs.slice(first, len(starts) - 1).to_pylist(), starts, starts[1:])
                        for piece, at in enumerate(range(start, end, capacity))]
                doc, piece, start, length, crc = map(list, zip(*rows))
                pieces = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pieces, pa.array(crc, pa.int64())], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, first, n, each, sequence, offset``.

    Pieces of ``length`` with ranks from ``first`` to ``first + n - 1`` fill
    sequences from ``sequence`` on, ``each`` to a sequence, from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[int] = []
    open_: dict[int, deque] = defaultdict(deque)
    used = 0

    def put(length: int, n: int, each: int, sequence: int, gap: int) -> None:
        plan.append((length, ranks[length], n, each, sequence, capacity - gap))
        ranks[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not open_[gap]:
                insort(gaps, gap)
            open_[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large) if p <= min(length, capacity - length)
                            and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
                put(length, n, 1, used, capacity)
                leave(capacity - length, used, n)
            elif partner == length:
                n = left[length] // 2
                put(length, 2 * n, 2, used, capacity)
                leave(capacity - 2 * length, used, n)
            else:
                n = min(left[length], left[partner])
                put(length, n, 1, used, capacity)
                put(partner, n, 1, used, capacity - length)
                leave(capacity - length - partner, used, n)
            used += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                sequence, n = open_[gap].popleft()
                if not open_[gap]:
                    gaps.pop(at)
            else:
                gap, sequence, n = capacity, used, -(-left[length] // (capacity // length))
                used += n
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            put(length, full * each, each, sequence, gap)
            leave(gap - each * length, sequence, full)
            leave(gap, sequence + full, n - full)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps.  Equal pieces are told apart
    by where they are stored.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    staged = stage(pieces.drop("sequence_id", "offset"), "pieces")
    columns = staged.columns
    located = staged.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("length", "_file").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in per_file.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "length long, _first long, _count long, _each long, _sequence long, _offset long")
    before = Window.partitionBy("length").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = F.row_number().over(Window.partitionBy("length", "_file").orderBy("_row")) - 1
    ranked = located.withColumn("_inside", inside).join(bases, ["length", "_file"]).withColumn(
        "_rank", F.col("_base") + F.col("_inside"))
    at = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("_count")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
            .withColumn("offset", F.col("_offset") + at % F.col("_each") * F.col("length"))
            .select(*columns, "sequence_id", "offset"))


def pack_documents(documents: DataFrame, capacity: int, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise all documents (``doc_id``, ``text``) and pack them into sequences.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.  Null texts count as empty; repeated rows are packed
    as often as they occur; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(documents, path, capacity), capacity)
