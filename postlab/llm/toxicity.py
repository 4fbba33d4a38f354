"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed into buckets with an embedding each.  Filters over one, two and
three neighbouring words are pooled by their maximum over the whole text and feed
a logistic output.  All labelled texts take part: tasks learn from their own ones and
average their weights after each round.  A quarter is set aside to calibrate the output
and a threshold for each language.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.hashing import WordHasher, text_chunks

#: Hash buckets of words; those seen in fewer than ``LEAST_TEXTS`` training texts share one embedding,
#: and so do all but the ``VOCABULARY`` most common ones.
BUCKETS, LEAST_TEXTS, VOCABULARY = 1 << 22, 3, 1 << 16

WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 12

#: Labelled texts that a task learns from.  Each sends as many weights as any other, however few its texts.
PER_TASK = 10_000

#: Pieces in which weights are averaged.
PIECES = 16

#: Margins are counted in steps of this size to calibrate.
STEP = 0.01

BATCH, RATE = 32, 0.1

#: A fit goes over all its texts until it has seen ``TEXTS`` (repeats counted), but this often at least and at most.
TEXTS, ROUNDS = 40_000, (4, 12)

#: ASCII characters other than letters and digits separate words here.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 0x20


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of the words of each text."""
    hasher = WordHasher()
    for _, data, offsets in text_chunks(texts):
        words, bounds = hasher(_LETTERS[data], offsets)
        yield from np.split((words & np.uint64(BUCKETS - 1)).astype(np.int32), bounds[1:-1])


@dataclass
class TextClassifier:
    """``rows`` maps buckets to embeddings; row 0 stands for rare words and for the space around a text."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict = field(default_factory=dict)

    def parts(self) -> list[np.ndarray]:
        """All weights that are learned."""
        return [self.embeddings, *self.filters.values(), self.bias, self.weights]

    def pooled(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maxima of all filters per text, the positions of these, and the padded row numbers of all texts."""
        pad = np.zeros(max(WIDTHS), dtype=np.int32)
        rows = np.concatenate([part for text in texts for part in (self.rows[text], pad)])
        ends = np.cumsum([len(text) + len(pad) for text in texts])
        best, at = [], []
        for width in WIDTHS:
            out = np.zeros((len(rows), FILTERS), dtype=np.float32)
            for k in range(width):
                out[:len(rows) - k] += (self.embeddings @ self.filters[width][k])[rows[k:]]
            starts = ends - [len(text) + len(pad) for text in texts]
            places = np.stack([a + out[a:max(a + 1, b - len(pad))].argmax(axis=0) for a, b in zip(starts, ends)])
            at.append(places)
            best.append(out[places, np.arange(FILTERS)])
        return np.concatenate(best, axis=1), np.concatenate(at, axis=1), rows

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self.pooled(texts)[0] + self.bias, 0) @ self.weights[:-1] + self.weights[-1]

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Calibrated probabilities."""
        return self.calibrated(self.margins(texts))

    def calibrated(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def untrained(known: np.ndarray, seed: int = 0) -> TextClassifier:
    """A classifier with random weights and an embedding for each ``known`` bucket."""
    rng = np.random.default_rng(seed)
    rows = np.zeros(BUCKETS, dtype=np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    model = TextClassifier(
        rows, rng.normal(0, 0.1, (len(known) + 1, DIMENSIONS)).astype(np.float32),
        {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        np.append(rng.choice([0.3, -0.3], len(WIDTHS) * FILTERS), 0).astype(np.float32))
    model.embeddings[0] = 0
    return model


def flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in parts])


def learn(model: TextClassifier, squares: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray, share: float,
          seed: int) -> None:
    """Go through the texts once by AdaGrad, changing the weights and their sums of squared slopes.

    The classes weigh the same, where ``share`` of all texts have label 1.
    """
    parts = model.parts()
    order = np.random.default_rng(seed).permutation(len(texts))
    for start in range(0, len(order), BATCH):
        batch = order[start:start + BATCH]
        pooled, at, rows_ = model.pooled([texts[i] for i in batch])
        hidden = np.maximum(pooled + model.bias, 0)
        margin = hidden @ model.weights[:-1] + model.weights[-1]
        y = labels[batch]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
        back = error[:, None] * model.weights[:-1] * (hidden > 0)
        steps = [np.zeros_like(x) for x in parts[1:]]
        steps[-1][:-1], steps[-1][-1] = hidden.T @ error, error.sum()
        steps[-2] += back.sum(axis=0)
        touched, slopes = [], []
        for i, width in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(width):
                used = rows_[np.minimum(at[:, own] + k, len(rows_) - 1)]
                steps[i][k] = np.einsum("bfd,bf->df", model.embeddings[used], back[:, own])
                touched.append(used.ravel())
                slopes.append((back[:, own, None] * model.filters[width][k].T).reshape(-1, DIMENSIONS))
        unique, inverse = np.unique(np.concatenate(touched), return_inverse=True)
        slope = np.zeros((len(unique), DIMENSIONS), dtype=np.float32)
        np.add.at(slope, inverse, np.concatenate(slopes))
        slope[unique == 0] = 0
        squares[0][unique] += slope ** 2
        model.embeddings[unique] -= RATE * slope / np.sqrt(squares[0][unique])
        for part, step, square in zip(parts[1:], steps, squares[1:]):
            square += step ** 2
            part -= RATE * step / np.sqrt(square)


def calibrate(model: TextClassifier, x: np.ndarray, labels: np.ndarray, languages: np.ndarray, each: np.ndarray) -> None:
    """Set slope and shift of the output by logistic regression, and per language the threshold of best F1.

    ``each`` is the number of texts with a margin ``x``, a label and a language.
    """
    if len(set(labels.tolist())) < 2:
        return
    each = each / each.mean()
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w, error = each * (p * (1 - p) + 1e-6), each * (p - labels)
        gradient = np.array([(error * x).sum() + 1e-2 * a, error.sum()])
        curve = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum()]])
        a, b = np.array([a, b]) - np.linalg.solve(curve, gradient)
    model.slope, model.shift = float(max(a, 1e-3)), float(b)
    scores = model.calibrated(x)
    for language in {None, *languages}:
        own = np.ones(len(labels), dtype=bool) if language is None else languages == language
        order = np.argsort(-scores[own])
        hits, found = np.cumsum((each * labels)[own][order]), np.cumsum(each[own][order])
        if len(hits) and hits[-1]:
            # Texts of equal scores are flagged together.
            f1 = 2 * hits / (found + hits[-1]) * np.append(np.diff(scores[own][order]) != 0, True)
            model.thresholds[language] = float(scores[own][order][f1.argmax()])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], pa.RecordBatch]]:
    """The word buckets of each batch, whose first column holds them as bytes, and the batch."""
    for batch in batches:
        yield [np.frombuffer(x, dtype=np.int32) for x in batch.column(0).to_pylist()], batch


def common_words(texts: DataFrame) -> np.ndarray:
    """The buckets that get an embedding, counted over all ``texts`` (column ``words``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for words, _ in _read(batches):
            for text in words:
                seen[np.unique(text)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["bucket", "n"])

    counts = texts.select("words").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= LEAST_TEXTS).orderBy(F.col("n").desc(), "bucket").limit(VOCABULARY)
    return np.sort(top.toPandas()["bucket"].to_numpy(dtype=np.int64))


def learn_in_tasks(texts: DataFrame, model: TextClassifier, squares: list[np.ndarray], share: float, seed: int) -> None:
    """Let each task learn from its own ``texts`` (``words, toxic``), and change the weights by the mean of their changes.

    A task changes only the embeddings of words that its texts turn on, and the zeros of all others compress well.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model, squares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((words, y) for batch in batches for words, y in zip(*(x.to_pylist() for x in batch.columns)))
        if rows:
            before = flat(shared.value[0].parts() + shared.value[1])
            own, sums = copy.deepcopy(shared.value)
            learn(own, sums, [np.frombuffer(words, dtype=np.int32) for words, _ in rows],
                  np.array([y for _, y in rows], dtype=np.float32), share, seed)
            pieces = [x.tobytes() for x in np.array_split(flat(own.parts() + sums) - before, PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], names=["piece", "changes"])

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=np.float32).astype(np.float64) for x in sorted(group["changes"]))
        return pd.DataFrame({"piece": group["piece"].iloc[:1], "changes": [(total / len(group)).astype(np.float32).tobytes()]})

    learned = texts.select("words", "toxic").mapInArrow(run, "piece int, changes binary")
    means = learned.groupBy("piece").applyInPandas(mean, "piece int, changes binary").toPandas().sort_values("piece")
    changes, at = np.frombuffer(b"".join(means["changes"]), dtype=np.float32), 0
    for part in model.parts() + squares:
        part += changes[at:at + part.size].reshape(part.shape)
        at += part.size
    shared.destroy()


def count_margins(texts: DataFrame, model: TextClassifier) -> pd.DataFrame:
    """Number of ``texts`` (``words, toxic, lang``) per margin in steps, label and language."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, batch in _read(batches):
            margins = [shared.value.margins(words[i:i + 256]) for i in range(0, len(words), 256)]
            steps = np.floor(np.clip(np.concatenate([*margins, np.zeros(0)]), -30, 30) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), *batch.columns[1:]], names=["step", "toxic", "lang"])

    steps = texts.select("words", "toxic", "lang").mapInArrow(run, "step long, toxic int, lang string")
    return steps.groupBy("step", "toxic", "lang").agg(F.count(F.lit(1)).alias("n")).toPandas()


def labelled_words(documents: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """``words, toxic, lang, aside`` of the documents in ``known`` (``doc_id, toxic``), in at most ``tasks`` partitions.

    Texts are dealt out by ``doc_id``, which also brings them to their labels, so they are shuffled once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [x.tobytes() for x in word_buckets(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *batch.columns[1:]],
                                             names=["words", "toxic", "lang", "aside"])

    dealt = documents.select("doc_id", "text", "lang").repartition(tasks, "doc_id")
    rows = dealt.join(known.repartition(tasks, "doc_id"), "doc_id").select(
        "text", "toxic", F.col("lang").cast("string"), (F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(4)) == 0).alias("aside"))
    return rows.mapInArrow(run, "words binary, toxic int, lang string, aside boolean").coalesce(tasks)


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_task: int = PER_TASK) -> TextClassifier:
    """Fit on all labelled texts (``labels``: ``doc_id, toxic``), a quarter of them to calibrate.

    A task learns from about ``per_task`` texts.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    n = max(1, known.count())
    texts = labelled_words(documents, known, math.ceil(n / per_task)).persist(StorageLevel.MEMORY_AND_DISK)
    own = texts.where("not aside")
    model = untrained(common_words(own))
    share = own.agg(F.avg("toxic")).first()[0]
    squares = [np.full_like(x, 1e-3) for x in model.parts()]
    for turn in range(0 if share is None else min(max(math.ceil(TEXTS / n), ROUNDS[0]), ROUNDS[1])):
        learn_in_tasks(own, model, squares, min(max(share, 1e-6), 1 - 1e-6), turn)
    found = count_margins(texts.where("aside"), model).sort_values(["step", "toxic", "lang"], ignore_index=True)
    texts.unpersist()
    calibrate(model, found["step"].to_numpy(dtype=np.float64) * STEP, found["toxic"].to_numpy(dtype=np.float64),
              found["lang"].to_numpy(dtype=object), found["n"].to_numpy(dtype=np.float64))
    return model


def score_toxicity(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """``doc_id, score, flagged`` for every document (``doc_id``, ``text``, ``lang``).

    ``score`` depends on the text alone; ``flagged`` compares it with the
    threshold of the document's language, or that of all languages where it has
    none.  Null and empty texts get the score of a text without known words;
    repeated rows score the same; other columns are ignored; an empty table
    stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        every = own.thresholds.get(None, 0.5)
        for batch in batches:
            texts, scores = [], []
            size = 0
            for text in word_buckets(batch.column(1)):
                texts.append(text)
                size += len(text)
                if size > 100_000:
                    scores.append(own.scores(texts))
                    texts, size = [], 0
            if texts:
                scores.append(own.scores(texts))
            score = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            limit = pd.Series(batch.column(2).to_pylist(), dtype=object).map(lambda x: own.thresholds.get(x, every))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array(score >= limit.to_numpy(dtype=np.float64))],
                names=["doc_id", "score", "flagged"])

    return documents.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string")).mapInArrow(
        run, "doc_id long, score double, flagged boolean")
