"""Document quality by co-training a text classifier and a page classifier.

One classifier reads the words, the other only what describes the page: source,
language, length, lines and kinds of characters.  In each round both go over all
documents and label those they are surest about for the other one; only sums of what
these documents hold come back.  Labelled documents set aside tell how sure is sure enough,
weigh the two views against each other and calibrate the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.hashing import WordHasher, mix, text_chunks

#: Hash buckets of words, of sources and of languages.
WORDS, SOURCES, LANGUAGES = 1 << 16, 64, 16

#: Labelled documents of each class that a fit uses at most, taken in hash order.
SAMPLE = 2500

#: Rounds, and by how much the share of documents that each view labels grows per round.
ROUNDS, SHARE = 3, 0.07

#: How much all documents labelled by a view count at most, against those labelled by people.
LENT = 0.5

_KINDS = [range(65, 91), range(48, 58), b"#*$%&|<>!?=_{}[]", b".,;:", b"\n", b" "]
#: Columns of the page features: kinds of characters, length, lines, stated length, source and language.
_PAGE = len(_KINDS) + 3 + SOURCES + LANGUAGES
_KIND = np.zeros((len(_KINDS), 256), dtype=bool)
for _row, _bytes in zip(_KIND, _KINDS):
    _row[list(_bytes)] = True


def _category(values: pa.Array, buckets: int) -> np.ndarray:
    """One-hot columns of hashed values; nulls have their own hash."""
    words = [np.frombuffer(("-" if x is None else "=" + x).encode(), dtype=np.uint8) for x in values.to_pylist()]
    codes = np.array([int(mix(np.array([len(w), *w], dtype=np.uint64)).sum(dtype=np.uint64)) % buckets for w in words], dtype=np.int64)
    return np.eye(buckets, dtype=np.float32)[codes]


def views(texts: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Word buckets of each text, and the page features of all as a matrix."""
    hasher, words, kinds = WordHasher(), [], []
    for _, data, offsets in text_chunks(texts):
        hashes, bounds = hasher(data, offsets)
        words += np.split((hashes & np.uint64(WORDS - 1)).astype(np.int32), bounds[1:-1])
        counts = np.stack([np.diff(np.append(0, np.cumsum(row[data]))[offsets]) for row in _KIND], axis=1)
        size = np.diff(offsets)[:, None]
        kinds.append(np.concatenate([counts / np.maximum(size, 1) * 10, np.log1p(size), np.log1p(counts[:, 4:5])], axis=1))
    stated = np.log1p(np.maximum(n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))[:, None]
    page = np.concatenate([*kinds, np.zeros((0, len(_KINDS) + 2))]) if kinds else np.zeros((len(texts), len(_KINDS) + 2))
    return words, np.concatenate([page, stated, _category(source, SOURCES), _category(lang, LANGUAGES)], axis=1).astype(np.float32)


def _with_constant(page: np.ndarray) -> np.ndarray:
    return np.append(page, np.ones((len(page), 1), dtype=page.dtype), axis=1).astype(np.float64)


def _slope(x: np.ndarray, y: np.ndarray, w: np.ndarray, each: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the logistic loss of rows at weights ``w``."""
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return x.T @ (each * (p - y)), (x * (each * (p * (1 - p) + 1e-6))[:, None]).T @ x


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, each: np.ndarray | float = 1.0, lent: Lent | None = None) -> np.ndarray:
    """Weights and a constant by Newton's method; ``each`` says how much a row counts.

    The loss of ``lent`` documents enters by its derivatives at the weights they were taken at.
    """
    x = _with_constant(x)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        slope, curve = _slope(x, y, w, each)
        if lent is not None and lent.pages:
            share = min(1.0, LENT * len(x) / lent.pages)
            slope = slope + share * (lent.slope + lent.curve @ (w - lent.at))
            curve = curve + share * lent.curve
        w -= np.linalg.solve(curve + ridge * np.eye(len(w)), slope + ridge * w)
    return w


@dataclass
class CoTrained:
    ratios: np.ndarray
    page: np.ndarray
    joint: np.ndarray

    def text_margin(self, words: list[np.ndarray]) -> np.ndarray:
        """Mean log ratio of good over bad per word."""
        return np.array([self.ratios[w].mean() if len(w) else 0.0 for w in words])

    def margins(self, words: list[np.ndarray], page: np.ndarray) -> np.ndarray:
        return np.stack([self.text_margin(words), page @ self.page[:-1] + self.page[-1]], axis=1)

    def scores(self, words: list[np.ndarray], page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(words, page) @ self.joint[:-1] + self.joint[-1], -30, 30)))


@dataclass
class Lent:
    """What the documents hold that one view labels for the other: word counts by class, and the loss of their pages.

    ``slope`` and ``curve`` are the loss's derivatives at the page weights ``at``.
    """

    words: np.ndarray
    pages: float
    slope: np.ndarray
    curve: np.ndarray
    at: np.ndarray


def _word_counts(words: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    held = [np.concatenate([*(words[i] for i in np.flatnonzero(y == label)), np.zeros(0, dtype=np.int32)]) for label in (0, 1)]
    return np.stack([np.bincount(x, minlength=WORDS) for x in held]).astype(np.float64)


def _ratios(counts: np.ndarray, lent: Lent | None = None) -> np.ndarray:
    """Log ratio of good over bad per word bucket."""
    if lent is not None:
        counts = counts + min(1.0, LENT * counts.sum() / max(lent.words.sum(), 1.0)) * lent.words
    counts = counts + 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0]).astype(np.float32)


def sure_bounds(margins: np.ndarray, y: np.ndarray, stands_for: np.ndarray, share: float) -> np.ndarray:
    """Per view, the margins below and above which the surest ``share`` of documents lie, split like the classes."""
    each = stands_for[y]
    good = np.average(y, weights=each)
    bounds = []
    for column in margins.T:
        order = np.argsort(column)
        so_far = np.cumsum(each[order]) / each.sum()
        low, high = np.searchsorted(so_far, [share * (1 - good), 1 - share * good])
        bounds.append((column[order[low]], column[order[min(high, len(order) - 1)]]))
    return np.array(bounds)


def _sure(margins: np.ndarray, low: float, high: float) -> np.ndarray:
    return np.where(margins > high, 1, np.where(margins < low, 0, -1))


_COLUMNS = ["text", "lang", "source", "n_chars"]


def _described(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"),
                            F.col("n_chars").cast("long"))


def lend_labels(documents: DataFrame, model: CoTrained, bounds: np.ndarray) -> Lent:
    """Go over all documents and sum up what each view's surest ones hold for the other view."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    width = _PAGE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * WORDS + 1 + width + width ** 2)
        for batch in batches:
            words, page = views(*batch.columns)
            by_text, by_page = (_sure(x, *b) for x, b in zip(shared.value.margins(words, page).T, bounds))
            taught = by_text >= 0
            slope, curve = _slope(_with_constant(page[taught]), by_text[taught], shared.value.page)
            sums += np.concatenate([_word_counts(words, by_page).ravel(), [taught.sum()], slope, curve.ravel()])
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["at", "sum"])

    parts = _described(documents).select(*_COLUMNS).mapInArrow(run, "at long, sum double")
    found = parts.groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
    sums = np.zeros(2 * WORDS + 1 + width + width ** 2)
    sums[found["at"]] = found["sum"]
    words, pages, slope, curve = np.split(sums, np.cumsum([2 * WORDS, 1, width]))
    return Lent(words.reshape(2, WORDS), pages[0], slope, curve.reshape(width, width), model.page)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CoTrained:
    """Fit on at most ``sample`` labelled documents per class (``labels``: ``doc_id, quality``) and on all documents without labels.

    A sampled document stands for all labelled ones of its class, so the share of good
    documents is that of all ``labels``.  Labelled documents also take part as unlabelled ones.  Without both classes every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, page = views(*batch.columns[:4])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in words], pa.binary()), pa.array([p.tobytes() for p in page], pa.binary()),
                 *batch.columns[4:]], names=["words", "page", "y", "aside"])

    place = F.xxhash64(F.lit("quality"), "doc_id")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("y")).distinct()
    counts = known.agg(F.count_if(F.col("y") == 0), F.count_if(F.col("y") == 1)).first()
    picked = known.where("y = 1").orderBy(place, "doc_id").limit(sample).union(known.where("y = 0").orderBy(place, "doc_id").limit(sample))
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(3)) == 0
    rows = _described(documents).join(F.broadcast(picked), "doc_id").select(*_COLUMNS, "y", aside.alias("aside"))
    got = rows.mapInArrow(run, "words binary, page binary, y int, aside boolean").toPandas().sort_values(
        ["words", "page", "y"], ignore_index=True)
    words = [np.frombuffer(x, dtype=np.int32) for x in got["words"]]
    page = np.frombuffer(b"".join(got["page"]), dtype=np.float32).reshape(-1, _PAGE)
    y, aside = got["y"].to_numpy(dtype=np.int64), got["aside"].to_numpy(dtype=bool)
    stands_for = np.maximum(1, np.array(counts) / sample)
    model = CoTrained(np.zeros(WORDS, dtype=np.float32), np.zeros(_PAGE + 1), np.array([1.0, 1.0, 0.0]))
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        return model
    counts = _word_counts(words, np.where(aside, -1, y))
    model.ratios, model.page = _ratios(counts), _logistic(page[~aside], y[~aside])
    held = [words[i] for i in np.flatnonzero(aside)], page[aside]
    for round_ in range(ROUNDS):
        bounds = sure_bounds(model.margins(*held), y[aside], stands_for, SHARE * (round_ + 1))
        lent = lend_labels(documents, model, bounds)
        model.ratios, model.page = _ratios(counts, lent), _logistic(page[~aside], y[~aside], lent=lent)
    each = stands_for[y[aside]]
    model.joint = _logistic(model.margins(*held), y[aside], ridge=1e-2, each=each / each.mean())
    return model


def score_quality(documents: DataFrame, model: CoTrained) -> DataFrame:
    """``doc_id, text_margin, page_margin, score, kept`` of every document.

    ``documents`` has ``doc_id, text, lang, source, n_chars``; ``score`` is the
    calibrated probability of good quality and ``kept`` means 0.5 or more.
    Null and empty texts are judged by their page alone, nulls in other columns
    count as a value of their own, repeated rows score the same, other columns
    are ignored, and an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, page = views(*batch.columns[1:5])
            margins, score = shared.value.margins(words, page), shared.value.scores(words, page)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(x.astype(np.float64)) for x in (*margins.T, score)),
                 pa.array(score >= 0.5)], names=["doc_id", "text_margin", "page_margin", "score", "kept"])

    return _described(documents).mapInArrow(
        run, "doc_id long, text_margin double, page_margin double, score double, kept boolean")
