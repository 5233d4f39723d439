"""Quality scores from positive-unlabelled learning.

Texts known to be good are the trusted positives; all other web text is
unlabelled. A small network is trained in numpy to minimise the non-negative
unbiased risk, which needs only the share of good text in the unlabelled part
(the class prior). Features are computed from the bytes of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import drawn, saved
from tessera.llm.textblocks import SpanHashes, text_blocks, word_spans

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_HIGH = _CODES >= 128
_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_COMMON = np.isin(_CODES, [ord(c) for c in ".,'-"])
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _HIGH | _SPACE | _COMMON)
_WORD = ~_SPACE
_HASH_SLOTS = 16
FEATURES = 14 + _HASH_SLOTS


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per document; an empty text has zeros."""
    docs = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / size

    start, end, doc = word_spans(data, offsets, _WORD)
    words = np.maximum(np.bincount(doc, minlength=docs), 1)
    mean = lambda v: np.bincount(doc, v, docs) / words
    hashes = SpanHashes(data).of(start, end)
    again = np.zeros(len(doc), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((hashes, doc))
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    length = end - start
    last, first = data[end - 1] if len(end) else data[:0], data[start]
    slots = ((data.astype(np.uint32) * 2654435761 >> 7) % _HASH_SLOTS)[_SYMBOL[data]]
    holder = np.repeat(np.arange(docs), np.diff(offsets))[_SYMBOL[data]]
    symbols = np.bincount(holder * _HASH_SLOTS + slots, minlength=docs * _HASH_SLOTS)
    columns = [share(t[data]) for t in (_UPPER, _LOWER, _DIGIT, _HIGH, _SPACE, _COMMON, _SYMBOL)]
    columns += [mean(again), np.bincount(doc[order][fresh], minlength=docs) / words,
                mean(length) / 10, mean(_SYMBOL[last]), mean(_SYMBOL[first] & (length == 1)),
                mean(_UPPER[first] & _UPPER[last]), np.log1p(np.diff(offsets)) / 10]
    return np.column_stack([*columns, np.sqrt(symbols.reshape(docs, _HASH_SLOTS) / size[:, None])])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [text_features(data, offsets) for _, _, data, offsets in text_blocks(batch.column(1))]
        values = np.concatenate([*parts, np.empty((0, FEATURES))]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()),
             pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES)
               .cast(pa.list_(pa.float32()))], ["doc_id", "features"])


class PositiveUnlabelled:
    """One hidden layer trained on the non-negative positive-unlabelled risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                 hidden: int = 16, steps: int = 1500, batch: int = 512, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.centre = unlabelled.mean(0)
        self.spread = unlabelled.std(0) + 1e-3
        width = unlabelled.shape[1]
        self.weights = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        slope = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        positive, unlabelled = self._scaled(positive), self._scaled(unlabelled)
        for step in range(1, steps + 1):
            p = positive[rng.integers(len(positive), size=batch)]
            u = unlabelled[rng.integers(len(unlabelled), size=batch)]
            hidden_p, score_p = self._forward(p)
            hidden_u, score_u = self._forward(u)
            good_p, good_u = _logistic(score_p), _logistic(score_u)
            # Risk of calling unlabelled text good, less the part that is good.
            negative = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
            if negative >= 0:
                grad_p, grad_u = prior * (good_p - 1) - prior * good_p, good_u
            else:  # overfitted: step back from the negative part
                grad_p, grad_u = prior * good_p, -good_u
            grads = [a + b for a, b in zip(self._backward(p, hidden_p, grad_p / batch),
                                           self._backward(u, hidden_u, grad_u / batch))]
            for w, g, m, v in zip(self.weights, grads, slope, square):
                g += 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _backward(self, x, hidden, grad) -> list[np.ndarray]:
        inner = grad[:, None] * self.weights[2] * (1 - hidden ** 2)
        return [x.T @ inner, inner.sum(0), hidden.T @ grad, grad.sum(keepdims=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self._forward(self._scaled(x))[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scores(model: PositiveUnlabelled | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES).astype(np.float64)
            score = np.full(len(x), 0.5) if model is None else model.score(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)],
                                             ["doc_id", "score"])
    return run


def held_out(doc_id):
    """Every fifth document by checksum of its id is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _fit(features: DataFrame, labels: DataFrame, sample_rows: int) -> PositiveUnlabelled | None:
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
                   .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    prior = known.agg(F.avg("quality")).first()[0]

    def sample(df: DataFrame) -> np.ndarray:
        found = drawn(df, "doc_id", sample_rows).select("features").toArrow()
        return found.column(0).combine_chunks().flatten().to_numpy().reshape(-1, FEATURES) \
                    .astype(np.float64)

    positive = sample(features.join(known.where("quality = 1"), "doc_id"))
    unlabelled = sample(features.where(~held_out(F.col("doc_id"))))
    return (PositiveUnlabelled(positive, unlabelled, float(prior))
            if len(positive) and len(unlabelled) else None)


def _features(documents: DataFrame) -> DataFrame:
    return saved(documents.select("doc_id", "text")
                          .mapInArrow(_featurize, "doc_id long, features array<float>"), "features")


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3,
                   sample_rows: int = 20_000) -> DataFrame:
    """Score every document's quality between 0 and 1.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 is good). The model is fitted on at most ``sample_rows``
    trusted positives and as many unlabelled documents, none of them held out;
    the class prior is the share of good ones among the labelled rows. Returns
    one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on). Null and empty texts are scored
    like any other. Without a positive label every score is 0.5.
    """
    rows = _features(documents)
    model = _fit(rows, labels, sample_rows)
    return (rows.mapInArrow(_scores(model), "doc_id long, score double")
                .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted")))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.3,
              sample_rows: int = 20_000) -> DataFrame:
    """The rows of ``documents`` that ``quality_scores`` would predict as good."""
    model = _fit(_features(documents), labels, sample_rows)
    if model is None:
        return documents
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text_features(data, offsets).astype(np.float32)) >= threshold
                    for _, _, data, offsets in text_blocks(batch.column(place))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))
    return documents.mapInArrow(run, documents.schema)
