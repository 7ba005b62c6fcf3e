"""Quality of texts: regularised quadratic discriminant over text statistics.

Each text becomes a short vector of statistics, transformed so that each class
is close to a normal distribution. The classes' means and covariances are sums
over all labelled rows. Covariances are shrunk towards their pooled diagonal
and kept as Cholesky factors; a score compares the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import stored
from lexiflow.llm.words import distinct_per_text, hash_spans, mix, small_batches, text_bytes, word_bounds
from lexiflow.session import read_table, ship_package

STATISTICS = (
    "words", "word_length", "upper", "digits", "wide", "stops", "symbols", "lines", "distinct_words", "distinct_pairs",
)

# Classes of bytes: lower-case letters, upper-case letters, digits, bytes of
# non-ASCII letters, sentence marks, line ends, blanks, other symbols.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[128:] = 3
_CLASS[list(b".,;:?'\"()-")] = 4
_CLASS[ord("\n")] = 5
_CLASS[list(b" \t\r\v\f")] = 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; zeros for an empty one."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    full = np.diff(offsets) > 0
    kinds = np.zeros((n, 8))
    if full.any():
        classes = _CLASS[data]
        for k in range(8):
            kinds[full, k] = np.add.reduceat(classes == k, offsets[:-1][full], dtype=np.int64)
    starts, ends = word_bounds(data, offsets)
    words = hash_spans(data, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    distinct = np.diff(distinct_per_text(words, bounds)[1])
    pairs = mix(words + np.roll(words, -1) * np.uint64(3))
    distinct_pairs = np.diff(distinct_per_text(pairs, bounds)[1])
    inked = np.maximum(kinds[:, :5].sum(1) + kinds[:, 7], 1)
    some = np.maximum(count, 1)
    root = lambda x: np.sqrt(x)
    columns = [
        np.log1p(count),
        np.log1p(inked * (count > 0) / some),
        root(kinds[:, 1] / inked),
        root(kinds[:, 2] / inked),
        root(kinds[:, 3] / inked),
        root(kinds[:, 4] / inked),
        root(kinds[:, 7] / inked),
        root(kinds[:, 5] / some),
        np.log1p(distinct) - np.log1p(count),
        np.log1p(distinct_pairs) - np.log1p(count),
    ]
    return np.stack(columns, axis=1)


@dataclass
class Discriminant:
    """Means, Cholesky factors of the covariances and log prior odds of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    prior: float

    @classmethod
    def from_sums(cls, counts, sums, products, shrinkage: float) -> Discriminant:
        counts = np.asarray(counts, float)
        means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - np.einsum("ki,kj->kij", means, means)
        pooled = np.einsum("k,kii->i", counts, covariances) / counts.sum()
        target = np.diag(pooled + 1e-4)
        shrunk = (1 - shrinkage) * covariances + shrinkage * target
        return cls(means, np.linalg.cholesky(shrunk), float(np.log(counts[1] / counts[0])))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (rows - mean).T)
            density.append(-0.5 * (z**2).sum(0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.prior, -30, 30)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        rows = statistics(batch.column("text"))
        values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "stats"])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed statistics ``stats`` of every whole text."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, stats array<double>")


def fit(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.2) -> Discriminant | None:
    """Fit on all rows of ``labels`` (``doc_id, label`` with 0 or 1) that meet
    a measured text. None unless both classes occur."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = lambda i: F.col("stats")[i]
    rows = (
        measured.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.sum(x(i)) for i in range(d))).alias("sums"),
            F.array(*(F.sum(x(i) * x(j)) for i, j in pairs)).alias("products"),
        )
        .orderBy("label")
        .collect()
    )
    if len(rows) < 2:
        return None
    products = np.zeros((2, d, d))
    for k, row in enumerate(rows):
        for (i, j), value in zip(pairs, row["products"], strict=True):
            products[k, i, j] = products[k, j, i] = value
    return Discriminant.from_sums([r["n"] for r in rows], np.array([r["sums"] for r in rows]), products, shrinkage)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, shrinkage: float = 0.2) -> DataFrame:
    """Score every text of ``docs`` between 0 and 1: ``doc_id, score``.

    ``labels`` has ``doc_id`` and ``label``; only its rows where
    ``learn_from`` holds are learned from. One row comes out per input row.
    Null and empty texts are scored by their zero statistics; null or unknown
    labels are ignored; repeated labels count as often as they occur. With
    fewer than two classes to learn from, every score is 0.5."""
    measured = stored(measure(docs), "statistics")
    model = fit(measured, labels.where(learn_from), shrinkage)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))
            scores = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from four fifths of ``labels``.

    ``held_out`` marks the fifth, by a checksum of the id, that is never
    learned from; ``predicted`` is 1 from a score of 0.3."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores(read_table(spark, data_dir, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
