"""Toxicity of texts: FTRL-proximal logistic regression over hashed word n-grams.

The features of a text are its distinct words, pairs of neighbours and pairs
with one word between them, hashed to ``BUCKETS``. Training keeps a step size
for each weight and an L1 penalty, so only telling features keep a weight and
the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import stored
from lexiflow.llm.words import MARKS, mix, small_batches, word_hashes
from lexiflow.session import read_table, ship_package

BUCKETS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, neighbours and skip pairs, and the text of each."""
    words, offsets = word_hashes(texts, MARKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found, owner = [words], [text]
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        found.append(mix(words[:-gap] * _STEP + words[gap:] + np.uint64(gap))[inside])
        owner.append(text[gap:][inside])
    return (np.concatenate(found) >> np.uint64(64 - 18)).astype(np.int64), np.concatenate(owner)


class Ftrl:
    """Weights of a logistic regression under FTRL-proximal updates. The last
    bucket belongs to the intercept, which every text has."""

    def __init__(self, z=None, n=None, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0):
        self.z = np.zeros(BUCKETS + 1) if z is None else z.copy()
        self.n = np.zeros(BUCKETS + 1) if n is None else n.copy()
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, buckets: np.ndarray, label: int) -> None:
        """One step; ``buckets`` are the text's distinct features and the intercept."""
        w = self.weights(buckets)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[buckets]
        self.z[buckets] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.alpha * w
        self.n[buckets] = n + error**2


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    buckets, text = features(texts)
    telling = weights[buckets] != 0
    pair = np.unique(text[telling] * BUCKETS + buckets[telling])
    total = np.bincount(pair // BUCKETS, weights[pair % BUCKETS], len(texts)) + weights[BUCKETS]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        buckets, text = features(batch.column("text"))
        pair = np.unique(text * BUCKETS + buckets)
        bounds = np.searchsorted(pair, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        values = pa.ListArray.from_arrays(bounds, (pair % BUCKETS).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("label"), values], ["label", "buckets"])


def _train(epochs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            values = batch.column("buckets")
            flat, bounds = values.flatten().to_numpy(), values.offsets.to_numpy()
            bounds = bounds - bounds[0]
            for label, a, b in zip(batch.column("label").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                rows.append((np.append(flat[a:b], np.int32(BUCKETS)), label))
        model = Ftrl()
        for _ in range(epochs):
            for buckets, label in rows:
                model.learn(buckets, label)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights[kept])], ["bucket", "weight"])

    return run


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 15_000, epochs: int = 3) -> np.ndarray:
    """Weights learned from at most ``most_rows`` labelled texts.

    The texts are those with the smallest hash of their id, so the sample is
    even and the same in each run. Updates follow one another, so one task
    makes them; it holds the sample's features only. Labels other than 0 and 1
    are ignored; without labelled texts all weights are 0."""
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    # At most ``most_rows`` pairs of numbers are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rows.select("doc_id", "label", "text").mapInArrow(_distinct_features, "label int, buckets array<int>")
    found = stored(found, "features").repartition(1).sortWithinPartitions(F.xxhash64("buckets"))
    weights = np.zeros(BUCKETS + 1)
    for row in found.mapInArrow(_train(epochs), "bucket int, weight double").collect():
        weights[row["bucket"]] = row["weight"]
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, most_rows: int = 15_000) -> DataFrame:
    """Score every whole text of ``docs`` between 0 and 1: ``doc_id, score``.

    ``labels`` has ``doc_id`` and ``label``; only its rows where
    ``learn_from`` holds are learned from. One row comes out per input row. A
    null or empty text has no features and gets the score of the intercept.
    Null labels are ignored; of repeated labels the larger counts."""
    spark = docs.sparkSession
    ship_package(spark)
    weights = fit(docs, labels.where(learn_from), most_rows)
    kept = np.flatnonzero(weights)
    model = spark.sparkContext.broadcast((kept, weights[kept]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values = model.value
        dense = np.zeros(BUCKETS + 1)
        dense[at] = values
        for batch in small_batches(batches, "text"):
            scores = pa.array(text_scores(batch.column("text"), dense))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from three quarters of ``labels``.

    ``held_out`` marks the quarter, by a checksum of the id, that is never
    learned from; ``predicted`` is 1 from a score of 0.3."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_rows: int = 15_000) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more.

    ``labels`` has ``doc_id`` and ``label``. All columns stay, whatever their
    names; repeated rows are judged alike, and null or empty texts stay unless
    the intercept alone reaches the threshold."""
    spark = docs.sparkSession
    ship_package(spark)
    weights = fit(docs, labels, most_rows)
    kept = np.flatnonzero(weights)
    model = spark.sparkContext.broadcast((kept, weights[kept]))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values = model.value
        dense = np.zeros(BUCKETS + 1)
        dense[at] = values
        for batch in small_batches(batches, "text"):
            yield batch.filter(pa.array(text_scores(batch.column("text"), dense) < threshold))

    return docs.mapInArrow(clean, docs.schema)
