"""Multinomial Naive Bayes over long-form features.

Training needs only sufficient statistics: per class the number of documents
and, per (class, bucket), the sum of feature weights. Both are aggregations
whose output is bounded by classes x buckets, so the fitted model is small
and the training data is never gathered anywhere.

With smoothing 1, V buckets, N training documents and C classes::

    log_prior(c)         = ln((n_c + 1) / (N + C))
    log_likelihood(c, b) = ln((S_cb + 1) / (S_c + V))

A document's score for class c is ``log_prior(c) + sum_b x_b *
log_likelihood(c, b)``. Splitting the sum as ``sum_b x_b ln(S_cb + 1) -
(sum_b x_b) ln(S_c + V)`` means only buckets seen in training are joined.
Scoring is a join with a table of at most V rows (broadcast when V is
bounded) followed by a per-document sum that Spark combines map-side, so the
only shuffle carries one row per document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.features import MAX_BROADCAST_BUCKETS, apply_idf, hashed_term_frequency
from lexiflow.session import materialize
from lexiflow.versions import newest_version, next_version

# A classifier with more distinct labels than this is refused.
MAX_CLASSES = 10_000


@dataclass
class NaiveBayesModel:
    """A fitted model: class priors on the driver (one entry per class) and
    the per-bucket statistics as a table of at most ``width`` rows."""

    width: int
    labels: list[float]
    log_priors: list[float]
    log_denominators: list[float]
    bucket_stats: DataFrame  # bucket, lsum_<i> = ln(S_cb + smoothing) per class index i
    smoothing: float = 1.0
    n_documents: int = 0

    def weight_log(self, i: int) -> Column:
        """``ln(S_cb + smoothing)`` of class ``i`` in a row joined with
        ``bucket_stats``; buckets that the class never had weigh nothing."""
        return F.coalesce(F.col(f"lsum_{i}"), F.lit(math.log(self.smoothing)))

    def log_likelihoods(self) -> DataFrame:
        """Every (label, bucket) with log_prior and log_likelihood, all
        ``width`` buckets included."""
        spark = self.bucket_stats.sparkSession
        grid = spark.range(self.width).select(
            F.col("id").cast("int").alias("bucket"),
            F.explode(F.array(*[F.lit(i) for i in range(len(self.labels))])).alias("_i"),
        )
        stats = self.bucket_stats
        lsum = F.lit(0.0)
        for i in range(len(self.labels)):
            lsum = F.when(F.col("_i") == i, self.weight_log(i)).otherwise(lsum)
        label = _pick(self.labels, F.col("_i"))
        prior = _pick(self.log_priors, F.col("_i"))
        den = _pick(self.log_denominators, F.col("_i"))
        return grid.join(stats, "bucket", "left").select(
            label.alias("label"),
            "bucket",
            prior.alias("log_prior"),
            (lsum - den).alias("log_likelihood"),
        )


def _pick(values: list[float], index):
    out = F.lit(None).cast("double")
    for i, v in enumerate(values):
        out = F.when(index == i, F.lit(float(v))).otherwise(out)
    return out


def class_totals(features: DataFrame) -> DataFrame:
    """Per (label, bucket): weight_sum and n_lines (documents of that label
    holding the bucket). ``features`` holds label, bucket, weight."""
    return features.groupBy("label", "bucket").agg(
        F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).alias("n_lines")
    )


def fit(documents: DataFrame, features: DataFrame, width: int, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on ``documents`` (one row per training document with ``label``)
    and their long-form ``features`` (label, bucket, weight).

    Raises ``ValueError`` when fewer than two classes are present or a weight
    is negative.
    """
    counts = documents.groupBy("label").agg(F.count(F.lit(1)).alias("n")).limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    if len(counts) < 2:
        raise ValueError("Naive Bayes needs at least two classes in the training set")
    if any(r.label is None for r in counts):
        raise ValueError("training labels must not be null")
    counts = sorted(counts, key=lambda r: r.label)
    labels = [float(r.label) for r in counts]
    n_total = sum(r.n for r in counts)
    n_classes = len(labels)
    totals = materialize(class_totals(features))
    per_class = {r.label: r for r in totals.groupBy("label").agg(
        F.sum("weight_sum").alias("s"), F.min("weight_sum").alias("lo")
    ).collect()}
    if any(r.lo is not None and r.lo < 0 for r in per_class.values()):
        raise ValueError("Naive Bayes needs non-negative feature values")
    log_priors = [math.log((r.n + smoothing) / (n_total + n_classes * smoothing)) for r in counts]
    log_dens = [
        math.log((per_class[lab].s if lab in per_class else 0.0) + width * smoothing) for lab in labels
    ]
    index = {lab: i for i, lab in enumerate(labels)}
    lsum_cols = [
        F.max(F.when(F.col("label") == lab, F.log(F.col("weight_sum") + smoothing))).alias(f"lsum_{i}")
        for lab, i in index.items()
    ]
    stats = totals.groupBy("bucket").agg(*lsum_cols)
    return NaiveBayesModel(width, labels, log_priors, log_dens, stats, smoothing, n_total)


def predict(model: NaiveBayesModel, documents: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Score every row of ``documents`` (keyed by ``key``) from its long-form
    ``features`` (key, bucket, weight). Adds ``prediction`` (the class with
    the largest score, ties to the smaller label) and ``probability`` (of
    label 1.0, or of the largest label when 1.0 is absent). Documents without
    features are scored by the priors alone."""
    stats = model.bucket_stats
    if model.width <= MAX_BROADCAST_BUCKETS:
        stats = F.broadcast(stats)
    k = len(model.labels)
    joined = features.select(key, "bucket", "weight").join(stats, "bucket", "left")
    sums = joined.groupBy(key).agg(
        F.sum("weight").alias("_w"),
        *[F.sum(F.col("weight") * model.weight_log(i)).alias(f"_x{i}") for i in range(k)],
    )
    scored = documents.join(sums, key, "left")
    score = [
        F.lit(model.log_priors[i])
        + F.coalesce(F.col(f"_x{i}"), F.lit(0.0))
        - F.coalesce(F.col("_w"), F.lit(0.0)) * F.lit(model.log_denominators[i])
        for i in range(k)
    ]
    scored = scored.select("*", *[s.alias(f"_s{i}") for i, s in enumerate(score)])
    best_i = F.lit(0)
    best_s = F.col("_s0")
    for i in range(1, k):
        better = F.col(f"_s{i}") > best_s
        best_i = F.when(better, F.lit(i)).otherwise(best_i)
        best_s = F.greatest(best_s, F.col(f"_s{i}"))
    top = F.greatest(*[F.col(f"_s{i}") for i in range(k)])
    log_norm = top + F.log(sum((F.exp(F.col(f"_s{i}") - top) for i in range(k)), F.lit(0.0)))
    pos = model.labels.index(1.0) if 1.0 in model.labels else k - 1
    return scored.select(
        *[c for c in documents.columns],
        _pick(model.labels, best_i).alias("prediction"),
        F.exp(F.col(f"_s{pos}") - log_norm).alias("probability"),
    )


# --- models from totals that can be merged ------------------------------------

TOTALS = "label double, bucket int, tf bigint, n_documents bigint"
_DOCUMENTS = -1  # the bucket that counts documents


def training_totals(documents: DataFrame, tokens: Column, width: int) -> DataFrame:
    """What a TF-IDF model needs of ``documents`` (``label``), whatever comes
    later: per label and bucket the term count ``tf`` and the documents holding
    it, and per label, in bucket -1, the number of documents."""
    tf = hashed_term_frequency(documents, tokens, width, ["label"])
    held = tf.groupBy("label", "bucket").agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("n_documents"))
    sizes = documents.groupBy("label").agg(F.count(F.lit(1)).alias("n_documents"))
    return held.unionByName(sizes.select("label", F.lit(_DOCUMENTS).alias("bucket"), F.lit(0).cast("long").alias("tf"), "n_documents"))


def merged_totals(*totals: DataFrame) -> DataFrame:
    """The totals of all documents behind ``totals``."""
    rows = totals[0]
    for other in totals[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy("label", "bucket").agg(F.sum("tf").alias("tf"), F.sum("n_documents").alias("n_documents"))


def from_totals(totals: DataFrame, width: int, smoothing: float = 1.0) -> NaiveBayesModel | None:
    """The TF-IDF model of all documents behind ``totals``, equal to
    :func:`fit` on their features. None while fewer than two labels occur.

    A bucket's IDF is the same in every document, so the sum of weights is the
    sum of counts times the newest IDF: earlier documents are not read again.
    ``bucket_stats`` also holds the IDF."""
    sizes = totals.where(F.col("bucket") == _DOCUMENTS).orderBy("label").collect()  # one row for each label
    if len(sizes) < 2:
        return None
    n, k = sum(r.n_documents for r in sizes), len(sizes)
    own = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("tf"))), F.lit(0))
    idf = F.log((F.lit(n) + 1) / (F.sum("n_documents") + 1))
    buckets = totals.where(F.col("bucket") != _DOCUMENTS).groupBy("bucket").agg(
        idf.alias("idf"), *((own(r.label) * idf).alias(f"weight_{i}") for i, r in enumerate(sizes))
    )
    buckets = materialize(buckets)
    sums = buckets.agg(*(F.coalesce(F.sum(f"weight_{i}"), F.lit(0.0)) for i in range(k))).first()
    stats = buckets.select("bucket", "idf", *(F.log(F.col(f"weight_{i}") + smoothing).alias(f"lsum_{i}") for i in range(k)))
    priors = [math.log((r.n_documents + smoothing) / (n + k * smoothing)) for r in sizes]
    denominators = [math.log(s + width * smoothing) for s in sums]
    return NaiveBayesModel(width, [r.label for r in sizes], priors, denominators, stats, smoothing, n)


_COMPLETE = "classes/_SUCCESS"


def save(model: NaiveBayesModel, folder: str) -> None:
    """Store a model with its IDF as the newest version below ``folder``."""
    spark = model.bucket_stats.sparkSession
    path = next_version(spark, folder)
    model.bucket_stats.write.parquet(f"{path}/buckets")
    rows = [
        (i, *row, model.width, model.smoothing, model.n_documents)
        for i, row in enumerate(zip(model.labels, model.log_priors, model.log_denominators, strict=True))
    ]
    schema = "i int, label double, log_prior double, log_denominator double, width int, smoothing double, n_documents long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/classes")


def load(spark: SparkSession, folder: str) -> NaiveBayesModel | None:
    """The newest complete model below ``folder``, or None without one."""
    path = newest_version(spark, folder, _COMPLETE)
    if path is None:
        return None
    rows = spark.read.parquet(f"{path}/classes").orderBy("i").collect()
    columns = [[r[c] for r in rows] for c in ("label", "log_prior", "log_denominator")]
    stats = spark.read.parquet(f"{path}/buckets")
    return NaiveBayesModel(rows[0].width, *columns, stats, rows[0].smoothing, rows[0].n_documents)


def classify(model: NaiveBayesModel, documents: DataFrame, tokens: Column, key: str) -> DataFrame:
    """Add ``prediction`` and ``probability`` to every row of ``documents``.

    Terms are weighted by the IDF of the model; buckets that it never saw get
    ``ln(N + 1)``. The model comes from :func:`from_totals` or :func:`load`."""
    tf = hashed_term_frequency(documents, tokens, model.width, [key])
    missing = F.lit(math.log(model.n_documents + 1.0))
    return predict(model, documents, apply_idf(tf, model.bucket_stats, model.width, missing), key)


# --- choosing settings --------------------------------------------------------


def cross_validate(documents: DataFrame, tokens: Column, width: int, smoothings: list[float], folds: int) -> list[dict]:
    """Judge settings on ``documents`` (``line_id``, ``label`` 0 or 1,
    ``fold``): each fold is predicted by a model of the others, with the IDF of
    all. One dict for each smoothing: n_lines, n_correct and
    worst_fold_accuracy.

    Features are counted once. The model without a fold is the totals of all
    folds less its own, so no setting trains again."""
    tf = materialize(hashed_term_frequency(documents, tokens, width, ["line_id", "label", "fold"]))
    sizes = {(r.fold, r.label): r.n for r in documents.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n, used = sum(sizes.values()), sorted({fold for fold, _ in sizes})
    rest = {f: [sum(k for (g, c), k in sizes.items() if g != f and c == label) for label in (0.0, 1.0)] for f in used}
    if any(min(counts) == 0 for counts in rest.values()) or not used:
        raise ValueError("Naive Bayes needs at least two classes in every training set")
    own = lambda label, fold: F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("fold") != fold), F.col("tf"))), F.lit(0))
    buckets = tf.groupBy("bucket").agg(
        F.log((F.lit(n) + 1) / (F.count(F.lit(1)) + 1)).alias("idf"),
        F.array(*(F.struct(F.lit(f).alias("fold"), own(0.0, f).alias("t0"), own(1.0, f).alias("t1")) for f in used)).alias("without"),
    )
    buckets = materialize(buckets.select("bucket", "idf", F.inline("without")).select(
        "bucket", "fold", "idf", (F.col("t0") * F.col("idf")).alias("s0"), (F.col("t1") * F.col("idf")).alias("s1")
    ))
    sums = {r.fold: (r.s0, r.s1) for r in buckets.groupBy("fold").agg(F.sum("s0").alias("s0"), F.sum("s1").alias("s1")).collect()}
    weight = F.col("tf") * F.col("idf")
    lines = tf.join(buckets, ["bucket", "fold"]).groupBy("line_id").agg(
        F.sum(weight).alias("w"),
        *(F.sum(weight * (F.log(F.col("s1") + a) - F.log(F.col("s0") + a))).alias(f"x{i}") for i, a in enumerate(smoothings)),
    )
    scored = documents.select("line_id", "label", "fold").join(lines, "line_id", "left")
    correct = []
    for i, a in enumerate(smoothings):
        prior, size = F.lit(None).cast("double"), F.lit(None).cast("double")
        for f, (n0, n1) in rest.items():
            s0, s1 = sums.get(f, (0.0, 0.0))
            prior = F.when(F.col("fold") == f, math.log((n1 + a) / (n0 + a))).otherwise(prior)
            size = F.when(F.col("fold") == f, math.log((s1 + a * width) / (s0 + a * width))).otherwise(size)
        lead = prior + F.coalesce(f"x{i}", F.lit(0.0)) - F.coalesce("w", F.lit(0.0)) * size
        correct.append(F.count(F.when((lead > 0) == (F.col("label") == 1.0), 1)).alias(f"c{i}"))
    found = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), *correct).collect()  # one row for each fold
    return [
        {"n_lines": n, "n_correct": sum(r[f"c{i}"] for r in found), "worst_fold_accuracy": min(r[f"c{i}"] / r.n for r in found)}
        for i in range(len(smoothings))
    ]
