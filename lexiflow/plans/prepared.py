"""Jobs over the prepared corpus: lines of ``"stems",label`` CSV files, read
from the ``csv_lines`` table of a data folder or from files on storage.

Features are computed in long form (one row per line and bucket); the
experiments split lines by a seeded hash of their key, fit on the train side
and report metrics on the test side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import NGram
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import space_tokens, whitespace_tokens, word_ngrams
from lexiflow.operators import evaluation as ev
from lexiflow.operators import linear
from lexiflow.operators import naive_bayes as nb
from lexiflow.operators import vocabulary as vocab
from lexiflow.operators.combine import attach_totals
from lexiflow.operators.features import (
    MAX_BROADCAST_BUCKETS,
    apply_idf,
    fit_idf,
    hashed_counts,
    hashed_term_frequency,
    l2_normalise,
    split_part,
    train_test,
)
from lexiflow.session import fresh_folder, materialize, read_table, spread
from lexiflow.sources import labelled_csv

NARROW_WIDTH = 3000
WIDE_WIDTH = 1 << 18
SVM_WIDTH = 1 << 20


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, file_name, line_no, comments, label of every valid line."""
    return labelled_csv.labelled_rows(spread(raw_lines(spark, data_dir), "line_id"))


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Valid lines of prepared CSV files under ``path``: line_id (unique per
    line read), split_key (file and content, so exact copies share a side),
    comments, label."""
    raw = labelled_csv.read_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    valid = labelled_csv.labelled_rows(raw, keep=["line_id", "file_name"])
    return valid.withColumn("split_key", F.concat_ws(":", "file_name", "comments")).drop("file_name")


# --- parsing and tokens -----------------------------------------------------


def labelled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(spark, data_dir)


def labelled_csv_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Lines that do not parse, with the reason, written to a quarantine
    table (Parquet) and read back from it."""
    from lexiflow.session import claim_output

    rejects = labelled_csv.rejected_rows(raw_lines(spark, data_dir))
    target = quarantine or fresh_folder(spark, "csv-quarantine")
    rejects.write.mode(claim_output(spark, target)).parquet(target)
    return spark.read.parquet(target)


def whitespace_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, tokens (lower-cased, split at whitespace), case_tokens
    (unchanged, split at single spaces)."""
    return valid_lines(spark, data_dir).select(
        "line_id",
        whitespace_tokens(F.col("comments")).alias("tokens"),
        space_tokens(F.col("comments")).alias("case_tokens"),
    )


def word_ngrams_job(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return valid_lines(spark, data_dir).select(
        "line_id", word_ngrams(whitespace_tokens(F.col("comments")), n).alias("ngrams")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocab.term_counts(valid_lines(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocab.vocabulary_size(valid_lines(spark, data_dir))


def weighted_random_split(spark: SparkSession, data_dir: str, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """line_id, part: the index of the weighted part each line falls in."""
    return valid_lines(spark, data_dir).select(
        "line_id", split_part(F.col("line_id"), list(weights), seed).alias("part")
    )


# --- TF-IDF in long form ----------------------------------------------------


@dataclass
class FeatureSet:
    """Long-form features of a set of documents.

    ``documents`` has one row per document (key, label and split when
    present); ``features`` one row per document and bucket with tf and
    weight (and label, split)."""

    documents: DataFrame
    features: DataFrame
    width: int
    key: str
    idf: DataFrame | None = None


def tfidf(
    docs: DataFrame,
    tokens: Column,
    width: int,
    key: str = "line_id",
    variant: str = "murmur3",
    idf: bool = True,
    normalise: bool = False,
    idf_on: str = "all",
) -> FeatureSet:
    """Hash ``tokens`` of every row of ``docs`` into ``width`` buckets and
    weight by IDF (optional), then optionally scale each row to unit length.
    Documents and feature rows carry the key, the label and the split, never
    the text: it is read once, and one row of counts is stored for each document.

    ``idf_on="all"`` fits IDF on every row; ``idf_on="train"`` fits it on
    rows whose ``split`` is ``train`` only, so no test statistics leak into
    the weights (buckets unseen in training get ``ln(N + 1)``)."""
    carry = [c for c in docs.columns if c in (key, "label", "split")]
    counted = materialize(hashed_counts(docs, tokens, width, carry, variant))
    docs, tf = counted.select(*carry), counted.select(*carry, F.inline("counts"))
    fitted = None
    if idf and idf_on == "train":
        train_docs = docs.where(F.col("split") == "train")
        fitted = fit_idf(tf.where(F.col("split") == "train"), train_docs)
        n_train = train_docs.agg(F.count(F.lit(1)).alias("_n"))
        weights = apply_idf(attach_totals(tf, n_train), fitted, width, missing_idf=F.log(F.col("_n") + 1.0)).drop("_n")
    elif idf:
        fitted = fit_idf(tf, docs)
        weights = apply_idf(tf, fitted, width)
    else:
        weights = tf.withColumn("weight", F.col("tf").cast("double"))
    if normalise:
        weights = l2_normalise(weights, key)
    return FeatureSet(docs, weights, width, key, fitted)


def csv_features(
    spark: SparkSession,
    data_dir: str,
    width: int = NARROW_WIDTH,
    train_share: float | None = None,
    idf_on: str = "all",
) -> FeatureSet:
    docs = valid_lines(spark, data_dir).select("line_id", "comments", "label")
    if train_share is not None:
        docs = docs.withColumn("split", train_test(F.col("line_id"), train_share))
    return tfidf(docs, whitespace_tokens(F.col("comments")), width, idf_on=idf_on)


def hashed_term_frequency_job(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    """line_id, bucket, tf of every valid line's whitespace tokens."""
    docs = valid_lines(spark, data_dir).select("line_id", "comments")
    return hashed_term_frequency(docs, whitespace_tokens(F.col("comments")), width, ["line_id"])


def idf_weights(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    docs = valid_lines(spark, data_dir).select("line_id", "comments")
    tf = hashed_term_frequency(docs, whitespace_tokens(F.col("comments")), width, ["line_id"])
    return fit_idf(tf, docs)


def tfidf_weights(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    return csv_features(spark, data_dir, width).features.select("line_id", "bucket", "weight")


def l2_normalise_features(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    feats = csv_features(spark, data_dir, width).features.select("line_id", "bucket", "weight")
    return l2_normalise(feats, "line_id").select("line_id", "bucket", "weight", "norm")


def tfidf_feature_sets(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH, train_share: float = 0.7) -> DataFrame:
    """line_id, label, split, bucket, tf, weight: 3,000-bucket TF-IDF fitted
    on all valid lines, split train/test by line."""
    fs = csv_features(spark, data_dir, width, train_share)
    return fs.features.select("line_id", "label", "split", "bucket", "tf", "weight")


def bigram_features(docs: DataFrame, text: Column, width: int = WIDE_WIDTH, n: int = 2) -> FeatureSet:
    words = F.coalesce(whitespace_tokens(text), F.array().cast("array<string>"))
    grams = NGram(n=n, inputCol="_words", outputCol="_grams").transform(docs.withColumn("_words", words))
    return tfidf(grams, F.col("_grams"), width, idf=False)


def bigram_feature_sets(spark: SparkSession, data_dir: str, width: int = WIDE_WIDTH, train_share: float = 0.7, n: int = 2) -> DataFrame:
    """line_id, label, split, bucket, tf: counts of word n-grams, no IDF."""
    docs = valid_lines(spark, data_dir).select("line_id", "comments", "label").withColumn(
        "split", train_test(F.col("line_id"), train_share)
    )
    fs = bigram_features(docs, F.col("comments"), width, n)
    return fs.features.select("line_id", "label", "split", "bucket", "tf")


def normalised_features(docs: DataFrame, text: Column, width: int = SVM_WIDTH, key: str = "line_id") -> FeatureSet:
    """Case-kept space-split terms hashed with Spark's ``hash()`` into
    ``width`` buckets, IDF-weighted and scaled to unit length."""
    return tfidf(docs, space_tokens(text), width, key=key, variant="spark", normalise=True)


def normalised_tfidf_feature_sets(spark: SparkSession, data_dir: str, width: int = SVM_WIDTH, train_share: float = 0.7) -> DataFrame:
    docs = valid_lines(spark, data_dir).select("line_id", "comments", "label").withColumn(
        "split", train_test(F.col("line_id"), train_share)
    )
    fs = normalised_features(docs, F.col("comments"), width)
    return fs.features.select("line_id", "label", "split", "bucket", "weight")


# --- Naive Bayes ------------------------------------------------------------


def naive_bayes_class_totals(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    fs = csv_features(spark, data_dir, width)
    return nb.class_totals(fs.features)


def naive_bayes_model(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    """label, bucket, log_prior, log_likelihood for every label and bucket,
    fitted on all valid lines."""
    fs = csv_features(spark, data_dir, width)
    return nb.fit(fs.documents, fs.features, width).log_likelihoods()


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, widths=(NARROW_WIDTH, WIDE_WIDTH), smoothings=(0.1, 1.0, 10.0), folds: int = 5
) -> DataFrame:
    """Compare bucket counts and smoothings by cross-validation on all valid
    lines; equal texts share a fold. One row for each setting, ``is_best`` on
    the one with the most right lines (then the smaller width and smoothing)."""
    fold = (F.crc32(F.col("comments")) % folds).cast("int").alias("fold")
    docs = materialize(valid_lines(spark, data_dir).select("line_id", "label", "comments", fold))
    rows = []
    for width in widths:
        found = nb.cross_validate(docs, whitespace_tokens(F.col("comments")), width, list(smoothings), folds)
        rows += [(width, a, r["n_lines"], r["n_correct"], r["n_correct"] / r["n_lines"], r["worst_fold_accuracy"]) for a, r in zip(smoothings, found, strict=True)]
    best = min(rows, key=lambda r: (-r[3], r[0], r[1]))
    schema = "width int, smoothing double, n_lines long, n_correct long, accuracy double, worst_fold_accuracy double, is_best boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)


def evaluate_split(fs: FeatureSet, show: int = 20) -> DataFrame:
    """Fit Naive Bayes on the train side of a split feature set and report
    n_train, n_test, accuracy and majority_accuracy on the test side. Shows
    the first ``show`` test predictions (smallest keys first). Raises on a one-class train side or
    an empty test side."""
    key = fs.key
    train_docs = fs.documents.where(F.col("split") == "train")
    test_docs = fs.documents.where(F.col("split") == "test")
    model = nb.fit(train_docs, fs.features.where(F.col("split") == "train"), fs.width)
    predicted = materialize(nb.predict(model, test_docs, fs.features.where(F.col("split") == "test"), key))
    preview = materialize(predicted.orderBy(key).limit(show))
    if preview.count() == 0:
        raise ValueError("the test side is empty")
    preview.show(show, truncate=False)
    train_counts = train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    majority = train_counts.agg(
        F.max(F.struct(F.col("n"), -F.col("label"))).alias("_m"), F.sum("n").alias("n_train")
    ).select((-F.col("_m.col2")).alias("_major"), "n_train")
    test_stats = predicted.agg(
        F.count(F.lit(1)).alias("n_test"),
        ev.accuracy_of(F.col("label"), F.col("prediction")).alias("accuracy"),
    )
    test_major = attach_totals(test_docs.select("label"), majority).agg(
        F.avg((F.col("label") == F.col("_major")).cast("double")).alias("majority_accuracy")
    )
    return attach_totals(attach_totals(majority, test_stats), test_major).select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"), "accuracy", "majority_accuracy"
    )


def tfidf_naive_bayes_experiment(
    spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH, train_share: float = 0.7, idf_on: str = "all"
) -> DataFrame:
    """3,000-bucket TF-IDF (IDF on all lines, or ``idf_on="train"``), 0.7/0.3
    split, Naive Bayes."""
    return evaluate_split(csv_features(spark, data_dir, width, train_share, idf_on))


def wide_tfidf_naive_bayes_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the TF-IDF experiment with 2^18 buckets and a 0.6/0.4 split."""
    return evaluate_split(csv_features(spark, data_dir, WIDE_WIDTH, 0.6))


def bigram_naive_bayes_experiment(spark: SparkSession, data_dir: str, width: int = WIDE_WIDTH, train_share: float = 0.7) -> DataFrame:
    """Bigram counts in 2^18 buckets (no IDF), 0.7/0.3 split, Naive Bayes."""
    docs = valid_lines(spark, data_dir).select("line_id", "comments", "label").withColumn(
        "split", train_test(F.col("line_id"), train_share)
    )
    fs = bigram_features(docs, F.col("comments"), width)
    return evaluate_split(fs)


def experiment_from_path(spark: SparkSession, csv_path: str, kind: str = "tfidf_nb") -> DataFrame:
    """Run a Naive Bayes experiment on prepared CSV files at ``csv_path``.

    ``kind`` is ``tfidf_nb`` (3,000 buckets, 0.7/0.3), ``wide_tfidf_nb``
    (2^18 buckets, 0.6/0.4) or ``bigram_nb`` (bigram counts, 0.7/0.3)."""
    docs = lines_from_files(spark, csv_path)
    settings = {"tfidf_nb": (NARROW_WIDTH, 0.7), "wide_tfidf_nb": (WIDE_WIDTH, 0.6), "bigram_nb": (WIDE_WIDTH, 0.7)}
    width, share = settings[kind]
    docs = docs.withColumn("split", train_test(F.col("split_key"), share)).drop("split_key")
    if kind == "bigram_nb":
        fs = bigram_features(docs, F.col("comments"), width)
    else:
        fs = tfidf(docs, whitespace_tokens(F.col("comments")), width)
    return evaluate_split(fs)


# --- linear SVM -------------------------------------------------------------


def svm_vectors(docs: DataFrame, width: int = SVM_WIDTH) -> tuple[DataFrame, list[int]]:
    """Normalised TF-IDF vectors of case-kept space-split terms of
    ``comments`` (IDF fitted on all rows of ``docs``), for MLlib's trainers."""
    vectors, buckets = linear.hashed_tfidf_vectors(docs, space_tokens(F.col("comments")), width)
    return vectors.drop("comments"), buckets


def _lines_for_svm(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    return valid_lines(spark, data_dir).select("line_id", "comments", "label").withColumn(
        "split", train_test(F.col("line_id"), train_share)
    )


def linear_svm_model(spark: SparkSession, data_dir: str, width: int = SVM_WIDTH) -> DataFrame:
    """bucket, weight: non-zero weights of a linear SVM (no intercept, L2
    0.01) fitted on all valid lines' normalised TF-IDF features."""
    vectors, buckets = svm_vectors(_lines_for_svm(spark, data_dir), width)
    model = linear.fit_linear_svm(materialize(vectors))
    return linear.weight_table(spark, model.coefficients, buckets)


def svm_raw_margins(spark: SparkSession, data_dir: str, width: int = SVM_WIDTH) -> DataFrame:
    """line_id, label, margin of every valid line under the SVM fitted on
    all lines."""
    vectors, _ = svm_vectors(_lines_for_svm(spark, data_dir), width)
    vectors = materialize(vectors)
    model = linear.fit_linear_svm(vectors)
    return linear.raw_margin(model, vectors).select("line_id", "label", "margin")


def svm_experiment(docs: DataFrame, width: int = SVM_WIDTH) -> DataFrame:
    """Fit on the train side (IDF on all rows), score the test side by raw
    margin and report F1 at every margin threshold with the ROC area."""
    vectors, _ = svm_vectors(docs, width)
    vectors = materialize(vectors)
    model = linear.fit_linear_svm(vectors.where(F.col("split") == "train"))
    scored = linear.raw_margin(model, vectors.where(F.col("split") == "test")).select(
        F.lit("svm").alias("run_id"), "label", F.col("margin").alias("score")
    )
    counts = materialize(ev.score_counts(scored))
    f1 = ev.f1_by_threshold(counts)
    area = ev.roc_area(counts).select("run_id", "roc_area")
    sizes = vectors.agg(
        F.count(F.when(F.col("split") == "train", True)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", True)).alias("n_test"),
    )
    return attach_totals(f1.join(area, "run_id"), sizes).select("threshold", "f1", "roc_area", "n_train", "n_test")


def tfidf_svm_experiment(spark: SparkSession, data_dir: str, width: int = SVM_WIDTH, train_share: float = 0.7) -> DataFrame:
    """Normalised 2^20-bucket TF-IDF, 0.7/0.3 split, linear SVM scored by raw
    margin: threshold, f1, roc_area, n_train, n_test per distinct margin."""
    return svm_experiment(_lines_for_svm(spark, data_dir, train_share), width)


def svm_experiment_from_path(spark: SparkSession, csv_path: str, width: int = SVM_WIDTH, train_share: float = 0.7) -> DataFrame:
    """The SVM experiment on prepared CSV files at ``csv_path``."""
    docs = lines_from_files(spark, csv_path)
    docs = docs.withColumn("split", train_test(F.col("split_key"), train_share)).drop("split_key")
    return svm_experiment(docs, width)


# --- Word2Vec and logistic regression --------------------------------------


def _token_lines(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """line_id, label, tokens, split of every valid line, written once:
    training and averaging word vectors read them several times."""
    return materialize(
        valid_lines(spark, data_dir).select(
            "line_id",
            "label",
            whitespace_tokens(F.col("comments")).alias("tokens"),
            train_test(F.col("line_id"), train_share).alias("split"),
        )
    )


def word2vec_word_vectors(spark: SparkSession, data_dir: str, vector_size: int = 100, min_count: int = 0) -> DataFrame:
    tokens = _token_lines(spark, data_dir)
    return linear.word_vectors(linear.fit_word2vec(tokens, vector_size, min_count))


def word2vec_document_vectors(spark: SparkSession, data_dir: str, vector_size: int = 100, min_count: int = 0) -> DataFrame:
    tokens = _token_lines(spark, data_dir)
    model = linear.fit_word2vec(tokens, vector_size, min_count)
    return linear.document_vectors(model, tokens).select("line_id", "label", "vector")


def word2vec_feature_sets(spark: SparkSession, data_dir: str, vector_size: int = 100, min_count: int = 0, train_share: float = 0.7) -> DataFrame:
    """line_id, label, split, vector: averaged word vectors (fitted on all
    lines, as the feature sets fit IDF), split 0.7/0.3."""
    tokens = _token_lines(spark, data_dir, train_share)
    model = linear.fit_word2vec(tokens, vector_size, min_count)
    return linear.document_vectors(model, tokens).select("line_id", "label", "split", "vector")


def _vectors_for_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, split, features (an MLlib vector) of every valid line."""
    return word2vec_feature_sets(spark, data_dir).select("label", "split", array_to_vector("vector").alias("features"))


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """feature, coefficient of elastic-net logistic regression (10
    iterations, penalty 0.3, mix 0.8) on averaged word vectors of the train
    lines; the intercept is reported as feature -1. Words are learned from all
    lines, but only train lines are averaged."""
    train = _vectors_for_logistic(spark, data_dir).where(F.col("split") == "train")
    model = linear.fit_logistic(materialize(train))
    coef = model.coefficients.toArray()
    rows = [(-1, float(model.intercept))] + [(i, float(v)) for i, v in enumerate(coef)]
    return spark.createDataFrame(rows, "feature int, coefficient double")


def word2vec_logistic_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_train, n_test, accuracy, majority_accuracy of elastic-net logistic
    regression on averaged word vectors."""
    sets = materialize(_vectors_for_logistic(spark, data_dir))
    train, test = sets.where(F.col("split") == "train"), sets.where(F.col("split") == "test")
    model = linear.fit_logistic(train)
    predicted = model.transform(test)
    train_major = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max(F.struct(F.col("n"), -F.col("label"))).alias("_m"), F.sum("n").alias("n_train")
    ).select((-F.col("_m.col2")).alias("_major"), "n_train")
    stats = attach_totals(predicted.select("label", "prediction"), train_major).agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.col("_major")).cast("double")).alias("majority_accuracy"),
    )
    return stats.select(F.col("n_train").cast("long"), "n_test", "accuracy", "majority_accuracy")


# --- SQL statements of the same results, for checking with another engine ---

_VALID = r"""
fields AS (
  SELECT *, string_split(line, ',') AS f FROM csv_lines),
judged AS (
  SELECT *,
         replace(f[1], '"', '') AS comments,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lab
  FROM fields),
reasoned AS (
  SELECT *,
         CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
              WHEN strpos(line, ',') = 0 THEN 'no_label'
              WHEN lab IS NULL
                   OR NOT regexp_full_match(lab, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   OR TRY_CAST(lab AS DOUBLE) NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM judged),
valid AS (
  SELECT line_id, file_name, line_no, comments, TRY_CAST(lab AS DOUBLE) AS label
  FROM reasoned WHERE reason IS NULL)"""

_TOKENS = _VALID + r""",
toks AS (
  SELECT line_id,
         CASE WHEN comments = '' THEN ['']
              WHEN regexp_full_match(comments, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(lower(comments), '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]') END AS tokens,
         CASE WHEN comments = '' THEN ['']
              WHEN regexp_full_match(comments, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(comments, ' +$', ''), ' ') END AS case_tokens
  FROM valid)"""

_PIECES = _VALID + """,
pieces AS (
  SELECT line_id, unnest(string_split(comments, ' ')) AS term FROM valid)"""

LABELLED_CSV_SCAN_SQL = "WITH" + _VALID + "\nSELECT * FROM valid"

LABELLED_CSV_REJECTS_SQL = "WITH" + _VALID + """
SELECT line_id, file_name, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL"""

WHITESPACE_TOKENS_SQL = "WITH" + _TOKENS + "\nSELECT * FROM toks"

WORD_NGRAMS_SQL = "WITH" + _TOKENS + """
SELECT line_id,
       list_transform(range(1, len(tokens)), lambda i: array_to_string(tokens[i:i + 1], ' ')) AS ngrams
FROM toks"""

TERM_COUNTS_SQL = "WITH" + _PIECES + """
SELECT term, count(*) AS n, count(DISTINCT line_id) AS n_lines
FROM pieces WHERE term <> '' GROUP BY term"""

VOCABULARY_SIZE_SQL = "WITH" + _PIECES + """
SELECT (SELECT count(*) FROM valid) AS n_lines,
       count(*) AS n_tokens, count(DISTINCT term) AS n_terms
FROM pieces WHERE term <> ''"""

WEIGHTED_RANDOM_SPLIT_SQL = "WITH" + _VALID + """
SELECT line_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT
                 / 4294967296.0 < 0.7 THEN 0 ELSE 1 END AS part
FROM valid"""


# --- model explanation ---------------------------------------------------------


def class_indicative_terms(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH, top: int = 20) -> DataFrame:
    """Per class, the ``top`` prepared-corpus terms whose bucket most favours
    that class under Naive Bayes fitted on all valid lines: label, rank,
    term, bucket, log_ratio (the class's log likelihood minus the largest
    other class's) and n_lines (lines holding the term). Ties go to the
    smaller term.

    Each class's top list is a distributed ordered limit (every partition
    keeps its own best rows before they are merged), so no class is ever
    gathered into one task.
    """
    fs = csv_features(spark, data_dir, width)
    model = nb.fit(fs.documents, fs.features, width)
    k = len(model.labels)
    ll = [F.coalesce(F.col(f"lsum_{i}"), F.lit(0.0)) - F.lit(model.log_denominators[i]) for i in range(k)]
    def best_other(i: int) -> Column:
        others = [ll[j] for j in range(k) if j != i]
        return others[0] if len(others) == 1 else F.greatest(*others)

    ratios = model.bucket_stats.select(
        "bucket", *[(ll[i] - best_other(i)).alias(f"_r{i}") for i in range(k)]
    )
    terms = vocab.term_counts(valid_lines(spark, data_dir).select(
        F.array_join(whitespace_tokens(F.col("comments")), " ").alias("comments")
    ))
    hashed = hashed_term_frequency(terms, F.array("term"), width, ["term", "n_lines"])
    with_bucket = hashed.drop("tf").join(F.broadcast(ratios) if width <= MAX_BROADCAST_BUCKETS else ratios, "bucket")
    per_class = []
    for i, label in enumerate(model.labels):
        best = with_bucket.orderBy(F.col(f"_r{i}").desc(), F.col("term")).limit(top)
        per_class.append(best.select(
            F.lit(label).alias("label"),
            F.row_number().over(Window.orderBy(F.col(f"_r{i}").desc(), F.col("term"))).alias("rank"),
            "term", "bucket", F.col(f"_r{i}").alias("log_ratio"), F.col("n_lines").cast("long").alias("n_lines"),
        ))
    out = per_class[0]
    for df in per_class[1:]:
        out = out.unionByName(df)
    return out
