"""Jobs that connect the review tree and the prepared corpus: TF-IDF
features of cleaned reviews, a Naive Bayes model trained on the prepared
corpus applied to the reviews, and the end-to-end tree-to-accuracy run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import whitespace_tokens
from lexiflow.operators import naive_bayes as nb
from lexiflow.operators.cleaning import clean_documents
from lexiflow.operators.combine import attach_totals
from lexiflow.operators.features import apply_idf, hashed_term_frequency, train_test
from lexiflow.plans import corpus
from lexiflow.plans.prepared import NARROW_WIDTH, FeatureSet, evaluate_split, tfidf, valid_lines
from lexiflow.session import fresh_folder, materialize
from lexiflow.sources.review_tree import in_class_folder


def review_features(spark: SparkSession, data_dir: str, root: str = "train", width: int = NARROW_WIDTH) -> FeatureSet:
    docs = corpus.cleaned(spark, data_dir, root).select("doc_id", "comments", "label")
    return tfidf(docs, whitespace_tokens(F.col("comments")), width, key="doc_id")


def review_tfidf_features(spark: SparkSession, data_dir: str, root: str = "train", width: int = NARROW_WIDTH) -> DataFrame:
    """doc_id, label, bucket, tf, weight of the cleaned reviews, IDF fitted on
    all documents."""
    return review_features(spark, data_dir, root, width).features.select("doc_id", "label", "bucket", "tf", "weight")


def review_tree_to_accuracy(spark: SparkSession, data_dir: str, root: str = "train", width: int = NARROW_WIDTH, train_share: float = 0.7) -> DataFrame:
    """Clean the tree, build TF-IDF (IDF on all documents), split documents
    0.7/0.3 by doc_id, train Naive Bayes and report test accuracy beside the
    majority rate, without writing an intermediate CSV."""
    docs = corpus.cleaned(spark, data_dir, root).select(
        "doc_id", "comments", "label", train_test(F.col("doc_id"), train_share).alias("split")
    )
    fs = tfidf(docs, whitespace_tokens(F.col("comments")), width, key="doc_id")
    return evaluate_split(fs)


def _predicted(spark: SparkSession, data_dir: str, reviews: DataFrame, width: int) -> DataFrame:
    """Add ``prediction`` and ``probability`` to cleaned ``reviews`` (``doc_id,
    comments``), by Naive Bayes trained on all valid prepared lines. Terms get the
    prepared lines' IDF; buckets no prepared line holds get ``ln(N + 1)``."""
    lines = valid_lines(spark, data_dir).select("line_id", "comments", "label")
    train = tfidf(lines, whitespace_tokens(F.col("comments")), width)
    model = nb.fit(train.documents, train.features, width)
    n_lines = lines.agg(F.count(F.lit(1)).alias("_n"))
    review_tf = hashed_term_frequency(reviews, whitespace_tokens(F.col("comments")), width, ["doc_id"])
    review_tf = attach_totals(review_tf, n_lines)
    weighted = apply_idf(review_tf, train.idf, width, missing_idf=F.log(F.col("_n") + 1.0)).drop("_n")
    return nb.predict(model, reviews.drop("comments"), weighted, "doc_id")


def naive_bayes_predictions(spark: SparkSession, data_dir: str, root: str = "train", width: int = NARROW_WIDTH) -> DataFrame:
    """doc_id, label, prediction, probability for every cleaned review,
    scored by Naive Bayes trained on all valid prepared lines."""
    reviews = corpus.cleaned(spark, data_dir, root).select("doc_id", "comments", "label")
    return _predicted(spark, data_dir, reviews, width)


def movie_reception_report(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH) -> DataFrame:
    """How each movie is received: its reviews under all roots and class
    folders, unlabelled ones included, and how many of them the model of
    :func:`naive_bayes_predictions` takes for positive. Reviews of unknown
    movies share the row whose movie_id is null."""
    files = in_class_folder(corpus.current_files(spark, data_dir)).where(F.col("body").isNotNull())
    texts = files.select("doc_id", "movie_id", F.col("body").alias("text"))
    reviews = materialize(clean_documents(texts, corpus.stop_words(spark, data_dir)).select("doc_id", "movie_id", "comments"))
    found = _predicted(spark, data_dir, reviews, width).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count(F.when(F.col("prediction") == 1.0, True)).alias("n_positive")
    )
    return found.withColumn("positive_share", F.col("n_positive") / F.col("n_reviews"))


def held_out_test_report(spark: SparkSession, data_dir: str, width: int = NARROW_WIDTH, model_folder: str | None = None) -> DataFrame:
    """Train on the tree 'train', save the model with its IDF below
    ``model_folder``, and judge the saved model on the tree 'test': class_dir,
    label, n_documents, n_correct, accuracy for each class folder, and for the
    whole tree where class_dir is null."""
    folder = model_folder or fresh_folder(spark, "review-model")
    label = F.when(F.col("class_dir").contains("pos"), 1.0).otherwise(0.0).alias("label")
    tokens = whitespace_tokens(F.col("comments"))
    train = materialize(corpus.cleaned(spark, data_dir, "train").select("comments", label))
    model = nb.from_totals(materialize(nb.training_totals(train, tokens, width)), width)
    if model is None:
        raise ValueError("Naive Bayes needs at least two classes in the training set")
    nb.save(model, folder)
    test = materialize(corpus.cleaned(spark, data_dir, "test").select("doc_id", "class_dir", "comments", label))
    judged = nb.classify(nb.load(spark, folder), test, tokens, "doc_id")
    right = F.count(F.when(F.col("prediction") == F.col("label"), 1))
    found = judged.rollup("class_dir").agg(F.count(F.lit(1)).alias("n_documents"), right.alias("n_correct"))
    return found.select(
        "class_dir", F.when(F.col("class_dir").isNotNull(), label).alias("label"), "n_documents", "n_correct", (F.col("n_correct") / F.col("n_documents")).alias("accuracy")
    )


def prediction_preview(spark: SparkSession, data_dir: str, root: str = "train", rows: int = 20) -> DataFrame:
    """The ``rows`` review predictions with the smallest doc_id."""
    return naive_bayes_predictions(spark, data_dir, root).orderBy("doc_id").limit(rows)


def prepared_model_review_accuracy(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """n_reviews, n_correct, accuracy, positive_rate, majority_accuracy of the
    prepared-corpus model on the cleaned review tree."""
    pred = naive_bayes_predictions(spark, data_dir, root)
    agg = pred.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("prediction") == F.col("label"), True)).alias("n_correct"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("positive_rate"),
    )
    return agg.select(
        "n_reviews",
        "n_correct",
        (F.col("n_correct") / F.col("n_reviews")).alias("accuracy"),
        "positive_rate",
        F.greatest(F.col("positive_rate"), 1 - F.col("positive_rate")).alias("majority_accuracy"),
    )
