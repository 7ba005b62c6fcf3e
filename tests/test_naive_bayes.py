import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import functions as F

from lexiflow.functions.text import whitespace_tokens
from lexiflow.operators import naive_bayes as nb
from lexiflow.operators.features import apply_idf, fit_idf, hashed_term_frequency


def _toy(spark):
    # One bucket per term: a -> 0, b -> 1, c -> 2 (raw counts).
    docs = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.0)], "doc_id bigint, label double")
    feats = spark.createDataFrame(
        [(1, 0, 2.0, 0.0), (1, 1, 1.0, 0.0), (2, 0, 1.0, 1.0), (2, 2, 1.0, 1.0), (3, 0, 1.0, 1.0)],
        "doc_id bigint, bucket int, weight double, label double",
    )
    return docs, feats


def test_toy_model_values(spark):
    docs, feats = _toy(spark)
    model = nb.fit(docs, feats, 3)
    table = {(r.label, r.bucket): r for r in model.log_likelihoods().collect()}
    assert math.exp(table[(0.0, 0)].log_prior) == pytest.approx(0.4)
    assert math.exp(table[(1.0, 0)].log_prior) == pytest.approx(0.6)
    for (lab, b), p in {(0.0, 0): 1 / 2, (0.0, 1): 1 / 3, (0.0, 2): 1 / 6,
                        (1.0, 0): 1 / 2, (1.0, 1): 1 / 6, (1.0, 2): 1 / 3}.items():
        assert math.exp(table[(lab, b)].log_likelihood) == pytest.approx(p)
    totals = {(r.label, r.bucket): (r.weight_sum, r.n_lines) for r in nb.class_totals(feats).collect()}
    assert totals[(1.0, 0)] == (2.0, 2)


def test_one_class_and_negative_features_fail(spark):
    docs, feats = _toy(spark)
    with pytest.raises(ValueError):
        nb.fit(docs.where("label = 1"), feats.where("label = 1"), 3)
    with pytest.raises(ValueError):
        nb.fit(docs, feats.withColumn("weight", -F.col("weight")), 3)


def test_predictions_match_mllib(spark):
    # Made-up labelled lines for the test.
    rows = [(i, t, lab) for i, (t, lab) in enumerate([
        ("good great fine", 1.0), ("bad awful", 0.0), ("great film", 1.0), ("awful film bad", 0.0),
        ("fine good", 1.0), ("bad", 0.0), ("", 1.0), ("good bad", 0.0), ("film", 1.0),
    ])]
    df = spark.createDataFrame(rows, "line_id bigint, comments string, label double")
    width = 64
    tf = hashed_term_frequency(df, whitespace_tokens(F.col("comments")), width, ["line_id", "label"])
    weights = apply_idf(tf, fit_idf(tf, df), width)
    model = nb.fit(df, weights, width)
    ours = {r.line_id: (r.prediction, r.probability)
            for r in nb.predict(model, df.select("line_id", "label"), weights, "line_id").collect()}
    tokens = df.select("line_id", "label", whitespace_tokens(F.col("comments")).alias("w"))
    hashed = HashingTF(inputCol="w", outputCol="tf", numFeatures=width).transform(tokens)
    feats = IDF(inputCol="tf", outputCol="features").fit(hashed).transform(hashed)
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(feats).transform(feats)
    for r in ml.collect():
        assert ours[r.line_id][0] == r.prediction
        assert ours[r.line_id][1] == pytest.approx(float(r.probability[1]), abs=1e-9)


def test_document_without_features_gets_prior(spark):
    docs, feats = _toy(spark)
    model = nb.fit(docs, feats, 3)
    extra = spark.createDataFrame([(9, 1.0)], "doc_id bigint, label double")
    r = nb.predict(model, extra, feats.where("doc_id = -1"), "doc_id").first()
    assert r.prediction == 1.0 and r.probability == pytest.approx(0.6)


def test_class_indicative_terms_on_real_tables(spark, data_root):
    import os

    from lexiflow.plans import prepared

    data_dir = os.path.join(data_root, "sf0.001")
    rows = prepared.class_indicative_terms(spark, data_dir, top=5).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r)
    assert set(by_label) == {0.0, 1.0}
    for label, items in by_label.items():
        assert [r.rank for r in items] == sorted(r.rank for r in items) and len(items) == 5
        ratios = [r.log_ratio for r in sorted(items, key=lambda r: r.rank)]
        assert ratios == sorted(ratios, reverse=True) and ratios[0] > 0


def test_class_indicative_terms_same_without_broadcast(spark, data_root, monkeypatch):
    import os

    from lexiflow.plans import prepared

    data_dir = os.path.join(data_root, "sf0.001")
    key = lambda r: (r.label, r.rank)
    broadcast = sorted(prepared.class_indicative_terms(spark, data_dir, top=5).collect(), key=key)
    monkeypatch.setattr(prepared, "MAX_BROADCAST_BUCKETS", 0)
    shuffled = sorted(prepared.class_indicative_terms(spark, data_dir, top=5).collect(), key=key)
    assert [(r.label, r.rank, r.term, r.bucket, r.n_lines) for r in shuffled] == [
        (r.label, r.rank, r.term, r.bucket, r.n_lines) for r in broadcast
    ]
    assert [r.log_ratio for r in shuffled] == pytest.approx([r.log_ratio for r in broadcast])
