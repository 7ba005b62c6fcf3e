"""Models from merged totals, saved models, cross-validation and training on a stream."""

import math
import os
import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import whitespace_tokens
from lexiflow.operators import naive_bayes as nb
from lexiflow.plans import prepared, reviews


@pytest.fixture
def tokens(spark):
    return whitespace_tokens(F.col("comments"))


def _documents(n, seed):
    rng = random.Random(seed)
    words = [["good", "fine", "warm", "plot"], ["bad", "dull", "cold", "plot"]]
    return [(i, " ".join(rng.choices(words[i % 2] + words[rng.random() < 0.3], k=rng.randrange(6))), float(i % 2)) for i in range(n)]


def _likelihoods(df):
    return {(r.label, r.bucket): (r.log_prior, r.log_likelihood) for r in df.collect()}


def _close(a, b):
    assert a.keys() == b.keys()
    assert all(math.isclose(x, y, abs_tol=1e-9) for k in a for x, y in zip(a[k], b[k], strict=True))


@pytest.mark.parametrize("smoothing", [1.0, 0.1])
def test_merged_totals_give_the_model_of_all_documents(spark, scratch_dir, tokens, smoothing):
    docs = spark.createDataFrame(_documents(60, 1), "line_id long, comments string, label double")
    parts = [nb.training_totals(docs.where(f"line_id % 3 = {i}"), tokens, 50) for i in range(3)]
    model = nb.from_totals(nb.merged_totals(*parts), 50, smoothing)
    features = prepared.tfidf(docs, tokens, 50)
    expected = nb.fit(features.documents, features.features, 50, smoothing)
    _close(_likelihoods(model.log_likelihoods()), _likelihoods(expected.log_likelihoods()))
    assert all(math.isclose(sum(math.exp(v[1]) for k, v in _likelihoods(model.log_likelihoods()).items() if k[0] == c), 1) for c in (0, 1))
    nb.save(model, f"{scratch_dir}/model")
    new = spark.createDataFrame([(1, "good warm"), (2, "dull"), (3, ""), (4, "neverseen")], "line_id long, comments string")
    rows = lambda m: {r.line_id: (r.prediction, r.probability) for r in nb.classify(m, new, tokens, "line_id").collect()}
    assert rows(nb.load(spark, f"{scratch_dir}/model")) == rows(model)
    assert rows(model)[1][0] == 0.0 and rows(model)[2][0] == 1.0
    assert nb.from_totals(nb.training_totals(docs.where("label = 1"), tokens, 50), 50) is None
    assert nb.load(spark, f"{scratch_dir}/none") is None


def test_cross_validation_matches_training_each_fold(spark, tokens):
    width, smoothings = 20, [0.1, 1.0, 10.0]
    rows = [(i, text, label, zlib.crc32(text.encode()) % 3) for i, text, label in _documents(90, 2)]
    docs = spark.createDataFrame(rows, "line_id long, comments string, label double, fold int")
    found = nb.cross_validate(docs, tokens, width, smoothings, 3)
    features = prepared.tfidf(docs, tokens, width).features.join(docs.select("line_id", "fold"), "line_id").toPandas()
    for a, result in zip(smoothings, found, strict=True):
        right = {f: [] for f in {r[3] for r in rows}}
        for fold in right:
            train = features[features.fold != fold]
            n = [sum(r[2] == c and r[3] != fold for r in rows) for c in (0, 1)]
            s = [train[train.label == c].groupby("bucket").weight.sum() for c in (0, 1)]
            for line, _, label, own in rows:
                if own == fold:
                    x = features[features.line_id == line]
                    score = [
                        math.log((n[c] + a) / (sum(n) + 2 * a)) + sum(w * math.log((s[c].get(b, 0) + a) / (s[c].sum() + a * width)) for b, w in zip(x.bucket, x.weight, strict=True))
                        for c in (0, 1)
                    ]
                    right[fold].append((score[1] > score[0]) == (label == 1))
        assert result["n_correct"] == sum(map(sum, right.values())) and result["n_lines"] == 90
        assert math.isclose(result["worst_fold_accuracy"], min(sum(v) / len(v) for v in right.values()))
    with pytest.raises(ValueError):
        nb.cross_validate(docs.where("label = 1"), tokens, width, smoothings, 3)


def test_held_out_report_adds_up(spark, data_root):
    rows = {r.class_dir: r for r in reviews.held_out_test_report(spark, os.path.join(data_root, "sf0.001")).collect()}
    total = rows.pop(None)
    assert total.label is None and rows["pos"].label == 1.0 and rows["neg"].label == 0.0
    assert total.n_documents == sum(r.n_documents for r in rows.values())
    assert total.n_correct == sum(r.n_correct for r in rows.values())
    assert total.accuracy == total.n_correct / total.n_documents
