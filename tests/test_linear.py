import os

import pytest
from lexiflow.plans import prepared


def _separable(spark):
    # Made-up documents whose words decide the class.
    pos = ["good great", "great fine", "fine good good", "great", "Good  fine"]
    neg = ["bad awful", "awful poor", "poor bad bad", "awful", ""]
    rows = [(i, t, 1.0) for i, t in enumerate(pos)] + [(10 + i, t, 0.0) for i, t in enumerate(neg)]
    return spark.createDataFrame(rows, "line_id bigint, comments string, label double")


def test_experiments_on_real_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    r = prepared.tfidf_naive_bayes_experiment(spark, data_dir).first()
    n_valid = prepared.valid_lines(spark, data_dir).count()
    assert r.n_train + r.n_test == n_valid and 0 <= r.accuracy <= 1
    svm = prepared.tfidf_svm_experiment(spark, data_dir).collect()
    assert len({x.roc_area for x in svm}) == 1 and all(0 <= x.f1 <= 1 for x in svm)
    assert svm[0].n_train + svm[0].n_test == n_valid


def test_word2vec_logistic_experiment_counts_and_baseline(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    r = prepared.word2vec_logistic_experiment(spark, data_dir).first()
    rows = prepared.word2vec_feature_sets(spark, data_dir).select("label", "split").collect()
    train = [x.label for x in rows if x.split == "train"]
    test = [x.label for x in rows if x.split == "test"]
    assert (r.n_train, r.n_test) == (len(train), len(test))
    # Majority class of the train side, ties to the smaller label.
    major = min(set(train), key=lambda lab: (-train.count(lab), lab))
    assert r.majority_accuracy == pytest.approx(sum(lab == major for lab in test) / len(test))
    assert 0 <= r.accuracy <= 1
