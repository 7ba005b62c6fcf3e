import random

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import evaluation as ev

FIXTURE = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (-0.2, 0.0), (-0.7, 1.0)]


def _scored(spark, rows, run="r"):
    return spark.createDataFrame([(run, s, lab) for s, lab in rows], "run_id string, score double, label double")


def test_fixture_roc_and_f1(spark):
    counts = ev.score_counts(_scored(spark, FIXTURE))
    area = ev.roc_area(counts).first()
    assert area.roc_area == pytest.approx(7 / 12) and area.n_rows == 5 and area.n_positive == 3
    f1 = {r.threshold: r.f1 for r in ev.f1_by_threshold(counts).collect()}
    assert f1 == pytest.approx({0.9: 1 / 2, 0.5: 2 / 3, -0.2: 4 / 7, -0.7: 3 / 4})
    best = ev.best_threshold(ev.f1_by_threshold(counts)).first()
    assert (best.threshold, best.n_thresholds) == (-0.7, 4)
    binned = ev.binned_roc_area(counts).first()
    assert binned.roc_area_estimate == pytest.approx(7 / 12)


def test_one_class_conventions(spark):
    only_neg = ev.roc_area(ev.score_counts(_scored(spark, [(0.1, 0.0), (0.2, 0.0)]))).first()
    only_pos = ev.roc_area(ev.score_counts(_scored(spark, [(0.1, 1.0), (0.1, 1.0)]))).first()
    assert only_neg.roc_area == 0.0 and only_pos.roc_area == 1.0
    tied = ev.roc_area(ev.score_counts(_scored(spark, [(0.3, 1.0), (0.3, 0.0)] * 5))).first()
    assert tied.roc_area == pytest.approx(0.5)


def _brute_auc(rows):
    pos = [s for s, lab in rows if lab == 1.0]
    neg = [s for s, lab in rows if lab == 0.0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_matches_brute_force_across_many_ranges(spark):
    rng = random.Random(3)
    rows_a = [(round(rng.gauss(0, 1), 2), float(rng.random() < 0.4)) for _ in range(3000)]
    rows_b = [(round(rng.random(), 3), float(rng.random() < 0.7)) for _ in range(500)]
    df = _scored(spark, rows_a, "a").unionByName(_scored(spark, rows_b, "b"))
    counts = ev.score_counts(df)
    got = {r.run_id: r.roc_area for r in ev.roc_area(counts).collect()}
    assert got["a"] == pytest.approx(_brute_auc(rows_a)) and got["b"] == pytest.approx(_brute_auc(rows_b))
    f1 = {(r.run_id, r.threshold): r.f1 for r in ev.f1_by_threshold(counts).collect()}
    p = sum(1 for _, lab in rows_b if lab == 1.0)
    for t in {s for s, _ in rows_b}:
        tp = sum(1 for s, lab in rows_b if s >= t and lab == 1.0)
        fp = sum(1 for s, lab in rows_b if s >= t and lab == 0.0)
        assert f1[("b", t)] == pytest.approx(2 * tp / (tp + fp + p))


def test_binned_area_is_close_with_many_scores(spark):
    rng = random.Random(5)
    rows = [(rng.random(), float(rng.random() < 0.5 + 0.2 * (i % 2))) for i in range(5000)]
    counts = ev.score_counts(_scored(spark, rows))
    exact = ev.roc_area(counts).first().roc_area
    binned = ev.binned_roc_area(counts, max_points=100).first().roc_area_estimate
    assert abs(exact - binned) < 0.01


def test_running_totals_brute_force(spark):
    rng = random.Random(11)
    rows = [(k, float(v), rng.randint(0, 5)) for k in ("x", "y") for v in rng.sample(range(10000), 700)]
    df = spark.createDataFrame(rows, "k string, o double, v long")
    out = ev.running_totals(df, ["k"], "o", ["v"], n_ranges=16).collect()
    for r in out:
        assert r.cum_v == sum(v for k, o, v in rows if k == r.k and o <= r.o)
    desc = ev.running_totals(df, ["k"], "o", ["v"], descending=True, n_ranges=16).collect()
    for r in desc[:50]:
        assert r.cum_v == sum(v for k, o, v in rows if k == r.k and o >= r.o)


def test_latest_scores_and_accuracy(spark):
    import datetime as dt

    t = [dt.datetime(2026, 12, d) for d in (1, 2, 3)]
    rows = [("nb", 1, 1.0, 0.2, 0.0, t[0]), ("nb", 1, 1.0, 0.8, 1.0, t[1]), ("nb", 1, 1.0, 0.8, 1.0, t[1]),
            ("nb", 2, 0.0, float("nan"), None, t[0]), ("nb", 3, None, 0.4, 0.0, t[2]),
            ("svm", 1, 1.0, 1.5, None, t[0])]
    df = spark.createDataFrame(rows, "run_id string, doc_id bigint, label double, score double, "
                                     "prediction double, scored_at timestamp")
    latest = ev.latest_scores(df)
    one = latest.where("run_id = 'nb' and doc_id = 1").first()
    assert (one.score, one.n_scorings) == (0.8, 2)
    acc = {r.run_id: (r.n_rows, r.n_correct, r.accuracy) for r in ev.accuracy_by_run(latest).collect()}
    assert acc == {"nb": (1, 1, 1.0)}
    maj = {r.run_id: (r.positive_rate, r.majority_label) for r in ev.majority_baseline(latest).collect()}
    assert maj["nb"] == (0.5, 0.0)
    assert ev.scored_rows(latest).where(F.col("run_id") == "nb").count() == 1
