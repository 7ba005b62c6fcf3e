import math

import pytest
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import functions as F

from lexiflow.functions.text import whitespace_tokens
from lexiflow.operators.features import (
    apply_idf,
    fit_idf,
    hashed_term_frequency,
    l2_normalise,
    split_part,
    train_test,
)

DOCS = [(1, "a b a", 0.0), (2, "a c", 1.0), (3, "a", 1.0), (4, "", 0.0), (5, "  ", 1.0), (6, "B\tb c", 0.0)]


def _docs(spark):
    return spark.createDataFrame(DOCS, "line_id bigint, comments string, label double")


def _long(spark, width):
    docs = _docs(spark)
    tf = hashed_term_frequency(docs, whitespace_tokens(F.col("comments")), width, ["line_id"])
    return docs, tf, apply_idf(tf, fit_idf(tf, docs), width)


def test_idf_values(spark):
    docs, tf, weights = _long(spark, 1 << 18)
    idf = {r.bucket: (r.df, r.idf) for r in fit_idf(tf, docs).collect()}
    n = len(DOCS)
    a_bucket = tf.where("line_id = 3").first().bucket
    assert idf[a_bucket] == (3, pytest.approx(math.log((n + 1) / 4)))
    assert tf.where("line_id = 5").count() == 0  # separators only: no tokens
    assert tf.where("line_id = 4").count() == 1  # empty text: one empty token


def test_long_form_matches_mllib(spark):
    width = 3000
    docs, tf, weights = _long(spark, width)
    tokens = docs.select("line_id", whitespace_tokens(F.col("comments")).alias("w"))
    hashed = HashingTF(inputCol="w", outputCol="tf", numFeatures=width).transform(tokens)
    model = IDF(inputCol="tf", outputCol="tfidf").fit(hashed)
    normed = Normalizer(inputCol="tfidf", outputCol="unit", p=2.0).transform(model.transform(hashed))
    expected_w, expected_u = {}, {}
    for r in normed.collect():
        for i, v in zip(r.tfidf.indices, r.tfidf.values):
            expected_w[(r.line_id, int(i))] = v
        for i, v in zip(r.unit.indices, r.unit.values):
            expected_u[(r.line_id, int(i))] = v
    got_w = {(r.line_id, r.bucket): r.weight for r in weights.collect()}
    got_u = {(r.line_id, r.bucket): r.weight for r in l2_normalise(weights, "line_id").collect()}
    assert got_w.keys() == expected_w.keys() and got_u.keys() == expected_u.keys()
    for k, v in expected_w.items():
        assert got_w[k] == pytest.approx(v, abs=1e-12)
    for k, v in expected_u.items():
        assert got_u[k] == pytest.approx(v, abs=1e-12)


def test_l2_zero_vector_stays_zero(spark):
    rows = spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.0), (2, 0, 0.0), (2, 5, 0.0)],
                                 "line_id bigint, bucket int, weight double")
    got = {(r.line_id, r.bucket): r.weight for r in l2_normalise(rows, "line_id").collect()}
    assert got == {(1, 0): 0.6, (1, 1): 0.8, (2, 0): 0.0, (2, 5): 0.0}


def test_split_is_stable_and_weighted(spark):
    ids = spark.range(20000).withColumnRenamed("id", "line_id")
    parts = ids.select("line_id", split_part(F.col("line_id"), [2, 5, 3], seed=7).alias("p"))
    shuffled = ids.repartition(13).select("line_id", split_part(F.col("line_id"), [2, 5, 3], seed=7).alias("p"))
    a = {r.line_id: r.p for r in parts.collect()}
    b = {r.line_id: r.p for r in shuffled.collect()}
    assert a == b and set(a.values()) == {0, 1, 2}
    n = len(a)
    for part, w in enumerate([0.2, 0.5, 0.3]):
        share = sum(1 for v in a.values() if v == part) / n
        assert abs(share - w) <= 3 * math.sqrt(w * (1 - w) / n)
    with pytest.raises(ValueError):
        split_part(F.col("line_id"), [0.5, -0.1])
    sides = {r.s for r in ids.select(train_test(F.col("line_id"), 0.7).alias("s")).collect()}
    assert sides == {"train", "test"}


def test_split_unit_matches_md5_rule(spark):
    from lexiflow.operators.features import split_unit

    u = spark.range(8).select(split_unit(F.col("id"), 42).alias("u")).collect()[7].u
    assert u == pytest.approx(1409445407 / 2**32)


def test_idf_fitted_on_train_rows_only(spark):
    from lexiflow.plans.prepared import tfidf

    docs = _docs(spark).withColumn("split", F.when(F.col("line_id") <= 3, "train").otherwise("test"))
    fs = tfidf(docs, whitespace_tokens(F.col("comments")), 1 << 18, idf_on="train")
    weights = {(r.line_id, r.bucket): r.weight for r in fs.features.collect()}
    tf = {(r.line_id, r.bucket): r.tf for r in fs.features.collect()}
    train_df = {}
    for (line, b), _ in tf.items():
        if line <= 3:
            train_df[b] = train_df.get(b, 0) + 1
    for (line, b), w in weights.items():
        expected_idf = math.log(4 / (train_df[b] + 1)) if b in train_df else math.log(4)
        assert w == pytest.approx(tf[(line, b)] * expected_idf)


def test_text_is_read_once_for_documents_and_features(spark, scratch_dir):
    from lexiflow.plans.prepared import bigram_features, normalised_features

    rows = [(1, "a b a b", 1.0), (2, "a", 0.0), (3, " ", 0.0), (4, None, 0.0)]
    spark.createDataFrame(rows, "line_id bigint, comments string, label double").write.parquet(f"{scratch_dir}/lines")
    docs = spark.read.parquet(f"{scratch_dir}/lines")
    for build, expected in ((bigram_features, {1: 3}), (normalised_features, {1: 4, 2: 1})):
        fs = build(docs, F.col("comments"))
        assert set(fs.documents.inputFiles()) == set(fs.features.inputFiles())
        assert not set(fs.documents.inputFiles()) & set(docs.inputFiles())
        assert sorted(r.line_id for r in fs.documents.collect()) == [1, 2, 3, 4]
        assert {r.line_id: r.n for r in fs.features.groupBy("line_id").agg(F.sum("tf").alias("n")).collect()} == expected


def test_read_stop_list(spark, scratch_dir):
    import os

    from lexiflow.sources.stop_list import read_stop_list

    path = os.path.join(scratch_dir, "stop.txt")
    with open(path, "w", newline="") as fh:
        fh.write("the\r\nit\tis\r\n rather\r\n\r\ndon't")
    words = [r.word for r in read_stop_list(spark, path).collect()]
    assert words == ["the", "it\tis", " rather", "", "don't"]


def test_weights_cover_files_that_arrive_between_runs(spark, scratch_dir):
    from lexiflow.plans import prepared

    def add(first, last):
        rows = [(i, "f.csv", i, f'"good film {i}",{i % 2}') for i in range(first, last)]
        frame = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
        frame.write.mode("append").parquet(f"{scratch_dir}/csv_lines.parquet")

    add(0, 10)
    assert prepared.tfidf_weights(spark, scratch_dir).select("line_id").distinct().count() == 10
    add(10, 25)
    assert prepared.tfidf_weights(spark, scratch_dir).select("line_id").distinct().count() == 25
