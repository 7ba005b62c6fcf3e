import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lexiflow.operators.features import hashed_term_frequency

DOCS = [
    ["the", "quick", "", "the", "héllo", "a", "abcde", "the"], [], [""], None,
    ["日本語テキスト", "😀x", "a", "ab", "abc", "abcd", "a"],
]


def _counts(spark, width, variant):
    rows = spark.createDataFrame(list(enumerate(DOCS)), "id long, w array<string>")
    return rows, hashed_term_frequency(rows, F.col("w"), width, ["id"], variant)


@pytest.mark.parametrize("width", [3, 3000])
def test_counts_equal_ml_hashing_tf(spark, width):
    rows, counts = _counts(spark, width, "murmur3")
    vectors = HashingTF(inputCol="w", outputCol="v", numFeatures=width).transform(rows.where("w is not null"))
    expected = {(r.id, int(i), int(n)) for r in vectors.collect() for i, n in zip(r.v.indices, r.v.values)}
    assert {tuple(r) for r in counts.collect()} == expected


@pytest.mark.parametrize("width", [3, 1 << 20])
def test_counts_equal_grouped_sql_hash(spark, width):
    rows, counts = _counts(spark, width, "spark")
    bucket = F.expr(f"pmod(hash(t), {width})").alias("bucket")
    expected = rows.select("id", F.explode("w").alias("t")).groupBy("id", bucket).count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_counting_runs_no_python(spark):
    for variant in ("murmur3", "spark"):
        plan = _counts(spark, 3000, variant)[1]._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_unknown_settings_are_refused(spark):
    for width, variant in ((0, "murmur3"), (10, "md5")):
        with pytest.raises(ValueError):
            _counts(spark, width, variant)
