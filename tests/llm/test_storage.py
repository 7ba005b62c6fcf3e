from pyspark.sql import functions as F

from lexiflow.llm.storage import most_frequent, with_known_keys


def test_known_keys_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("text"))
    known = rows.where("text % 100 = 0").select("key")
    for most in (1 << 28, 1 << 10):
        kept = {r.text for r in with_known_keys(rows, known, "key", most).collect()}
        assert {str(i) for i in range(0, 20_000, 100)} <= kept
        assert len(kept) < (1500 if most > 1 << 10 else 20_000)
    assert with_known_keys(rows, known.limit(0), "key").count() == 0


def test_most_frequent_rows(spark):
    rows = spark.createDataFrame([(i, 1 + 1000 // (i + 1)) for i in range(500)] + [(-1, 0)], "key long, n long")
    for most in (0, 10, 100, 1000):
        found = most_frequent(rows, "n", most).to_pydict()
        assert len(found["key"]) <= most and sorted(found["key"]) == list(range(len(found["key"])))
    assert len(found["key"]) == 500
