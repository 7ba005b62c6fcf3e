from pyspark.sql import functions as F

from lexiflow.functions.text import (
    alphabetic_tokens,
    normalise,
    space_tokens,
    whitespace_tokens,
    word_ngrams,
)


# The strings below are made-up review fragments for the test.


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_normalise_deletes_and_fuses(spark):
    assert _one(spark, normalise(F.col("t")), "One-note plot.<br /><br />Don't") == "onenote plotbr br don't"
    assert _one(spark, normalise(F.col("t")), "a\tb\r\nc  d") == "abc  d"
    assert _one(spark, normalise(F.col("t")), "lattés 😀 𝐀x") == "lattés  x"
    assert _one(spark, normalise(F.col("t"), lower=False), "Film FILM") == "Film FILM"
    assert _one(spark, normalise(F.col("t")), "") == ""
    assert _one(spark, normalise(F.col("t")), None) is None


def test_split_rules(spark):
    assert _one(spark, whitespace_tokens(F.col("t")), "A\tb  c \n") == ["a", "b", "", "c"]
    assert _one(spark, whitespace_tokens(F.col("t")), " a") == ["", "a"]
    assert _one(spark, whitespace_tokens(F.col("t")), "") == [""]
    assert _one(spark, whitespace_tokens(F.col("t")), " \t ") == []
    assert _one(spark, space_tokens(F.col("t")), "A\tb  c ") == ["A\tb", "", "c"]


def test_alphabetic_tokens(spark):
    got = _one(spark, alphabetic_tokens(F.col("t")), "Wouldn't a lattés 21st X-ray ok")
    assert got == ["wouldn", "latt", "st", "ray", "ok"]
    assert _one(spark, alphabetic_tokens(F.col("t")), "1 2 3") == []


def test_word_ngrams(spark):
    schema = "t array<string>"
    assert _one(spark, word_ngrams(F.col("t"), 2), ["a", "b", "a"], schema) == ["a b", "b a"]
    assert _one(spark, word_ngrams(F.col("t"), 2), ["a"], schema) == []
    assert _one(spark, word_ngrams(F.col("t"), 2), ["", "a"], schema) == [" a"]
    assert _one(spark, word_ngrams(F.col("t"), 3), ["a", "b", "c", "d"], schema) == ["a b c", "b c d"]


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt

    from lexiflow.functions.time import utc_day

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30),), (dt.datetime(2026, 3, 2, 0, 10),)], "t timestamp")
    before = [r.d for r in df.select(utc_day(F.col("t")).alias("d")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [r.d for r in df.select(utc_day(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def test_ngrams_compute_the_tokens_once(spark):
    # Every evaluation of these tokens gives other words, so pairs only link up if there was one.
    tokens = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: F.concat(F.uuid(), i.cast("string")))
    pairs = [p.split(" ") for p in spark.range(1).select(word_ngrams(tokens).alias("x")).first().x]
    assert len(pairs) == 5 and all(a[1] == b[0] for a, b in zip(pairs[:-1], pairs[1:], strict=True))
