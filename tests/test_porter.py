import os

from pyspark.sql import functions as F

from lexiflow.functions.porter import stem, stem_tokens
from lexiflow.functions.text import alphabetic_tokens
from porter_loop import stem as loop_stem

KNOWN = {
    "series": "seri", "dancing": "danc", "play": "plai", "eyed": "ei", "beautifully": "beautifulli",
    "awful": "aw", "responsible": "respons", "reaction": "reaction", "terrible": "terribl",
    "onenote": "onenot", "laughablebr": "laughablebr", "wouldn": "wouldn", "thei": "thei", "latt": "latt",
    "caresses": "caress", "ponies": "poni", "ies": "i", "feed": "feed", "agreed": "agre", "hopping": "hop",
    "falling": "fall", "filing": "file", "sized": "size", "happy": "happi", "sky": "sky",
    "relational": "relat", "possibly": "possibl", "analogy": "analog", "adoption": "adopt",
    "opinion": "opinion", "agreement": "agreement", "rate": "rate", "cease": "ceas",
    "controlling": "control", "roll": "roll", "as": "as", "is": "is", "st": "st",
}


def test_known_stems(spark):
    words = list(KNOWN)
    row = spark.createDataFrame([(words,)], "w array<string>").select(stem_tokens(F.col("w")).alias("s")).first()
    assert dict(zip(words, row.s)) == KNOWN


def test_single_term_and_keeps_order(spark):
    df = spark.createDataFrame([("running",), ("yyyying",), ("syzygy",)], "t string")
    got = [r.s for r in df.select(stem(F.col("t")).alias("s")).collect()]
    assert got == [loop_stem("running"), loop_stem("yyyying"), loop_stem("syzygy")]
    arr = spark.createDataFrame([(["cats", "cats", "a", "ponies"],), ([],)], "w array<string>")
    rows = arr.select(stem_tokens(F.col("w")).alias("s")).collect()
    assert rows[0].s == ["cat", "cat", "a", "poni"] and rows[1].s == []


def test_matches_loop_stemmer_on_corpus_vocabulary(spark, data_root):
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_files.parquet"))
    terms = files.select(F.explode(alphabetic_tokens(F.col("body"))).alias("term")).distinct()
    rows = terms.select("term", stem(F.col("term")).alias("stem")).collect()
    assert len(rows) > 1000
    wrong = [(r.term, r.stem, loop_stem(r.term)) for r in rows if r.stem != loop_stem(r.term)]
    assert wrong == []


def test_matches_loop_stemmer_on_english_words(spark):
    # A spread of English suffix shapes, made up for the test.
    words = (
        "generalizations oscillators conditional hesitancy digitizer conformabli radicalli differentli "
        "vileli analogousli vietnamization predication operator feudalism decisiveness hopefulness "
        "callousness formaliti sensitiviti sensibiliti triplicate formative formalize electriciti electrical "
        "hopeful goodness revival allowance inference airliner gyroscopic adjustable defensible irritant "
        "replacement adjustment dependent adoption homologou communism activate angulariti homologous "
        "effective bowdlerize probate rate cease controll roll skies dying lying tying trying flying spying "
        "bully bullying yearly eyeing agreeing disagreeing fizzed fizzing hissing hissed buzzing"
    ).split()
    df = spark.createDataFrame([(words,)], "w array<string>").select(stem_tokens(F.col("w")).alias("s"))
    got = df.first().s
    assert got == [loop_stem(w) for w in words]


def test_random_words_match_loop_stemmer(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    words_strategy = st.lists(
        st.text(alphabet="abcdefghijklmnopqrstuvwxyz", min_size=1, max_size=14)
        | st.builds(lambda a, b: a + b, st.text(alphabet="aeiouybcdlmnrst", max_size=6),
                    st.sampled_from(["ational", "ization", "iveness", "ing", "ed", "eed", "ies", "sses",
                                     "ement", "ion", "ll", "e", "y", "bli", "logi", "alli", "icate"])),
        min_size=50, max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(words_strategy)
    def check(words):
        got = spark.createDataFrame([(words,)], "w array<string>").select(stem_tokens(F.col("w")).alias("s")).first().s
        assert got == [loop_stem(w) for w in words]

    check()
