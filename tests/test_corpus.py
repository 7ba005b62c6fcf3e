import datetime as dt
import os

from pyspark.sql import functions as F

from lexiflow.operators import cleaning
from lexiflow.operators import vocabulary as vocab
from lexiflow.operators.upsert import FileVersions, PreparedCorpusState
from lexiflow.plans import corpus, reviews
from lexiflow.sources import stop_list
from lexiflow.sources.review_tree import current_versions, in_class_folder
from porter_loop import stem as loop_stem

STOP = ["the", "a", "is", "not", "don't", "act", "it\tis", "", "The"]

# Made-up reviews covering markup, apostrophes, accents, emoji and stop words.
DOCS = [
    (1, "pos", "The film is NOT bad.<br /><br />Don't miss it; acting is great!", 1.0),
    (2, "neg", "One-note plot, lattés and 😀 emoji; they're wouldn't", 0.0),
    (3, "neg", "", 0.0),
    (4, "pos", "the a is", 1.0),
    (5, "pos", "running\truns  ran\r\nRunner", 1.0),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, class_dir string, text string, label double")


def _stop(spark):
    return spark.createDataFrame(list(enumerate(STOP, 1)), "entry_no int, word string")


def _expected_clean(text):
    import re

    norm = re.sub(r"[^\w' ]|[\d_]", "", text.lower())
    pieces = [p for p in norm.split(" ") if p not in STOP]
    runs = re.findall("[a-z]{2,}", " ".join(pieces))
    stems = [loop_stem(t) for t in runs]
    return " ".join(s for s in stems if s not in STOP)


def test_clean_documents(spark):
    got = {r.doc_id: r.comments for r in cleaning.clean_documents(_docs(spark), _stop(spark)).collect()}
    assert got == {i: _expected_clean(t) for i, _, t, _ in DOCS}
    assert got[3] == "" and got[4] == ""
    assert "act" not in got[1].split(" ") and "thei" in got[2].split(" ")


def test_join_path_equals_inline_path(spark, monkeypatch):
    inline = {r.doc_id: r.comments for r in cleaning.clean_documents(_docs(spark), _stop(spark)).collect()}
    monkeypatch.setattr(stop_list, "MAX_INLINE_WORDS", 2)
    monkeypatch.setattr(cleaning, "small_word_list", stop_list.small_word_list)
    joined = {r.doc_id: r.comments for r in cleaning.clean_documents(_docs(spark), _stop(spark)).collect()}
    assert joined == inline


def test_document_frequency_and_bands(spark):
    sets = spark.createDataFrame([(["a", "b", "a"],), (["a", "b", "c"],), (["a"],), ([],)], "terms array<string>")
    df = {r.term: r.df for r in vocab.document_frequency(sets).collect()}
    assert df == {"a": 3, "b": 2, "c": 1}
    out = {r.term: r.side for r in vocab.out_of_band(vocab.document_frequency(sets), 2, 2).collect()}
    assert out == {"a": "common", "c": "rare"}


def test_term_counts_and_profile(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, "a  c"), (3, ""), (4, "A a")], "line_id bigint, comments string")
    counts = {r.term: (r.n, r.n_lines) for r in vocab.term_counts(lines).collect()}
    assert counts == {"a": (4, 3), "b": (1, 1), "c": (1, 1), "A": (1, 1)}
    size = vocab.vocabulary_size(lines).first()
    assert (size.n_lines, size.n_tokens, size.n_terms) == (4, 7, 4)
    cleaned = spark.createDataFrame([(1, "pos", "x y x", 1.0), (2, "neg", "y z", 0.0), (3, "neg", "", 0.0)],
                                    "doc_id bigint, class_dir string, comments string, label double")
    prof = {r.class_dir: (r.n_documents, r.n_tokens, r.n_distinct_stems) for r in vocab.corpus_profile(cleaned).collect()}
    assert prof == {"pos": (1, 3, 2), "neg": (2, 2, 2), None: (3, 5, 3)}
    pruned = {r.doc_id: r.comments for r in vocab.prune_out_of_band(cleaned, 2, 2).collect()}
    assert pruned == {1: "y", 2: "y", 3: ""}
    frequent = {r.stem: r.df_estimate for r in vocab.frequent_stems(cleaned, 0.5).collect()}
    assert frequent == {"y": 2}


def test_band_report_counts_lines(spark):
    docs = spark.createDataFrame([(1, "Film film\nfilm"), (2, "Film\r\nx"), (3, "")], "doc_id bigint, text string")
    r = vocab.band_report(docs, 2, 2).first()
    # lines: {Film, film}, {film}, {Film}, {x}: df Film=2, film=2, x=1
    assert (r.n_documents, r.n_terms, r.n_out_of_band) == (3, 3, 1)


def _ts(month, day=1):
    return dt.datetime(2026, month, day)


def test_prepared_corpus_upsert_matches_rebuild(spark, scratch_dir):
    # Made-up scan log with an edit listed late, a file that becomes unreadable and a re-scan.
    rows = [
        (1, "train/pos/1_9.txt", "good film", _ts(1), _ts(1)),
        (1, "train/pos/1_9.txt", "great film", _ts(3), _ts(8)),
        (1, "train/pos/1_9.txt", "good film", _ts(1), _ts(9)),
        (2, "train/neg/2_1.txt", "bad film", _ts(2), _ts(2)),
        (2, "train/neg/2_1.txt", None, _ts(9), _ts(9)),
        (3, "train/neg/3_2.txt", "awful acting", _ts(5), _ts(5)),
        (4, "test/pos/4_8.txt", "other root", _ts(5), _ts(5)),
        (5, "train/pos/5_7.txt", "late older edit", _ts(6), _ts(6)),
        (5, "train/pos/5_7.txt", "late", _ts(4), _ts(11)),
    ]
    log = spark.createDataFrame(rows, "doc_id bigint, path string, body string, modified_at timestamp, "
                                      "listed_at timestamp").withColumn("movie_id", F.lit(None).cast("bigint"))
    stop = _stop(spark)
    state = PreparedCorpusState(spark, os.path.join(scratch_dir, "state"), "train", stop)
    state.merge(log.where(F.col("listed_at") < _ts(7)))
    late = log.where(F.col("listed_at") >= _ts(7))
    state.merge(late)
    first = sorted(tuple(r) for r in state.documents().collect())
    state.merge(late)
    assert sorted(tuple(r) for r in state.documents().collect()) == first
    from lexiflow.sources import review_tree

    rebuilt = cleaning.clean_documents(review_tree.tree_documents(review_tree.current_versions(log)), stop)
    expected = sorted((r.doc_id, r.comments, r.label, r.modified_at) for r in rebuilt.collect())
    assert first == expected and [r[0] for r in first] == [1, 3, 5]


def test_query_outputs_on_real_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = corpus.corpus_tree_scan(spark, data_dir)
    n_docs = docs.count()
    clean = corpus.clean_corpus(spark, data_dir)
    assert clean.count() == n_docs
    stops = {r.word for r in corpus.stop_words(spark, data_dir).collect()}
    for r in clean.collect():
        assert not any(t in stops for t in r.comments.split(" ") if t)
    freq = corpus.document_frequency(spark, data_dir).collect()
    assert freq and all(1 <= r.df <= n_docs for r in freq)
    stems = corpus.stem_corpus(spark, data_dir)
    toks = corpus.alphabetic_tokens_job(spark, data_dir)
    lengths = {r.doc_id: len(r.tokens) for r in toks.collect()}
    assert all(len(r.stems) == lengths[r.doc_id] for r in stems.collect())
    upsert = sorted(tuple(r)[:3] for r in corpus.prepared_corpus_upsert(spark, data_dir).collect())
    assert upsert == sorted(tuple(r) for r in clean.collect())
    trip = corpus.labelled_csv_roundtrip(spark, data_dir).collect()
    assert all(r.n_written == r.n_read for r in trip) and sum(r.n_read for r in trip) == n_docs
    approx = corpus.approx_vocabulary_size(spark, data_dir).first()
    exact = vocab.document_frequency_of_stems(corpus.cleaned(spark, data_dir)).count()
    assert abs(approx.review_terms_estimate - exact) <= 0.05 * exact
    assert approx.n_review_documents == n_docs


def test_hot_key_split_join(spark):
    from lexiflow.operators.skew import semi_join_split_hot

    # One key holds most rows; the result must equal a plain semi-join.
    rows = [(i, "hot") for i in range(3000)] + [(3000 + i, f"k{i % 50}") for i in range(500)]
    big = spark.createDataFrame(rows, "id bigint, stem string")
    small = spark.createDataFrame([("hot",), ("k1",), ("k7",), ("absent",)], "stem string")
    stats = big.groupBy("stem").agg(F.count(F.lit(1)).alias("n")).join(
        small.withColumn("wanted", F.lit(True)), "stem", "left"
    ).select("stem", "n", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    got = sorted(r.id for r in semi_join_split_hot(big, stats, "stem", divisor=10).collect())
    want = sorted(r.id for r in big.join(small, "stem", "left_semi").collect())
    assert got == want
    none_hot = sorted(r.id for r in semi_join_split_hot(big, stats, "stem", divisor=1).collect())
    assert none_hot == want


def test_vocabulary_stemming_equals_inline(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    by_vocab = {r.doc_id: r.stems for r in corpus.stem_corpus(spark, data_dir, by_vocabulary=True).collect()}
    inline = {r.doc_id: r.stems for r in corpus.stem_corpus(spark, data_dir, by_vocabulary=False).collect()}
    assert by_vocab == inline


def test_lookup_split_hot(spark):
    from lexiflow.operators.skew import lookup_split_hot

    rows = [(i, "hot") for i in range(2000)] + [(2000 + i, f"k{i % 40}") for i in range(400)] + [(9999, "none")]
    big = spark.createDataFrame(rows, "id bigint, term string")
    table = spark.createDataFrame([("hot", "H"), ("k3", "K3"), ("k9", "K9")], "term string, stem string")
    counts = big.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    got = {r.id: r.stem for r in lookup_split_hot(big, table, "term", counts, divisor=10).collect()}
    want = {r.id: r.stem for r in big.join(table, "term", "left").collect()}
    assert got == want and got[9999] is None and got[0] == "H"


def test_incomplete_state_version_is_ignored(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "state")
    state = PreparedCorpusState(spark, folder, "train", _stop(spark))
    log = spark.createDataFrame(
        [(1, "train/pos/1_9.txt", "good film", _ts(1), _ts(1))],
        "doc_id bigint, path string, body string, modified_at timestamp, listed_at timestamp",
    ).withColumn("movie_id", F.lit(None).cast("bigint"))
    state.merge(log)
    # A write that died half-way: a version folder without _SUCCESS.
    broken = os.path.join(folder, "v000002-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"partial")
    reopened = PreparedCorpusState(spark, folder, "train", _stop(spark))
    assert reopened.version == 1
    reopened.merge(log)
    assert [r.doc_id for r in reopened.documents().collect()] == [1]


def test_vocabulary_drift_brute_force(spark):
    rows = [(1, "a b", _ts(1, 1)), (2, "b c c", _ts(1, 1)), (3, "c d", _ts(1, 2)), (4, "", _ts(1, 3)), (5, "a", _ts(1, 2))]
    cleaned = spark.createDataFrame(rows, "doc_id bigint, comments string, modified_at timestamp")
    got = {str(r.day): (r.n_documents, r.n_stems, r.n_new_stems, r.new_share)
           for r in vocab.vocabulary_drift(cleaned).collect()}
    assert got == {"2026-01-01": (2, 3, 3, 1.0), "2026-01-02": (2, 3, 1, 1 / 3), "2026-01-03": (1, 0, 0, 0.0)}


def test_frequent_stems_match_brute_force(spark):
    # Made-up cleaned documents: a stem in every document, stems at and just
    # below the threshold, a stem repeated inside one document, empty text.
    rows = []
    for i in range(200):
        stems = ["every"]
        if i % 2 == 0:
            stems.append("half")
        if i < 10:
            stems.append("ten")
        if 10 <= i < 19:
            stems.append("nine")
        if i == 7:
            stems += ["dup", "dup", "dup"]
        rows.append((i, " ".join(stems) if i != 199 else "", float(i % 2)))
    cleaned = spark.createDataFrame(rows, "doc_id bigint, comments string, label double")
    share = 0.05
    got = {r.stem: r.df_estimate for r in vocab.frequent_stems(cleaned, share).collect()}

    df = {}
    for _, comments, _ in rows:
        for s in set(p for p in comments.split(" ") if p):
            df[s] = df.get(s, 0) + 1
    n = len(rows)
    for s, d in df.items():
        if d >= share * n:
            assert s in got and abs(got[s] - d) <= 0.001 * n
        if d < share * n / 2:
            assert s not in got
    assert set(got) <= set(df)
    assert got["ten"] == 10 and "nine" not in got and "dup" not in got


def _moved_file(spark, folder):
    """A file seen in ``train`` and later in ``test``, and one that stays."""
    rows = [
        (1, "train/pos/1_9.txt", None, "good film", "2026-01-01 00:00:00"),
        (2, "train/neg/2_1.txt", None, "bad film", "2026-01-01 00:00:00"),
        (1, "test/pos/1_9.txt", None, "good film", "2026-08-01 00:00:00"),
    ]
    scan = spark.createDataFrame(rows, "doc_id long, path string, movie_id long, body string, at string")
    at = F.to_timestamp("at")
    scan.select("*", at.alias("modified_at"), at.alias("listed_at")).drop("at").write.parquet(f"{folder}/review_files.parquet")
    spark.createDataFrame([(1, "the")], "entry_no int, word string").write.parquet(f"{folder}/stop_words.parquet")


def test_folder_labels_read_no_text(spark, scratch_dir):
    from lexiflow.plans import corpus

    _moved_file(spark, scratch_dir)
    plan = corpus.label_from_folder(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "path" in plan and "body" not in plan


def test_file_versions_merge_once_and_survive_compaction(spark, data_root, scratch_dir):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_files.parquet"))
    late = F.col("listed_at") >= F.lit("2026-07-01").cast("timestamp")
    files = FileVersions(spark, os.path.join(scratch_dir, "files"))
    # The later part first: a version that is listed late must not win.
    files.merge(log.where(late), "second half")
    files.merge(log.where(~late), "first half")
    files.merge(log.where(~late), "first half")
    expected = sorted(map(repr, current_versions(log).collect()))
    assert sorted(map(repr, files.table().collect())) == expected
    files.compact()
    files.merge(log.where(late), "second half")
    assert len(files._parts()) == 1
    assert sorted(map(repr, files.table().collect())) == expected


def test_movie_reception_counts_every_readable_review(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = reviews.movie_reception_report(spark, data_dir).collect()
    log = spark.read.parquet(os.path.join(data_dir, "review_files.parquet"))
    files = in_class_folder(current_versions(log)).where("body IS NOT NULL")
    assert {r.movie_id: r.n_reviews for r in rows} == {r.movie_id: r["count"] for r in files.groupBy("movie_id").count().collect()}
    train = reviews.naive_bayes_predictions(spark, data_dir).where("prediction = 1").count()
    assert sum(r.n_positive for r in rows) >= train
    assert all(r.positive_share == r.n_positive / r.n_reviews for r in rows)
