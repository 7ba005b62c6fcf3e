import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lexiflow.session import claim_output
from lexiflow.sources import labelled_csv, review_tree
from lexiflow.sources.stop_list import stop_list_scan

# Made-up lines of a prepared CSV file, clean and dirty.
LINES = [
    (1, '"good film",1'), (2, '"bad film",0'), (3, '"",1'), (4, ""), (5, "comments,label"),
    (6, '"x",pos'), (7, '"y",1.0'), (8, '"z", 1'), (9, '"w",2'), (10, '"v",-1'), (11, '"u",1,extra'),
    (12, '"t"'), (13, 'plain text,0'), (14, '"say ""hi""",1'), (15, '"a, b",1'), (16, '"r",1\r'),
    (17, '"   ",0'), (18, "   "), (19, '"q",'),
]


def _lines(spark):
    return spark.createDataFrame(
        [(i, "f.csv", i, line) for i, line in LINES], "line_id bigint, file_name string, line_no int, line string"
    )


def test_parse_valid_and_rejects_cover_every_line(spark):
    lines = _lines(spark)
    valid = {r.line_id: (r.comments, r.label) for r in labelled_csv.labelled_rows(lines).collect()}
    rejects = {r.line_id: r.reason for r in labelled_csv.rejected_rows(lines).collect()}
    assert set(valid) | set(rejects) == {i for i, _ in LINES} and not set(valid) & set(rejects)
    assert valid[1] == ("good film", 1.0) and valid[3] == ("", 1.0) and valid[7] == ("y", 1.0)
    assert valid[8] == ("z", 1.0) and valid[11] == ("u", 1.0) and valid[13] == ("plain text", 0.0)
    assert valid[14] == ("say hi", 1.0) and valid[16] == ("r", 1.0) and valid[17] == ("   ", 0.0)
    assert rejects == {4: "blank", 5: "bad_label", 6: "bad_label", 9: "bad_label", 10: "bad_label",
                       12: "no_label", 15: "bad_label", 18: "blank", 19: "bad_label"}


def test_render_and_round_trip(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "good film", 1.0), (2, "", 0.0), (3, "say \"hi\"", 1.0)],
                                 "doc_id bigint, comments string, label double")
    rendered = docs.select("doc_id", labelled_csv.render_line(F.col("comments"), F.col("label")).alias("line"))
    assert {r.line for r in rendered.collect()} == {'"good film",1', '"",0', '"say ""hi""",1'}
    out = os.path.join(scratch_dir, "csv")
    labelled_csv.write_lines(rendered.where("doc_id < 3"), out)
    back = labelled_csv.labelled_rows(labelled_csv.read_lines(spark, out), keep=[])
    assert sorted((r.comments, r.label) for r in back.collect()) == [("", 0.0), ("good film", 1.0)]
    # The same run may replace what it wrote.
    labelled_csv.write_lines(rendered.where("doc_id = 1"), out)
    assert [r.line for r in labelled_csv.read_lines(spark, out).collect()] == ['"good film",1']


def test_refuses_to_replace_foreign_output(spark, scratch_dir):
    foreign = os.path.join(scratch_dir, "theirs")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not ours\n")
    with pytest.raises(FileExistsError):
        claim_output(spark, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def _ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_current_versions_late_rows_and_tree(spark):
    # Made-up scan log: an edit, an exact re-scan, a late older version and odd paths.
    rows = [
        (1, "train/pos/1_9.txt", 5, "old", _ts(1), _ts(1)),
        (1, "train/pos/1_9.txt", 5, "new", _ts(3), _ts(3)),
        (1, "train/pos/1_9.txt", 5, "new", _ts(3), _ts(4)),
        (1, "train/pos/1_9.txt", 5, "older", _ts(2), _ts(20)),
        (2, "train/neg/2_1.txt", None, None, _ts(1), _ts(1)),
        (3, "train/notes_3.txt", 1, "x", _ts(1), _ts(1)),
        (4, "train/neg/old/4_2.txt", 1, "y", _ts(1), _ts(1)),
        (5, "train/POS/5_8.txt", 1, "", _ts(1), _ts(1)),
        (6, "reposted/neg/6_2.txt", 1, "z", _ts(1), _ts(1)),
    ]
    log = spark.createDataFrame(rows, "doc_id bigint, path string, movie_id bigint, body string, "
                                      "modified_at timestamp, listed_at timestamp")
    current = review_tree.current_versions(log)
    one = current.where("doc_id = 1").first()
    assert (one.body, one.n_versions, one.n_rows) == ("new", 3, 4)
    docs = {r.doc_id: (r.class_dir, r.label) for r in review_tree.tree_documents(current).collect()}
    assert docs == {1: ("pos", 1.0), 5: ("POS", 0.0)}
    rejects = {r.doc_id: r.reason for r in review_tree.tree_rejects(current).collect()}
    assert rejects == {2: "unreadable", 3: "misplaced", 4: "misplaced"}
    labels = {r.doc_id: r.label for r in review_tree.labelled_files(current).collect()}
    assert labels[6] == 1.0 and labels[2] == 0.0
    counts = {r.class_dir: r.n_documents for r in review_tree.document_counts_by_class(
        review_tree.tree_documents(current)).collect()}
    assert counts == {"pos": 1, "POS": 1, None: 2}


def test_read_review_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "train")
    # Made-up review files, including ones the scan must leave out.
    files = {"pos/1_9.txt": "Great\r\nfilm", "neg/2_1.txt": "Bad film", "neg/old/3_2.txt": "deep",
             "notes.txt": "root file", "neg/.4_1.txt.swp": "hidden", "pos/5 8.txt": "space name",
             "pos/a+b_9.txt": "plus name"}
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)
    got = {r.doc_id: (r.class_dir, r.text, r.label) for r in review_tree.read_review_folder(spark, root).collect()}
    assert got == {"pos/1_9.txt": ("pos", "Great\r\nfilm", 1.0), "neg/2_1.txt": ("neg", "Bad film", 0.0),
                   "pos/5 8.txt": ("pos", "space name", 1.0), "pos/a+b_9.txt": ("pos", "plus name", 1.0)}
    with pytest.raises(FileNotFoundError):
        review_tree.read_review_folder(spark, os.path.join(scratch_dir, "missing"))


def test_stop_list_scan(spark):
    words = [(1, "the"), (2, "The"), (3, "the"), (4, "don't"), (5, "it\tis"), (6, "co-op"), (7, ""), (8, " rather")]
    out = {r.word: (r.first_entry_no, r.n_entries, r.matchable)
           for r in stop_list_scan(spark.createDataFrame(words, "entry_no int, word string")).collect()}
    assert out["the"] == (1, 2, True) and out["The"][2] is False and out["don't"][2] is True
    assert not out["it\tis"][2] and not out["co-op"][2] and not out[""][2] and not out[" rather"][2]
