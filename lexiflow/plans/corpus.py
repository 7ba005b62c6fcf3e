"""Jobs over the review corpus: the file-scan log ``review_files`` and the
stop list ``stop_words`` of a data folder.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; jobs that must persist something (a quarantine, a merged state,
CSV output) write it below a fresh folder of ``spark.checkpoint.dir`` or a
folder the caller names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.porter import stem_tokens
from lexiflow.functions.text import alphabetic_tokens, normalise, space_tokens
from lexiflow.operators import vocabulary as vocab
from lexiflow.operators.cleaning import _remove_stop_words, clean_documents
from lexiflow.operators.upsert import FileVersions
from lexiflow.session import fresh_folder, materialize, read_table
from lexiflow.sources import labelled_csv, review_tree
from lexiflow.sources.stop_list import read_stop_list, stop_list_scan

log = logging.getLogger(__name__)


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_files")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_tree.current_versions(scan_log(spark, data_dir))


def documents(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Documents of the tree under ``root`` (already hash-partitioned by
    doc_id by the current-version aggregation)."""
    return review_tree.tree_documents(current_files(spark, data_dir), root)


def cleaned(spark: SparkSession, data_dir: str, root: str = "train", reuse: bool = False) -> DataFrame:
    """Cleaned documents with class_dir, label and comments. With ``reuse``
    the cleaned corpus is written once to the checkpoint folder, for jobs
    that read it in several branches."""
    out = clean_documents(documents(spark, data_dir, root), stop_words(spark, data_dir))
    return materialize(out) if reuse else out


# --- the tree ------------------------------------------------------------


def corpus_tree_scan(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """One row per document of the tree: doc_id, class_dir, file_name, text."""
    return documents(spark, data_dir, root).select("doc_id", "class_dir", "file_name", "text")


def corpus_tree_rejects(spark: SparkSession, data_dir: str, root: str = "train", quarantine: str | None = None) -> DataFrame:
    """Current files under ``root`` that are not documents, with the reason,
    written to a quarantine table (Parquet) and read back from it."""
    rejects = review_tree.tree_rejects(current_files(spark, data_dir), root)
    target = quarantine or fresh_folder(spark, "tree-quarantine")
    from lexiflow.session import claim_output

    rejects.write.mode(claim_output(spark, target)).parquet(target)
    return spark.read.parquet(target)


def current_file_versions(spark: SparkSession, data_dir: str, state: str | None = None, batch: str = "review_files") -> DataFrame:
    """Merge the scan log, as the batch named ``batch``, into the table of
    current files below ``state`` and return that table: the newest version of
    each file with n_versions and n_rows. Merging a batch again changes nothing."""
    files = FileVersions(spark, state or fresh_folder(spark, "current-files"))
    files.merge(scan_log(spark, data_dir), batch)
    return files.table()


def label_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, root, class_dir, label for every current file in a class folder."""
    return review_tree.labelled_files(review_tree.current_versions(scan_log(spark, data_dir), ["doc_id", "path"]))


def document_counts_by_class(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Documents per class folder with its label, plus a total row."""
    # Counting needs to know that a text exists, not the text.
    readable = F.when(F.col("body").isNotNull(), F.lit(""))
    current = review_tree.current_versions(scan_log(spark, data_dir).withColumn("body", readable))
    return review_tree.document_counts_by_class(review_tree.tree_documents(current, root), root)


# --- text stages -----------------------------------------------------------


def normalise_text(spark: SparkSession, data_dir: str, root: str = "train", lower: bool = True) -> DataFrame:
    """doc_id, normalised: text (lower-cased) with non-letters deleted."""
    return documents(spark, data_dir, root).select(
        "doc_id", normalise(F.col("text"), lower=lower).alias("normalised")
    )


def alphabetic_tokens_job(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """doc_id, tokens: lower-case runs of a-z of length two or more."""
    return documents(spark, data_dir, root).select("doc_id", alphabetic_tokens(F.col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """doc_id, tokens: the normalised text split at single spaces, minus
    stop-list entries (exact match), order and repeats kept."""
    docs = documents(spark, data_dir, root).select(
        "doc_id", space_tokens(normalise(F.col("text"))).alias("tokens")
    )
    return _remove_stop_words(docs, "doc_id", "tokens", stop_words(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """term, stem, n_occurrences for every distinct alphabetic token."""
    return vocab.stem_vocabulary(documents(spark, data_dir, root))


def stem_corpus(spark: SparkSession, data_dir: str, root: str = "train", by_vocabulary: bool = False) -> DataFrame:
    """doc_id, stems: every alphabetic token replaced by its stem in place.

    By default every token is stemmed inside its document's row (no
    shuffle). ``by_vocabulary=True`` stems each distinct term once and joins
    the stems back, which pays two shuffles of the tokens and wins when the
    vocabulary is much smaller than the token count (natural text)."""
    docs = documents(spark, data_dir, root).select("doc_id", alphabetic_tokens(F.col("text")).alias("tokens"))
    if by_vocabulary:
        return vocab.stem_by_vocabulary(docs).select("doc_id", "stems")
    return docs.select("doc_id", stem_tokens(F.col("tokens")).alias("stems"))


def clean_corpus(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """doc_id, comments, label: the fully cleaned and stemmed corpus."""
    return cleaned(spark, data_dir, root).select("doc_id", "comments", "label")


def stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list with which entries can match a cleaned token."""
    return stop_list_scan(stop_words(spark, data_dir))


# --- vocabulary ------------------------------------------------------------


def distinct_terms_per_document(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    return vocab.distinct_terms(documents(spark, data_dir, root))


def document_frequency(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    return vocab.document_frequency(vocab.distinct_terms(documents(spark, data_dir, root)))


def out_of_band_terms(spark: SparkSession, data_dir: str, root: str = "train", min_df: int = 2, max_df: int = 23000) -> DataFrame:
    return vocab.out_of_band(document_frequency(spark, data_dir, root), min_df, max_df)


def vocabulary_band_report(spark: SparkSession, data_dir: str, root: str = "train", min_df: int = 2, max_df: int = 23000) -> DataFrame:
    return vocab.band_report(documents(spark, data_dir, root), min_df, max_df)


def corpus_profile(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    return vocab.corpus_profile(cleaned(spark, data_dir, root, reuse=True))


def prune_out_of_band_terms(spark: SparkSession, data_dir: str, root: str = "train", min_df: int = 2, max_df: int = 23000) -> DataFrame:
    return vocab.prune_out_of_band(cleaned(spark, data_dir, root, reuse=True), min_df, max_df)


def approx_document_frequency(spark: SparkSession, data_dir: str, root: str = "train", share: float = 0.01) -> DataFrame:
    return vocab.frequent_stems(cleaned(spark, data_dir, root, reuse=True), share)


def review_vocabulary_drift(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Per UTC day of modification: documents, distinct stems used and stems
    seen for the first time, to decide when features and models need a
    refit."""
    return vocab.vocabulary_drift(cleaned(spark, data_dir, root, reuse=True))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    from lexiflow.plans.prepared import valid_lines

    return vocab.approx_vocabulary_size(cleaned(spark, data_dir, root), valid_lines(spark, data_dir))


# --- the labelled corpus build ----------------------------------------------


def labelled_lines(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """doc_id, comments, label, line for the cleaned corpus."""
    return cleaned(spark, data_dir, root).select(
        "doc_id",
        "comments",
        "label",
        labelled_csv.render_line(F.col("comments"), F.col("label")).alias("line"),
    )


def labelled_csv_write(spark: SparkSession, data_dir: str, root: str = "train", output: str | None = None) -> DataFrame:
    """Render the cleaned corpus as prepared-CSV lines and write them as text
    files to ``output`` (a fresh folder when not given). Returns doc_id, line."""
    rows = labelled_lines(spark, data_dir, root).select("doc_id", "line")
    labelled_csv.write_lines(rows, output or fresh_folder(spark, "prepared-csv"))
    return rows


def build_labelled_corpus(spark: SparkSession, data_dir: str, root: str = "train", output: str | None = None) -> DataFrame:
    """Build the labelled corpus of the tree under ``root``: scan class
    folders, label from the folder, clean and stem with the stop list, write
    one quoted-text CSV line per document to ``output`` and log the document
    counts per class folder. Returns doc_id, comments, label, line."""
    rows = materialize(labelled_lines(spark, data_dir, root))
    labelled_csv.write_lines(rows, output or fresh_folder(spark, "labelled-corpus"))
    for r in document_counts_by_class(spark, data_dir, root).collect():
        log.info("documents in %s: %d", r.class_dir or "all classes", r.n_documents)
    return rows


def build_corpus_from_folder(spark: SparkSession, root_path: str, stop_list_path: str, output: str) -> DataFrame:
    """Build the labelled corpus from the files below ``root_path``.

    Every file directly inside a class folder gives one quoted-text CSV line,
    cleaned with the stop list of ``stop_list_path`` (one entry per line). The
    lines replace whatever an earlier build left at ``output``; read them with
    ``labelled_csv.read_lines``. Returns class_dir, n_documents."""
    files = review_tree.read_all_files(spark, root_path)
    docs = clean_documents(files, read_stop_list(spark, stop_list_path), key="path")
    rows = materialize(docs.select("class_dir", labelled_csv.render_line(F.col("comments"), F.col("label")).alias("line")))
    labelled_csv.write_lines(rows, output)
    counts = rows.groupBy("class_dir").agg(F.count(F.lit(1)).alias("n_documents"))
    for r in counts.orderBy("class_dir").collect():
        log.info("documents in %s: %d", r.class_dir, r.n_documents)
    return counts


def labelled_csv_roundtrip(spark: SparkSession, data_dir: str, root: str = "train") -> DataFrame:
    """Write the prepared corpus to a fresh folder, read it back with the CSV
    scan and compare: one row per distinct (comments, label) with n_written
    and n_read. Raises if any line read back is rejected."""
    folder = fresh_folder(spark, "roundtrip")
    rows = materialize(labelled_lines(spark, data_dir, root))
    labelled_csv.write_lines(rows, folder)
    back = labelled_csv.parse_lines(labelled_csv.read_lines(spark, folder))
    rejected = back.where(F.col("reason").isNotNull()).limit(1).count()
    if rejected:
        raise ValueError("a written line was rejected when read back")
    written = rows.groupBy("comments", "label").agg(F.count(F.lit(1)).alias("n_written"))
    read = back.groupBy("comments", "label").agg(F.count(F.lit(1)).alias("n_read"))
    return written.join(read, ["comments", "label"], "full").select(
        "comments",
        "label",
        F.coalesce("n_written", F.lit(0)).alias("n_written"),
        F.coalesce("n_read", F.lit(0)).alias("n_read"),
    )


def prepared_corpus_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str = "train",
    cutoff: str = "2026-07-01 00:00:00",
    state: str | None = None,
) -> DataFrame:
    """Keep a prepared corpus current: build it from scan rows listed before
    ``cutoff``, then merge the rows listed at or after it.

    The state table keeps, per doc_id, the newest version seen (documents and
    non-documents alike), so a late-listed older version never wins and a
    file whose newest version stopped being a document leaves the output.
    Only doc_ids whose newest version changed are re-cleaned.
    """
    from lexiflow.operators.upsert import PreparedCorpusState

    log_rows = scan_log(spark, data_dir)
    before = log_rows.where(F.col("listed_at") < F.to_timestamp(F.lit(cutoff)))
    after = log_rows.where(F.col("listed_at") >= F.to_timestamp(F.lit(cutoff)))
    corpus = PreparedCorpusState(spark, state or fresh_folder(spark, "prepared-state"), root, stop_words(spark, data_dir))
    corpus.merge(before)
    corpus.merge(after)
    return corpus.documents()


# --- SQL statements of the same results, for checking with another engine ---

_NOT_KEPT = r"'[^\p{L}'' ]|[\x{10000}-\x{10FFFF}]'"

_CURRENT = """
current AS (
  SELECT r.doc_id, r.path, r.movie_id, r.body, r.modified_at, r.listed_at,
         c.n_versions, c.n_rows, string_split(r.path, '/') AS parts
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC) AS rn
        FROM review_files) r
  JOIN (SELECT doc_id, count(DISTINCT modified_at) AS n_versions, count(*) AS n_rows
        FROM review_files GROUP BY doc_id) c ON r.doc_id = c.doc_id
  WHERE r.rn = 1),
docs AS (
  SELECT doc_id, parts[2] AS class_dir, parts[3] AS file_name, body AS text,
         CASE WHEN strpos(parts[1] || '/' || parts[2], 'pos') > 0 THEN 1.0 ELSE 0.0 END AS label
  FROM current
  WHERE len(parts) = 3 AND parts[1] = 'train' AND body IS NOT NULL)"""

_TERMS = _CURRENT + f""",
terms AS (
  SELECT doc_id,
         list_sort(list_distinct(list_filter(
           string_split(regexp_replace(text, {_NOT_KEPT}, '', 'g'), ' '),
           lambda x: x <> ''))) AS terms
  FROM docs),
df AS (
  SELECT term, count(*) AS df FROM (SELECT unnest(terms) AS term FROM terms) GROUP BY term)"""

CORPUS_TREE_SCAN_SQL = "WITH" + _CURRENT + "\nSELECT doc_id, class_dir, file_name, text FROM docs"

CORPUS_TREE_REJECTS_SQL = "WITH" + _CURRENT + """
SELECT doc_id, path, CASE WHEN len(parts) <> 3 THEN 'misplaced' ELSE 'unreadable' END AS reason
FROM current
WHERE starts_with(path, 'train/') AND (len(parts) <> 3 OR body IS NULL)"""

CURRENT_FILE_VERSIONS_SQL = "WITH" + _CURRENT + """
SELECT doc_id, path, movie_id, body, modified_at, listed_at, n_versions, n_rows FROM current"""

LABEL_FROM_FOLDER_SQL = "WITH" + _CURRENT + """
SELECT doc_id, parts[1] AS root, parts[2] AS class_dir,
       CASE WHEN strpos(parts[1] || '/' || parts[2], 'pos') > 0 THEN 1.0 ELSE 0.0 END AS label
FROM current WHERE len(parts) = 3"""

DOCUMENT_COUNTS_BY_CLASS_SQL = "WITH" + _CURRENT + """
SELECT class_dir,
       CASE WHEN class_dir IS NULL THEN NULL
            WHEN strpos('train/' || class_dir, 'pos') > 0 THEN 1.0 ELSE 0.0 END AS label,
       count(*) AS n_documents
FROM docs GROUP BY ROLLUP (class_dir)"""

STOP_LIST_SCAN_SQL = r"""
SELECT word, min(entry_no) AS first_entry_no, count(*) AS n_entries,
       (word <> '' AND regexp_full_match(word, '[\p{L}'']+') AND lower(word) = word) AS matchable
FROM stop_words GROUP BY word"""

NORMALISE_TEXT_SQL = "WITH" + _CURRENT + f"""
SELECT doc_id, regexp_replace(lower(text), {_NOT_KEPT}, '', 'g') AS normalised FROM docs"""

ALPHABETIC_TOKENS_SQL = "WITH" + _CURRENT + """
SELECT doc_id, regexp_extract_all(lower(text), '[a-z]{2,}') AS tokens FROM docs"""

REMOVE_STOP_WORDS_SQL = "WITH" + _CURRENT + f""",
norm AS (
  SELECT doc_id, regexp_replace(lower(text), {_NOT_KEPT}, '', 'g') AS t FROM docs),
words AS (
  SELECT doc_id,
         CASE WHEN t = '' THEN ['']
              WHEN regexp_full_match(t, ' +') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(t, ' +$', ''), ' ') END AS w
  FROM norm),
sw AS (SELECT list(word) AS stop FROM stop_words)
SELECT doc_id, list_filter(w, lambda x: NOT list_contains(sw.stop, x)) AS tokens
FROM words, sw"""

DISTINCT_TERMS_PER_DOCUMENT_SQL = "WITH" + _TERMS + """
SELECT doc_id, terms, len(terms) AS n_terms FROM terms"""

DOCUMENT_FREQUENCY_SQL = "WITH" + _TERMS + "\nSELECT term, df FROM df"

OUT_OF_BAND_TERMS_SQL = "WITH" + _TERMS + """
SELECT term, df, CASE WHEN df < 2 THEN 'rare' ELSE 'common' END AS side
FROM df WHERE df < 2 OR df > 23000"""

VOCABULARY_BAND_REPORT_SQL = "WITH" + _CURRENT + f""",
lines AS (
  SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM docs),
per_line AS (
  SELECT list_distinct(list_filter(
           string_split(regexp_replace(line, {_NOT_KEPT}, '', 'g'), ' '),
           lambda x: x <> '')) AS terms
  FROM lines),
df AS (
  SELECT term, count(*) AS df FROM (SELECT unnest(terms) AS term FROM per_line) GROUP BY term)
SELECT (SELECT count(*) FROM docs) AS n_documents, count(*) AS n_terms,
       count(*) FILTER (WHERE df < 2 OR df > 23000) AS n_out_of_band
FROM df"""
