"""Review corpus as a folder tree: ``<root>/<class>/<file>``.

Three ways in:

* :func:`read_all_files` lists and reads real files in tasks, hidden and empty
  ones included, for a build that must hold one row for every file;
* :func:`read_review_folder` scans real files with Spark's text source (one
  row per file, whole content), which leaves those out;
* :func:`current_versions` reduces a file-scan log (one row per version seen
  by a listing, possibly repeated, possibly listed late) to the current state
  of every file, which is the same tree at scale without small-file reads.

From the log, :func:`tree_documents` keeps files sitting directly inside a
class folder of the chosen root and :func:`tree_rejects` explains the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCAN_LOG_COLUMNS = ["doc_id", "path", "movie_id", "body", "modified_at", "listed_at"]


def current_versions(scan_log: DataFrame, columns: list[str] = SCAN_LOG_COLUMNS) -> DataFrame:
    """Per ``doc_id`` the row with the greatest ``modified_at`` (a version
    listed late never replaces a newer one), plus ``n_versions`` (distinct
    ``modified_at`` values) and ``n_rows`` (rows, re-scans included). Only
    ``columns`` are read and shuffled; leave out ``body`` where no text is needed.

    One hash aggregation keyed by ``doc_id``; ``max_by`` is combined map-side,
    so re-scans of a hot file collapse before the shuffle.
    """
    values = [c for c in columns if c != "doc_id"]
    payload = F.struct(*values)
    agg = scan_log.groupBy("doc_id").agg(
        F.max_by(payload, F.col("modified_at")).alias("v"),
        F.count_distinct("modified_at").alias("n_versions"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "doc_id",
        *[F.col(f"v.{c}").alias(c) for c in values],
        "n_versions",
        "n_rows",
    )


def path_parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def folder_label(root: Column, class_dir: Column) -> Column:
    """1.0 when ``root/class`` contains ``pos`` (case-sensitive), else 0.0."""
    return F.when(F.concat_ws("/", root, class_dir).contains("pos"), 1.0).otherwise(0.0)


def in_class_folder(current: DataFrame) -> DataFrame:
    """Current files whose path is exactly ``root/class/name``, with those
    three parts split out (unreadable files included)."""
    parts = path_parts(F.col("path"))
    return (
        current.withColumn("_parts", parts)
        .where(F.size("_parts") == 3)
        .withColumn("root", F.get(F.col("_parts"), 0))
        .withColumn("class_dir", F.get(F.col("_parts"), 1))
        .withColumn("file_name", F.get(F.col("_parts"), 2))
        .drop("_parts")
    )


def labelled_files(current: DataFrame) -> DataFrame:
    """Every current file in a class folder of any root with its folder label."""
    return in_class_folder(current).select(
        "doc_id", "root", "class_dir", folder_label(F.col("root"), F.col("class_dir")).alias("label")
    )


def tree_documents(current: DataFrame, root: str = "train") -> DataFrame:
    """Documents of the tree under ``root``: readable current files directly
    inside a class folder. Columns: doc_id, class_dir, file_name, text, label,
    modified_at."""
    files = in_class_folder(current.where(F.col("path").startswith(root + "/")))
    return files.where((F.col("root") == root) & F.col("body").isNotNull()).select(
        "doc_id",
        "class_dir",
        "file_name",
        F.col("body").alias("text"),
        folder_label(F.col("root"), F.col("class_dir")).alias("label"),
        "modified_at",
    )


def tree_rejects(current: DataFrame, root: str = "train") -> DataFrame:
    """Current files under ``root`` that are not documents, with the reason:
    ``misplaced`` (not exactly ``root/class/name``) or ``unreadable``."""
    under = current.where(F.col("path").startswith(root + "/"))
    n_parts = F.size(path_parts(F.col("path")))
    reason = F.when(n_parts != 3, F.lit("misplaced")).when(
        F.col("body").isNull(), F.lit("unreadable")
    )
    return under.select("doc_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


def document_counts_by_class(documents: DataFrame, root: str = "train") -> DataFrame:
    """Documents per class folder with the folder's label, plus a total row
    whose class_dir and label are null."""
    counts = documents.rollup("class_dir").agg(F.count(F.lit(1)).alias("n_documents"))
    label = F.when(F.col("class_dir").isNull(), F.lit(None).cast("double")).otherwise(
        folder_label(F.lit(root), F.col("class_dir"))
    )
    return counts.select("class_dir", label.alias("label"), "n_documents")


def read_review_folder(spark: SparkSession, root_path: str) -> DataFrame:
    """Scan ``root_path/<class>/<file>`` with Spark's text source, one row per
    file with its whole content.

    Columns: doc_id (path relative to the root), class_dir, file_name, text,
    label. Files one level deeper are excluded; Spark itself skips empty files
    and names starting with ``_`` or ``.``. Raises if the root is missing.
    """
    from lexiflow.session import _fs_and_path

    fs, jpath = _fs_and_path(spark, root_path)
    if not fs.exists(jpath):
        raise FileNotFoundError(root_path)
    base = fs.makeQualified(jpath).toUri().getPath().rstrip("/")
    raw = spark.read.text(f"{root_path.rstrip('/')}/*/*", wholetext=True).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("_uri")
    )
    rel = F.substring_index(F.url_decode(F.replace(F.col("_uri"), F.lit("+"), F.lit("%2B"))), base + "/", -1)
    parts = F.split(rel, "/", -1)
    root_name = base.rsplit("/", 1)[-1]
    return (
        raw.withColumn("_rel", rel)
        .where(F.size(parts) == 2)
        .select(
            F.col("_rel").alias("doc_id"),
            F.get(parts, 0).alias("class_dir"),
            F.get(parts, 1).alias("file_name"),
            "text",
            folder_label(F.lit(root_name), F.get(parts, 0)).alias("label"),
        )
    )


_READ_BYTES = 1 << 23


def list_all_files(spark: SparkSession, root_path: str) -> DataFrame:
    """Every file directly inside a folder of ``root_path``, hidden and empty
    ones included: class_dir, file_name, size. Each folder is listed in a task
    of its own. Raises if the root is missing."""
    from lexiflow.session import _fs_and_path

    fs, root = _fs_and_path(spark, root_path)
    if not fs.exists(root):
        raise FileNotFoundError(root_path)
    folders = [(s.getPath().getName(),) for s in fs.listStatus(root) if s.isDirectory()]
    location = _arrow_uri(spark, root_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(location)
        for batch in batches:
            for folder in batch.column("class_dir").to_pylist():
                found = [f for f in files.get_file_info(fs.FileSelector(f"{base}/{folder}")) if f.type == fs.FileType.File]
                columns = [pa.array([folder] * len(found), pa.string()), pa.array([f.base_name for f in found], pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([f.size for f in found], pa.int64())], ["class_dir", "file_name", "size"])

    listed = spark.createDataFrame(folders, "class_dir string").repartition(max(len(folders), 1), "class_dir")
    return listed.mapInArrow(run, "class_dir string, file_name string, size long")


def _arrow_uri(spark: SparkSession, path: str) -> str:
    """The address of ``path`` as Arrow's file systems write it."""
    from lexiflow.session import _fs_and_path

    fs, jpath = _fs_and_path(spark, path)
    uri = fs.makeQualified(jpath).toUri().toString().rstrip("/")
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri.replace("s3a://", "s3://", 1)


def read_all_files(spark: SparkSession, root_path: str, task_bytes: int = 1 << 26) -> DataFrame:
    """One row for every file directly inside a class folder of ``root_path``,
    hidden and empty ones included: path (below the root), class_dir, text,
    label. Bytes that are not UTF-8 become U+FFFD.

    Only the class folder decides the label, whatever lies above it. Files are
    dealt out so that a task reads about ``task_bytes``."""
    from lexiflow.session import materialize

    listed = materialize(list_all_files(spark, root_path))
    total = listed.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first().n
    location = _arrow_uri(spark, root_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(location)
        paths, texts, held = [], [], 0
        for batch in batches:
            for folder, name in zip(batch.column("class_dir").to_pylist(), batch.column("file_name").to_pylist(), strict=True):
                with files.open_input_file(f"{base}/{folder}/{name}") as file:
                    texts.append(file.read().decode("utf-8", "replace"))
                paths.append((folder, name))
                held += len(texts[-1])
                if held > _READ_BYTES:
                    yield rows(paths, texts)
                    paths, texts, held = [], [], 0
        if paths:
            yield rows(paths, texts)

    def rows(paths: list[tuple[str, str]], texts: list[str]) -> pa.RecordBatch:
        columns = [["/".join(p) for p in paths], [folder for folder, _ in paths], texts]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["path", "class_dir", "text"])

    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    read = listed.repartition(tasks, "class_dir", "file_name").mapInArrow(run, "path string, class_dir string, text string")
    return read.withColumn("label", folder_label(F.lit(""), F.col("class_dir")))
