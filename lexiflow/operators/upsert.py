"""Keeping a cleaned corpus current as new file versions arrive.

The state is a Parquet table keyed by ``doc_id`` holding the newest version
seen of every file (documents and non-documents alike), so
that the newest ``modified_at`` wins whatever the arrival order, and a file
whose newest version is misplaced, unreadable or in another root is remembered as such and
left out of the corpus. Each merge writes a new version of the table below
the state folder (never rewriting the version it reads), which makes a merge
safe to retry: merging the same batch again produces the same table. Each
attempt writes its own folder ``v<number>-<attempt>``, and only folders whose
write completed (``_SUCCESS``) count, so a job lost half-way through a write
leaves nothing that later reads would pick up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.cleaning import clean_documents
from lexiflow.sources import review_tree
from lexiflow.versions import complete_versions, next_version

_BATCHES = "batches/_SUCCESS"

STATE_SCHEMA = (
    "doc_id bigint, modified_at timestamp, is_document boolean, class_dir string, "
    "comments string, label double"
)


class PreparedCorpusState:
    """A cleaned corpus kept current by doc_id under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, stop_words: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.root = root
        self.stop_words = stop_words
        self.version = max(complete_versions(spark, self.folder), default=0)

    def table(self) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(complete_versions(self.spark, self.folder)[self.version])

    def changes(self, batch: DataFrame) -> DataFrame:
        """State rows for the doc_ids whose newest version in ``batch`` is
        newer than the stored one, cleaned when they are documents."""
        newest = review_tree.current_versions(batch).drop("n_versions", "n_rows")
        stored = self.table().select("doc_id", F.col("modified_at").alias("_stored"))
        newer = newest.join(stored, "doc_id", "left").where(
            F.col("_stored").isNull() | (F.col("modified_at") > F.col("_stored"))
        )
        parts = F.split("path", "/", -1)
        is_doc = (F.size(parts) == 3) & (F.get(parts, 0) == self.root) & F.col("body").isNotNull()
        staged = newer.select(
            "doc_id",
            "modified_at",
            is_doc.alias("is_document"),
            F.when(is_doc, F.get(parts, 1)).alias("class_dir"),
            F.col("body").alias("text"),
            F.when(is_doc, review_tree.folder_label(F.lit(self.root), F.get(parts, 1))).alias("label"),
        )
        docs = clean_documents(staged.where("is_document"), self.stop_words)
        gone = staged.where(~F.col("is_document")).withColumn("comments", F.lit(None).cast("string"))
        cols = ["doc_id", "modified_at", "is_document", "class_dir", "comments", "label"]
        return docs.select(*cols).unionByName(gone.select(*cols))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of scan rows and write the next table version."""
        current = self.table()
        changed = self.changes(batch)
        kept = current.join(changed.select("doc_id"), "doc_id", "left_anti")
        merged = kept.unionByName(changed)
        merged.write.parquet(next_version(self.spark, self.folder))
        self.version = max(complete_versions(self.spark, self.folder))

    def documents(self) -> DataFrame:
        """doc_id, comments, label, modified_at of every current document."""
        return self.table().where("is_document").select("doc_id", "comments", "label", "modified_at")


class FileVersions:
    """The newest version of every file, kept from batches of a scan log.

    A merge writes its own batch only, as one row for each file version; the
    table is put together when it is read. Batches have names, and a name that
    the table holds is not merged again, so a repeated merge changes nothing.
    :meth:`compact` joins what many small merges left."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _parts(self) -> dict[str, set[str]]:
        """Folders that make up the table, with the batches in each. One whose
        batches all lie in a later folder no longer counts."""
        found = complete_versions(self.spark, self.folder, _BATCHES)
        if not found:
            return {}
        names: dict[int, set[str]] = {number: set() for number in found}
        for row in self.spark.read.parquet(*(f"{path}/batches" for path in found.values())).collect():
            names[row.number].add(row.batch)
        parts: dict[str, set[str]] = {}
        for number in sorted(found, reverse=True):
            if not any(names[number] <= later for later in parts.values()):
                parts[found[number]] = names[number]
        return parts

    def _write(self, rows: DataFrame, batches: set[str]) -> None:
        path = next_version(self.spark, self.folder)
        number = int(path.rsplit("/v", 1)[1].split("-")[0])
        rows.write.parquet(f"{path}/rows")
        names = self.spark.createDataFrame([(number, b) for b in sorted(batches)], "number int, batch string")
        names.coalesce(1).write.parquet(f"{path}/batches")

    def _versions(self) -> DataFrame:
        rows = self.spark.read.parquet(*(f"{path}/rows" for path in self._parts()))
        return rows.groupBy("doc_id", "modified_at").agg(F.first("file").alias("file"), F.sum("n_rows").alias("n_rows"))

    def merge(self, scan_log: DataFrame, batch: str) -> None:
        """Add the rows of a scan log, unless ``batch`` was merged before."""
        if any(batch in names for names in self._parts().values()):
            return
        file = F.struct(*(c for c in review_tree.SCAN_LOG_COLUMNS if c not in ("doc_id", "modified_at")))
        rows = scan_log.groupBy("doc_id", "modified_at").agg(F.first(file).alias("file"), F.count(F.lit(1)).alias("n_rows"))
        self._write(rows, {batch})

    def compact(self) -> None:
        """Write all batches as one, for faster reads."""
        parts = self._parts()
        if len(parts) > 1:
            self._write(self._versions(), set().union(*parts.values()))

    def table(self) -> DataFrame:
        """The scan-log columns of each file's newest version by ``modified_at``,
        however late it was listed, with ``n_versions`` and ``n_rows``."""
        newest = self._versions().groupBy("doc_id").agg(
            F.max_by(F.struct("modified_at", "file"), "modified_at").alias("v"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("n_rows").alias("n_rows"),
        )
        return newest.select("doc_id", "v.modified_at", "v.file.*", "n_versions", "n_rows").select(
            *review_tree.SCAN_LOG_COLUMNS, "n_versions", "n_rows"
        )
