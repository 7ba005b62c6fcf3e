"""Session-level helpers: reading tables, parallelism and scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a freshly read table on ``keys`` when fewer splits of
    its scan hold rows than the cluster has task slots.

    Inputs in many row groups are left alone. A file is split by its size, but
    all rows of a row group go to one split, so a table stored as a single row
    group would otherwise push all of its text work through one task, however
    large it is. Use it on scans only: the count reads no column of a table, but
    would run whatever comes before it in a plan.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= slots and df.select(F.spark_partition_id()).distinct().count() >= slots:
        return df
    return df.repartition(max(slots, splits), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return a
    DataFrame reading it, for a result that feeds several branches of a job.

    Later stages read only the columns they need of the written table, Spark
    knows its size, and a lost executor costs a re-read, not a recomputation."""
    folder = fresh_folder(df.sparkSession, "reused")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so the
    cluster must point it at storage every executor can reach.
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for this run."""
    path = f"{checkpoint_root(spark)}/lexiflow/{purpose}-{uuid.uuid4().hex}"
    _OWNED.add(path)
    return path


# Output folders this process created; only these may be replaced.
_OWNED: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_is_empty(spark: SparkSession, path: str) -> bool:
    """True when ``path`` does not exist or is an empty folder."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return True
    return fs.isDirectory(jpath) and len(fs.listStatus(jpath)) == 0


def claim_output(spark: SparkSession, path: str) -> str:
    """Return the save mode for writing to ``path``.

    A folder this process made may be replaced (``overwrite``). Any other
    folder must be absent or empty: the library never deletes data it did
    not write in the same run.
    """
    path = path.rstrip("/")
    if path in _OWNED:
        return "overwrite"
    if not path_is_empty(spark, path):
        raise FileExistsError(
            f"{path} holds data this run did not write; choose a new folder"
        )
    _OWNED.add(path)
    return "overwrite"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers of the session.

    Functions that run Python inside tasks (pandas UDFs, stateful streaming
    functions) call this first. Once per SparkContext the package is zipped
    into a fresh folder below ``spark.checkpoint.dir`` (shared storage,
    written through the Hadoop file system API) and added with
    ``addPyFile``, so executors on any machine load the same code as the
    driver.
    """
    import io
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or _configured_root(spark) is None:
        # No shared folder to ship from: executors use the installed package.
        return
    context_id = spark.sparkContext.applicationId
    if context_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{fresh_folder(spark, 'package')}/lexiflow.zip"
    fs, jpath = _fs_and_path(spark, target)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(fs.makeQualified(jpath).toString())
    _SHIPPED.add(context_id)
