"""From raw documents to token files: the stages of a training corpus, in order.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. Its result is
written to the shared folder before the next stage reads it, so a lost executor
costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.decontamination import without_benchmark_passages
from lexiflow.llm.mixing import mixed_documents
from lexiflow.llm.near_duplicates import without_near_duplicates
from lexiflow.llm.storage import stored
from lexiflow.llm.token_files import tokenized
from lexiflow.llm.toxicity import without_toxic
from lexiflow.session import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from ``labels``, rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return without_toxic(docs, labels)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to compressed files; return what the files hold for each document."""
    return tokenized(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
