"""Stop lists: one entry per line, kept exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many distinct entries a stop list is applied with an anti-join
# instead of an in-memory set inside each expression.
MAX_INLINE_WORDS = 50_000


def stop_list_scan(stop_words: DataFrame) -> DataFrame:
    """One row per distinct entry: word, first_entry_no, n_entries and
    ``matchable`` (non-empty, only letters and apostrophes, already lower
    case), which tells whether the entry can ever equal a cleaned token."""
    matchable = (
        (F.col("word") != "")
        & F.col("word").rlike(r"^[\p{L}']+$")
        & (F.lower(F.col("word")) == F.col("word"))
    )
    return stop_words.groupBy("word").agg(
        F.min("entry_no").alias("first_entry_no"),
        F.count(F.lit(1)).alias("n_entries"),
    ).select("word", "first_entry_no", "n_entries", matchable.alias("matchable"))


def small_word_list(words: DataFrame, column: str = "word") -> list[str] | None:
    """The distinct entries as a Python list when there are at most
    :data:`MAX_INLINE_WORDS`, else ``None`` (use a join instead)."""
    rows = (
        words.select(F.col(column).alias("w")).distinct().limit(MAX_INLINE_WORDS + 1).collect()
    )
    if len(rows) > MAX_INLINE_WORDS:
        return None
    return [r.w for r in rows]


def read_stop_list(spark, path: str) -> DataFrame:
    """Read a stop list from text files, one entry per line, kept exactly as
    written (no trimming; a CR before LF is dropped by the line reader).
    Columns: word."""
    return spark.read.text(path).select(F.col("value").alias("word"))
