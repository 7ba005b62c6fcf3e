"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than 1/HOT_SHARE_DIVISOR of all rows; there
# can be at most HOT_SHARE_DIVISOR hot keys, which bounds the broadcast.
HOT_SHARE_DIVISOR = 10_000


def semi_join_split_hot(big: DataFrame, key_stats: DataFrame, key: str, divisor: int = HOT_SHARE_DIVISOR) -> DataFrame:
    """Rows of ``big`` whose ``key`` is marked wanted, without sending a hot
    key's rows to a single task.

    ``key_stats`` holds one row per key: ``n`` (rows of ``big`` carrying the
    key) and ``wanted`` (boolean). Keys above ``1/divisor`` of all rows (at
    most ``divisor`` of them) are decided by a broadcast join, so their rows
    never move; every other key, each below that share, goes through an
    ordinary shuffle join.
    """
    from lexiflow.operators.combine import attach_totals
    from lexiflow.session import materialize

    total = key_stats.agg(F.sum("n").alias("_total"))
    flagged = materialize(
        attach_totals(key_stats, total).select(key, "wanted", (F.col("n") * divisor > F.col("_total")).alias("_hot"))
    )
    hot = flagged.where("_hot").select(key, F.col("wanted").alias("_hot_wanted"))
    tagged = big.join(F.broadcast(hot), key, "left")
    hot_rows = tagged.where(F.col("_hot_wanted")).drop("_hot_wanted")
    cold_wanted = flagged.where(~F.col("_hot") & F.col("wanted")).select(key)
    cold_rows = tagged.where(F.col("_hot_wanted").isNull()).drop("_hot_wanted").join(cold_wanted, key, "left_semi")
    return hot_rows.unionByName(cold_rows)


def lookup_split_hot(
    big: DataFrame, table: DataFrame, key: str, key_counts: DataFrame, divisor: int = HOT_SHARE_DIVISOR
) -> DataFrame:
    """``big`` left-joined with ``table`` (one row per key) on ``key``,
    without sending a hot key's rows to a single task.

    ``key_counts`` holds (key, n), the rows of ``big`` per key. The table rows
    of keys above ``1/divisor`` of all rows (at most ``divisor`` of them) are
    broadcast, so those rows of ``big`` never move; all other keys go through
    an ordinary shuffle join.
    """
    from lexiflow.operators.combine import attach_totals
    from lexiflow.session import materialize

    total = key_counts.agg(F.sum("n").alias("_total"))
    hot_keys = materialize(
        attach_totals(key_counts, total).where(F.col("n") * divisor > F.col("_total")).select(key)
    )
    hot_table = table.join(F.broadcast(hot_keys), key, "left_semi").withColumn("_is_hot", F.lit(True))
    value_cols = [c for c in table.columns if c != key]
    tagged = big.join(F.broadcast(hot_keys.withColumn("_hot", F.lit(True))), key, "left")
    hot_rows = tagged.where(F.col("_hot")).drop("_hot").join(F.broadcast(hot_table.drop("_is_hot")), key, "left")
    cold_table = table.join(hot_keys, key, "left_anti")
    cold_rows = tagged.where(F.col("_hot").isNull()).drop("_hot").join(cold_table, key, "left")
    return hot_rows.unionByName(cold_rows.select(*hot_rows.columns)).select(*big.columns, *value_cols)
