"""Intermediate tables on shared storage, and row numbers over ordered tables."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.session import fresh_folder


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    A cluster must name storage there that all machines reach. Where the
    setting is missing, as in a local session, a temporary folder takes its
    place."""
    context = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lexiflow-"))
    return fresh_folder(spark, purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there.

    Whatever reads the result later starts from the written table, so a lost
    executor never causes the work before it to run again."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_known_keys(rows: DataFrame, known: DataFrame, key: str, most_bits: int = 1 << 28) -> DataFrame:
    """``rows`` without most of those whose hash ``key`` is not in ``known``.

    Used before a join that needs few of many long rows, so that the others are
    not shuffled. A task holds one bit for each place that a key can take, 32
    MB at most; keys that share a place with a known one stay, and the join
    drops them."""
    bits = 1 << min(max((32 * known.count()).bit_length(), 10), most_bits.bit_length() - 1)
    place = F.col(key).bitwiseAND(F.lit(bits - 1))
    found = known.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int({0} & 63))".format(key))).alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(key).to_numpy() & (bits - 1)
            yield batch.filter(pa.array((shared.value[place >> 6] >> (place & 63) & 1).astype(bool)))

    return rows.mapInArrow(run, rows.schema)


def most_frequent(rows: DataFrame, count: str, most: int) -> pa.Table:
    """The rows with the greatest ``count``, ``most`` at most, for use in every task.

    All rows from some count on come along, so a key that holds a large share
    of everything is always among them; a join can serve the others."""
    level = F.floor(4 * F.log2(count))
    sizes = rows.where(F.col(count) > 0).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    least, held = None, 0
    for row in sizes:  # some hundred levels
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return rows.where(F.col(count) > 0).where(level >= F.lit(least)).toArrow()


def numbered(df: DataFrame, *order: str, name: str = "row_no") -> DataFrame:
    """Add the 0-based position of each row in the order of ``order``.

    Rows are range-partitioned and sorted, so no task sees more than its
    range; only one count per partition is gathered to place the ranges."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    local = F.monotonically_increasing_id()
    placed = stored(ranged.withColumn("_local", local), "numbered")
    part = F.shiftright("_local", 33)
    counts = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = {}, 0
    for row in counts:
        starts[row["part"]] = total
        total += row["count"]
    frame = df.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "_part int, _start long")
    return (
        placed.withColumn("_part", part.cast("int"))
        .join(F.broadcast(frame), "_part")
        .withColumn(name, F.col("_start") + F.col("_local").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_local")
    )
