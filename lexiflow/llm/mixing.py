"""Mixing sources to target weights as a subset-sum problem over text lengths.

A source's share of the mix is a number of words. Whole copies of the source
come first; what is left of the budget is filled from documents counted by
their exact length. A proportional part of each length is taken, and a bounded
knapsack over the lengths closes the gap. Which documents of a length are taken
depends on a seeded hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import numbered, stored
from lexiflow.llm.words import small_batches, text_bytes, word_bounds
from lexiflow.session import read_table, ship_package


def share_targets(sizes: list[int], weights: list[float], total: float, most_repeats: float = 2.0) -> list[float]:
    """Split ``total`` by weight. No target exceeds ``most_repeats`` times its
    source's size; the excess is shared again among the others."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in sorted(free))
        over = {i for i in free if left * weights[i] / weight > most_repeats * sizes[i]}
        if not over:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in sorted(over):
            targets[i] = float(most_repeats * sizes[i])
            left -= targets[i]
        free -= over
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to
    ``budget``, or stay so little below it that no other document fits.

    The bulk is taken in proportion, which keeps the mix of lengths. Dynamic
    programming over reachable sums, held as the bits of one integer, then
    brings the documents left over as close to the remaining words as they
    can come."""
    total = int((lengths * counts).sum())
    taken = np.zeros(len(lengths), np.int64)
    if total == 0 or budget <= 0:
        return taken
    if budget >= total:
        return counts.astype(np.int64)
    usable = lengths > 0
    # Leave some of every length to choose from, and a gap the program can close.
    bulk = max(0.0, budget / total - 0.01)
    taken[usable] = np.floor(counts[usable] * bulk).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    gap = 2 * int(lengths.max()) + 1
    for i in np.argsort(-lengths, kind="stable"):  # longest first, until the gap is small
        if left <= gap:
            break
        if usable[i]:
            more = min(int(counts[i] - taken[i]), (left - gap) // int(lengths[i]) + 1, left // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    steps: list[tuple[int, int, int]] = []
    sums, mask = 1, (1 << (left + 1)) - 1
    for i in np.flatnonzero(usable & (taken < counts) & (lengths <= left)):
        spare, size = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0 and not sums >> left & 1:  # pieces of 1, 2, 4, ... documents
            piece = min(size, spare)
            steps.append((int(i), piece, sums))
            sums |= sums << piece * int(lengths[i]) & mask
            spare, size = spare - piece, size * 2
    at = sums.bit_length() - 1
    for i, piece, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += piece
            at -= piece * int(lengths[i])
    return taken


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        starts, _ = word_bounds(data, offsets)
        sizes = np.diff(np.searchsorted(starts, offsets))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), batch.column("source"), pa.array(sizes, pa.int64())],
            ["doc_id", "row_key", "source", "size"],
        )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    epochs: float = 1.5,
    most_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often each document of ``docs`` enters the mix.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``epochs`` times all words; no source is repeated more than
    ``most_repeats`` times. Returns one row per input row: ``doc_id, row_key,
    size, source_size, target, copies``, where ``size`` counts the words of the
    text and ``row_key`` is the hash of id and text. A null or empty text has
    size 0 and no copies. Repeated rows are documents of their own. The same
    input and seed give the same mix. The list of sources is held by the
    driver; documents and lengths are not."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "source", "text")
    sized = stored(texts.mapInArrow(_sizes, "doc_id long, row_key long, source string, size long"), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], epochs * sum(sizes), most_repeats)
    plan = [
        (i, row["source"], row["size"], target, whole := int(target // row["size"]) if row["size"] else 0, round(target - whole * row["size"]))
        for i, (row, target) in enumerate(zip(sources, targets, strict=True))
    ]
    shares = spark.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, whole int, budget long"
    )
    known = F.broadcast(shares.withColumnRenamed("source", "_source"))
    order = ["source_no", "size", "draw", "row_key"]
    rows = numbered(
        sized.join(known, sized["source"].eqNullSafe(F.col("_source")))
        .select("doc_id", "row_key", "source_no", "size", F.xxhash64(F.lit(seed), "row_key").alias("draw")),
        *order,
    )
    rows = stored(rows.select("doc_id", "row_key", "source_no", "size", "row_no"), "drawn")

    budgets = {p[0]: p[5] for p in plan}

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        budget = budgets[int(lengths["source_no"].iloc[0])]
        return lengths.assign(extra=fill_budget(lengths["size"].to_numpy(), lengths["count"].to_numpy(), budget))

    lengths = rows.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("count"), F.min("row_no").alias("first"))
    chosen = lengths.groupBy("source_no").applyInPandas(choose, "source_no int, size long, count long, first long, extra long")
    chosen = stored(chosen.select("source_no", "size", "first", "extra"), "chosen")
    more = (F.col("row_no") - F.col("first") < F.col("extra")).cast("int")
    return (
        rows.join(chosen, ["source_no", "size"])
        .join(F.broadcast(shares.drop("source")), "source_no")
        .select("doc_id", "row_key", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0).alias("copies"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes
    it, with all its columns. Rows with equal id and text are one text to the
    mix, so one of them stands for all their copies."""
    copies = mix_sources(docs).groupBy("row_key").agg(F.sum("copies").cast("int").alias("_copies"))
    copies = stored(copies.where("_copies > 0").withColumnRenamed("row_key", "_row_key"), "copies")
    return (
        docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
        .dropDuplicates(["_row_key"])
        .join(copies, "_row_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*docs.columns)
    )


def document_mix(spark, data_dir: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each of them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
