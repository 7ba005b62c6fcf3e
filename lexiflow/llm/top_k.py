"""Exact top-k inner products by no-random-access aggregation over sorted lists.

Each component of the vectors is a list sorted by value. A query reads the
lists of its positive weights from the top and of its negative weights from the
bottom, all to the same depth. What it has read bounds every vector's score
from below and above. Once few vectors can still reach the k-th best lower
bound, reading stops, and their scores are resolved. Blocks of queries meet
blocks of vectors, so lists fit into memory at any table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.llm.storage import numbered, stored
from lexiflow.session import read_table, ship_package

DEPTHS = (0.25, 0.5)
SHELF_BLOCKS = 16


def aggregate(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of all that may be among a query's k best.

    ``own`` marks pairs that do not count. Rows are integers held as doubles,
    so sums are exact."""
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    low, high = lists[0], lists[-1]
    open_pairs = ~own
    if len(vectors) > k:
        for depth in DEPTHS:
            read = int(depth * len(vectors))
            top, bottom = lists[len(vectors) - 1 - read], lists[read]
            least = plus @ np.where(vectors >= top, vectors, low).T + minus @ np.where(vectors <= bottom, vectors, high).T
            least[own] = -np.inf
            bar = np.partition(least, len(vectors) - k, axis=1)[:, len(vectors) - k, None]
            most = plus @ np.maximum(vectors, top).T + minus @ np.minimum(vectors, bottom).T
            open_pairs &= most >= bar
            if open_pairs.mean() < 0.02:
                break
    if open_pairs.mean() < 0.02:
        query, vector = np.nonzero(open_pairs)
        return query, vector, np.einsum("ij,ij->i", queries[query], vectors[vector])
    scores = np.where(open_pairs, queries @ vectors.T, -np.inf)
    bar = np.partition(scores, max(0, len(vectors) - k), axis=1)[:, max(0, len(vectors) - k), None]
    query, vector = np.nonzero((scores >= bar) & open_pairs)
    return query, vector, scores[query, vector]


def _pack(width: int, rows: int):
    """Rows of vectors as blocks: their ids and one matrix of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                column = part.column("vector")
                sizes = column.value_lengths().to_numpy()
                matrix = np.zeros((part.num_rows, width), np.float64)
                matrix[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
                ids = part.column("vec_id").to_numpy().astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([ids], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], ["ids", "matrix"])

    return run


def _search(width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, ids = (np.frombuffer(batch.column(c)[row].as_buffer(), "<i8") for c in ("query_ids", "ids"))
                queries, vectors = (np.frombuffer(batch.column(c)[row].as_buffer()).reshape(-1, width) for c in ("queries", "matrix"))
                query, vector, score = aggregate(queries, vectors, query_ids[:, None] == ids[None, :], k)
                order = np.lexsort((ids[vector], -score, query))
                query, vector, score = query[order], vector[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                columns = [query_ids[query[best]], ids[vector[best]], score[best].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, query_rows: int = 1024, vector_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers;
    shorter vectors count as padded with zeros. A query never meets rows with
    its own ``vec_id``. Returns ``query_id, rank, vec_id, score`` with ranks
    from 1 and ties in order of ``vec_id``. Fewer than ``k`` rows come out
    where fewer vectors exist, none for an empty table. Rows with a null id or
    vector take no part; repeated rows are results of their own."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = "vec_id is not null and vector is not null"
    width = max(t.where(usable).agg(F.max(F.size("vector"))).first()[0] or 1 for t in (vectors, queries))
    packed = "ids binary, matrix binary"
    blocks = numbered(vectors.where(usable).select("vec_id", "vector").mapInArrow(_pack(width, vector_rows), packed), name="block")
    asked = stored(queries.where(usable).select("vec_id", "vector").mapInArrow(_pack(width, query_rows), packed), "queries")
    blocks = stored(blocks, "vectors")
    # Blocks of vectors share shelves, and each shelf gets all queries once. Both
    # sides are shuffled: a copy for every task would pass through the driver.
    n, tasks = blocks.count(), 4 * spark.sparkContext.defaultParallelism
    shelves = max(1, math.ceil(n / SHELF_BLOCKS), min(n, tasks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long")))
    sent = asked.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), every.alias("shelf"))
    placed = blocks.select("ids", "matrix", (F.col("block") % shelves).alias("shelf"))
    found = sent.hint("merge").join(placed, "shelf").select("query_ids", "queries", "ids", "matrix")
    found = found.mapInArrow(_search(width, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 5 best matches in all ``embeddings`` for each vector whose id is
    divisible by 50, on components scaled by 256 and rounded down. Vectors with
    a null, infinite or undefined component take no part."""
    x = lambda c: c.cast("double")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(x(c)) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(x(c) * 256)).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
