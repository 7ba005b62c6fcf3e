"""Near-duplicate documents: b-bit MinHash signatures joined by Hamming distance.

Signatures hold ``POSITIONS`` minima of 16 bits each. Two documents with a
Jaccard similarity of s differ in about (1 - s) of them. The first
``INDEXED`` positions are cut into ``CHUNKS`` chunks. If two signatures differ
in fewer than 2 * CHUNKS of those positions, some chunk has one error at most
(pigeonhole), so they share one of the keys made of a chunk without one of its
positions. The join on these keys therefore finds every pair below that
distance. At a similarity of 0.85 a pair lies above it about once in 10,000
times, and less often at higher similarities.

What the join finds is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.llm.graph import connected_components
from lexiflow.llm.groups import SETS, confirmed_links, in_block_pairs, spanning_links, whole_groups
from lexiflow.llm.storage import stored, with_known_keys
from lexiflow.llm.words import distinct_per_text, mix, shingles, small_batches, word_hashes
from lexiflow.operators.skew import lookup_split_hot
from lexiflow.session import read_table, ship_package

POSITIONS, INDEXED, CHUNKS = 128, 64, 11
_FACTORS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts)
    return distinct_per_text(*shingles(words, offsets, width))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit minima for each non-empty set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), POSITIONS), np.uint16)
    for i in range(POSITIONS if len(starts) else 0):
        out[:, i] = mix(np.minimum.reduceat(values * _FACTORS[i], starts)) >> np.uint64(48)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """``INDEXED`` keys a signature: each chunk without one of its positions."""
    bounds = np.linspace(0, INDEXED, CHUNKS + 1).astype(int)
    out = np.empty((len(signature), INDEXED), np.uint64)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        for left_out in range(first, last):
            key = np.full(len(signature), left_out + 1, np.uint64)
            for i in range(first, last):
                if i != left_out:
                    key = mix(key * _STEP + signature[:, i])
            out[:, left_out] = key
    return out


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values, offsets = shingle_sets(batch.column("text"), width)
            sizes = np.diff(offsets)
            full = sizes > 0
            signature = np.zeros((len(sizes), POSITIONS), np.uint16)
            signature[full] = signatures(values, offsets)
            node = np.zeros(len(sizes), np.uint64)
            if full.any():
                sums = np.add.reduceat(mix(values), offsets[:-1][full])
                node[full] = mix(sums + sizes[full].astype(np.uint64) * _STEP)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(node.view(np.int64), mask=~full),
                    _binary(signature),
                ],
                ["doc_id", "row_key", "n_shingles", "node", "signature"],
            )

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    step = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * step
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Signatures of a binary column as a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = values.buffers()
    first = np.frombuffer(offsets, np.int32)[values.offset]
    size = len(values) * POSITIONS
    return np.frombuffer(data, np.uint16, size, first).reshape(len(values), POSITIONS)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index_keys(_rows(batch.column("signature")))
        nodes = np.repeat(batch.column("node").to_numpy(), INDEXED)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(nodes)], ["key", "node"])


def _alike(share: float, threshold: float):
    """Links among the signatures of each key that agree in ``share`` of
    their positions and whose set sizes allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["key", "_i", "_j"]):
            signature, node = _rows(table.column("signature")), table.column("node").to_numpy()
            size = table.column("n_shingles").to_numpy()
            need = share * POSITIONS

            def close(a, b, signature=signature, size=size, need=need):
                near = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]) - 1e-9
                return near & ((signature[a] == signature[b]).sum(axis=-1) >= need)

            counts = np.diff(bounds)
            two = bounds[:-1][counts == 2]
            two = two[close(two, two + 1)] if len(two) else two
            a, b = [node[two]], [node[two + 1]] if len(two) else [node[two]]
            for first, n in zip(bounds[:-1][counts > 2], counts[counts > 2], strict=True):
                for x, y in spanning_links(n, lambda x, others, first=first: close(first + x, first + others)):
                    a.append(node[first + x])
                    b.append(node[first + y])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values, offsets = shingle_sets(batch.column("text"), width)
            packed = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("family"), batch.column("members"), pa.array(packed, pa.binary())],
                ["node", "family", "members", "shingles"],
            )

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id, n_shingles, component_id, kept, row_key,
    group_no``, where ``component_id`` is the smallest ``doc_id`` of the group,
    ``kept`` is true for that document, ``row_key`` is the hash of id and text
    and ``group_no`` names the group (null for a text without words). A text with fewer than ``width`` words is one
    shingle; a null text or one without words has none and forms its own
    group. Repeated rows fall into one group. A null ``doc_id`` never names a
    group with other members and is kept if it stands alone.

    Equal shingle sets are one node from the start, so exact copies cost one
    row each. Nodes that share index keys and have close signatures form
    families; inside a family all pairs are checked on the full sets, in
    blocks, so that no group lands in one task and no pair is left out."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    schema = "doc_id long, row_key long, n_shingles long, node long, signature binary"
    sketches = stored(texts.mapInArrow(_sketch(width), schema), "signatures")
    nodes = stored(
        sketches.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
            F.count(F.lit(1)).alias("copies"),
        ),
        "nodes",
    )
    by_key = Window.partitionBy("key")
    keyed = (
        nodes.select("node", "signature")
        .mapInArrow(_keys, "key long, node long")
        .withColumn("shared", F.count(F.lit(1)).over(by_key))
        .where("shared > 1")
    )
    keyed = stored(keyed, "keys").join(nodes.drop("first_id", "row_key", "copies"), "node")
    # Four standard deviations of the share of equal positions below the threshold.
    share = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / POSITIONS) ** 0.5
    alike = in_block_pairs(keyed, "key", "node", "shared", 4000).mapInArrow(_alike(share, percent / 100), "a long, b long")

    def sets_of(families: DataFrame) -> DataFrame:
        # One text stands for each node, found again by the hash of its id and text.
        known = stored(families.join(nodes.select("node", "row_key"), "node"), "members")
        full = with_known_keys(texts.select("row_key", "text"), known, "row_key").join(known, "row_key").select("node", "family", "members", "text")
        return full.mapInArrow(_sets(width), SETS)

    links = confirmed_links(alike, sets_of, percent)
    groups = stored(connected_components(links).join(nodes.select("node", "first_id"), "node"), "groups")
    least = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "groups")
    linked = groups.join(least, "component").select("node", "component", "component_id")
    labelled = stored(
        nodes.select("node", "first_id")
        .join(linked, "node", "left")
        .select("node", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("component", "node").alias("group_no")),
        "labelled",
    )
    # A text with very many copies, or none at all, must not fill one task.
    rows = sketches.select("doc_id", "row_key", "n_shingles", "node")
    copies = nodes.select("node", F.col("copies").alias("n"))
    grouped = lookup_split_hot(rows.where("node is not null"), labelled, "node", copies)
    return (
        grouped.unionByName(rows.where("node is null"), allowMissingColumns=True)
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            "row_key",
            "group_no",
        )
    )


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest ``doc_id``; all columns are kept. Texts without words
    are not duplicates of each other. Of repeated rows one stays."""
    found = near_duplicates(docs, percent, width)
    first = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = found.where("group_no is not null").groupBy("group_no").agg(first.alias("_row_key")).select("_row_key")
    kept = stored(kept.union(found.where("group_no is null").select("row_key").distinct()), "kept")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "_row_key").dropDuplicates(["_row_key"]).select(*docs.columns)
