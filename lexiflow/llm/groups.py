"""Comparing the members of groups inside tasks, whatever a group's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.graph import connected_components
from lexiflow.llm.storage import stored

SETS = "node long, family long, members long, shingles binary"


def in_block_pairs(df: DataFrame, group: str, member: str, count: str, most: int) -> DataFrame:
    """Deal groups of more than ``most`` rows out in blocks.

    Adds ``_i`` and ``_j``. A smaller group is one set of rows (0, 0). The
    members of a larger one fall into blocks of about ``most / 2``, and each
    pair of blocks meets in one set (i, j), so that all pairs of members meet
    while no task holds the group."""
    blocks = F.when(F.col(count) > most, F.ceil(2.2 * F.col(count) / most)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda x: x != F.col("_own"))
    )
    return (
        df.withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("_i", F.least("_own", "_other"))
        .withColumn("_j", F.greatest("_own", "_other"))
        .drop("_blocks", "_own", "_other")
        .repartition(group, "_i", "_j")
        .sortWithinPartitions(group, "_i", "_j", member)
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, tables of whole groups and the bounds
    of the groups in them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts = _changes(batch, keys)
        if rest and all(rest[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in keys):
            starts = starts[1:]
        if len(starts) == 0:
            rest.append(batch)
            continue
        done = pa.Table.from_batches([*rest, batch.slice(0, starts[-1])])
        rest = [batch.slice(starts[-1])]
        if done.num_rows:
            yield _bounded(done, keys)
    if rest:
        yield _bounded(pa.Table.from_batches(rest), keys)


def _changes(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, bool)
    new[0] = True
    for k in keys:
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _bounded(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    return table, np.append(_changes(table, keys), table.num_rows)


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the members 0 to n - 1 exactly as all similar pairs do.

    ``similar(x, others)`` says which of the others are similar to x. A search
    from each member looks only at members not reached yet, so copies of one
    text cost one comparison each, and at most n - 1 links come out."""
    left, found = np.arange(n), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            hit = similar(x, left)
            reached = left[hit]
            if len(reached):
                found.append((np.full(len(reached), x), reached))
                queue.extend(reached)
                left = left[~hit]
    return found


def _confirmed(percent: int):
    """Links among the members of each family whose full shingle sets share
    ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["family", "_i", "_j"]):
            node, a, b = table.column("node").to_numpy(), [], []
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                packed = table.column("shingles").slice(first, last - first).to_pylist()
                sets = [np.frombuffer(x, np.uint64) for x in packed]
                sizes = np.array([len(x) for x in sets])
                distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
                starts, marked = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(len(distinct), bool)

                def similar(x, others, sizes=sizes, ids=ids, starts=starts, marked=marked):
                    own = ids[starts[x] : starts[x + 1]]
                    marked[own] = True
                    shared = np.add.reduceat(marked[ids], starts[:-1], dtype=np.int64)[others]
                    marked[own] = False
                    return 100 * shared >= percent * (sizes[x] + sizes[others] - shared)

                for x, y in spanning_links(len(sets), similar):
                    a.append(node[first + x])
                    b.append(node[first + y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def confirmed_links(candidates: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links between nodes whose sets share ``percent`` of their union.

    Candidates (``a, b``) that hang together form families. ``sets_of`` takes
    ``node, family, members`` and adds the node's sorted 64-bit ``shingles``.
    Inside a family all pairs of sets are compared, in blocks; the links
    returned connect exactly what all similar pairs would."""
    families = connected_components(candidates)
    members = stored(families.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "families")
    families = families.join(members, "component").withColumnRenamed("component", "family")
    return in_block_pairs(sets_of(families), "family", "node", "members", 280).mapInArrow(_confirmed(percent), "a long, b long")
