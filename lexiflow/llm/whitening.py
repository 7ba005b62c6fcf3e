"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on an integer grid, so their sums and second moments are exact
and do not depend on how Spark splits the rows. Only these sums, whose size the
dimension bounds, reach the driver. There the covariance is solved in single
precision and its eigenvectors are corrected in extended precision by matrix
products alone, until they are exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.storage import stored
from lexiflow.session import read_table, ship_package

GRID = 64
SHIFT = 1_000_000
_ROWS = 2048
_LARGEST = float(1 << 50)


def refined(a: np.ndarray, x: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors ``x`` of the symmetric matrix ``a``.

    Each pass measures in extended precision how far ``x`` is from
    orthonormal and ``x' a x`` from diagonal, and corrects both, which squares
    the error. Eigenvalues too close for such a correction form clusters; each
    cluster is solved by itself, shifted by its mean so that small differences
    keep their digits. Returns eigenvalues and eigenvectors."""
    a, x = a.astype(np.longdouble), x.astype(np.longdouble)
    one, norm = np.eye(len(a), dtype=np.longdouble), float(np.linalg.norm(a.astype(float), 2))
    size = lambda m: float(np.linalg.norm(m.astype(float), 2))
    values = np.diag(a)
    for _ in range(rounds):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        near = max(2 * (size(off) + norm * size(r)), 1e-15 * norm)
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= near
        e = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = x + x @ e
        if (close & (np.abs(off) > 1e-17 * norm)).any():
            x = _solve_clusters(a, x, values, near)
        elif np.abs(e).max() < 1e-10:  # its square is what is left
            break
    for _ in range(2):
        x = x + x @ (one - x.T @ x) / 2
    return values, x


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    order = np.argsort(values)
    x = x.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(cluster) > 1:
            basis = x[:, cluster]
            small = basis.T @ a @ basis - values[cluster].mean() * (basis.T @ basis)
            _, turn = np.linalg.eigh(((small + small.T) / 2).astype(float))
            x[:, cluster] = basis @ turn.astype(np.longdouble)
    return x


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, to double precision."""
    scale = np.abs(covariance).max() or 1.0
    _, start = np.linalg.eigh((covariance / scale).astype(np.float32))
    values, vectors = refined(covariance / scale, start)
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    return (values[order] * scale).astype(float), vectors.astype(float)


@dataclass
class Whitening:
    """``x`` becomes ``(x - centre - rest) @ weights``: ``centre`` is the mean
    rounded to the grid and ``rest`` what rounding left."""

    n: int
    centre: np.ndarray
    sums: np.ndarray  # of x - centre, exact
    weights: np.ndarray
    explained: np.ndarray

    def components(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre).astype(float) - self.sums / self.n) @ self.weights

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of squares of ``n * x - sum of all x``; null beyond 64 bits."""
        apart = x - self.centre
        fits = ((self.n * apart.astype(float) - self.sums) ** 2).sum(1) < 9e18
        exact = self.n * apart[fits] - self.sums
        out = np.zeros(len(x), np.int64)
        out[fits] = (exact * exact).sum(1)
        return pa.array(out, mask=~fits)


def _grid(vectors: pa.Array, d: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
    return np.floor(GRID * rows).astype(np.int64) + SHIFT


def summed(rows: DataFrame, d: int, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all vectors of ``measure(block of grid vectors)``.

    Every task adds up its own rows; a second step adds the tasks' sums in
    groups, so the driver receives few arrays however many tasks there are."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                found = measure(_grid(batch.column("vector").slice(first, _ROWS), d))
                total = found if total is None else total + found
        if total is not None:
            group = TaskContext.get().partitionId() % 16
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slot", "sums"])

    kind = measure(np.zeros((0, d), np.int64)).dtype

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column("sums"):
                found = np.frombuffer(packed.as_buffer(), kind)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("vector").mapInArrow(partial, "slot int, sums binary").repartition(16, "slot")
    total = np.zeros(shape, kind)
    for row in parts.select("sums").mapInArrow(merged, "sums binary").collect():  # 16 rows at most
        total = total + np.frombuffer(row["sums"], kind).reshape(shape)
    return total


def usable_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` has only finite entries, and their dimension.

    Entries beyond 2^50 count as not finite. Where lengths differ, vectors of
    the most frequent length stay (the greater one of two equally frequent)."""
    value = lambda x: x.cast("double")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) * GRID < _LARGEST))
    kept = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    sizes = kept.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    d = sizes[0]["d"] if sizes else 0
    return kept.where(F.size("vector") == d), d


def fit(rows: DataFrame, d: int, most: int = 32) -> Whitening:
    """Fit on all ``rows``; keep the first ``most`` components of the greatest variance.

    Directions without variance, such as those beyond the number of rows,
    can't be scaled to unit variance and are left out."""
    first = lambda x: np.append(x.sum(0), len(x))
    totals = summed(rows, d, first, (d + 1,))
    n = int(totals[-1])
    centre = np.array([round(int(s) / n) for s in totals[:-1]])
    sums = totals[:-1] - n * centre
    moments = summed(rows, d, lambda x: (x - centre).astype(float).T @ (x - centre).astype(float), (d, d))
    covariance = moments / n - np.outer(sums / n, sums / n)
    values, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(values[:most] > 1e-10 * max(values[0], 1e-300))
    return Whitening(n, centre, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def identity_error(rows: DataFrame, d: int, model: Whitening) -> float:
    """How far the covariance of all whitened rows is from the identity."""
    k = model.weights.shape[1]

    def products(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([model.components(x), np.ones(len(x))])
        return z.T @ z

    total = summed(rows, d, products, (k + 1, k + 1)) / model.n
    covariance = total[:k, :k] - np.outer(total[k, :k], total[k, :k])
    return float(np.abs(covariance - np.eye(k)).max()) if k else 0.0


def whitened(rows: DataFrame, most: int = 32) -> DataFrame:
    """Whiten ``rows`` (``vec_id``, ``vector``): one row per vector and component.

    ``component`` counts from 1 by falling variance. ``deviation`` is the exact
    squared distance from the mean on the grid, times the square of the number
    of vectors ``n``. ``explained`` is the component's share of the variance
    and ``identity_error`` how far the result's covariance is from the
    identity. Vectors that are null or hold null or non-finite entries take no
    part; repeated rows count as often as they occur; null ids are carried.
    No usable vectors, or none that differ, give no rows."""
    ship_package(rows.sparkSession)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    kept, d = usable_vectors(stored(rows.select("vec_id", "vector"), "vectors"))
    if d == 0:
        return rows.sparkSession.createDataFrame([], schema)
    model = fit(kept, d, most)
    error = identity_error(kept, d, model)
    k = model.weights.shape[1]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                x = _grid(part.column("vector"), d)
                row = pa.array(np.repeat(np.arange(len(x)), k))
                columns = [
                    part.column("vec_id").take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), model.n)),
                    model.deviations(x).take(row),
                    pa.array(model.components(x).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(row), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return kept.mapInArrow(run, schema)


def embedding_components(spark, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all usable ``embeddings``."""
    return whitened(read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector"))
