"""Text features in long form: one row per (document, bucket).

Long form keeps a sparse matrix as an ordinary table, so IDF fitting is an
aggregation, weighting is a join with a table bounded by the bucket count,
and everything can be queried in SQL. MLlib trainers get the same values as
vectors from :func:`lexiflow.operators.linear.hashed_tfidf_vectors`.

The split is a seeded hash of a key, so a row's side never depends on how
the input is partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket table (one row per bucket) is broadcast when the bucket count is
# at most this; beyond it the join is left to the planner.
MAX_BROADCAST_BUCKETS = 1 << 21


def _bounded(table: DataFrame, width: int) -> DataFrame:
    return F.broadcast(table) if width <= MAX_BROADCAST_BUCKETS else table


def hashed_counts(
    df: DataFrame,
    tokens: Column,
    width: int,
    keep: Sequence[str],
    variant: str = "murmur3",
) -> DataFrame:
    """Term counts of each row: ``keep`` columns and ``counts``, an array of
    (bucket, tf) that is empty for a row without tokens.

    ``variant`` names the bucket of a term: ``murmur3`` is that of
    ``ml.feature.HashingTF``, ``spark`` is ``pmod(hash(term), width)``. This is
    a narrow transformation that stays in the JVM.
    """
    if width < 1:
        raise ValueError("width must be positive")
    words = F.coalesce(tokens, F.array().cast("array<string>"))
    if variant == "murmur3":
        staged = df.select(*keep, words.alias("_tokens"))
        vectors = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=width).transform(staged)
        counted = vectors.select(*keep, F.unwrap_udt("_tf").alias("_v"))
        pairs = F.arrays_zip(F.col("_v.indices").alias("bucket"), F.col("_v.values").cast("array<bigint>").alias("tf"))
    elif variant == "spark":
        # Equal buckets stand side by side once sorted; each run of them is one count.
        hashed = F.array_sort(F.transform(words, lambda t: F.pmod(F.hash(t), F.lit(width))))
        staged = df.select(*keep, hashed.alias("_b"))
        places = F.sequence(F.lit(0), F.size("_b"))
        is_start = lambda i: (i == 0) | (i == F.size("_b")) | (F.get("_b", i) != F.get("_b", i - 1))
        counted = staged.select("*", F.filter(places, is_start).alias("_s"))
        runs = F.slice("_s", 1, F.size("_s") - 1)
        pairs = F.transform(
            runs,
            lambda start, i: F.struct(
                F.get("_b", start).alias("bucket"), (F.get("_s", i + 1) - start).cast("bigint").alias("tf")
            ),
        )
    else:
        raise ValueError(f"unknown hash variant {variant!r}")
    return counted.select(*keep, pairs.alias("counts"))


def hashed_term_frequency(
    df: DataFrame,
    tokens: Column,
    width: int,
    keep: Sequence[str],
    variant: str = "murmur3",
) -> DataFrame:
    """The term counts of :func:`hashed_counts` in long form: ``keep`` columns,
    bucket, tf. Rows without tokens produce no output rows."""
    return hashed_counts(df, tokens, width, keep, variant).select(*keep, F.inline("counts"))


def fit_idf(long_tf: DataFrame, documents: DataFrame) -> DataFrame:
    """Inverse document frequency per bucket: bucket, df and
    ``idf = ln((N + 1) / (df + 1))``, where N counts every row of
    ``documents`` (including those without tokens) in the same plan.

    One aggregation by bucket; at most one row per bucket, and buckets that
    no document holds have no row.
    """
    from lexiflow.operators.combine import attach_totals

    df_table = long_tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    n = documents.agg(F.count(F.lit(1)).alias("_n"))
    return attach_totals(df_table, n).select(
        "bucket", "df", F.log((F.col("_n") + 1) / (F.col("df") + 1)).alias("idf")
    )


def apply_idf(long_tf: DataFrame, idf: DataFrame, width: int, missing_idf: Column | None = None) -> DataFrame:
    """Add ``weight = tf * idf`` by joining the bucket table (at most
    ``width`` rows, broadcast when small enough). Buckets absent from the
    IDF table get ``missing_idf`` (default: drop nothing, weight null)."""
    joined = long_tf.join(_bounded(idf.select("bucket", "idf"), width), "bucket", "left")
    idf_col = F.col("idf") if missing_idf is None else F.coalesce(F.col("idf"), missing_idf)
    return joined.withColumn("weight", F.col("tf") * idf_col).drop("idf")


def l2_normalise(long_weights: DataFrame, key: str, weight_col: str = "weight") -> DataFrame:
    """Divide each row's weight by the Euclidean norm of its document's
    weights (a zero vector stays zero) and add that ``norm``.

    One shuffle by document; a document's rows are bounded by the bucket
    count, so no partition can be skewed by a hot key.
    """
    norm = F.sqrt(F.sum(F.col(weight_col) * F.col(weight_col)).over(Window.partitionBy(key)))
    return long_weights.withColumn("norm", norm).withColumn(
        weight_col, F.when(F.col("norm") > 0, F.col(weight_col) / F.col("norm")).otherwise(F.lit(0.0))
    )


def split_unit(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of ``md5('<seed>:<key>')``.

    Deterministic per key and seed; independent of partitioning and order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))


def split_part(key: Column, weights: Sequence[float], seed: int = 42) -> Column:
    """Index of the part a key falls in, for non-negative ``weights`` scaled
    to sum 1."""
    if not weights or any(w < 0 for w in weights):
        raise ValueError("weights must be non-empty and non-negative")
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must not all be zero")
    u = split_unit(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return part.cast("int")


def train_test(key: Column, train_share: float, seed: int = 42) -> Column:
    """``'train'`` or ``'test'`` per key, ``train_share`` going to train."""
    return F.when(split_part(key, [train_share, 1 - train_share], seed) == 0, F.lit("train")).otherwise(
        F.lit("test")
    )
