"""Evaluating classifier scores: accuracy, majority baseline, ROC area and
F1 at every threshold.

Ranking metrics need running totals in score order. A window ordered over a
whole run would put that run in one task, so :func:`running_totals` sorts the
rows of all runs into ranges of similar size, however they spread over runs,
and carries the totals of earlier ranges into later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import materialize


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (run_id, doc_id): the row with the greatest scored_at and
    n_scorings, the number of distinct scored_at values."""
    payload = F.struct("label", "score", "prediction", "scored_at")
    agg = scores.groupBy("run_id", "doc_id").agg(
        F.max_by(payload, F.col("scored_at")).alias("v"),
        F.count_distinct("scored_at").alias("n_scorings"),
    )
    return agg.select("run_id", "doc_id", "v.label", "v.score", "v.prediction", "v.scored_at", "n_scorings")


def accuracy_by_run(latest: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label, per run, over rows
    with both; runs without predictions have no row."""
    rows = latest.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), True)).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def majority_baseline(latest: DataFrame) -> DataFrame:
    """Per run: positive rate and the accuracy of always guessing the more
    frequent label (a tie guesses 0)."""
    rows = latest.where(F.col("label").isNotNull())
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("positive_rate"),
    )
    return agg.select(
        "run_id",
        "n_rows",
        "positive_rate",
        F.when(F.col("positive_rate") > 0.5, 1.0).otherwise(0.0).alias("majority_label"),
        F.greatest(F.col("positive_rate"), 1 - F.col("positive_rate")).alias("majority_accuracy"),
    )


def scored_rows(latest: DataFrame) -> DataFrame:
    """Rows usable for ranking metrics: a label and a score that is neither
    null nor NaN."""
    return latest.where(
        F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan(F.col("score"))
    )


def score_counts(rows: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per key and distinct score with positive and negative counts."""
    return rows.groupBy(*keys, "score").agg(
        F.count(F.when(F.col("label") == 1.0, True)).alias("pos"),
        F.count(F.when(F.col("label") == 0.0, True)).alias("neg"),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    descending: bool = False,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``cum_<value>``, the sum of ``value`` over rows of the same keys
    whose ``order`` is at or before this row's (ties included), and
    ``all_<value>``, the sum over all rows of the same keys.

    The rows are range-partitioned by keys and order together, so one large key
    spreads over many tasks. Only the totals of each key in each range, about
    as many rows as there are ranges and keys, are ordered by key. Without
    ``n_ranges`` Spark chooses the ranges by the size of the data.
    """
    keys, by = list(keys), -F.col(order) if descending else F.col(order)
    placed = df.withColumn("_at", by.cast("double"))
    bounds = [*keys, "_at"]
    placed = placed.repartitionByRange(n_ranges, *bounds) if n_ranges else placed.repartitionByRange(*bounds)
    placed = materialize(placed.withColumn("_range", F.spark_partition_id()))
    totals = placed.groupBy(*keys, "_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    of_key = Window.partitionBy(*keys)
    before = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *keys,
        "_range",
        *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(f"_sum_{v}").over(of_key).alias(f"all_{v}") for v in values],
    )
    within = Window.partitionBy(*keys, "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    sums = {f"cum_{v}": F.sum(v).over(within) + F.col(f"_before_{v}") for v in values}
    return placed.join(earlier, [*keys, "_range"]).withColumns(sums).drop("_at", "_range", *[f"_before_{v}" for v in values])


def roc_area(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Exact ROC area per key from per-score counts (see :func:`score_counts`):
    the share of (positive, negative) pairs where the positive scores higher,
    ties counting one half. 0 without positives, 1 without negatives.
    Columns: keys, n_rows, n_positive, roc_area (n_rows counts pos + neg)."""
    keys = list(keys)
    cum = running_totals(counts, keys, "score", ["neg"])
    # negatives strictly below this score: inclusive running count minus own
    area = cum.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("_a"),
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("_n"),
    )
    return area.select(
        *keys,
        (F.col("n_positive") + F.col("_n")).alias("n_rows"),
        "n_positive",
        F.when(F.col("n_positive") == 0, 0.0)
        .when(F.col("_n") == 0, 1.0)
        .otherwise(F.col("_a") / (F.col("n_positive") * F.col("_n")))
        .alias("roc_area"),
    )


def f1_by_threshold(counts: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """F1 at every distinct score t used as threshold (positive when
    score >= t): ``2TP / (TP + FP + P)``, 0 when that denominator is 0."""
    keys = list(keys)
    cum = running_totals(counts, keys, "score", ["pos", "neg"], descending=True)
    den = F.col("cum_pos") + F.col("cum_neg") + F.col("all_pos")
    return cum.select(
        *keys,
        F.col("score").alias("threshold"),
        F.when(den > 0, 2.0 * F.col("cum_pos") / den).otherwise(0.0).alias("f1"),
    )


def best_threshold(f1: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per key the threshold with the largest F1 (the highest threshold on
    ties) and the number of distinct thresholds."""
    agg = f1.groupBy(*keys).agg(
        F.max(F.struct("f1", "threshold")).alias("_b"), F.count(F.lit(1)).alias("n_thresholds")
    )
    return agg.select(*keys, "_b.threshold", "_b.f1", "n_thresholds")


def binned_roc_area(counts: DataFrame, keys: Sequence[str] = ("run_id",), max_points: int = 1000) -> DataFrame:
    """ROC area from a curve of at most ``max_points`` thresholds.

    Distinct scores are taken in descending order; when a key has more than
    ``max_points`` of them, consecutive groups of ``ceil(n / max_points)``
    scores are merged into one point. With at most ``max_points`` distinct
    scores the area is exact (ties counting one half).
    """
    keys = list(keys)
    ranked = running_totals(counts.withColumn("_one", F.lit(1)), keys, "score", ["_one"], descending=True)
    group = F.ceil(F.col("all__one") / F.lit(max_points))
    chunked = ranked.withColumn(
        "score", F.floor((F.col("cum__one") - 1) / group).cast("double")
    )
    merged = chunked.groupBy(*keys, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # Chunk numbers grow as scores fall, so negate them to keep the order.
    merged = merged.withColumn("score", -F.col("score"))
    return roc_area(merged, keys).select(*keys, "n_rows", F.col("roc_area").alias("roc_area_estimate"))


def roc_area_differences(scored: DataFrame) -> DataFrame:
    """Whether two runs rank the reviews that both scored differently by more
    than chance, for every two runs with two such reviews of each label.

    A review's place in a run is the share of reviews of the other label that
    the run ranks on the right side of it, ties counting half. The mean place is
    the ROC area, and the spread of a review's places between both runs gives
    the standard error of the difference of their areas."""
    rows = scored.select("run_id", "doc_id", "label", "score").where(F.col("label").isin(0.0, 1.0))
    other = rows.select(F.col("run_id").alias("run_b"), "doc_id", "label", F.col("score").alias("score_b"))
    both = rows.join(other, ["doc_id", "label"]).where(F.col("run_id") < F.col("run_b"))
    side = lambda name, score: F.struct(F.lit(name).alias("side"), F.col(score).alias("score"))
    both = materialize(
        both.select(F.col("run_id").alias("run_a"), "run_b", "doc_id", "label", F.inline(F.array(side("a", "score"), side("b", "score_b"))))
    )
    keys = ["run_a", "run_b", "side"]
    cum = running_totals(score_counts(both, keys), keys, "score", ["pos", "neg"])
    places = cum.select(
        *keys,
        "score",
        ((F.col("cum_neg") - F.col("neg") / 2) / F.col("all_neg")).alias("below"),
        ((F.col("all_pos") - F.col("cum_pos") + F.col("pos") / 2) / F.col("all_pos")).alias("above"),
    ).where(F.col("all_pos") > 1).where(F.col("all_neg") > 1)
    place = F.when(F.col("label") == 1.0, F.col("below")).otherwise(F.col("above"))
    of = lambda name: F.sum(F.when(F.col("side") == name, F.col("place")))
    reviews = both.join(places, [*keys, "score"]).withColumn("place", place)
    reviews = reviews.groupBy("run_a", "run_b", "doc_id", "label").agg(of("a").alias("a"), of("b").alias("b"))
    positive, gap = F.col("label") == 1.0, F.col("a") - F.col("b")
    n = lambda of_label: F.count(F.when(of_label, True))
    spread = lambda of_label: F.var_samp(F.when(of_label, gap)) / n(of_label)
    found = reviews.groupBy("run_a", "run_b").agg(
        n(positive).alias("n_positive"),
        n(~positive).alias("n_negative"),
        F.avg(F.when(positive, F.col("a"))).alias("roc_area_a"),
        F.avg(F.when(positive, F.col("b"))).alias("roc_area_b"),
        F.sqrt(spread(positive) + spread(~positive)).alias("standard_error"),
    )
    clearly = F.abs(F.col("roc_area_a") - F.col("roc_area_b")) > 1.96 * F.col("standard_error")
    return found.withColumn("clearly_different", clearly)


def errors_by_rating(latest: DataFrame, files: DataFrame) -> DataFrame:
    """Error rate of each run per star rating, which the review's file name
    ``<number>_<rating>.txt`` gives; null where it gives none.

    ``files`` holds ``doc_id, path``, one row for each file."""
    star = F.regexp_extract(F.col("path"), r"(?:^|/)[0-9]+_([1-9]|10)\.txt\z", 1)
    ratings = files.select("doc_id", F.when(star != "", star.cast("int")).alias("rating"))
    rows = latest.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return (
        rows.join(ratings, "doc_id", "left")
        .groupBy("run_id", "rating")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count(F.when(F.col("prediction") != F.col("label"), True)).alias("n_wrong"))
        .withColumn("error_rate", F.col("n_wrong") / F.col("n_scored"))
    )


def accuracy_of(label: Column, prediction: Column) -> Column:
    """Share of rows where ``prediction`` equals ``label`` (aggregate)."""
    return F.avg((prediction == label).cast("double"))
