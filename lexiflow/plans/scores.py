"""Jobs over the classifier score log ``review_scores``: one current score
per run and review, then accuracy, majority baseline, ROC area and F1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import evaluation as ev
from lexiflow.session import materialize, read_table
from lexiflow.sources.review_tree import current_versions


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_scores(read_table(spark, data_dir, "review_scores"))


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by_run(latest_scores(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.majority_baseline(latest_scores(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative counts per run and distinct score, written once
    because the ranking metrics read them in several branches."""
    return materialize(ev.score_counts(ev.scored_rows(latest_scores(spark, data_dir))))


def roc_area_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_area(_counts(spark, data_dir))


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.f1_by_threshold(_counts(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_threshold(ev.f1_by_threshold(_counts(spark, data_dir)))


def binned_roc_area(spark: SparkSession, data_dir: str, max_points: int = 1000) -> DataFrame:
    return ev.binned_roc_area(_counts(spark, data_dir), max_points=max_points)


def roc_area_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two runs, whether their ROC areas differ by more than chance."""
    return ev.roc_area_differences(ev.scored_rows(latest_scores(spark, data_dir)))


def errors_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of each run per star rating of the review."""
    files = current_versions(read_table(spark, data_dir, "review_files"), ["doc_id", "path"])
    return ev.errors_by_rating(latest_scores(spark, data_dir), files)


# --- SQL statements of the same results, for checking with another engine ---

_LATEST = """
latest AS (
  SELECT r.run_id, r.doc_id, r.label, r.score, r.prediction, r.scored_at, c.n_scorings
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, doc_id ORDER BY scored_at DESC) AS rn
        FROM review_scores) r
  JOIN (SELECT run_id, doc_id, count(DISTINCT scored_at) AS n_scorings
        FROM review_scores GROUP BY run_id, doc_id) c
    ON r.run_id = c.run_id AND r.doc_id = c.doc_id
  WHERE r.rn = 1)"""

_COUNTS = _LATEST + """,
counts AS (
  SELECT run_id, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM latest
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
  GROUP BY run_id, score)"""

_F1 = _COUNTS + """,
cum AS (
  SELECT run_id, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY run_id) AS p
  FROM counts
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f1 AS (
  SELECT run_id, score AS threshold,
         CASE WHEN tp + fp + p > 0 THEN 2.0 * tp / (tp + fp + p) ELSE 0.0 END AS f1
  FROM cum)"""

LATEST_SCORES_SQL = "WITH" + _LATEST + "\nSELECT * FROM latest"

ACCURACY_BY_RUN_SQL = "WITH" + _LATEST + """
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM latest
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id"""

MAJORITY_BASELINE_SQL = "WITH" + _LATEST + """,
rates AS (
  SELECT run_id, count(*) AS n_rows,
         avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
  FROM latest WHERE label IS NOT NULL GROUP BY run_id)
SELECT run_id, n_rows, positive_rate,
       CASE WHEN positive_rate > 0.5 THEN 1.0 ELSE 0.0 END AS majority_label,
       greatest(positive_rate, 1 - positive_rate) AS majority_accuracy
FROM rates"""

ROC_AREA_BY_RUN_SQL = "WITH" + _COUNTS + """,
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM counts)
SELECT run_id, CAST(sum(pos + neg) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) = 0 THEN 0.0 WHEN sum(neg) = 0 THEN 1.0
            ELSE CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE)
                 / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS roc_area
FROM cum GROUP BY run_id"""

F1_BY_THRESHOLD_SQL = "WITH" + _F1 + "\nSELECT * FROM f1"

BEST_F1_THRESHOLD_SQL = "WITH" + _F1 + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) AS rn,
         count(*) OVER (PARTITION BY run_id) AS n_thresholds
  FROM f1)
SELECT run_id, threshold, f1, n_thresholds FROM ranked WHERE rn = 1"""

BINNED_ROC_AREA_SQL = "WITH" + _COUNTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS rk,
         count(*) OVER (PARTITION BY run_id) AS ns
  FROM counts),
chunks AS (
  SELECT run_id, (rk - 1) // CAST(ceil(ns / 1000.0) AS BIGINT) AS chunk,
         sum(pos) AS pos, sum(neg) AS neg
  FROM ranked GROUP BY run_id, chunk),
cum AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id ORDER BY chunk
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM chunks)
SELECT run_id, CAST(sum(pos + neg) AS BIGINT) AS n_rows,
       CASE WHEN sum(pos) = 0 THEN 0.0 WHEN sum(neg) = 0 THEN 1.0
            ELSE CAST(sum(neg * (above + pos / 2.0)) AS DOUBLE)
                 / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS roc_area_estimate
FROM cum GROUP BY run_id"""

ROC_AREA_DIFFERENCES_SQL = "WITH" + _LATEST + """,
scored AS (
  SELECT * FROM latest WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
pairs AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, doc_id, a.label, a.score AS sa, b.score AS sb
  FROM scored a JOIN scored b USING (doc_id) WHERE a.run_id < b.run_id AND a.label = b.label),
wins AS (
  SELECT p.run_a, p.run_b, p.doc_id AS pos_doc, n.doc_id AS neg_doc,
         CASE WHEN p.sa > n.sa THEN 1.0 WHEN p.sa = n.sa THEN 0.5 ELSE 0.0 END::DOUBLE AS wa,
         CASE WHEN p.sb > n.sb THEN 1.0 WHEN p.sb = n.sb THEN 0.5 ELSE 0.0 END::DOUBLE AS wb
  FROM pairs p JOIN pairs n ON p.run_a = n.run_a AND p.run_b = n.run_b AND p.label = 1 AND n.label = 0),
pos AS (SELECT run_a, run_b, avg(wa) AS a, avg(wb) AS b FROM wins GROUP BY run_a, run_b, pos_doc),
neg AS (SELECT run_a, run_b, avg(wa) - avg(wb) AS w FROM wins GROUP BY run_a, run_b, neg_doc),
p AS (SELECT run_a, run_b, count(*) AS n_positive, avg(a) AS roc_area_a, avg(b) AS roc_area_b,
             var_samp(a - b) / count(*) AS v FROM pos GROUP BY run_a, run_b HAVING count(*) > 1),
n AS (SELECT run_a, run_b, count(*) AS n_negative, var_samp(w) / count(*) AS v
      FROM neg GROUP BY run_a, run_b HAVING count(*) > 1)
SELECT run_a, run_b, n_positive, n_negative, roc_area_a, roc_area_b, sqrt(p.v + n.v) AS standard_error,
       abs(roc_area_a - roc_area_b) > 1.96 * sqrt(p.v + n.v) AS clearly_different
FROM p JOIN n USING (run_a, run_b)"""

ERRORS_BY_RATING_SQL = "WITH" + _LATEST + """,
files AS (
  SELECT doc_id, regexp_extract(max_by(path, modified_at), '(^|/)[0-9]+_([1-9]|10)[.]txt$', 2) AS star
  FROM review_files GROUP BY doc_id)
SELECT run_id, TRY_CAST(star AS INTEGER) AS rating, count(*) AS n_scored,
       count(*) FILTER (WHERE prediction <> label) AS n_wrong,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS error_rate
FROM latest LEFT JOIN files USING (doc_id)
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id, rating"""
