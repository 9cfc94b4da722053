"""Jobs over an exported training set of labelled samples: profiles, sampling and rebalancing."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.operators import grading as G
from callgrade.operators import models as M
from callgrade.operators import rebalance as RB
from callgrade.operators import samples as S
from callgrade.operators import sampling as SA
from callgrade.operators.neighbors import knn
from callgrade.session import ensure_checkpoint_dir, work_dir
from callgrade.sources.sinks import training_set_sink
from callgrade.sources.tables import LABELLED_SAMPLES, read_table

log = logging.getLogger(__name__)
FEATURES = ["googRtt", "PL", "Nacks", "Plis"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_samples")


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class label and their share of all rows."""
    counts = _labelled(spark, data_dir).groupBy("label").agg(F.count("*").alias("rows"))
    # One row per class: the total over this small result needs no shuffle of the samples.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (F.col("rows") / total).alias("share"))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each feature."""
    return M.feature_moments(_labelled(spark, data_dir), FEATURES)


def label_to_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled sample's quality grade through the label-to-grade table."""
    return G.label_to_grade(_labelled(spark, data_dir).select("row_id", "label"),
                            read_table(spark, data_dir, "label_grades"))


def grade_to_advice(spark: SparkSession, data_dir: str, scale: int = 7) -> DataFrame:
    """Each labelled sample's grade with the advice and message on one grading scale."""
    graded = G.label_to_grade(_labelled(spark, data_dir).select("row_id", "label"),
                              read_table(spark, data_dir, "label_grades"))
    return G.grade_to_advice(graded, read_table(spark, data_dir, "grade_advice"), scale).select(
        "row_id", "grade", "advice", "message")


def class_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of each class in time order."""
    rows = S.first_rows_per_key(_labelled(spark, data_dir), "label", n)
    return rows.select("label", "rank", "row_id", "ts", *FEATURES)


def knn_same_label(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each sample's k nearest other samples of the same label (unscaled Euclidean)."""
    return knn(M.no_null(_labelled(spark, data_dir), FEATURES), FEATURES, k, by="label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 70/30 split that depends only on row_id."""
    return SA.train_test_split(_labelled(spark, data_dir).select("row_id")).select("row_id", "side")


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return SA.bernoulli_sample(_labelled(spark, data_dir).select("row_id", "label"), fraction, seed)


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples without the rows of any Tomek link."""
    cols = ["row_id", *FEATURES, "label"]
    return RB.remove_tomek_links(_labelled(spark, data_dir).select(*cols))


def smote_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed classes grown to their targets with synthetic samples; all input rows pass through."""
    return RB.smote_to_targets(_labelled(spark, data_dir))


def _enlarged(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    clean = M.no_null(_labelled(spark, data_dir), FEATURES)
    return RB.smote_to_targets(clean, point_id="_point")


OUT = ["row_id", "synthetic", *FEATURES, "label"]


def smote_tomek(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE to targets, then both ends of every Tomek link removed."""
    enlarged = _enlarged(spark, data_dir).checkpoint()
    return RB.remove_tomek_links(enlarged, id_col="_point").select(*OUT)


def smote_enn(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE to targets, then every row outvoted by its three nearest neighbours removed."""
    enlarged = _enlarged(spark, data_dir).checkpoint()
    return RB.edited_nearest_neighbours(enlarged, 3, id_col="_point").select(*OUT)


def undersample_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest classes cut to exact sizes at random; other rows pass through."""
    return SA.undersample_to_targets(_labelled(spark, data_dir).select("row_id", "label"),
                                     RB.UNDERSAMPLE_TARGETS, seed=513)


def centroid_undersample(spark: SparkSession, data_dir: str, targets: dict[int, int] | None = None,
                         seed: int = 513, max_iter: int = 5000) -> DataFrame:
    """Replace each class larger than its target by as many k-means centres; all other rows pass through.

    Rows of such a class that lack a feature have no place among its centres and go.
    """
    rows = _labelled(spark, data_dir).select(
        "row_id", F.lit(False).alias("centroid"), *[F.col(c).cast("double") for c in FEATURES], "label")
    sizes = class_counts(M.no_null(rows, FEATURES))
    cut = {c: t for c, t in (targets or RB.UNDERSAMPLE_TARGETS).items() if sizes.get(c, 0) > t}
    out = rows.filter(F.col("label").isNull() | ~F.col("label").isin(list(cut))) if cut else rows
    for c, target in cut.items():
        centres = RB.centres_of(M.no_null(rows.filter(F.col("label") == c), FEATURES), target, seed, max_iter)
        out = out.unionByName(centres.select(F.lit(None).cast("long").alias("row_id"), F.lit(True).alias("centroid"),
                                             *FEATURES, F.lit(c).cast("int").alias("label")))
    return out


def class_counts(df: DataFrame, label: str = "label") -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}


def rebalance(labelled: DataFrame, over: dict[int, int] = RB.OVERSAMPLE_TARGETS,
              under: dict[int, int] = RB.UNDERSAMPLE_TARGETS, k: int = 5, seed: int = 42,
              under_seed: int = 513, log_counts: bool = True, features: list[str] = FEATURES) -> DataFrame:
    """SMOTE to targets, remove Tomek links, undersample; returns rows of the features and label."""
    ensure_checkpoint_dir(labelled.sparkSession)

    def counted(df: DataFrame, when: str) -> DataFrame:
        if log_counts:
            log.info("class counts %s: %s", when, class_counts(df))
        return df

    clean = counted(M.no_null(labelled, features), "before rebalancing")
    enlarged = RB.smote_to_targets(clean, over, k, seed, features, point_id="_point").checkpoint()
    cleaned = RB.remove_tomek_links(counted(enlarged, "after oversampling"), features, id_col="_point").checkpoint()
    cut = SA.undersample_to_targets(counted(cleaned, "after removing Tomek links"), under, seed=under_seed, id_col="_point")
    return counted(cut, "after undersampling")


def run_rebalance(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Batch entry point: rebalance a labelled parquet table into one JSON-lines file of doubles."""
    labelled = spark.read.schema(LABELLED_SAMPLES).parquet(input_path)
    training_set_sink(rebalance(labelled), FEATURES, "label", output_path)
    return output_path


def rebalance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebalanced training set, written as one JSON-lines file and read back."""
    out = run_rebalance(spark, os.path.join(data_dir, "labelled_samples.parquet"), work_dir(spark, "rebalanced"))
    schema = "googRtt double, PL double, Nacks double, Plis double, label double"
    return spark.read.schema(schema).json(out)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features centred and scaled to unit sample variance."""
    rows = M.no_null(_labelled(spark, data_dir), FEATURES).select("row_id", *FEATURES)
    return M.standardize(rows, FEATURES)


# Reference SQL for the class histogram.
CLASS_HISTOGRAM_SQL = """
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled_samples GROUP BY label
"""

# Reference SQL for the feature moments.
FEATURE_MOMENTS_SQL = """
SELECT 'googRtt' AS feature, count(googRtt) AS n, avg(googRtt) AS mean, stddev_samp(googRtt) AS stddev FROM labelled_samples
UNION ALL SELECT 'PL', count(PL), avg(PL), stddev_samp(PL) FROM labelled_samples
UNION ALL SELECT 'Nacks', count(Nacks), avg(Nacks), stddev_samp(Nacks) FROM labelled_samples
UNION ALL SELECT 'Plis', count(Plis), avg(Plis), stddev_samp(Plis) FROM labelled_samples
"""

# Reference SQL for the label-to-grade lookup.
LABEL_TO_GRADE_SQL = """
SELECT s.row_id, s.label, g.grade FROM labelled_samples s LEFT JOIN label_grades g ON s.label = g.label
"""

# Reference SQL for advice on the 7-level scale.
GRADE_TO_ADVICE_SQL = """
SELECT s.row_id, g.grade, a.advice, a.message
FROM labelled_samples s LEFT JOIN label_grades g ON s.label = g.label
LEFT JOIN (SELECT * FROM grade_advice WHERE scale = 7 AND grade IS NOT NULL) a ON a.grade = g.grade
"""

# Reference SQL for the per-class preview.
CLASS_PREVIEW_SQL = """
SELECT label, CAST(rank AS INTEGER) AS rank, row_id, ts, googRtt, PL, Nacks, Plis FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY ts, row_id) AS rank FROM labelled_samples)
WHERE rank <= 20
"""

# Reference SQL for exact same-label neighbours (brute force).
KNN_SAME_LABEL_SQL = """
WITH p AS (SELECT * FROM labelled_samples WHERE googRtt IS NOT NULL AND PL IS NOT NULL AND Nacks IS NOT NULL
           AND Plis IS NOT NULL),
d AS (
  SELECT a.row_id, b.row_id AS neighbor_id,
         (CAST(a.googRtt AS DOUBLE) - b.googRtt) ^ 2 + (CAST(a.PL AS DOUBLE) - b.PL) ^ 2
         + (CAST(a.Nacks AS DOUBLE) - b.Nacks) ^ 2 + (CAST(a.Plis AS DOUBLE) - b.Plis) ^ 2 AS d2
  FROM p a JOIN p b ON a.label = b.label AND a.row_id <> b.row_id)
SELECT row_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sqrt(d2) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d2, neighbor_id) AS rank FROM d)
WHERE rank <= 5
"""

# Reference SQL for the standardized features.
STANDARDIZE_FEATURES_SQL = """
WITH p AS (SELECT * FROM labelled_samples WHERE googRtt IS NOT NULL AND PL IS NOT NULL AND Nacks IS NOT NULL
           AND Plis IS NOT NULL),
m AS (SELECT avg(googRtt) m1, stddev_samp(googRtt) s1, avg(PL) m2, stddev_samp(PL) s2, avg(Nacks) m3,
             stddev_samp(Nacks) s3, avg(Plis) m4, stddev_samp(Plis) s4 FROM p)
SELECT row_id,
  CASE WHEN s1 > 0 THEN (googRtt - m1) / s1 ELSE 0 END AS googRtt,
  CASE WHEN s2 > 0 THEN (PL - m2) / s2 ELSE 0 END AS PL,
  CASE WHEN s3 > 0 THEN (Nacks - m3) / s3 ELSE 0 END AS Nacks,
  CASE WHEN s4 > 0 THEN (Plis - m4) / s4 ELSE 0 END AS Plis
FROM p, m
"""
