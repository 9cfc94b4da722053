"""MLlib building blocks: scaling, principal components, k-means, mixtures and forests.

Fits collect only model parameters to the driver (moments, an 8 x 8 covariance,
centres, trees); every row-level step is a Spark expression or an MLlib transform.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrade.operators.mixture import LargeGaussianMixture

FEATURES = ["googRtt", "PL", "Nacks", "Plis"]
#: Rows that a forest learns from in one task, at most.
FOREST_ROWS = 100_000


def no_null(df: DataFrame, features: list[str]) -> DataFrame:
    cond = None
    for c in features:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def feature_moments(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: non-null count, mean and sample standard deviation (null when n < 2)."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev")) for c in features]
    return one.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


def fit_moments(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each feature (model parameters, collected)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    return {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(features)}


def standardize(df: DataFrame, features: list[str], moments: dict[str, tuple[float, float]] | None = None,
                suffix: str = "") -> DataFrame:
    """z = (x - mean) / s per feature; 0 when s is 0 (a constant feature)."""
    moments = moments or fit_moments(df, features)
    cols = []
    for c in features:
        mean, sd = moments[c]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd and sd > 0 else F.lit(0.0)
        cols.append(z.alias(c + suffix))
    keep = [c for c in df.columns if c not in features or suffix]
    return df.select(*keep, *cols)


def principal_components(z: DataFrame, features: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors of the sample covariance of standardized columns, largest entry positive."""
    n_row = z.agg(F.count("*").alias("n"),
                  *[F.sum(F.col(a) * F.col(b)).alias(f"c_{i}_{j}") for i, a in enumerate(features)
                    for j, b in enumerate(features) if j >= i]).first()
    p = len(features)
    n = n_row["n"]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = (n_row[f"c_{i}_{j}"] or 0.0) / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def project(z: DataFrame, features: list[str], vecs: np.ndarray, prefix: str = "pc") -> DataFrame:
    """Dot products of each row with the given components, as columns pc1..pck."""
    cols = []
    for j in range(vecs.shape[1]):
        expr = None
        for i, c in enumerate(features):
            term = F.col(c) * F.lit(float(vecs[i, j]))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"{prefix}{j + 1}"))
    return z.select(*[c for c in z.columns if c not in features], *cols)


def scaled_pipeline(features: list[str], estimator) -> Pipeline:
    """Assemble, standardize (mean and sample deviation), then fit ``estimator`` on ``scaledFeatures``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip"),
        StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=True, withStd=True),
        estimator,
    ])


def kmeans(k: int = 10, max_iter: int = 5000, seed: int = 5043) -> KMeans:
    """Lloyd iterations until centres stand still (but for rounding) or ``max_iter``."""
    return KMeans(featuresCol="scaledFeatures", predictionCol="label", k=k, maxIter=max_iter, seed=seed, tol=1e-9,
                  initMode="k-means||")


def gaussian_mixture(k: int = 10, max_iter: int = 5000, seed: int = 5043, features_col: str = "scaledFeatures"
                     ) -> LargeGaussianMixture:
    return LargeGaussianMixture(featuresCol=features_col, predictionCol="label", probabilityCol="probability", k=k,
                                maxIter=max_iter, seed=seed)


def dealt_for_forest(rows: DataFrame) -> DataFrame:
    """Training rows, kept and dealt out evenly.

    For every row a forest keeps a weight per tree, many times the row's own size, so few parts would grow too large.
    """
    rows = rows.persist()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // FOREST_ROWS + 1)
    dealt = rows.repartition(parts).persist()
    dealt.count()
    rows.unpersist()
    return dealt


def forest(trees: int = 100, depth: int = 4, seed: int = 5043, features_col: str = "features",
           label: str = "label") -> RandomForestClassifier:
    """Multiclass random forest: Gini, 32 bins, all rows per tree, automatic feature subsets."""
    return RandomForestClassifier(featuresCol=features_col, labelCol=label, numTrees=trees, maxDepth=depth,
                                  impurity="gini", maxBins=32, subsamplingRate=1.0, minInstancesPerNode=1,
                                  minInfoGain=0.0, featureSubsetStrategy="auto", seed=seed)


def forest_pipeline(features: list[str], trees: int = 100, depth: int = 4, seed: int = 5043, scaled: bool = False,
                    label: str = "label") -> Pipeline:
    """Assemble features in the given order (optionally standardize), then a forest."""
    stages = [VectorAssembler(inputCols=features, outputCol="rawFeatures" if scaled else "features",
                              handleInvalid="keep")]
    if scaled:
        stages.append(StandardScaler(inputCol="rawFeatures", outputCol="features", withMean=True, withStd=True))
    stages.append(forest(trees, depth, seed, label=label))
    return Pipeline(stages=stages)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, as a one-row frame."""
    return scored.agg(F.avg((F.col(prediction) == F.col(label).cast("double")).cast("double")).alias("accuracy"))


def with_probability_array(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn(col, vector_to_array(F.col(col)))


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
