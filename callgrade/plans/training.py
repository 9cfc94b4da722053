"""Model jobs: clustering labels, principal components, mixtures and random-forest graders."""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.operators import features as FE
from callgrade.operators import frames as FR
from callgrade.operators import grading as G
from callgrade.operators import models as M
from callgrade.operators import sampling as SA
from callgrade.plans.grading import read_graded, run_grade_call_windows
from callgrade.plans.labelled import rebalance
from callgrade.session import work_dir
from callgrade.sources.sinks import json_sink, vector_json_roundtrip
from callgrade.sources.tables import EXTENDED_FEATURES, read_table

log = logging.getLogger(__name__)
FEATURES = ["googRtt", "PL", "Nacks", "Plis"]
SEED = 5043


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.extract_sender_features(read_table(spark, data_dir, "stream_reports"))


def _fit_labels(rows: DataFrame, estimator, model_path: str | None) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit scaler + estimator on complete rows, label them, and keep incomplete rows with a null label."""
    complete = M.no_null(rows, FEATURES).persist()
    model = M.scaled_pipeline(FEATURES, estimator).fit(complete)
    if model_path:
        model.write().overwrite().save(model_path)
    labelled = model.transform(complete).withColumn("label", F.col("label").cast("int"))
    incomplete = rows.filter(~(F.col("googRtt").isNotNull() & F.col("PL").isNotNull() & F.col("Nacks").isNotNull()
                               & F.col("Plis").isNotNull()))
    return model, labelled, incomplete


def cluster_report(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 5000) -> DataFrame:
    """Cluster video-sender samples into k classes on standardized features; size and raw centre per class."""
    feats = M.no_null(_features(spark, data_dir), FEATURES)
    model, labelled, _ = _fit_labels(feats, M.kmeans(k, max_iter, SEED), work_dir(spark, "cluster-model"))
    report = labelled.groupBy("label").agg(F.count("*").alias("size"), *[F.avg(c).alias(c) for c in FEATURES])
    for r in report.orderBy("label").collect():
        log.info("cluster %s: size %s, centre %s", r["label"], r["size"], [r[c] for c in FEATURES])
    return report


def thinned_features(spark: SparkSession, data_dir: str, nack_fraction: float | None = 0.2,
                     quiet_fraction: float = 0.006) -> DataFrame:
    return SA.thin_quiet_rows(_features(spark, data_dir), 3213, quiet_fraction, nack_fraction)


def thin_quiet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impaired rows, a seeded 0.6% of quiet rows and a second copy of a fifth of single-NACK rows."""
    return thinned_features(spark, data_dir).select("row_id", "stratum", *FEATURES)


LABELLED_COLUMNS = ["row_id", "stratum", "ts", "pcId", "ssrc", *FEATURES, "label"]


def label_dataset_kmeans(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 5000) -> DataFrame:
    """Thin, label with k-means on standardized features, export JSON lines; returns the labelled rows."""
    out_dir = work_dir(spark, "kmeans-labels")
    rows = thinned_features(spark, data_dir)
    _, labelled, incomplete = _fit_labels(rows, M.kmeans(k, max_iter, SEED), os.path.join(out_dir, "model"))
    result = labelled.select(*LABELLED_COLUMNS).unionByName(
        incomplete.withColumn("label", F.lit(None).cast("int")).select(*LABELLED_COLUMNS))
    json_sink(result, os.path.join(out_dir, "labelled"))
    return result


def label_dataset_mixture(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 5000) -> DataFrame:
    """Thin, fit a k-component Gaussian mixture on standardized features, export labels and probabilities."""
    out_dir = work_dir(spark, "mixture-labels")
    rows = thinned_features(spark, data_dir)
    _, labelled, _ = _fit_labels(rows, M.gaussian_mixture(k, max_iter, SEED), os.path.join(out_dir, "model"))
    result = labelled.select(*LABELLED_COLUMNS, vector_to_array("probability").alias("probability"))
    json_sink(result, os.path.join(out_dir, "labelled"))
    return result


def pca_project(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Standardized eight-feature samples projected on their first k principal components."""
    ext = M.no_null(FE.extended_features(read_table(spark, data_dir, "stream_reports")), EXTENDED_FEATURES)
    z = M.standardize(ext.select("row_id", *EXTENDED_FEATURES), EXTENDED_FEATURES).persist()
    _, vecs = M.principal_components(z, EXTENDED_FEATURES, k)
    return M.project(z, EXTENDED_FEATURES, vecs)


def pca_label_dataset(spark: SparkSession, data_dir: str, k_pca: int = 3, k: int = 10, max_iter: int = 5000
                      ) -> DataFrame:
    """Label extended features through scaling, principal components and a mixture; export with vectors."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    out_dir = work_dir(spark, "pca-labels")
    ext = M.no_null(FE.extended_features(read_table(spark, data_dir, "stream_reports")), EXTENDED_FEATURES).persist()  # four passes read it
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=EXTENDED_FEATURES, outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaledFeatures", withMean=True, withStd=True),
        PCA(k=k_pca, inputCol="scaledFeatures", outputCol="pcaFeatures"),
        M.gaussian_mixture(k, max_iter, SEED, features_col="pcaFeatures"),
    ])
    model = pipe.fit(ext)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    labelled = model.transform(ext).withColumn("label", F.col("label").cast("int"))
    back = vector_json_roundtrip(spark, labelled, ["features", "scaledFeatures", "pcaFeatures", "probability"],
                                 os.path.join(out_dir, "labelled"))
    ext.unpersist()
    return back.select("row_id", "ts", "pcId", "ssrc", *EXTENDED_FEATURES, "label",
                       *[vector_to_array(c).alias(c) for c in ["scaledFeatures", "pcaFeatures", "probability"]])


# ---- forests --------------------------------------------------------------------------------

_SERVED: dict[str, str] = {}


def save_grading_metadata(spark: SparkSession, model_dir: str, label_grades: DataFrame, features: list[str] = FEATURES) -> None:
    """Store the feature order and the label-to-grade map beside the model."""
    label_grades.select("label", "grade").write.mode("overwrite").parquet(os.path.join(model_dir, "label_grades"))
    meta = json.dumps({"features": features, "good_label": G.GOOD_LABEL})
    spark.createDataFrame([(meta,)], "value string").write.mode("overwrite").text(os.path.join(model_dir, "grading"))


def split_samples(labelled: DataFrame, features: list[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """The training and the test part (70/30) of the rows without a null feature, fixed by row_id."""
    split = SA.train_test_split(M.no_null(labelled, features), (0.7, 0.3), SEED)
    return tuple(split.filter(F.col("side") == side).drop("side") for side in ("train", "test"))


def train_grader(spark: SparkSession, labelled: DataFrame, label_grades: DataFrame, model_dir: str,
                 features: list[str] = FEATURES, targets: dict[int, int] | None = None) -> DataFrame:
    """Fit a forest on the rebalanced training part, save it with its grades, and score the test part with the saved model.

    ``targets`` are class sizes to grow or cut to; by default those of the served grader's labels.
    """
    train, test = split_samples(labelled, features)
    sizes = {"over": targets, "under": targets} if targets else {}
    train = rebalance(train, log_counts=False, features=features, **sizes)
    train = M.dealt_for_forest(train.select(*[F.col(c).cast("double") for c in features], F.col("label").cast("double")))
    model_path = os.path.join(model_dir, "model")
    M.forest_pipeline(features, 100, 4, SEED).fit(train).write().overwrite().save(model_path)
    save_grading_metadata(spark, model_dir, label_grades, features)
    stats = _evaluate(PipelineModel.load(model_path), test)
    return spark.createDataFrame([(train.count(), *stats)], EVALUATION)


EVALUATION = "train_rows long, test_rows long, accuracy double, majority_share double"


def _evaluate(model: PipelineModel, test: DataFrame) -> tuple[int, float | None, float | None]:
    """Rows of the test part, the share predicted correctly, and the share of its most frequent label."""
    by_label = model.transform(test).groupBy("label").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("right"))
    rows, right, most = by_label.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("right"), F.max("n")).first()
    return rows, right / rows if rows else None, most / rows if rows else None


def train_served(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Train the served grader on the exported labelled samples."""
    return train_grader(spark, read_table(spark, data_dir, "labelled_samples"), read_table(spark, data_dir, "label_grades"),
                        model_dir).drop("majority_share")


def served_model_dir(spark: SparkSession, data_dir: str) -> str:
    """The served forest for this input, trained once per session and then reused."""
    key = os.path.abspath(data_dir)
    if key not in _SERVED:
        model_dir = work_dir(spark, "served-forest")
        train_served(spark, data_dir, model_dir)
        _SERVED[key] = model_dir
    return _SERVED[key]


def train_forest_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served grader on a rebalanced training part; report sizes and hold-out accuracy."""
    model_dir = work_dir(spark, "served-forest")
    result = train_served(spark, data_dir, model_dir)
    _SERVED[os.path.abspath(data_dir)] = model_dir
    return result


def evaluate_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete labelled sample with the saved forest: prediction and class probabilities."""
    model = PipelineModel.load(os.path.join(served_model_dir(spark, data_dir), "model"))
    rows = M.no_null(read_table(spark, data_dir, "labelled_samples"), FEATURES)
    scored = model.transform(rows)
    return scored.select("row_id", F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability").alias("probability"))


def forest_scorer(model: PipelineModel, features: list[str] = FEATURES):
    """A scorer for the grading jobs: predictions for samples with all features, null otherwise."""
    def score(timeline: DataFrame) -> DataFrame:
        complete = F.col("is_sample")
        for c in features:
            complete = complete & F.col(c).isNotNull()
        scored = model.transform(timeline)
        drop = [c for c in scored.columns if c in ("features", "rawPrediction", "probability")]
        return scored.withColumn("label", F.when(complete, F.col("prediction").cast("int"))) \
            .drop("prediction", *drop)
    return score


def served_scorer(spark: SparkSession, data_dir: str):
    """The saved forest as a scorer, loaded once."""
    return forest_scorer(PipelineModel.load(os.path.join(served_model_dir(spark, data_dir), "model")))


def grade_call_windows_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship grading job with labels predicted by the saved forest, through its table of grades."""
    out = run_grade_call_windows(spark, data_dir, work_dir(spark, "forest-windows"), served_scorer(spark, data_dir))
    return read_graded(spark, out)


def decode_grade_frames_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grade and advice per distinct well-formed frame, with labels predicted by the saved forest."""
    tables = [read_table(spark, data_dir, name) for name in ("window_frames", "label_grades", "grade_advice")]
    return FR.decode_grade_frames(*tables, scorer=served_scorer(spark, data_dir))[0]


def _train_eval(spark: SparkSession, labelled: DataFrame, pipeline, weights, name: str) -> DataFrame:
    split = SA.train_test_split(labelled, weights, SEED).persist()
    train = split.filter(F.col("side") == "train")
    path = os.path.join(work_dir(spark, name), "model")
    pipeline.fit(train).write().overwrite().save(path)
    stats = _evaluate(PipelineModel.load(path), split.filter(F.col("side") == "test"))
    return spark.createDataFrame([(train.count(), *stats)], EVALUATION)


def train_forest_thinned(spark: SparkSession, data_dir: str, max_iter: int = 5000) -> DataFrame:
    """k-means labels of impaired plus 0.5% quiet samples; forest of 100 trees, depth 5, 60/40 split."""
    rows = thinned_features(spark, data_dir, nack_fraction=None, quiet_fraction=0.005)
    _, labelled, _ = _fit_labels(rows, M.kmeans(10, max_iter, SEED), None)
    labelled = labelled.select("row_id", *FEATURES, F.col("label").cast("double"))
    return _train_eval(spark, labelled, M.forest_pipeline(FEATURES, 100, 5, SEED), (0.6, 0.4), "forest-thinned")


def train_forest_scaled(spark: SparkSession, data_dir: str, max_iter: int = 5000) -> DataFrame:
    """k-means labels of all samples; scaler and a 20-tree, depth-3 forest saved as one model; 70/30 split."""
    feats = M.no_null(_features(spark, data_dir), FEATURES)
    _, labelled, _ = _fit_labels(feats, M.kmeans(10, max_iter, SEED), None)
    labelled = labelled.select("row_id", *FEATURES, F.col("label").cast("double"))
    return _train_eval(spark, labelled, M.forest_pipeline(FEATURES, 20, 3, SEED, scaled=True), (0.7, 0.3),
                       "forest-scaled")

