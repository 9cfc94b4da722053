"""Keeping graders up to date: the eight-feature grader, what a grader confuses, and retraining from live reports."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.operators import features as FE
from callgrade.operators import frames as FR
from callgrade.operators import grading as G
from callgrade.operators import models as M
from callgrade.operators import sampling as SA
from callgrade.plans import training as TR
from callgrade.session import work_dir
from callgrade.sources.tables import EXTENDED_FEATURES, read_table


def grader_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label and prediction of the served grader's test part: rows, and their share of the label's rows."""
    model = PipelineModel.load(os.path.join(TR.served_model_dir(spark, data_dir), "model"))
    _, test = TR.split_samples(read_table(spark, data_dir, "labelled_samples"))
    counts = model.transform(test).groupBy("label", F.col("prediction").cast("int").alias("prediction")).agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("label")))


def train_extended(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Train the grader of the eight-feature client and save it with its five-level grades."""
    return TR.train_grader(spark, read_table(spark, data_dir, "extended_samples"), read_table(spark, data_dir, "label_grades_scale5"),
                           model_dir, EXTENDED_FEATURES)


def train_forest_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eight-feature grader on a rebalanced training part; report sizes and hold-out accuracy."""
    return train_extended(spark, data_dir, work_dir(spark, "extended-forest"))


def run_grade_extended_frames(spark: SparkSession, input_dir: str, model_dir: str, output_dir: str) -> dict[str, str]:
    """Batch entry point: grade the eight-feature client's frames with its saved grader; malformed frames are kept with a reason."""
    frames = read_table(spark, input_dir, "window_frames").filter(F.col("feature_set") == "extended")
    scorer = TR.forest_scorer(PipelineModel.load(os.path.join(model_dir, "model")), EXTENDED_FEATURES)
    grades, malformed = FR.decode_grade_frames(
        frames, spark.read.parquet(os.path.join(model_dir, "label_grades")), read_table(spark, input_dir, "grade_advice"), 5, scorer,
        {name: (i, i) for i, name in enumerate(EXTENDED_FEATURES)})
    paths = {name: os.path.join(output_dir, name) for name in ("grades", "quarantine")}
    grades.drop("feature_set").write.mode("overwrite").parquet(paths["grades"])
    malformed.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def grade_extended_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grade and advice, on the five-level scale, per distinct well-formed frame of the eight-feature client."""
    model_dir = work_dir(spark, "extended-forest")
    train_extended(spark, data_dir, model_dir)
    return spark.read.parquet(run_grade_extended_frames(spark, data_dir, model_dir, work_dir(spark, "extended-grades"))["grades"])


def grades_of_classes(samples: DataFrame, served, label_grades: DataFrame) -> DataFrame:
    """The grade that the served grader gives most of each new class's samples: label, size, features' means, grade, agreement.

    ``samples`` have the four features and the new class in ``label``. Ties go to the lowest grade. Samples whose served label has no
    grade don't vote; a class without any vote has a null grade.
    """
    scored = served(samples.withColumnRenamed("label", "_class").withColumn("is_sample", F.lit(True)))
    graded = G.label_to_grade(scored, label_grades)
    votes = graded.groupBy("_class", "grade").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in TR.FEATURES])
    given = F.when(F.col("grade").isNotNull(), F.col("n"))
    most = F.max_by(F.struct("grade", "n"), F.when(F.col("grade").isNotNull(), F.struct("n", F.negative("grade")))).alias("most")
    by_class = votes.groupBy("_class").agg(F.sum("n").alias("size"), *[(F.sum(c) / F.sum("n")).alias(c) for c in TR.FEATURES],
                                           most, F.sum(given).alias("votes"))
    return by_class.select(F.col("_class").alias("label"), "size", *TR.FEATURES, F.col("most.grade").cast("int").alias("grade"),
                           (F.col("most.n") / F.col("votes")).alias("agreement"))


def map_classes_to_grades(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 5000) -> DataFrame:
    """Cluster all samples anew and carry the served grades over to the clusters; the map is saved with the scaler and centres."""
    out_dir = work_dir(spark, "class-grades")
    rows = M.no_null(FE.extract_sender_features(read_table(spark, data_dir, "stream_reports")), TR.FEATURES)
    _, labelled, _ = TR._fit_labels(rows, M.kmeans(k, max_iter, TR.SEED), os.path.join(out_dir, "model"))
    grades = grades_of_classes(labelled.select("row_id", *TR.FEATURES, "label"), TR.served_scorer(spark, data_dir),
                               read_table(spark, data_dir, "label_grades"))
    grades.write.parquet(os.path.join(out_dir, "label_grades"))
    return spark.read.parquet(os.path.join(out_dir, "label_grades"))


def retrain_grader(spark: SparkSession, reports: DataFrame, served, label_grades: DataFrame, model_dir: str, k: int = 10,
                   max_iter: int = 5000) -> DataFrame:
    """Build a new grader from raw reports in one run and save it with its own label-to-grade map.

    Features are thinned of quiet samples and clustered into ``k`` classes; the classes take over the grades of the ``served`` grader.
    The class with most samples of the best grade is the good one and gets the number that grading expects, in exchange with
    the class that had it. The training part is rebalanced to classes of equal size, with about as many rows in all as before.
    """
    rows = SA.thin_quiet_rows(FE.extract_sender_features(reports), 3213, 0.006, None)
    _, labelled, _ = TR._fit_labels(rows, M.kmeans(k, max_iter, TR.SEED), os.path.join(model_dir, "classes"))
    labelled = labelled.select("row_id", *TR.FEATURES, "label").persist()
    classes = grades_of_classes(labelled, served, label_grades).select("label", "grade", "size").collect()  # a row per class
    good = max(classes, key=lambda c: (-1 if c["grade"] is None else c["grade"], c["size"]))["label"]
    number = {c["label"]: c["label"] for c in classes} | {G.GOOD_LABEL: good, good: G.GOOD_LABEL}
    renamed = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    grades = spark.createDataFrame([(number[c["label"]], c["grade"]) for c in classes], "label int, grade int")
    size = sum(c["size"] for c in classes) // len(classes)
    return TR.train_grader(spark, labelled.withColumn("label", renamed[F.col("label")]), grades, model_dir,
                           targets={number[c["label"]]: size for c in classes})


def retrain_grader_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the grader from all reports; sizes and hold-out accuracy of the new one."""
    return retrain_grader(spark, read_table(spark, data_dir, "stream_reports"), TR.served_scorer(spark, data_dir),
                          read_table(spark, data_dir, "label_grades"), work_dir(spark, "retrained-forest"))
