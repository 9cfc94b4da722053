"""Graders that are trained here: what they report must agree with their predictions."""

import os

import pytest
from pyspark.sql import functions as F

from callgrade.plans import graders, training


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_confusion_matrix_agrees_with_the_reported_accuracy(spark, small):
    reported = training.train_forest_served(spark, small).first()
    found = graders.grader_confusion_matrix(spark, small).collect()
    rows = sum(r.rows for r in found)
    assert rows == reported.test_rows
    assert abs(sum(r.rows for r in found if r.label == r.prediction) / rows - reported.accuracy) < 1e-12
    for label in {r.label for r in found}:
        assert abs(sum(r.share for r in found if r.label == label) - 1) < 1e-9


def test_classes_take_the_grade_that_most_of_their_samples_get(spark):
    rows = [(i, 10 * i, 0, 0, 0, c) for i, c in enumerate([7, 7, 7, 7, 8, 8, 9])]
    samples = spark.createDataFrame(rows, "row_id long, googRtt long, PL long, Nacks long, Plis long, label int")
    served = lambda df: df.withColumn("label", F.element_at(F.array(*map(F.lit, [1, 1, 2, 4, 2, 3, 4])), (F.col("row_id") + 1).cast("int")))
    grades = spark.createDataFrame([(1, 5), (2, 3), (3, 0)], "label int, grade int")  # label 4 has no grade
    found = {r.label: (r.size, r.googRtt, r.grade, r.agreement) for r in graders.grades_of_classes(samples, served, grades).collect()}
    assert found == {7: (4, 15.0, 5, 2 / 3), 8: (2, 45.0, 0, 0.5), 9: (1, 60.0, None, None)}
