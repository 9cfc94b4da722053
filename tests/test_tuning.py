"""Choosing a forest: every training row is predicted once per size, and the best size is the one that is saved."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from callgrade.plans import training, tuning
from callgrade.sources.tables import read_table


def test_folds_are_thirds_of_the_training_part(spark, sf001):
    train, _ = training.split_samples(read_table(spark, sf001, "labelled_samples"))
    sizes = {r.fold: r.n for r in train.groupBy(tuning.fold().alias("fold")).agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    assert set(sizes) == {0, 1, 2} and all(abs(size - n / 3) < 4 * (n * 2 / 9) ** 0.5 for size in sizes.values())


def test_the_best_size_is_saved(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    labelled, grades = (read_table(spark, small, name) for name in ("labelled_samples", "label_grades"))
    found = tuning.tune_forest(spark, labelled, grades, str(tmp_path), grid=((3, 1), (5, 4))).collect()
    assert {r.rows for r in found} == {training.split_samples(labelled)[0].count()}
    best = [r for r in found if r.chosen]
    assert len(best) == 1 and best[0].balanced_accuracy == max(r.balanced_accuracy for r in found)
    saved = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert saved.getNumTrees == best[0].trees and saved.getOrDefault("maxDepth") == best[0].depth
