"""Choosing the size of the served grader's forest by cross-validation."""

from __future__ import annotations

import os
from collections import defaultdict
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.functions.columns import uniform
from callgrade.operators import models as M
from callgrade.plans.labelled import rebalance
from callgrade.plans.training import FEATURES, SEED, save_grading_metadata, split_samples
from callgrade.session import work_dir
from callgrade.sources.tables import read_table

FOLDS = 3
#: Numbers of trees and depths to choose from.
GRID = tuple((trees, depth) for trees in (20, 100) for depth in (3, 4, 5))
#: Forests that are fitted at the same time; each alone leaves most of a cluster idle.
PARALLEL = 3
RESULT = "trees int, depth int, rows long, accuracy double, balanced_accuracy double, chosen boolean"


def fold(row_id: str = "row_id") -> Column:
    """The fold of a row, fixed by its id."""
    return F.floor(uniform(SEED, "fold", row_id) * FOLDS).cast("int")


def _balanced(rows: DataFrame) -> DataFrame:
    """Rebalanced as for the served grader; kept, as several forests learn from it."""
    rows = rebalance(rows, log_counts=False)
    return M.dealt_for_forest(rows.select(*(F.col(c).cast("double") for c in FEATURES), F.col("label").cast("double")))


def _forest(trees: int, depth: int) -> Pipeline:
    return M.forest_pipeline(FEATURES, trees, depth, SEED)


def tune_forest(spark: SparkSession, labelled: DataFrame, label_grades: DataFrame, model_dir: str,
                grid: tuple[tuple[int, int], ...] = GRID) -> DataFrame:
    """Compare forests of each size in ``grid`` on the training part of ``labelled``, and save the best one in ``model_dir``.

    Each fold is predicted by forests that learned from the others. Only the rows they learn from are rebalanced, so no
    synthetic row is ever predicted. ``balanced_accuracy`` counts every label alike, however rare. Its highest value wins;
    ties go to fewer trees, then to the lower depth. Returns a row per size: trees, depth, rows, accuracy, balanced_accuracy, chosen.
    """
    train = split_samples(labelled)[0].select("row_id", *FEATURES, "label", fold().alias("fold")).persist()
    tally = {size: defaultdict(lambda: [0, 0]) for size in grid}  # rows and right predictions of each label
    for held_out in range(FOLDS):
        learn = _balanced(train.where(F.col("fold") != held_out).drop("fold"))
        unseen = train.where(F.col("fold") == held_out)

        def predicted(size: tuple[int, int]):
            right = F.count_if(F.col("prediction") == F.col("label"))
            return size, _forest(*size).fit(learn).transform(unseen).groupBy("label").agg(F.count("*"), right).collect()

        with ThreadPool(PARALLEL) as pool:
            for size, labels in pool.imap_unordered(inheritable_thread_target(spark)(predicted), grid):
                for label, rows, right in labels:
                    tally[size][label][0] += rows
                    tally[size][label][1] += right
        learn.unpersist()

    results = []
    for size, labels in tally.items():
        rows, right = (sum(n[i] for n in labels.values()) for i in (0, 1))
        balanced = sum(hit / n for n, hit in labels.values()) / len(labels) if labels else None
        results.append((*size, rows, right / rows if rows else None, balanced))
    best = min(results, key=lambda r: (-(r[4] or 0), r[0], r[1]))
    if best[2]:
        _forest(*best[:2]).fit(_balanced(train.drop("fold"))).write().overwrite().save(os.path.join(model_dir, "model"))
        save_grading_metadata(spark, model_dir, label_grades, FEATURES)
    train.unpersist()
    return spark.createDataFrame([(*r, r is best) for r in results], RESULT)


def tune_served_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trees and depth for the served grader, chosen so that rare quality classes weigh as much as the quiet one."""
    return tune_forest(spark, read_table(spark, data_dir, "labelled_samples"), read_table(spark, data_dir, "label_grades"),
                       work_dir(spark, "tuned-forest"))
