"""Invariants of fitted models: k-means fixed points, forest probabilities, saved-model reloads."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from callgrade.operators import models as M
from callgrade.operators import mixture as X
from callgrade.operators.features import extract_sender_features
from callgrade.plans import training
from callgrade.sources.tables import read_table

FEATURES = ["googRtt", "PL", "Nacks", "Plis"]


def test_cluster_report_is_a_fixed_point(spark, sf001):
    report = training.cluster_report(spark, sf001, max_iter=200).collect()
    rows = M.no_null(extract_sender_features(read_table(spark, sf001, "stream_reports")), FEATURES)
    x = np.array([[float(r[c]) for c in FEATURES] for r in rows.collect()])
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    sd[sd == 0] = 1.0
    z = (x - mean) / sd
    centres = np.array([[(r[c] - mean[i]) / sd[i] for i, c in enumerate(FEATURES)] for r in report])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    sizes = np.bincount(nearest, minlength=len(report))
    assert sorted(sizes.tolist()) == sorted(r["size"] for r in report)
    assert sum(r["size"] for r in report) == len(x)


def test_saved_forest_probabilities(spark, data_root):
    sf = f"{data_root}/sf0.001"
    result = training.train_forest_served(spark, sf).first()
    assert result.test_rows > 0 and 0.0 <= result.accuracy <= 1.0
    scored = training.evaluate_saved_forest(spark, sf).collect()
    for r in scored:
        p = np.array(r.probability)
        assert abs(p.sum() - 1.0) < 1e-9 and (p >= 0).all()
        assert r.prediction == int(np.argmax(p))


def test_forest_rows_are_dealt_out_evenly(spark, monkeypatch):
    monkeypatch.setattr(M, "FOREST_ROWS", 100)
    rows = spark.range(1000).coalesce(1)
    dealt = M.dealt_for_forest(rows)
    sizes = [r["n"] for r in dealt.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 100 and dealt.exceptAll(rows).isEmpty()


def test_mixture_takes_the_steps_of_mllib_in_blocks(spark, tmp_path, monkeypatch):
    likelihoods, step = [], X._step
    monkeypatch.setattr(X, "_step", lambda blocks, mixture: (found := step(blocks, mixture), likelihoods.append(found[0]))[0])
    # Points made up for the test: three clouds, and a feature that never varies.
    rows = spark.range(3000).select(*[(F.randn(i) * (i + 1) + F.col("id") % 3 * 4).alias(c) for i, c in enumerate("ab")],
                                    F.lit(2.0).alias("c"))
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="points").transform(rows).persist()
    ours = M.gaussian_mixture(3, 30, 7, features_col="points")
    model = Pipeline(stages=[ours]).fit(rows)
    mllib = GaussianMixture(featuresCol="points", predictionCol="label", k=3, maxIter=30, seed=7).fit(rows)
    assert len(likelihoods) == mllib.summary.numIter - 1 and abs(likelihoods[-1] - mllib.summary.logLikelihood) < 1e-4
    assert np.allclose(model.stages[0].weights, mllib.weights, atol=1e-6)
    for a, b in zip(model.stages[0].gaussians, mllib.gaussians):
        assert np.allclose(a.mean.toArray(), b.mean.toArray(), atol=1e-5) and np.allclose(a.cov.toArray(), b.cov.toArray(), atol=1e-5)

    model.write().save(str(tmp_path / "model"))
    saved = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    assert saved.select("a", "label").exceptAll(mllib.transform(rows).select("a", "label")).isEmpty()
