"""Resampling laws on small made-up classes: exact sizes, and where new rows may lie."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgrade.operators import rebalance as RB
from callgrade.operators import sampling as SA
from callgrade.session import work_dir
from callgrade.sources.sinks import csv_roundtrip

SCHEMA = "row_id long, googRtt long, PL long, Nacks long, Plis long, label int"


@pytest.fixture(scope="module")
def samples(spark):
    draw = np.random.default_rng(3)
    rows, at = [], 0
    for label, n, spread in ((0, 30, 50), (1, 8, 9), (2, 400, 3), (3, 1, 9)):
        for values in draw.integers(0, spread, (n, 4)).tolist():
            rows.append(((1 << 62) + at * 7919, *values, label))
            at += 1
    rows.append(((1 << 62) + at * 7919, 5, 1, None, 0, 2))
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_synthetic_rows_lie_between_a_row_and_one_of_its_five_nearest(samples):
    grown = RB.smote_to_targets(samples, {0: 101, 1: 50, 3: 10}, point_id="point").collect()
    assert collections.Counter(r.label for r in grown) == {0: 101, 1: 50, 2: 401, 3: 1}
    assert len({r.point for r in grown}) == len(grown) and all((r.point < 0) == r.synthetic for r in grown)
    vector = lambda r: np.array([r.googRtt, r.PL, r.Nacks, r.Plis], float)
    for label in (0, 1):
        own = np.array([vector(r) for r in grown if r.label == label and not r.synthetic])
        near = np.sort(np.linalg.norm(own[:, None] - own[None], axis=2), axis=1)[:, 5]  # after the row itself
        for r in (r for r in grown if r.label == label and r.synthetic):
            to = np.linalg.norm(own - vector(r), axis=1)
            apart = np.linalg.norm(own[:, None] - own[None], axis=2)
            between = np.abs(to[:, None] + to[None] - apart) < 1e-9
            assert (between & (apart <= near[:, None] + 1e-9)).any()


def test_links_are_searched_among_two_rows_of_equal_ones(samples, monkeypatch):
    """The links are those of a plain search through all rows, many of which are equal."""
    rows = samples.where("Nacks is not null").withColumn("label", F.pmod(F.xxhash64("row_id"), F.lit(3)).cast("int"))
    found = sorted((r.row_id, *(r[c] for c in RB.FEATURES), r.label) for r in rows.collect())
    x, ids, labels = np.array([r[1:5] for r in found]), [r[0] for r in found], [r[5] for r in found]
    apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, 1 << 40)
    nearest = apart.argmin(axis=1)  # of equally near rows, that with the lowest id
    expected = {(ids[a], ids[b]) for a, b in enumerate(nearest) if a < b and nearest[b] == a and labels[a] != labels[b]}

    searched, knn = [], RB.knn
    monkeypatch.setattr(RB, "knn", lambda points, *args, **kw: searched.append(points.count()) or knn(points, *args, **kw))
    assert {tuple(r) for r in RB.tomek_links(rows).collect()} == expected != set()
    assert searched == [sum(min(n, 2) for n in collections.Counter(map(tuple, x.tolist())).values())]


@pytest.mark.parametrize("target", [7, 60, 399])
def test_centres_have_exactly_the_target_size(samples, target):
    """81 distinct vectors: more than some targets and fewer than others."""
    points = samples.where("label = 2 and Nacks is not null").select(*[F.col(c).cast("double") for c in RB.FEATURES])
    centres = RB.centres_of(points, target, seed=1, max_iter=50)
    assert centres.count() == target
    mean = lambda df: np.array(df.agg(*[F.avg(c) for c in RB.FEATURES]).first())
    assert np.abs(mean(centres) - mean(points)).max() < 0.5
    if target == 399:
        assert centres.join(points.distinct(), RB.FEATURES, "left_anti").count() == 0


def test_whole_classes_keep_rows_without_a_feature(spark, data_root):
    from callgrade.plans.labelled import centroid_undersample
    from callgrade.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, data_dir, "labelled_samples")
    out = centroid_undersample(spark, data_dir, targets={3: 1100, 5: 10**9})
    assert out.where("label = 3").count() == 1100 and out.where("label = 3 and not centroid").count() == 0
    assert out.where("label <> 3").count() == rows.where("label <> 3").count()
    assert rows.where("label <> 3 and Nacks is null").count() == out.where("label <> 3 and Nacks is null").count() > 0


def test_samples_don_t_depend_on_partitions(spark, samples):
    many = spark.range(20_000).select(F.col("id").alias("row_id"), (F.col("id") % 3).alias("PL"), F.lit(0).alias("Plis"),
                                      (F.col("id") % 2).alias("Nacks"))
    for sample, low, high in ((lambda df: SA.bernoulli_sample(df, 0.1, 7), 0.08, 0.12),
                              (lambda df: SA.thin_quiet_rows(df, 7, 0.1, None), 0.84, 0.86)):
        found = sorted(r.row_id for r in sample(many).collect())
        assert found == sorted(r.row_id for r in sample(many.repartition(7, "PL")).collect())
        assert low < len(found) / 20_000 < high
    assert SA.thin_quiet_rows(many, 7, 0.0, None).where("PL = 0 and Nacks = 0").count() == 0


def test_csv_writes_nulls_as_empty_fields(spark):
    path = work_dir(spark, "csv-nulls")
    rows = spark.createDataFrame([(1, None, ""), (None, "\\N", "x")], "n long, a string, b string").coalesce(1)
    back = csv_roundtrip(spark, rows, rows.schema, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == [',\\N,x', '1,,""', "n,a,b"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
