"""Laws that hold whatever the data: sampling, exact sizes, round trips, model invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from callgrade.operators import models as M
from callgrade.operators import sampling as SA
from callgrade.operators.neighbors import knn, split_blocks
from callgrade.operators.rebalance import smote_to_targets
from callgrade.plans import exports, telemetry
from callgrade.session import ensure_checkpoint_dir
from callgrade.sources.tables import LABELLED_SAMPLES, STREAM_REPORTS, read_table

FEATURES = ["googRtt", "PL", "Nacks", "Plis"]


def test_split_ignores_partitioning(spark, sf001):
    df = read_table(spark, sf001, "labelled_samples")
    a = {r.row_id: r.side for r in SA.train_test_split(df.repartition(7)).collect()}
    b = {r.row_id: r.side for r in SA.train_test_split(df.repartition(3, "label")).collect()}
    assert a == b
    n, test = len(a), sum(1 for s in a.values() if s == "test")
    assert abs(test - 0.3 * n) <= 4 * (0.21 * n) ** 0.5


def test_undersample_is_exact(spark, sf001):
    df = read_table(spark, sf001, "labelled_samples").select("row_id", "label")
    targets = {3: 1000, 5: 100}
    out = SA.undersample_to_targets(df, targets, seed=513)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    before = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    for label, n in before.items():
        assert counts[label] == (min(n, targets[label]) if label in targets else n)
    again = SA.undersample_to_targets(df.repartition(5), targets, seed=513)
    assert sorted(r.row_id for r in out.collect()) == sorted(r.row_id for r in again.collect())


def test_smote_reaches_targets_on_segments(spark, sf001):
    df = M.no_null(read_table(spark, sf001, "labelled_samples"), FEATURES)
    targets = {1: 60, 6: 100}
    out = smote_to_targets(df, targets, k=5, seed=42).persist()
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    before = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    for label, t in targets.items():
        assert counts[label] == max(t, before[label])
    assert out.filter("NOT synthetic").count() == df.count()
    # Each synthetic point lies inside the bounding box of its class (a segment between class members).
    box = df.groupBy("label").agg(*[F.min(c).alias(f"lo_{c}") for c in FEATURES],
                                  *[F.max(c).alias(f"hi_{c}") for c in FEATURES])
    syn = out.filter("synthetic").join(box, "label")
    outside = syn.filter(" OR ".join(f"{c} < lo_{c} - 1e-9 OR {c} > hi_{c} + 1e-9" for c in FEATURES)).count()
    assert outside == 0


def test_knn_matches_numpy(spark, odd):
    df = M.no_null(read_table(spark, odd, "labelled_samples"), FEATURES).filter("label IN (0, 4)")
    pts = df.select("row_id", *FEATURES, "label").collect()
    got = {(r.row_id, r["rank"]): r.neighbor_id for r in knn(df, FEATURES, 3, by="label").collect()}
    ids = np.array([p.row_id for p in pts])
    x = np.array([[float(p[c]) for c in FEATURES] for p in pts])
    lab = np.array([p.label for p in pts])
    for i, p in enumerate(pts):
        same = np.where((lab == lab[i]) & (ids != ids[i]))[0]
        d2 = ((x[same] - x[i]) ** 2).sum(axis=1)
        order = sorted(range(len(same)), key=lambda j: (d2[j], ids[same[j]]))[:3]
        for rank, j in enumerate(order, start=1):
            assert got[(p.row_id, rank)] == ids[same[j]]


@pytest.mark.parametrize("k", [1, 4])
def test_knn_across_small_blocks(spark, k):
    """Many vectors share the first feature, some repeat, one lies far out, and blocks hold a few vectors."""
    rng = np.random.default_rng(5)
    x = np.column_stack([np.where(rng.random(600) < 0.7, 3, rng.integers(0, 50, 600)),
                         rng.integers(0, 40, 600), rng.integers(0, 3, 600)]).astype(float)
    x[17] = [100_000, 7, 1]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "row_id long, a double, b double, c double")
    got = {}
    for r in knn(df, ["a", "b", "c"], k, block_size=20).collect():
        got.setdefault(r.row_id, {})[r["rank"]] = r.neighbor_id
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    for i in range(len(x)):
        order = [j for j in np.lexsort((np.arange(len(x)), d2[i])) if j != i][:k]
        assert [got[i][rank] for rank in range(1, k + 1)] == order


def test_blocks_stay_within_their_size(spark):
    """One value of the first feature holds nearly all vectors; the other feature splits them."""
    df = spark.range(3000).select(F.lit(0).cast("long").alias("grp"), F.when(F.col("id") < 5, 1.0).otherwise(2.0).alias("x0"),
                                  (F.col("id") / 10).alias("x1"), F.col("id").alias("vid"), F.lit(1).cast("long").alias("cnt"))
    ensure_checkpoint_dir(spark)
    blocks, levels = split_blocks(df, ["x0", "x1"], 100)
    sizes = blocks.groupBy(F.element_at("path", -1)).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] <= 100 and sizes[1] == 3000 and levels >= 2


def test_grading_shuffles_the_reports_once(spark, sf001):
    """Also where no table is small enough to be broadcast; the plan lists the way to the reports first."""
    from callgrade.plans import grading

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = grading.grade_call_windows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and plan.split("FileScan")[0].count("Exchange hashpartitioning") == 1


def test_csv_round_trip_keeps_every_value(spark, odd):
    back = telemetry.export_reports_csv(spark, odd)
    src = read_table(spark, odd, "stream_reports")
    assert back.schema == STREAM_REPORTS
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_json_round_trip_from_folder_glob_and_list(spark, odd):
    from callgrade.session import work_dir
    from callgrade.sources.sinks import json_sink

    src = read_table(spark, odd, "labelled_samples")
    path = json_sink(src, work_dir(spark, "json-test"), parts=3)
    reads = exports.labelled_json_reads(spark, path)
    for df in reads.values():
        assert df.schema == LABELLED_SAMPLES
        assert df.exceptAll(src).count() == 0 and src.exceptAll(df).count() == 0


def test_point_lines_round_trip(spark, odd):
    from callgrade.operators.parsing import delimited_scan

    accepted, _ = delimited_scan(read_table(spark, odd, "point_lines"), None)
    written = exports.export_point_lines(spark, odd)
    again, rejected = delimited_scan(written, None)
    assert rejected.count() == 0
    assert again.exceptAll(accepted).count() == 0 and accepted.exceptAll(again).count() == 0


def test_principal_components_are_orthonormal(spark, sf001):
    from callgrade.operators.features import extended_features
    from callgrade.sources.tables import EXTENDED_FEATURES

    ext = M.no_null(extended_features(read_table(spark, sf001, "stream_reports")), EXTENDED_FEATURES)
    z = M.standardize(ext.select("row_id", *EXTENDED_FEATURES), EXTENDED_FEATURES)
    vals, vecs = M.principal_components(z, EXTENDED_FEATURES, 3)
    assert np.allclose(vecs.T @ vecs, np.eye(3), atol=1e-9)
    assert list(vals) == sorted(vals, reverse=True)
    pcs = M.project(z, EXTENDED_FEATURES, vecs)
    var = pcs.agg(*[F.var_samp(f"pc{i}") for i in (1, 2, 3)]).first()
    assert np.allclose(list(var), vals, rtol=1e-6)


def test_votes_agree_with_grades(spark, odd):
    from callgrade.plans import grading

    graded = {(r.pcId, r.ssrc, r.window_start): r for r in grading.grade_call_windows(spark, odd).collect()}
    votes = {}
    for r in grading.window_grade_votes(spark, odd).collect():
        votes.setdefault((r.pcId, r.ssrc, r.window_start), {})[r.grade] = r.votes
    assert set(votes) <= set(graded)
    for key, g in graded.items():
        v = votes.get(key, {})
        assert sum(v.values()) <= g.bad_samples
        if g.bad_samples >= 2 and v:
            top = max(v.values())
            assert g.grade == min(k for k, n in v.items() if n == top)
