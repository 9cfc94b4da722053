"""Laws of exports, samples and estimates: nothing is lost on the way, and estimates stay near the exact value."""

import os

import pytest
from pyspark.sql import functions as F

from callgrade.functions.columns import hour_start, utc_day
from callgrade.operators import features as FE
from callgrade.plans import exports, labelled, telemetry, training
from callgrade.sources.tables import read_table
from tests.util import bag


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def features(spark, small):
    return telemetry.extract_sender_features(spark, small).persist()


def test_every_point_line_is_exported_or_rejected(spark, odd):
    lines = read_table(spark, odd, "point_lines").count()
    rejected = exports.point_line_rejections(spark, odd).collect()
    assert all(r.reason and r.lines > 0 for r in rejected)
    assert exports.export_point_lines(spark, odd).count() + sum(r.lines for r in rejected) == lines


def test_oversampled_lines_keep_the_input(spark, small):
    before = bag(read_table(spark, small, "point_lines").collect())
    after = bag(exports.smote_minority_lines(spark, small).select("value").collect())
    added = after - before
    assert not before - after and added and all(float(line.split(",")[0]) == 1.0 for (line,) in added)


def test_training_set_is_one_file_with_all_samples(spark, small):
    found = exports.export_training_set(spark, small)
    columns = [*training.FEATURES, "label"]
    want = read_table(spark, small, "labelled_samples").select(*(F.col(c).cast("double") for c in columns))
    assert len(found.inputFiles()) == 1 and bag(found.select(*columns).collect()) == bag(want.collect())


def test_vectors_survive_their_export(spark, small):
    found = {r.row_id: r for r in exports.vector_json_roundtrip_query(spark, small).collect()}
    scaled = {r.row_id: r for r in labelled.standardize_features(spark, small).collect()}
    rows = read_table(spark, small, "labelled_samples").dropna(subset=training.FEATURES).collect()
    assert len(found) == len(rows) == len(scaled)
    for r in rows:
        assert found[r.row_id].features == [r[c] for c in training.FEATURES]
        assert found[r.row_id].scaledFeatures == pytest.approx(list(scaled[r.row_id])[-4:])


def test_features_are_stored_by_day_and_in_order(spark, small, features):
    by_day = features.groupBy(utc_day("ts").alias("day")).agg(F.count("*"))
    assert bag(telemetry.features_by_day(spark, small).collect()) == bag(by_day.collect())
    stored = [tuple(r) for r in telemetry.sort_by_stream_time(spark, small).collect()]
    place = [telemetry.FEATURES.fieldNames().index(c) for c in telemetry.SORT_ORDER]
    assert bag(stored) == bag(features.collect())
    assert stored == sorted(stored, key=lambda r: [r[i] for i in place])


def test_thinning_keeps_every_impaired_sample_once(spark, small, features):
    impaired = {r.row_id for r in features.where("PL <> 0 or Nacks <> 0 or Plis <> 0").collect()}
    kept = training.thin_quiet_rows(spark, small).where("stratum = 'impaired'").collect()
    assert len(kept) == len(impaired) and {r.row_id for r in kept} == impaired


def test_sample_has_about_its_share(spark, sf001):
    rows, kept = read_table(spark, sf001, "labelled_samples").count(), labelled.bernoulli_sample(spark, sf001).count()
    assert abs(kept - 0.1 * rows) < 4 * (rows * 0.1 * 0.9) ** 0.5


def test_estimates_are_near_the_exact_values(spark, sf001):
    reports = read_table(spark, sf001, "stream_reports")
    exact = {r.day: r for r in reports.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("pcId", "ssrc").alias("streams"), F.count_distinct("pcId").alias("connections")).collect()}
    found = telemetry.approx_distinct_streams_per_day(spark, sf001).collect()
    assert {r.day for r in found} == set(exact)
    for r in found:
        assert r.streams == pytest.approx(exact[r.day].streams, rel=0.05) and r.connections == pytest.approx(exact[r.day].connections, rel=0.05)

    estimates = telemetry.approx_rtt_percentiles(spark, sf001)
    samples = FE.extended_features(reports).select(hour_start("ts").alias("hour"), F.col("googCodecName").alias("codec"), "googRtt")
    same = F.col("e.hour").eqNullSafe(F.col("s.hour")) & F.col("e.codec").eqNullSafe(F.col("s.codec"))
    upto, below = F.avg((F.col("googRtt") <= F.col("p90")).cast("int")), F.avg((F.col("googRtt") < F.col("p90")).cast("int"))
    ranks = estimates.alias("e").join(samples.alias("s"), same).groupBy("e.hour", "e.codec", "samples").agg(
        upto.alias("upto"), below.alias("below"), F.count("*").alias("n")).collect()
    assert len(ranks) == estimates.count() and all(r.samples == r.n and r.upto >= 0.899 and r.below <= 0.901 for r in ranks)
