"""Versioned tables: an update counts as a whole or not at all, also when the job is stopped in the middle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrade.operators.features import extract_sender_features
from callgrade.plans.incremental import feature_table, run_ingest_batch
from callgrade.session import work_dir
from callgrade.sources.grades import GradeStore
from callgrade.sources.tables import read_table
from callgrade.sources.versioned import FAN_IN, VersionedTable, merge_batch

PAIRS = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])


def smallest(rows):
    return rows.groupBy("key").agg(F.min("value").alias("value"))


def stop_before_switch(monkeypatch):
    """Make the next switch fail, as if the job had been stopped after its files were written."""
    def stopped(self, version):
        monkeypatch.undo()
        raise InterruptedError("stopped")

    monkeypatch.setattr(VersionedTable, "switch", stopped)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merged_batches_survive_stops_and_repeats(spark, monkeypatch):
    table = VersionedTable(spark, work_dir(spark, "versioned-test"))
    want = {}
    for i in range(2 * FAN_IN):
        rows = [(k % 5, 100 - i * (k % 3)) for k in range(i, i + 4)]
        for k, v in rows:
            want[k] = min(v, want.get(k, v))
        batch = smallest(spark.createDataFrame(rows, PAIRS))
        if i % 5 == 2:
            before = bag(table.read("pairs", PAIRS))
            stop_before_switch(monkeypatch)
            with pytest.raises(InterruptedError):
                merge_batch(table, "job", i, batch, "pairs", smallest)
            assert bag(table.read("pairs", PAIRS)) == before
        merge_batch(table, "job", i, batch, "pairs", smallest)
        merge_batch(table, "job", i, smallest(spark.createDataFrame([(0, -1)], PAIRS)), "pairs", smallest)
    assert bag(smallest(table.read("pairs", PAIRS))) == sorted(want.items())
    assert len(table.current().folders("pairs")) <= FAN_IN


def test_a_second_writer_is_refused(spark):
    table = VersionedTable(spark, work_dir(spark, "versioned-test"))
    version = table.current()
    table.switch(version)
    with pytest.raises(RuntimeError, match="another job"):
        table.switch(version)


def spread(spark, write):
    def with_many_files(*args):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            return write(*args)
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return with_many_files


def test_one_calls_grades_are_found_in_few_files(spark, monkeypatch):
    schema = T.StructType.fromDDL("pcId string, at timestamp, grade int")
    store = GradeStore(spark, work_dir(spark, "grades-test"), schema, "at")
    start = dt.datetime(2026, 3, 2)
    # So few rows would share a file; this gives them as many files as a large batch has.
    monkeypatch.setattr(GradeStore, "write", spread(spark, GradeStore.write))
    for batch in range(3):
        rows = [(f"call-{c:02d}", start + dt.timedelta(days=batch, seconds=s), c % 7) for c in range(40) for s in range(20)]
        grades = spark.createDataFrame(rows, schema).repartition(8)
        store.publish(grades, batch, "job")
        store.publish(grades, batch, "job")
    assert store.grades().count() == 3 * 40 * 20
    day = start + dt.timedelta(days=1)
    found = store.grades_of("call-07", day + dt.timedelta(seconds=5), day + dt.timedelta(days=1))
    assert found.count() == 15 and {r.pcId for r in found.collect()} == {"call-07"}
    read = store.read_folders(store.files_of("call-07", day, day + dt.timedelta(days=1)), schema)
    assert read.select(F.to_date("at")).distinct().count() == 1 and read.count() < 800 / 2
    assert store.files_of("call-07", start - dt.timedelta(days=9), start) == [] == store.grades_of("none", start, day).collect()


def test_incremental_features_survive_a_stop(spark, sf001, monkeypatch):
    reports = read_table(spark, sf001, "stream_reports")
    low, high = reports.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    table = work_dir(spark, "incremental-test")
    for part in (0.3, 0.5, 1.0):
        until = low + (high - low) * part
        if part == 0.5:
            stop_before_switch(monkeypatch)
            with pytest.raises(InterruptedError):
                run_ingest_batch(spark, reports, table, until)
        assert run_ingest_batch(spark, reports, table, until)
        assert not run_ingest_batch(spark, reports, table, until)
        arrived = reports.where(F.col("ingest_ts") <= F.lit(until))
        if part != 0.3:
            assert bag(feature_table(spark, table)) == bag(extract_sender_features(arrived))
