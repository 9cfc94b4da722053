"""Worked cases of the service reports, on rows made up for the tests."""

import datetime as dt

from callgrade.operators import monitoring as MO

T0 = dt.datetime(2026, 3, 2, 10, 0)
REPORT = "row_id long, ts timestamp, pcId string, ssrc long, bytesSent long, bytesReceived long"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_relay_load_over_restarts_pauses_and_hours(spark):
    rows = [
        (1, at(0), "a", 1, 500, None),       # first value: may be older than the recording
        (2, at(60), "a", 1, 700, None),      # +200
        (3, at(60), "a", 1, 9999, None),     # a copy with a higher row_id doesn't count
        (4, at(120), "a", 1, None, None),
        (5, at(180), "a", 1, 40, None),      # restart: +40
        (6, at(3 * 3600), "a", 1, 140, None),  # +100, three hours later; the call was on all the time
        (7, at(180), "b", 2, None, 10),      # starts as the next one ends
        (8, at(100), "c", 3, None, -1),
        (9, at(180), "c", 3, None, 5),
    ]
    load = {r.hour.hour: tuple(r)[1:] for r in MO.relay_load(spark.createDataFrame(rows, REPORT)).collect()}
    first = T0.hour
    assert load == {first: (3, 240, 0, 200), first + 1: (1, 0, 0, 0), first + 2: (1, 0, 0, 0), first + 3: (1, 100, 0, 100)}


def test_relay_load_shuffles_the_reports_once(spark, sf001):
    from callgrade.sources.tables import read_table

    load = MO.carried_bytes(read_table(spark, sf001, "stream_reports"))
    load.collect()
    plan = load._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_video_is_graded_dropped_or_lost(spark):
    samples = spark.createDataFrame([("a", at(s)) for s in (49, 50, 59, 60, 80, 90, 95)], "pcId string, client_ts timestamp")
    frame = ("a", "basic", at(60), at(61), ",".join(["1"] * 12))  # three samples cover ten seconds
    frames = spark.createDataFrame([frame, frame, ("a", "basic", at(100), at(101), "x,1,1,1")],
                                   "pcId string, feature_set string, sent_ts timestamp, recv_ts timestamp, payload string")
    snapshots = spark.createDataFrame([("a", at(90), False), ("b", at(96), False)], "pcId string, client_ts timestamp, video_on boolean")
    assert [tuple(r) for r in MO.ungraded_video(samples, frames, snapshots).collect()] == [("a", 7, 2, 1, 4)]


def test_equal_samples_have_not_drifted(spark):
    rows = [(at(i), v, 1, 0, None) for i, v in enumerate([10, 20, 20, 30])]
    live = spark.createDataFrame(rows, "ts timestamp, googRtt long, PL long, Nacks long, Plis long")
    found = {r.feature: (r.live_values, r.distance, r.outside) for r in MO.training_drift(live, live.unionAll(live)).collect()}
    assert found == {"googRtt": (4, 0.0, 0), "PL": (4, 0.0, 0), "Nacks": (4, 0.0, 0), "Plis": (0, None, None)}
    apart = {r.feature: (r.distance, r.outside) for r in MO.training_drift(live, live.where("googRtt = 20")).collect()}
    assert apart["googRtt"] == (0.25, 2)
