"""Hand-worked cases: counter deltas, window votes, frames, neighbours, interpolation."""

import datetime as dt

from pyspark.sql import functions as F
from callgrade.operators import grading as G
from callgrade.operators.features import extract_sender_features
from callgrade.operators.neighbors import knn
from callgrade.operators.rebalance import remove_tomek_links
from callgrade.functions.columns import interpolate
from callgrade.sources.tables import STREAM_REPORTS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def reports(spark, rows):
    """Made-up video-sender reports: (pcId, ssrc, second, rtt, packetsLost, nacks, plis)."""
    out = []
    for i, (pc, ssrc, sec, rtt, pl, nk, pli) in enumerate(rows):
        out.append((i + 1, T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=sec + 1), pc, ssrc, "video",
                    "sender", rtt, pl, nk, pli, 0, 0, 0, 0, 0, 0, "VP8", 0, None, True))
    return spark.createDataFrame(out, STREAM_REPORTS)


def deltas(spark, rows):
    f = extract_sender_features(reports(spark, rows)).orderBy("pcId", "ssrc", "ts").collect()
    return [(r.pcId, r.PL) for r in f]


def test_growth_reset_and_skipped_rows(spark):
    assert [d for _, d in deltas(spark, [("a", 1, 0, 50, 5, 0, 0), ("a", 1, 1, 50, 5, 0, 0),
                                        ("a", 1, 2, 50, 9, 0, 0)])] == [5, 0, 4]
    assert [d for _, d in deltas(spark, [("a", 1, 0, 50, 9, 0, 0), ("a", 1, 1, 50, 2, 0, 0),
                                        ("a", 1, 2, 50, 3, 0, 0)])] == [9, 2, 1]
    # The middle row has RTT 0: it is not a sample and does not feed the previous value.
    assert [d for _, d in deltas(spark, [("a", 1, 0, 50, 5, 0, 0), ("a", 1, 1, 0, 7, 0, 0),
                                        ("a", 1, 2, 50, 10, 0, 0)])] == [5, 5]


def test_null_counter_and_two_streams(spark):
    assert [d for _, d in deltas(spark, [("a", 1, 0, 50, 5, 0, 0), ("a", 1, 1, 50, None, 0, 0),
                                        ("a", 1, 2, 50, 9, 0, 0), ("a", 1, 3, 50, 9, 0, 0)])] == [5, None, None, 0]
    got = deltas(spark, [("a", 1, 0, 50, 3, 0, 0), ("a", 1, 1, 50, 4, 0, 0), ("a", 2, 0, 50, 10, 0, 0)])
    assert got == [("a", 3), ("a", 1), ("a", 10)]


def test_deltas_cross_hour_boundaries(spark):
    rows = [("a", 1, s, 50, s // 600, 0, 0) for s in range(3000, 11000, 700)]
    got = [d for _, d in deltas(spark, rows)]
    values = [s // 600 for s in range(3000, 11000, 700)]
    assert got == [values[0]] + [b - a if b >= a else b for a, b in zip(values, values[1:])]


def vote(spark, labels):
    mapping = {0: 0, 1: 0, 2: 1, 3: 6, 4: 0, 5: 4, 6: 5, 7: 0, 8: 3, 9: 2}
    grades = [mapping[x] for x in labels if x != 3]
    df = spark.createDataFrame([(grades, len(grades))], "g array<int>, n long")
    return df.select(G.vote_grade(F.col("g"), F.col("n"))).first()[0]


def test_window_votes(spark):
    assert vote(spark, [3, 3, 3]) == 6
    assert vote(spark, [3, 3, 0]) == 6
    assert vote(spark, [3, 3, 3, 3, 5, 5]) == 4
    assert vote(spark, [5, 5, 2, 2]) == 1
    assert vote(spark, [0, 1, 4, 6, 6]) == 0
    assert vote(spark, [6, 6, 9]) == 5


POINTS = [(1, 0.0, 0.0, 0), (2, 3.0, 4.0, 0), (3, 3.0, 5.0, 1), (4, 10.0, 10.0, 1), (5, 10.0, 10.0, 1)]


def test_nearest_neighbours_and_tomek(spark):
    df = spark.createDataFrame(POINTS, "row_id long, x double, y double, label int")
    nn = {r.row_id: (r.neighbor_id, r.distance) for r in knn(df, ["x", "y"], 1).collect()}
    assert nn == {1: (2, 5.0), 2: (3, 1.0), 3: (2, 1.0), 4: (5, 0.0), 5: (4, 0.0)}
    kept = remove_tomek_links(df, ["x", "y"]).collect()
    assert sorted(r.row_id for r in kept) == [1, 4, 5]


def test_interpolation_directions(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0], 0.5)], "x array<double>, n array<double>, u double")
    row = df.select(interpolate("x", "n", "u").alias("t"), interpolate("x", "n", "u", "away").alias("a")).first()
    assert list(row.t) == [1.5, 2.0] and list(row.a) == [-1.5, -2.0]
