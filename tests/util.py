"""Helpers to compare Spark results with DuckDB reference SQL."""

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["stream_reports", "stats_snapshots", "window_frames", "call_events", "labelled_samples", "point_lines",
          "sample_lines", "outage_reports", "extended_samples", "grade_advice", "label_grades", "label_grades_scale5"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql):
    got = bag([tuple(r) for r in spark_df.collect()])
    want = bag(con.execute(sql).fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra={list(extra.items())[:3]} missing={list(missing.items())[:3]}"
