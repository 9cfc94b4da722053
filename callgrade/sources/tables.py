"""Declared schemas of the telemetry tables and a reader that never infers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, TS, B, I, D = T.LongType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STREAM_REPORTS = _schema(
    ("row_id", L), ("ts", TS), ("ingest_ts", TS), ("pcId", S), ("ssrc", L), ("mediaType", S),
    ("reportType", S), ("googRtt", L), ("packetsLost", L), ("googNacksReceived", L),
    ("googPlisReceived", L), ("googFirsReceived", L), ("googAdaptationChanges", L),
    ("googAvgEncodeMs", L), ("googEncodeUsagePercent", L), ("googFrameRateInput", L),
    ("googFrameRateSent", L), ("googCodecName", S), ("bytesSent", L), ("bytesReceived", L),
    ("videoOn", B),
)

STATS_SNAPSHOTS = _schema(("snap_id", L), ("pcId", S), ("client_ts", TS), ("video_on", B), ("stats", S))

WINDOW_FRAMES = _schema(("pcId", S), ("feature_set", S), ("sent_ts", TS), ("recv_ts", TS), ("payload", S))

CALL_EVENTS = _schema(("event_id", L), ("pcId", S), ("ts", TS), ("recv_ts", TS), ("kind", S))

LABELLED_SAMPLES = _schema(
    ("row_id", L), ("ts", TS), ("pcId", S), ("ssrc", L), ("googRtt", L), ("PL", L), ("Nacks", L),
    ("Plis", L), ("label", I),
)

OUTAGE_REPORTS = _schema(("row_id", L), ("ts", TS), ("ingest_ts", TS), ("pcId", S), ("ssrc", L), ("mediaType", S), ("reportType", S))

EXTENDED_SAMPLES = _schema(
    ("row_id", L), ("ts", TS), ("pcId", S), ("ssrc", L), ("googRtt", L), ("AdaptationChanges", L), ("googAvgEncodeMs", L),
    ("googEncodeUsagePercent", L), ("Firs", L), ("PL", L), ("Nacks", L), ("Plis", L), ("label", I),
)

POINT_LINES = _schema(("value", S))

SAMPLE_LINES = _schema(("line", S))

GRADE_ADVICE = _schema(("scale", I), ("grade", I), ("advice", S), ("message", S))

LABEL_GRADES = _schema(("label", I), ("grade", I))

FEATURES = _schema(
    ("row_id", L), ("ts", TS), ("pcId", S), ("ssrc", L), ("googRtt", L), ("PL", L), ("Nacks", L), ("Plis", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "stream_reports": STREAM_REPORTS,
    "stats_snapshots": STATS_SNAPSHOTS,
    "window_frames": WINDOW_FRAMES,
    "call_events": CALL_EVENTS,
    "labelled_samples": LABELLED_SAMPLES,
    "outage_reports": OUTAGE_REPORTS,
    "extended_samples": EXTENDED_SAMPLES,
    "point_lines": POINT_LINES,
    "sample_lines": SAMPLE_LINES,
    "grade_advice": GRADE_ADVICE,
    "label_grades": LABEL_GRADES,
    "label_grades_scale5": LABEL_GRADES,
}

# The four features of the served grader, in the order models expect them.
BASIC_FEATURES = ["googRtt", "PL", "Nacks", "Plis"]

# The eight features of the extended grader, in frame and model order.
EXTENDED_FEATURES = [
    "googRtt", "AdaptationChanges", "googAvgEncodeMs", "googEncodeUsagePercent", "Firs", "PL", "Nacks", "Plis",
]


def with_fields(schema: T.StructType, *fields: tuple[str, str]) -> T.StructType:
    """A copy of ``schema`` with extra nullable fields (``StructType.add`` would change the original)."""
    simple = {"date": T.DateType(), "string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
              "double": T.DoubleType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType()}
    extra = [T.StructField(n, simple[t], True) for n, t in fields]
    return T.StructType(list(schema.fields) + extra)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer merging)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def telemetry_scan(spark: SparkSession, fmt: str, path: str, schema: T.StructType = STREAM_REPORTS,
                   options: dict | None = None) -> DataFrame:
    """Load report documents from any Spark source with a declared schema."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)
