"""Jobs over raw stream reports and the feature table derived from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.functions.columns import hour_start, normalized_media, utc_day
from callgrade.operators import features as FE
from callgrade.operators import reports as R
from callgrade.operators import samples as S
from callgrade.session import work_dir
from callgrade.sources.tables import FEATURES, STREAM_REPORTS, read_table, with_fields


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_reports")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.extract_sender_features(_reports(spark, data_dir))


# ---- raw reports ----------------------------------------------------------------------------

def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports per media type and report type."""
    return R.report_counts(_reports(spark, data_dir))


def stream_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every media stream: kind, first and last report, report count, polling gaps, camera-off reports."""
    return R.stream_inventory(_reports(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late reports reach the index, per UTC hour of their own time."""
    return R.late_arrival_profile(_reports(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the raw reports."""
    return R.data_quality_profile(_reports(spark, data_dir))


def dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (pcId, ssrc, ts), the lowest row_id."""
    cols = ["row_id", "pcId", "ssrc", "ts", "ingest_ts"]
    return FE.dedupe_reports(_reports(spark, data_dir).select(*cols)).select(*cols)


def video_sender_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video sender reports, whatever the case or padding of the media type."""
    cols = ["row_id", "ts", "pcId", "ssrc", "mediaType", "googRtt", "packetsLost", "googNacksReceived",
            "googPlisReceived", "videoOn"]
    return FE.video_sender_filter(_reports(spark, data_dir)).select(*cols)


def reports_in_time_range(spark: SparkSession, data_dir: str, start: str = "2026-03-08T00:00:00Z",
                          end: str = "2026-03-09T00:00:00Z", start_inclusive: bool = True,
                          end_inclusive: bool = False) -> DataFrame:
    """Reports whose ts lies in a range (one UTC day by default; start inclusive, end exclusive).

    Bounds given as text carry their zone ('Z' for UTC), so the session time zone plays no part.
    """
    reports = _reports(spark, data_dir).select("row_id", "ts", "pcId")
    return R.time_range_filter(reports, start, end, start_inclusive, end_inclusive)


def approx_distinct_streams_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct streams and connections reporting each UTC day."""
    return R.approx_distinct_per_day(_reports(spark, data_dir))


def approx_rtt_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile RTT per UTC hour and codec over video-sender samples."""
    ext = FE.extended_features(_reports(spark, data_dir))
    q = F.percentile_approx("googRtt", [0.5, 0.9, 0.99], accuracy)
    return (ext.groupBy(hour_start("ts").alias("hour"), F.col("googCodecName").alias("codec"))
            .agg(F.count("*").alias("samples"), q.alias("q"))
            .select("hour", "codec", "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# ---- ingest ---------------------------------------------------------------------------------

INGEST_COLUMNS = [f.name for f in STREAM_REPORTS.fields]


def run_ingest_reports(spark: SparkSession, input_path: str, output_dir: str) -> dict[str, str]:
    """Batch entry point: validate raw reports, quarantine bad rows with a reason, drop re-deliveries.

    Writes ``clean`` (partitioned by UTC day of ts) and ``quarantine`` under ``output_dir``.
    """
    raw = spark.read.schema(STREAM_REPORTS).parquet(input_path)
    checked = R.validate_reports(raw)
    clean_path, quarantine_path = os.path.join(output_dir, "clean"), os.path.join(output_dir, "quarantine")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    clean = FE.dedupe_reports(valid).withColumn("day", utc_day("ts"))
    clean.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(clean_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def ingest_stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reports table, written by the ingest job and read back."""
    out = run_ingest_reports(spark, os.path.join(data_dir, "stream_reports.parquet"),
                             work_dir(spark, "ingest-reports"))
    return spark.read.schema(STREAM_REPORTS).parquet(out["clean"]).select(*INGEST_COLUMNS)


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports written as CSV with a header, then read back with the declared schema."""
    from callgrade.sources.sinks import csv_roundtrip

    return csv_roundtrip(spark, _reports(spark, data_dir), STREAM_REPORTS, work_dir(spark, "reports-csv"))


# ---- feature table --------------------------------------------------------------------------

def run_extract_features(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Batch entry point: read reports with a declared schema, derive features, write the feature table.

    The table is partitioned by UTC day, the unit later jobs select and reruns replace.
    """
    reports = spark.read.schema(STREAM_REPORTS).parquet(input_path)
    feats = FE.extract_sender_features(reports).withColumn("day", utc_day("ts"))
    (feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(output_path))
    return output_path


def extract_sender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample RTT and reset-aware counter increments of every video sender."""
    return _features(spark, data_dir)


def extract_sender_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as the batch job writes it, read back."""
    out = run_extract_features(spark, os.path.join(data_dir, "stream_reports.parquet"),
                               work_dir(spark, "features"))
    return spark.read.schema(FEATURES).parquet(out).select(*FE.FEATURE_COLUMNS)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-feature form of each video-sender sample, with the encoder gauges."""
    return FE.extended_features(_reports(spark, data_dir))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter restart among video-sender samples."""
    return FE.counter_resets(_reports(spark, data_dir))


def codec_impairment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of impaired video-sender samples per codec."""
    return S.codec_impairment_rates(FE.extended_features(_reports(spark, data_dir)))


def top_lossy_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten video senders that lost the most packets."""
    return S.top_lossy_streams(_features(spark, data_dir))


def rtt_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows without an absurd round-trip time."""
    return S.rtt_outlier_filter(_features(spark, data_dir))


def impaired_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with any new loss, NACK or PLI."""
    return S.impaired_filter(_features(spark, data_dir))


def delta_pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiet and single-NACK feature rows, tagged."""
    return S.delta_pattern(_features(spark, data_dir)).select("row_id", "pattern")


def impairment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of impaired samples per video sender, with totals."""
    return S.impairment_episodes(S.impaired_filter(_features(spark, data_dir)))


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n feature rows in time order."""
    return S.first_rows(_features(spark, data_dir), n)


def write_features_by_day(features: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Store features in one folder per UTC day; with ``days``, replace only those days' folders."""
    out = features.withColumn("day", utc_day("ts"))
    if days is not None:
        out = out.filter(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    # One file a day, or several where adaptive execution splits a large day.
    (out.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def features_by_day(spark: SparkSession, data_dir: str, rerun_days: tuple[str, ...] = ("2026-03-08", "2026-03-09")
                    ) -> DataFrame:
    """Write the feature table by day, rerun a few days, and count the rows stored per day."""
    path = work_dir(spark, "features-by-day")
    feats = _features(spark, data_dir)
    write_features_by_day(feats, path)
    write_features_by_day(feats, path, list(rerun_days))
    stored = spark.read.schema(with_fields(FEATURES, ("day", "date"))).parquet(path)
    return stored.groupBy(F.col("day").cast("date").alias("day")).agg(F.count("*").alias("rows"))


SORT_ORDER = ["ssrc", "pcId", "ts", "row_id"]


def write_sorted_features(features: DataFrame, path: str) -> None:
    """Write features in global (ssrc, pcId, ts, row_id) order: range-partitioned, sorted, files in order."""
    features.orderBy(*SORT_ORDER).write.mode("overwrite").parquet(path)


def sort_by_stream_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written in stream and time order, read back."""
    path = work_dir(spark, "features-sorted")
    write_sorted_features(_features(spark, data_dir), path)
    return spark.read.schema(FEATURES).parquet(path)


# Reference SQL for the feature table, in DuckDB's dialect over stream_reports.
EXTRACT_SENDER_FEATURES_SQL = """
WITH vs AS (
  SELECT * FROM stream_reports WHERE reportType = 'sender' AND lower(trim(mediaType)) = 'video'
), dedup AS (
  SELECT * FROM vs QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), s AS (
  SELECT * FROM dedup WHERE googRtt IS NOT NULL AND googRtt <> 0
), l AS (
  SELECT *, lag(packetsLost, 1, 0) OVER o AS p1, lag(googNacksReceived, 1, 0) OVER o AS p2,
         lag(googPlisReceived, 1, 0) OVER o AS p3
  FROM s WINDOW o AS (PARTITION BY pcId, ssrc ORDER BY ts, row_id)
)
SELECT row_id, ts, pcId, ssrc, googRtt,
       CASE WHEN packetsLost < p1 THEN packetsLost ELSE packetsLost - p1 END AS PL,
       CASE WHEN googNacksReceived < p2 THEN googNacksReceived ELSE googNacksReceived - p2 END AS Nacks,
       CASE WHEN googPlisReceived < p3 THEN googPlisReceived ELSE googPlisReceived - p3 END AS Plis
FROM l
"""

# Reference SQL for report counts per media and report type.
REPORT_COUNTS_SQL = """
SELECT lower(trim(mediaType)) AS media, reportType, count(*) AS reports
FROM stream_reports GROUP BY 1, 2
"""

# Reference SQL for the hourly lateness profile.
LATE_ARRIVAL_PROFILE_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 60000000) AS late_rows,
       max((epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0) AS max_lag_seconds
FROM stream_reports GROUP BY 1
"""

# Reference SQL for video sender reports.
VIDEO_SENDER_REPORTS_SQL = """
SELECT row_id, ts, pcId, ssrc, mediaType, googRtt, packetsLost, googNacksReceived, googPlisReceived, videoOn
FROM stream_reports WHERE lower(trim(mediaType)) = 'video' AND reportType = 'sender'
"""

# Reference SQL for one UTC day of reports.
REPORTS_IN_TIME_RANGE_SQL = """
SELECT row_id, ts, pcId FROM stream_reports
WHERE ts >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

# Reference SQL for deduplicated reports.
DEDUPE_REPORTS_SQL = """
SELECT row_id, pcId, ssrc, ts, ingest_ts FROM stream_reports
QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
"""

# Reference SQL for the impaired feature rows, over the feature table's SQL.
IMPAIRED_SAMPLES_SQL = "SELECT * FROM (" + EXTRACT_SENDER_FEATURES_SQL + """) f
WHERE coalesce(PL <> 0, false) OR coalesce(Nacks <> 0, false) OR coalesce(Plis <> 0, false)
"""

# Reference SQL for the RTT cap on feature rows.
RTT_OUTLIER_FILTER_SQL = "SELECT * FROM (" + EXTRACT_SENDER_FEATURES_SQL + ") f WHERE googRtt <= 7000000"

# Reference SQL for quiet and single-NACK tags.
DELTA_PATTERN_ROWS_SQL = "SELECT row_id, CASE WHEN Nacks = 0 THEN 'quiet' ELSE 'single_nack' END AS pattern FROM (" \
    + EXTRACT_SENDER_FEATURES_SQL + ") f WHERE PL = 0 AND Plis = 0 AND Nacks IN (0, 1)"

# Reference SQL for the ten lossiest streams.
TOP_LOSSY_STREAMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pl_total DESC, pcId, ssrc) AS INTEGER) AS rank, pcId, ssrc, pl_total, samples
FROM (SELECT pcId, ssrc, CAST(coalesce(sum(PL), 0) AS BIGINT) AS pl_total, count(*) AS samples
      FROM (""" + EXTRACT_SENDER_FEATURES_SQL + """) f GROUP BY pcId, ssrc)
ORDER BY pl_total DESC, pcId, ssrc LIMIT 10
"""

# Reference SQL for the first twenty feature rows.
PREVIEW_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, row_id) AS INTEGER) AS rank, * FROM (
  SELECT * FROM (""" + EXTRACT_SENDER_FEATURES_SQL + """) f ORDER BY ts, row_id LIMIT 20)
"""


def hourly_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports (copies once) and distinct streams per UTC hour and report type."""
    return R.hourly_report_counts(_reports(spark, data_dir))


# Reference SQL for counter restarts among samples.
COUNTER_RESETS_SQL = """
WITH vs AS (
  SELECT * FROM stream_reports WHERE reportType = 'sender' AND lower(trim(mediaType)) = 'video'
), dedup AS (
  SELECT * FROM vs QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), s AS (
  SELECT *, row_number() OVER o AS rn, lag(packetsLost) OVER o AS p1, lag(googNacksReceived) OVER o AS p2,
         lag(googPlisReceived) OVER o AS p3
  FROM dedup WHERE googRtt IS NOT NULL AND googRtt <> 0
  WINDOW o AS (PARTITION BY pcId, ssrc ORDER BY ts, row_id)
)
SELECT row_id, pcId, ssrc, ts, 'packetsLost' AS counter, p1 AS previous, packetsLost AS value FROM s
  WHERE rn > 1 AND packetsLost < p1
UNION ALL SELECT row_id, pcId, ssrc, ts, 'googNacksReceived', p2, googNacksReceived FROM s
  WHERE rn > 1 AND googNacksReceived < p2
UNION ALL SELECT row_id, pcId, ssrc, ts, 'googPlisReceived', p3, googPlisReceived FROM s
  WHERE rn > 1 AND googPlisReceived < p3
"""

# Reference SQL for the eight-feature form.
EXTENDED_FEATURES_SQL = """
WITH vs AS (
  SELECT * FROM stream_reports WHERE reportType = 'sender' AND lower(trim(mediaType)) = 'video'
), dedup AS (
  SELECT * FROM vs QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), l AS (
  SELECT *, lag(googAdaptationChanges, 1, 0) OVER o AS pa, lag(googFirsReceived, 1, 0) OVER o AS pf,
         lag(packetsLost, 1, 0) OVER o AS p1, lag(googNacksReceived, 1, 0) OVER o AS p2,
         lag(googPlisReceived, 1, 0) OVER o AS p3
  FROM dedup WHERE googRtt IS NOT NULL AND googRtt <> 0
  WINDOW o AS (PARTITION BY pcId, ssrc ORDER BY ts, row_id)
)
SELECT row_id, ts, pcId, ssrc, googRtt,
  CASE WHEN googAdaptationChanges < pa THEN googAdaptationChanges ELSE googAdaptationChanges - pa END,
  googAvgEncodeMs, googEncodeUsagePercent,
  CASE WHEN googFirsReceived < pf THEN googFirsReceived ELSE googFirsReceived - pf END,
  CASE WHEN packetsLost < p1 THEN packetsLost ELSE packetsLost - p1 END,
  CASE WHEN googNacksReceived < p2 THEN googNacksReceived ELSE googNacksReceived - p2 END,
  CASE WHEN googPlisReceived < p3 THEN googPlisReceived ELSE googPlisReceived - p3 END,
  googFrameRateInput, googFrameRateSent, googCodecName
FROM l
"""

# Reference SQL for impairment shares per codec.
CODEC_IMPAIRMENT_RATES_SQL = "SELECT googCodecName AS codec, count(*) AS samples, " \
    "count(*) FILTER (WHERE coalesce(PL <> 0, false) OR coalesce(Nacks <> 0, false) OR coalesce(Plis <> 0, false))" \
    " AS impaired, impaired / samples AS share FROM (" + EXTENDED_FEATURES_SQL.replace(
        "CASE WHEN packetsLost < p1 THEN packetsLost ELSE packetsLost - p1 END,",
        "CASE WHEN packetsLost < p1 THEN packetsLost ELSE packetsLost - p1 END AS PL,").replace(
        "CASE WHEN googNacksReceived < p2 THEN googNacksReceived ELSE googNacksReceived - p2 END,",
        "CASE WHEN googNacksReceived < p2 THEN googNacksReceived ELSE googNacksReceived - p2 END AS Nacks,").replace(
        "CASE WHEN googPlisReceived < p3 THEN googPlisReceived ELSE googPlisReceived - p3 END,",
        "CASE WHEN googPlisReceived < p3 THEN googPlisReceived ELSE googPlisReceived - p3 END AS Plis,") \
    + ") f GROUP BY googCodecName"

# Reference SQL for the stream inventory.
STREAM_INVENTORY_SQL = """
WITH d AS (
  SELECT * FROM stream_reports QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), g AS (
  SELECT *, lag(ts) OVER (PARTITION BY pcId, ssrc ORDER BY ts, row_id) AS prev_ts FROM d
), m AS (
  SELECT pcId, ssrc, lower(trim(mediaType)) AS media, count(*) AS n FROM d GROUP BY ALL
), r AS (
  SELECT pcId, ssrc, reportType, count(*) AS n FROM d GROUP BY ALL
)
SELECT g.pcId, g.ssrc,
  (SELECT media FROM m WHERE m.pcId = g.pcId AND m.ssrc = g.ssrc ORDER BY n DESC, media LIMIT 1) AS media,
  (SELECT reportType FROM r WHERE r.pcId = g.pcId AND r.ssrc = g.ssrc ORDER BY n DESC, reportType LIMIT 1),
  min(ts), max(ts), count(*),
  count(*) FILTER (WHERE epoch_us(ts) - epoch_us(prev_ts) > 2000000),
  count(*) FILTER (WHERE NOT videoOn)
FROM g GROUP BY g.pcId, g.ssrc
"""

# Reference SQL for impairment episodes over the impaired feature rows.
IMPAIRMENT_EPISODES_SQL = """
WITH f AS (""" + IMPAIRED_SAMPLES_SQL + """
), e AS (
  SELECT *, CASE WHEN lag(ts) OVER o IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER o) >= 5000000
            THEN 1 ELSE 0 END AS new_ep
  FROM f WINDOW o AS (PARTITION BY pcId, ssrc ORDER BY ts, row_id)
), n AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY pcId, ssrc ORDER BY ts, row_id ROWS UNBOUNDED PRECEDING) AS ep FROM e
)
SELECT pcId, ssrc, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       CAST(coalesce(sum(PL), 0) AS BIGINT), CAST(coalesce(sum(Nacks), 0) AS BIGINT),
       CAST(coalesce(sum(Plis), 0) AS BIGINT)
FROM n GROUP BY pcId, ssrc, ep
"""

# Reference SQL for the dirt profile.
DATA_QUALITY_PROFILE_SQL = """
SELECT 'rows' AS metric, count(*) AS value FROM stream_reports
UNION ALL SELECT 'redeliveries', count(*) - (SELECT count(*) FROM (SELECT DISTINCT pcId, ssrc, ts FROM stream_reports))
  FROM stream_reports
UNION ALL SELECT 'late_rows', count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 60000000) FROM stream_reports
UNION ALL SELECT 'sender_rtt_zero', count(*) FILTER (WHERE reportType = 'sender' AND googRtt = 0) FROM stream_reports
UNION ALL SELECT 'sender_rtt_null', count(*) FILTER (WHERE reportType = 'sender' AND googRtt IS NULL)
  FROM stream_reports
UNION ALL SELECT 'media_type_not_lower', count(*) FILTER (WHERE mediaType NOT IN ('video', 'audio'))
  FROM stream_reports
UNION ALL SELECT 'negative_packets_lost', count(*) FILTER (WHERE packetsLost < 0) FROM stream_reports
UNION ALL SELECT 'null_packets_lost', count(*) FILTER (WHERE packetsLost IS NULL) FROM stream_reports
UNION ALL SELECT 'counter_restarts', count(*) FROM (""" + COUNTER_RESETS_SQL + ")"

# Reference SQL for the clean reports table: valid rows, mediaType normalized, one row per report.
INGEST_STREAM_REPORTS_SQL = """
SELECT row_id, ts, ingest_ts, pcId, ssrc, lower(trim(mediaType)) AS mediaType, reportType, googRtt, packetsLost,
       googNacksReceived, googPlisReceived, googFirsReceived, googAdaptationChanges, googAvgEncodeMs,
       googEncodeUsagePercent, googFrameRateInput, googFrameRateSent, googCodecName, bytesSent, bytesReceived, videoOn
FROM stream_reports
WHERE lower(trim(mediaType)) IN ('video', 'audio') AND reportType IN ('sender', 'receiver')
  AND ssrc BETWEEN 0 AND 4294967295 AND (googRtt IS NULL OR googRtt >= 0)
QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
"""

# Reference SQL for reports and streams per UTC hour and report type.
HOURLY_REPORT_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, reportType,
       count(*) AS reports, count(DISTINCT (pcId, ssrc)) AS streams
FROM (SELECT DISTINCT ON (pcId, ssrc, ts) * FROM stream_reports ORDER BY pcId, ssrc, ts, row_id)
GROUP BY 1, 2
"""
