"""Reports for those who run the service: relay capacity, video that got no grade, and when to retrain the grader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrade.operators import features as FE
from callgrade.operators import monitoring as MO
from callgrade.operators import snapshots as SN
from callgrade.plans.serving import DECODE_GRADE_FRAMES_SQL, SNAPSHOT_SENDER_SAMPLES_SQL
from callgrade.plans.telemetry import EXTRACT_SENDER_FEATURES_SQL
from callgrade.sources.tables import read_table


def relay_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many calls the relay serves at once and how many bytes they carry, per UTC hour."""
    return MO.relay_load(read_table(spark, data_dir, "stream_reports"))


def ungraded_video_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each served call's video was graded, dropped with the camera, or lost."""
    snapshots = read_table(spark, data_dir, "stats_snapshots")
    return MO.ungraded_video(SN.sender_samples(snapshots), read_table(spark, data_dir, "window_frames"), snapshots)


def training_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how far live impaired samples are from those the served grader was trained on."""
    live = FE.extract_sender_features(read_table(spark, data_dir, "stream_reports"))
    return MO.training_drift(live, read_table(spark, data_dir, "labelled_samples"))


# Reference SQL for the relay load: every instant at which a call starts is compared with all calls.
RELAY_LOAD_BY_HOUR_SQL = """
WITH r AS (
  SELECT *, epoch_us(ts) AS t FROM stream_reports QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), calls AS (
  SELECT min(t) AS a, max(t) AS b FROM r GROUP BY pcId
), hours AS (
  SELECT a, unnest(range(a // 3600000000, b // 3600000000 + 1)) AS hour FROM calls
), instants AS (
  SELECT DISTINCT hour, greatest(a, hour * 3600000000) AS t FROM hours
), peaks AS (
  SELECT hour, max(n) AS peak_calls
  FROM (SELECT hour, t, count(*) AS n FROM instants JOIN calls ON a <= t AND b >= t GROUP BY ALL) GROUP BY hour
), counters AS (
  SELECT pcId, ssrc, t, 'sent' AS way, bytesSent AS v FROM r WHERE bytesSent >= 0
  UNION ALL SELECT pcId, ssrc, t, 'received', bytesReceived FROM r WHERE bytesReceived >= 0
), steps AS (
  SELECT t, way, v, lag(v) OVER (PARTITION BY pcId, ssrc, way ORDER BY t) AS p FROM counters
), minutes AS (
  SELECT t // 60000000 AS minute, sum(b) AS b, coalesce(sum(b) FILTER (way = 'sent'), 0) AS sent
  FROM (SELECT t, way, CASE WHEN v < p THEN v ELSE v - p END AS b FROM steps WHERE p IS NOT NULL) GROUP BY minute
), carried AS (
  SELECT minute // 60 AS hour, sum(sent) AS sent, sum(b - sent) AS received, max(b) AS most FROM minutes GROUP BY ALL
)
SELECT make_timestamp(hour * 3600000000) AS hour, peak_calls, coalesce(sent, 0) AS bytes_sent, coalesce(received, 0) AS bytes_received,
       coalesce(most, 0) AS peak_minute_bytes
FROM peaks LEFT JOIN carried USING (hour)
"""

# Reference SQL for ungraded video: every sample looks for a frame that covers it and for a closed camera after it.
UNGRADED_VIDEO_REPORT_SQL = "WITH s AS (" + SNAPSHOT_SENDER_SAMPLES_SQL + "), f AS (" + DECODE_GRADE_FRAMES_SQL + """), seen AS (
  SELECT pcId,
         EXISTS (SELECT 1 FROM f WHERE f.pcId = s.pcId AND epoch_us(s.client_ts) < epoch_us(f.sent_ts)
                 AND epoch_us(s.client_ts) >= epoch_us(f.sent_ts) - greatest(f.samples, 10) * 1000000) AS graded,
         EXISTS (SELECT 1 FROM stats_snapshots o WHERE o.pcId = s.pcId AND NOT o.video_on AND o.client_ts > s.client_ts
                 AND epoch_us(o.client_ts) <= epoch_us(s.client_ts) + 10000000) AS off
  FROM s
)
SELECT pcId, count(*) AS samples, count(*) FILTER (graded) AS graded, count(*) FILTER (NOT graded AND off) AS camera_off,
       count(*) FILTER (NOT graded AND NOT off) AS lost
FROM seen GROUP BY pcId
"""

_FEATURE_VALUES = "unnest(['googRtt', 'PL', 'Nacks', 'Plis']) AS feature, unnest([googRtt, PL, Nacks, Plis]) AS v"

# Reference SQL for drift: both shares at every value that either side has.
TRAINING_DRIFT_REPORT_SQL = "WITH live AS (SELECT epoch_us(ts) // 86400000000 AS d, " + _FEATURE_VALUES \
    + " FROM (" + EXTRACT_SENDER_FEATURES_SQL + ") WHERE PL <> 0 OR Nacks <> 0 OR Plis <> 0), training AS (SELECT " + _FEATURE_VALUES \
    + """ FROM labelled_samples WHERE PL <> 0 OR Nacks <> 0 OR Plis <> 0
), points AS (
  SELECT DISTINCT feature, v AS x FROM (SELECT feature, v FROM live UNION ALL SELECT feature, v FROM training) WHERE v IS NOT NULL
), known AS (
  SELECT feature, x, count(*) FILTER (v <= x) / nullif(count(v), 0) AS share FROM points JOIN training USING (feature) GROUP BY ALL
), found AS (
  SELECT d, feature, x, count(*) FILTER (v <= x) / nullif(count(v), 0) AS share FROM points JOIN live USING (feature) GROUP BY ALL
), apart AS (
  SELECT d, feature, max(abs(found.share - known.share)) AS distance FROM found JOIN known USING (feature, x) GROUP BY ALL
), ends AS (
  SELECT feature, min(v) AS low, max(v) AS high FROM training GROUP BY feature
)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, feature, count(v) AS live_values, any_value(distance) AS distance,
       CASE WHEN count(v) > 0 AND any_value(low) IS NOT NULL THEN count(*) FILTER (v < low OR v > high) END AS outside
FROM live LEFT JOIN apart USING (d, feature) LEFT JOIN ends USING (feature) GROUP BY d, feature
"""
