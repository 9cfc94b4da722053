"""Grading jobs: per-window grades and advice from raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.functions.columns import utc_day
from callgrade.operators import grading as G
from callgrade.session import work_dir
from callgrade.sources.tables import read_table


def grade_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every video sender in every 10-second window with the rule scorer; attach advice."""
    return G.grade_call_windows(read_table(spark, data_dir, "stream_reports"),
                                read_table(spark, data_dir, "label_grades"),
                                read_table(spark, data_dir, "grade_advice"))


GRADE_MAPS = {7: "label_grades", 5: "label_grades_scale5"}


def run_grade_call_windows(spark: SparkSession, input_dir: str, output_path: str, scorer=None, scale: int = 7) -> str:
    """Batch entry point: grade the reports under ``input_dir`` and write a table keyed by stream and window.

    The output is parquet partitioned by the UTC day of the window, so a rerun of the job
    for new days only touches those days.
    """
    graded = G.grade_call_windows(read_table(spark, input_dir, "stream_reports"),
                                  read_table(spark, input_dir, GRADE_MAPS[scale]),
                                  read_table(spark, input_dir, "grade_advice"), scale, scorer)
    (graded.withColumn("day", utc_day("window_start"))
     .hint("rebalance", F.col("day"), F.col("pcId")).sortWithinPartitions("pcId", "ssrc", "window_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(output_path))
    return output_path


def read_graded(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*G.GRADE_COLUMNS)


def grade_call_windows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job through its table: write the grades, then read them back."""
    out = run_grade_call_windows(spark, data_dir, work_dir(spark, "graded-windows"))
    return read_graded(spark, out)


def window_grade_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream, window and grade, the votes of samples not predicted good."""
    return G.window_grade_votes(read_table(spark, data_dir, "stream_reports"),
                                read_table(spark, data_dir, "label_grades"))


def hourly_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded windows per UTC hour and grade, and the distinct streams among them."""
    from callgrade.functions.columns import hour_start

    graded = grade_call_windows(spark, data_dir)
    return (graded.groupBy(hour_start("window_start").alias("hour"), "grade")
            .agg(F.count("*").alias("windows"),
                 F.count_distinct("pcId", "ssrc").alias("streams")))


# Reference SQL for the flagship grading job, in DuckDB's dialect over the raw tables.
GRADE_CALL_WINDOWS_SQL = """
WITH vs AS (
  SELECT * FROM stream_reports
  WHERE reportType = 'sender' AND lower(trim(mediaType)) = 'video'
), dedup AS (
  SELECT * FROM vs QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, ts ORDER BY row_id) = 1
), w AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start FROM dedup
), gate AS (
  SELECT pcId, ssrc, window_start, videoOn FROM w
  QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, window_start ORDER BY ts DESC, row_id DESC) = 1
), s AS (
  SELECT * FROM w WHERE googRtt IS NOT NULL AND googRtt <> 0 AND videoOn
), l AS (
  SELECT *, lag(packetsLost, 1, 0) OVER o AS p1, lag(googNacksReceived, 1, 0) OVER o AS p2,
         lag(googPlisReceived, 1, 0) OVER o AS p3
  FROM s WINDOW o AS (PARTITION BY pcId, ssrc ORDER BY ts, row_id)
), d AS (
  SELECT pcId, ssrc, window_start, googRtt,
         CASE WHEN packetsLost < p1 THEN packetsLost ELSE packetsLost - p1 END AS PL,
         CASE WHEN googNacksReceived < p2 THEN googNacksReceived ELSE googNacksReceived - p2 END AS Nacks,
         CASE WHEN googPlisReceived < p3 THEN googPlisReceived ELSE googPlisReceived - p3 END AS Plis
  FROM l
), lab AS (
  SELECT *, CASE WHEN googRtt >= 5000 THEN 2 WHEN Plis >= 3 THEN 7 WHEN Plis = 2 THEN 8 WHEN Plis = 1 THEN 6
                 WHEN PL >= 95 THEN 1 WHEN PL >= 85 THEN 0 WHEN Nacks >= 6 THEN 4 WHEN PL >= 50 THEN 9
                 WHEN PL > 0 THEN 5 ELSE 3 END AS label
  FROM d
), g AS (
  SELECT lab.*, lg.grade FROM lab LEFT JOIN label_grades lg ON lab.label = lg.label
), counts AS (
  SELECT pcId, ssrc, window_start, count(*) AS samples, count(*) FILTER (WHERE label <> 3) AS bad_samples
  FROM g GROUP BY pcId, ssrc, window_start
), votes AS (
  SELECT pcId, ssrc, window_start, grade FROM (
    SELECT pcId, ssrc, window_start, grade, count(*) AS n FROM g WHERE label <> 3 AND grade IS NOT NULL
    GROUP BY pcId, ssrc, window_start, grade)
  QUALIFY row_number() OVER (PARTITION BY pcId, ssrc, window_start ORDER BY n DESC, grade) = 1
)
SELECT c.pcId, c.ssrc, c.window_start, c.window_start + INTERVAL 10 SECOND AS window_end,
       c.samples, c.bad_samples,
       CAST(CASE WHEN c.bad_samples < 2 THEN 6 ELSE v.grade END AS INTEGER) AS grade, a.advice
FROM counts c
JOIN gate USING (pcId, ssrc, window_start)
LEFT JOIN votes v USING (pcId, ssrc, window_start)
LEFT JOIN (SELECT grade, advice FROM grade_advice WHERE scale = 7 AND grade IS NOT NULL) a
  ON a.grade = CASE WHEN c.bad_samples < 2 THEN 6 ELSE v.grade END
WHERE gate.videoOn
"""


_GRADED_SAMPLES_CTE = GRADE_CALL_WINDOWS_SQL.split("), counts AS (")[0].replace(
    "SELECT pcId, ssrc, window_start, googRtt,", "SELECT pcId, ssrc, window_start, ts, row_id, googRtt,")

# Reference SQL for the bad-sample votes of every graded window.
WINDOW_GRADE_VOTES_SQL = _GRADED_SAMPLES_CTE + """), graded AS (""" + GRADE_CALL_WINDOWS_SQL + """)
SELECT g.pcId, g.ssrc, g.window_start, g.grade, count(*) AS votes
FROM g JOIN graded USING (pcId, ssrc, window_start)
WHERE g.label <> 3 AND g.grade IS NOT NULL
GROUP BY g.pcId, g.ssrc, g.window_start, g.grade
"""

# Reference SQL for the hourly distribution of window grades.
HOURLY_GRADE_DISTRIBUTION_SQL = """
SELECT to_timestamp(floor(epoch_us(window_start) / 3600000000) * 3600) AS hour, grade, count(*) AS windows,
       count(DISTINCT (pcId, ssrc)) AS streams
FROM (""" + GRADE_CALL_WINDOWS_SQL + """) GROUP BY 1, 2
"""

# Reference SQL for column-major frames of each gated window's complete samples.
FRAME_ENCODE_SQL = _GRADED_SAMPLES_CTE + """), complete AS (
  SELECT * FROM g WHERE PL IS NOT NULL AND Nacks IS NOT NULL AND Plis IS NOT NULL
)
SELECT c.pcId, c.ssrc, c.window_start, count(*) AS samples,
       string_agg(CAST(googRtt AS VARCHAR), ',' ORDER BY ts, row_id) || ',' ||
       string_agg(CAST(PL AS VARCHAR), ',' ORDER BY ts, row_id) || ',' ||
       string_agg(CAST(Nacks AS VARCHAR), ',' ORDER BY ts, row_id) || ',' ||
       string_agg(CAST(Plis AS VARCHAR), ',' ORDER BY ts, row_id) AS payload
FROM complete c JOIN gate USING (pcId, ssrc, window_start)
WHERE gate.videoOn
GROUP BY c.pcId, c.ssrc, c.window_start
"""
