"""Reports on graded calls: the five-level scale, quality per call, and what follows each advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.operators import grading as G
from callgrade.plans.grading import GRADE_CALL_WINDOWS_SQL, grade_call_windows, read_graded, run_grade_call_windows
from callgrade.session import ensure_checkpoint_dir, work_dir


def grade_call_windows_scale5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window grades on the five-level advice scale, written as a table by stream and window and read back."""
    out = run_grade_call_windows(spark, data_dir, work_dir(spark, "graded-windows-scale5"), scale=5)
    return read_graded(spark, out)


def quality_per_call(graded: DataFrame) -> DataFrame:
    """One row per call: its graded windows, mean and worst grade, and the advice its poor windows needed most.

    A window is poor below the best grade. Equally frequent advice goes to the lower grade; null grades and null
    advice are ignored.
    """
    ensure_checkpoint_dir(graded.sparkSession)
    # A few rows per stream, kept because both summaries below read them: the reports are graded once.
    streams = graded.groupBy("pcId", "ssrc", "grade", "advice").agg(
        F.count("*").alias("n"), F.min("window_start").alias("start"), F.max("window_end").alias("end")).checkpoint()
    poor = F.col("grade") < G.BEST_GRADE[7]
    calls = streams.groupBy("pcId").agg(
        F.count_distinct("ssrc").alias("streams"), F.sum("n").alias("windows"),
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.try_divide(F.sum(F.col("grade") * F.col("n")), F.sum(F.when(F.col("grade").isNotNull(), F.col("n"))))
        .alias("mean_grade"),
        F.min("grade").alias("worst_grade"), F.sum(F.when(poor, F.col("n")).otherwise(0)).alias("poor_windows"))
    needed = (streams.filter(poor & F.col("advice").isNotNull()).groupBy("pcId", "advice")
              .agg(F.sum("n").alias("n"), F.min("grade").alias("low"))
              .groupBy("pcId").agg(F.max_by("advice", F.struct("n", -F.col("low"))).alias("main_advice")))
    return calls.join(needed, "pcId", "left")


def call_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video quality of every call over its whole length."""
    return quality_per_call(grade_call_windows(spark, data_dir))


def outcomes_per_advice(graded: DataFrame) -> DataFrame:
    """Per advice: its windows, those with a directly following window, and whether that was better, same or worse.

    Every window is listed at its end and at its start; a window and its successor meet where the two are equal. So
    a long stream is spread over all tasks instead of being ordered in one.
    """
    sides = F.array(F.struct(F.col("window_end").alias("at"), F.lit(True).alias("ends")),
                    F.struct(F.col("window_start").alias("at"), F.lit(False).alias("ends")))
    meeting = (graded.select("pcId", "ssrc", "grade", "advice", F.inline(sides)).groupBy("pcId", "ssrc", "at").agg(
        F.count_if("ends").alias("ending"), F.count_if(~F.col("ends")).alias("starting"),
        F.max(F.when(F.col("ends"), F.col("advice"))).alias("advice"),
        F.max(F.when(F.col("ends"), F.col("grade"))).alias("grade"),
        F.max(F.when(~F.col("ends"), F.col("grade"))).alias("next_grade")).filter("ending > 0"))
    return meeting.groupBy("advice").agg(
        F.count("*").alias("windows"), F.count_if(F.col("starting") > 0).alias("followed"),
        F.count_if(F.col("next_grade") > F.col("grade")).alias("better"),
        F.count_if(F.col("next_grade") == F.col("grade")).alias("same"),
        F.count_if(F.col("next_grade") < F.col("grade")).alias("worse"))


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether calls recover after each kind of advice."""
    return outcomes_per_advice(grade_call_windows(spark, data_dir))


# Reference SQL for window grades on the five-level scale.
GRADE_CALL_WINDOWS_SCALE5_SQL = (GRADE_CALL_WINDOWS_SQL.replace("label_grades lg", "label_grades_scale5 lg")
                                 .replace("scale = 7", "scale = 5").replace("THEN 6 ELSE v.grade", "THEN 4 ELSE v.grade"))

# Reference SQL for the quality of each call.
CALL_QUALITY_REPORT_SQL = "WITH w AS (" + GRADE_CALL_WINDOWS_SQL + """), needed AS (
  SELECT pcId, advice FROM w WHERE grade < 6 AND advice IS NOT NULL GROUP BY pcId, advice
  QUALIFY row_number() OVER (PARTITION BY pcId ORDER BY count(*) DESC, min(grade)) = 1
)
SELECT w.pcId, count(DISTINCT ssrc) AS streams, count(*) AS windows, min(window_start) AS first_start,
       max(window_end) AS last_end, avg(grade) AS mean_grade, min(grade) AS worst_grade,
       count(*) FILTER (WHERE grade < 6) AS poor_windows, any_value(needed.advice) AS main_advice
FROM w LEFT JOIN needed ON w.pcId = needed.pcId GROUP BY w.pcId
"""

# Reference SQL for what follows each advice.
ADVICE_OUTCOMES_SQL = "WITH w AS (" + GRADE_CALL_WINDOWS_SQL + """)
SELECT a.advice, count(*) AS windows, count(b.pcId) AS followed, count(*) FILTER (WHERE b.grade > a.grade) AS better,
       count(*) FILTER (WHERE b.grade = a.grade) AS same, count(*) FILTER (WHERE b.grade < a.grade) AS worse
FROM w a LEFT JOIN w b ON a.pcId = b.pcId AND a.ssrc = b.ssrc AND b.window_start = a.window_end GROUP BY a.advice
"""
