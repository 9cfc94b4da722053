"""Label-to-grade lookup, advice, and the per-window majority vote.

A window's grade: with fewer than ``min_bad`` samples outside the good class it gets
the best grade; otherwise the most frequent grade among the bad samples, ties to the
lowest grade. Votes pool by grade, not by label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrade.functions.columns import rule_label
from callgrade.operators.features import BASIC_COUNTERS, CHUNK, ORDER, sender_timeline, with_deltas

GOOD_LABEL = 3
BEST_GRADE = {7: 6, 5: 4}
MIN_BAD = 2
WINDOW = "10 seconds"
# The largest lookup that is shipped to every task instead of being shuffled.
LOOKUP_BROADCAST_ROWS = 100_000


def small_lookup(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking that its size is bounded."""
    return F.broadcast(df) if df.count() <= max_rows else df


def grade_map(label_grades: DataFrame) -> DataFrame:
    """label -> grade, one row per label."""
    return small_lookup(label_grades.select(F.col("label").alias("_map_label"), F.col("grade").alias("_map_grade"))
                        .dropDuplicates(["_map_label"]))


def label_to_grade(df: DataFrame, label_grades: DataFrame, label: str = "label", out: str = "grade") -> DataFrame:
    """Attach the grade of each row's label; a label missing from the map gives a null grade."""
    m = grade_map(label_grades)
    return df.join(m, F.col(label) == F.col("_map_label"), "left").drop("_map_label") \
        .withColumnRenamed("_map_grade", out)


def advice_table(grade_advice: DataFrame, scale: int = 7) -> DataFrame:
    """grade -> (advice, message) on one scale; statuses without a grade are left out."""
    rows = grade_advice.filter((F.col("scale") == scale) & F.col("grade").isNotNull())
    picked = rows.groupBy(F.col("grade").alias("_adv_grade")).agg(
        F.min_by(F.struct("advice", "message"), F.col("advice")).alias("_adv"))
    return small_lookup(picked.select("_adv_grade", F.col("_adv.advice").alias("advice"),
                                      F.col("_adv.message").alias("message")))


def grade_to_advice(df: DataFrame, grade_advice: DataFrame, scale: int = 7, grade: str = "grade",
                    with_message: bool = True) -> DataFrame:
    """Attach advice (and message) for each row's grade; a null or unknown grade gives nulls."""
    adv = advice_table(grade_advice, scale)
    if not with_message:
        adv = adv.drop("message")
    return df.join(adv, F.col(grade) == F.col("_adv_grade"), "left").drop("_adv_grade")


def graded_timeline(reports: DataFrame, scorer=None) -> DataFrame:
    """Video-sender timeline with video-off rows kept out of the deltas, and a label per scored sample.

    ``scorer`` maps a DataFrame with PL, Nacks, Plis and googRtt to one with a ``label``
    column; the default is the fixed rule scorer. Rows that are not samples get a null label.
    """
    tl = with_deltas(sender_timeline(reports, list(BASIC_COUNTERS), require_video_on=True), BASIC_COUNTERS)
    if scorer is None:
        return tl.withColumn("label", F.when(F.col("is_sample"), rule_label()))
    return scorer(tl)


def window_rows(timeline: DataFrame, label_grades: DataFrame, good_label: int = GOOD_LABEL,
                duration: str = WINDOW) -> DataFrame:
    """Timeline rows with their grade, a bad-sample flag and their epoch-aligned window."""
    rows = label_to_grade(timeline, label_grades)
    scored = F.col("is_sample") & F.col("label").isNotNull()
    return rows.select(
        "*",
        scored.alias("scored"),
        (scored & (F.col("label") != good_label)).alias("bad"),
        F.window("ts", duration).alias("window"),
    )


def grade_windows(rows: DataFrame, best: int = 6, min_bad: int = MIN_BAD) -> DataFrame:
    """One row per (stream, window) holding a scored sample whose latest report has video on.

    Grouping keeps the hour chunk among the keys: windows nest in hours, so the
    partitioning of the timeline is reused and the vote needs no further shuffle.
    """
    agg = rows.groupBy("pcId", "ssrc", CHUNK, "window").agg(
        F.max_by(F.col("videoOn"), F.struct(*[F.col(c) for c in ORDER])).alias("_video_at_close"),
        F.count_if(F.col("scored")).alias("samples"),
        F.count_if(F.col("bad")).alias("bad_samples"),
        F.mode(F.when(F.col("bad"), F.col("grade")), True).alias("_top_grade"),
    )
    return agg.filter(F.coalesce(F.col("_video_at_close"), F.lit(False)) & (F.col("samples") > 0)).select(
        "pcId", "ssrc",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "samples", "bad_samples",
        F.when(F.col("bad_samples") < min_bad, F.lit(best)).otherwise(F.col("_top_grade")).cast("int").alias("grade"),
    )


def window_votes(rows: DataFrame) -> DataFrame:
    """Votes per (stream, window, grade) from bad samples, for every window with any vote."""
    return rows.filter("bad").groupBy("pcId", "ssrc", CHUNK, "window", "grade").agg(
        F.count("*").alias("votes")
    ).select("pcId", "ssrc", F.col("window.start").alias("window_start"), F.col("grade").cast("int"), "votes")


GRADE_COLUMNS = ["pcId", "ssrc", "window_start", "window_end", "samples", "bad_samples", "grade", "advice"]


def grade_call_windows(reports: DataFrame, label_grades: DataFrame, grade_advice: DataFrame, scale: int = 7,
                       scorer=None) -> DataFrame:
    """The flagship grading job: raw reports to one grade and advice code per stream and 10 s window."""
    rows = window_rows(graded_timeline(reports, scorer), label_grades)
    graded = grade_windows(rows, best=BEST_GRADE[scale])
    return grade_to_advice(graded, grade_advice, scale, with_message=False).select(*GRADE_COLUMNS)


def window_grade_votes(reports: DataFrame, label_grades: DataFrame) -> DataFrame:
    """Per graded window and grade, the votes of samples not predicted good.

    One aggregation per (stream, window) yields the gate, the sample count and the bad
    samples' grades (a 10-second window holds a handful of polls); counting those grades
    afterwards groups by a superset of the same keys, so nothing is shuffled again.
    """
    rows = window_rows(graded_timeline(reports), label_grades)
    agg = rows.groupBy("pcId", "ssrc", CHUNK, "window").agg(
        F.max_by(F.col("videoOn"), F.struct(*[F.col(c) for c in ORDER])).alias("_video_at_close"),
        F.count_if(F.col("scored")).alias("samples"),
        F.collect_list(F.when(F.col("bad"), F.col("grade"))).alias("_bad_grades"),
    )
    kept = agg.filter(F.coalesce(F.col("_video_at_close"), F.lit(False)) & (F.col("samples") > 0))
    votes = kept.select("pcId", "ssrc", CHUNK, "window", F.explode("_bad_grades").alias("grade")) \
        .groupBy("pcId", "ssrc", CHUNK, "window", "grade").agg(F.count("*").alias("votes"))
    return votes.select("pcId", "ssrc", F.col("window.start").alias("window_start"), F.col("grade").cast("int"),
                        "votes")


def vote_grade(bad_grades: Column, bad_count: Column, best: int = 6, min_bad: int = MIN_BAD) -> Column:
    """The vote on an array of bad samples' grades: best below ``min_bad``, else the lowest most frequent."""
    counted = F.aggregate(
        bad_grades, F.create_map().cast("map<int,int>"),
        lambda acc, g: F.map_concat(F.map_filter(acc, lambda k, v: k != g),
                                    F.create_map(g, F.coalesce(acc[g], F.lit(0)) + 1)),
    )
    entries = F.map_entries(counted)
    ranked = F.array_sort(entries, lambda a, b: F.when(a["value"] > b["value"], -1)
                          .when(a["value"] < b["value"], 1)
                          .when(a["key"] < b["key"], -1)
                          .when(a["key"] > b["key"], 1).otherwise(0))
    return F.when(bad_count < min_bad, F.lit(best)).otherwise(ranked[0]["key"]).cast("int")
