"""Session lifecycle: call start and end, camera toggles, and the client's status line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrade.functions.columns import hour_index, seconds_between
from callgrade.operators.reports import is_late
from callgrade.operators.sequence import carried_last

EVENT_ORDER = ["ts", "event_id"]
CHUNK = "_hour"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; re-deliveries are identical copies."""
    return events.dropDuplicates(["event_id"])


def video_off_intervals(events: DataFrame) -> DataFrame:
    """Camera-off intervals per session in (ts, event_id) order, whatever the arrival order.

    Video is on at the start; a 'video_off' while on opens an interval, and the next
    'video_on' or 'call_end' closes it. Repeated toggles to the same state change nothing.
    """
    ev = distinct_events(events).withColumn(CHUNK, hour_index("ts"))
    turns_on = F.col("kind").isin("video_on", "call_end")
    state = F.when(F.col("kind") == "video_off", F.lit(False)).when(turns_on, F.lit(True))
    ev = carried_last(ev, ["pcId"], EVENT_ORDER, CHUNK, state, "_on_before")
    ev = carried_last(ev, ["pcId"], EVENT_ORDER, CHUNK, F.when(turns_on, F.col("ts")), "off_end", reverse=True)
    opens = (F.col("kind") == "video_off") & F.coalesce(F.col("_on_before"), F.lit(True))
    return ev.filter(opens).select(
        "pcId", F.col("ts").alias("off_start"), "off_end",
        seconds_between("off_end", "ts").alias("seconds"),
    )


def session_durations(events: DataFrame) -> DataFrame:
    """Per session: first start, last end, duration, camera-off count, events and late events."""
    ev = distinct_events(events)
    started = F.min(F.when(F.col("kind") == "call_start", F.col("ts")))
    ended = F.max(F.when(F.col("kind") == "call_end", F.col("ts")))
    return ev.groupBy("pcId").agg(
        started.alias("started"), ended.alias("ended"),
        F.count_if(F.col("kind") == "video_off").alias("video_offs"),
        F.count("*").alias("events"),
        F.count_if(is_late("ts", "recv_ts")).alias("late_events"),
    ).withColumn("seconds", seconds_between("ended", "started")).select(
        "pcId", "started", "ended", "seconds", "video_offs", "events", "late_events")


STATUS_RANK = {"waiting": 1, "no_video": 2}


def status_changes(events: DataFrame, graded_frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every status change: (pcId, status, grade, as_of, priority) from events and graded frames.

    Priority breaks ties at equal times: an event beats a grade, 'no_video' beats
    'waiting', and between grades the lower grade wins.
    """
    # A repeated event yields the same change, so deduplication only trims work.
    ev = (distinct_events(events) if dedupe else events).filter(F.col("kind").isin("call_start", "video_on",
                                                                                      "video_off"))
    status = F.when(F.col("kind") == "video_off", F.lit("no_video")).otherwise(F.lit("waiting"))
    from_events = ev.select(
        "pcId", status.alias("status"), F.lit(None).cast("int").alias("grade"), F.col("ts").alias("as_of"),
        F.struct(F.col("ts"), F.lit(1).alias("is_event"),
                 F.when(status == "no_video", F.lit(2)).otherwise(F.lit(1)).alias("rank"),
                 F.lit(0).alias("neg_grade")).alias("priority"),
    )
    from_frames = graded_frames.select(
        "pcId", F.col("advice").alias("status"), F.col("grade").cast("int"), F.col("sent_ts").alias("as_of"),
        F.struct(F.col("sent_ts").alias("ts"), F.lit(0).alias("is_event"), F.lit(0).alias("rank"),
                 (-F.col("grade")).alias("neg_grade")).alias("priority"),
    )
    return from_events.unionByName(from_frames)


def latest_status(changes: DataFrame) -> DataFrame:
    """The winning change per session (an aggregation, partial per task, so a busy session is cheap)."""
    best = F.max_by(F.struct("status", "grade", "as_of"), F.col("priority")).alias("s")
    return changes.groupBy("pcId").agg(best).select("pcId", "s.status", "s.grade", "s.as_of")
