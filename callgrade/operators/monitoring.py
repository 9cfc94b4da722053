"""Watching a running service: relay load, video that was never graded, and drift away from the training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrade.functions.columns import MICROS_PER_HOUR, MICROS_PER_SECOND, any_nonzero, reset_delta, utc_day
from callgrade.operators.features import CHUNK, ORDER, STREAM
from callgrade.operators.frames import parse_frames
from callgrade.operators.reports import dedupe_in_chunks

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
#: Seconds of video in a frame, and how soon after a sample a closed camera drops the frame it would have been in.
FRAME_SECONDS = 10
TRAFFIC = ["bytesSent", "bytesReceived"]
DRIFT_FEATURES = ["googRtt", "PL", "Nacks", "Plis"]


def _period(micros: Column, length: int) -> Column:
    """The number of the period of ``length`` microseconds since the epoch."""
    return F.floor(micros / length).cast("long")


# ---- relay load -----------------------------------------------------------------------------

def peak_calls(reports: DataFrame) -> DataFrame:
    """Per UTC hour (hours since the epoch) the most calls that are on at one instant: hour, peak_calls.

    A call is on from its first to its last report, both included. It is listed in every hour it touches, and calls that
    start or end at the same instant are added up first, so an hour holds at most one row per instant.
    """
    at = F.unix_micros("ts")
    calls = reports.groupBy("pcId").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first is not null")
    hours = calls.select("first", "last", F.explode(F.sequence(
        _period(F.col("first"), MICROS_PER_HOUR), _period(F.col("last"), MICROS_PER_HOUR))).alias("hour"))
    start = F.greatest("first", F.col("hour") * MICROS_PER_HOUR)
    end = F.when(F.col("last") < (F.col("hour") + 1) * MICROS_PER_HOUR, F.col("last"))
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                      F.struct(end.alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    instants = hours.select("hour", F.inline(changes)).where("at is not null").groupBy("hour", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # A call still counts at the instant of its last report.
    on = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("hour").orderBy("at")) + F.col("closed")
    return instants.select("hour", on.alias("on")).groupBy("hour").agg(F.max("on").alias("peak_calls"))


def carried_bytes(reports: DataFrame) -> DataFrame:
    """Bytes sent and received per UTC hour and minute (both since the epoch): _hour, minute, bytesSent, bytesReceived.

    Increases between reports of the same hour come from a window per stream and hour. Those from one hour to the next come
    from the first and last values of each hour, so the reports are shuffled once and no stream is ordered in one task.
    """
    rows = dedupe_in_chunks(reports, TRAFFIC)
    minute = _period(F.unix_micros("ts"), MICROS_PER_MINUTE).alias("minute")
    value = {c: F.when(F.col(c) >= 0, F.col(c)) for c in TRAFFIC}
    earlier = Window.partitionBy(*STREAM, CHUNK).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.select(CHUNK, minute, *(reset_delta(v, F.last(v, ignorenulls=True).over(earlier)).alias(c) for c, v in value.items()))

    order = {c: F.when(v.isNotNull(), F.struct(*ORDER)) for c, v in value.items()}
    ends = rows.groupBy(*STREAM, CHUNK).agg(
        *(F.min_by(F.struct(minute, v.alias("value")), order[c]).alias(f"first_{c}") for c, v in value.items()),
        *(F.max_by(v, order[c]).alias(f"last_{c}") for c, v in value.items()))
    hours_before = Window.partitionBy(*STREAM).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    more = {c: reset_delta(f"first_{c}.value", F.last(f"last_{c}", ignorenulls=True).over(hours_before)) for c in TRAFFIC}
    ends = ends.select(CHUNK, *(F.struct(F.col(f"first_{c}.minute"), v.alias("more")).alias(c) for c, v in more.items()))
    # Both counters in one list: two branches would each shuffle the reports again.
    nothing = F.lit(None).cast("long")
    between = F.array(*(F.struct(F.col(f"{c}.minute").alias("minute"), *((F.col(f"{c}.more") if c == d else nothing).alias(d) for d in TRAFFIC))
                        for c in TRAFFIC))
    inside = inside.unionByName(ends.select(CHUNK, F.inline(between)).where("minute is not null"))
    return inside.groupBy(CHUNK, "minute").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TRAFFIC))


def relay_load(reports: DataFrame) -> DataFrame:
    """Per UTC hour with a call on: the most simultaneous calls, the bytes they carried, and the busiest minute's bytes.

    Bytes are the increases of each stream's counters; after a restart that is the new value. Null and negative values are
    skipped, and a stream's first value adds nothing, as its bytes may be older than the recording. Copies of a report count once.
    """
    hours = carried_bytes(reports).groupBy(F.col(CHUNK).alias("hour")).agg(
        F.sum("bytesSent").alias("bytes_sent"), F.sum("bytesReceived").alias("bytes_received"),
        F.max(F.col("bytesSent") + F.col("bytesReceived")).alias("peak_minute_bytes"))
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("bytes_sent", "bytes_received", "peak_minute_bytes")]
    return peak_calls(reports).join(hours, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), "peak_calls", *totals)


# ---- ungraded video -------------------------------------------------------------------------

def _by_minute(spans: DataFrame, until: str) -> DataFrame:
    """Cut spans [start, end) of a call at full minutes; ``until`` names the column that holds the span's end."""
    minutes = F.sequence(_period(F.col("start"), MICROS_PER_MINUTE), _period(F.col("end") - 1, MICROS_PER_MINUTE))
    return spans.select("pcId", "start", "end", F.explode(minutes).alias("minute")).select(
        "pcId", "minute", F.greatest("start", F.col("minute") * MICROS_PER_MINUTE).alias("at"), F.lit(False).alias("is_sample"),
        F.col("end").alias(until))


def ungraded_video(samples: DataFrame, frames: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per call: its samples, those in a graded frame, those dropped because the camera went off, and those that got lost.

    A frame covers as many seconds before it was sent as it has samples, at least ``FRAME_SECONDS``. Malformed frames cover
    nothing. Samples and spans meet in minutes of a call, so a call that is always on is spread over all tasks.
    """
    sent, polled = F.unix_micros("sent_ts"), F.unix_micros("client_ts")
    good = parse_frames(frames).where("reason is null and n > 0")
    graded = good.select("pcId", (sent - F.greatest("n", F.lit(FRAME_SECONDS)).cast("long") * MICROS_PER_SECOND).alias("start"), sent.alias("end"))
    off = snapshots.where("not video_on").select("pcId", (polled - FRAME_SECONDS * MICROS_PER_SECOND).alias("start"), polled.alias("end"))
    points = samples.select("pcId", _period(polled, MICROS_PER_MINUTE).alias("minute"), polled.alias("at"), F.lit(True).alias("is_sample"))
    rows = points.unionByName(_by_minute(graded, "graded_until"), allowMissingColumns=True).unionByName(
        _by_minute(off, "off_until"), allowMissingColumns=True)
    so_far = Window.partitionBy("pcId", "minute").orderBy("at", "is_sample")
    within = lambda until: F.coalesce(F.max(until).over(so_far) > F.col("at"), F.lit(False))
    seen = rows.select("pcId", "is_sample", within("graded_until").alias("graded"), within("off_until").alias("off")).where("is_sample")
    return seen.groupBy("pcId").agg(
        F.count("*").alias("samples"), F.count_if("graded").alias("graded"),
        F.count_if(~F.col("graded") & F.col("off")).alias("camera_off"), F.count_if(~F.col("graded") & ~F.col("off")).alias("lost"))


# ---- drift ----------------------------------------------------------------------------------

def _value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How often each feature has each value (null included) among the impaired rows."""
    entries = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value")) for c in DRIFT_FEATURES))
    impaired = rows.where(any_nonzero("PL", "Nacks", "Plis"))
    return impaired.select(*keys, F.inline(entries)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def training_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Per UTC day and feature: how far the live values are from the training values.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic; ``outside`` counts live values beyond the training range.
    Both sides are first reduced to counts per distinct value. Between two live values only the training share grows, so
    the largest difference lies at a live value or just below one, and no day meets every training value.
    """
    live = _value_counts(live.withColumn("day", utc_day("ts")), ["day"])
    training = _value_counts(training, []).where("value is not null")
    values = training.unionByName(live.select("feature", "value", F.lit(0).cast("long").alias("n")).where("value is not null"))
    of_feature = Window.partitionBy("feature")
    known = values.groupBy("feature", "value").agg(F.sum("n").alias("n")).select(
        "feature", "value", F.sum("n").over(of_feature.orderBy("value")).alias("upto"), F.col("n").alias("here"),
        F.sum("n").over(of_feature).alias("total"))
    of_day = Window.partitionBy("day", "feature")
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    rows = live.join(known, ["feature", "value"], "left").select(
        "day", "feature", present.alias("n"), "upto", (F.col("upto") - F.col("here")).alias("below"), "total",
        F.sum(present).over(of_day.orderBy("value")).alias("live_upto"), F.sum(present).over(of_day).alias("live_total"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    live_below = F.try_divide((F.col("live_upto") - F.col("n")).cast("double"), F.col("live_total"))
    apart = F.greatest(F.abs(share("live_upto", "live_total") - share("upto", "total")), F.abs(live_below - share("below", "total")))
    beyond = F.when(F.col("total") > 0, F.when((F.col("upto") == 0) | (F.col("below") == F.col("total")), F.col("n")).otherwise(0))
    return rows.groupBy("day", "feature").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("live_values"), F.max(apart).alias("distance"), F.sum(beyond).alias("outside"))
