"""Raw statistics snapshots polled by the grading client.

``stats`` is JSON text: report id -> object of string-valued fields. It is parsed once
into ``map<string, map<string, string>>``; JSON object order is kept, which matters
because the video sender is the *last* report carrying ``googNacksReceived``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrade.functions.columns import hour_index, leading_integer, reset_delta, rule_label, seconds_between
from callgrade.operators.sequence import carried_last

STATS_TYPE = "map<string, map<string, string>>"
CONNECTION_REPORT = "Conn-audio-1-0"
SENDER_MARKER = "googNacksReceived"
GRADING_FIELDS = ["googRtt", "packetsLost", "googNacksReceived", "googPlisReceived"]
SNAP_ORDER = ["client_ts", "snap_id"]
CHUNK = "_hour"


def parse_stats(snapshots: DataFrame) -> DataFrame:
    """Add ``reports``: the parsed stats map."""
    return snapshots.withColumn("reports", F.from_json("stats", STATS_TYPE))


def report_fields(snapshots: DataFrame, fields: list[str] = GRADING_FIELDS) -> DataFrame:
    """Per (snapshot, report): which of ``fields`` the report carries, in that order; reports with none are left out."""
    entries = parse_stats(snapshots).select("snap_id", F.explode(F.map_entries("reports")).alias("e"))
    present = F.filter(F.array(*[F.lit(f) for f in fields]), lambda f: F.map_contains_key(F.col("e.value"), f))
    return entries.select("snap_id", F.col("e.key").alias("report_id"), present.alias("fields")) \
        .filter(F.size("fields") > 0)


INDEXED_TEXT = ["mediaType", "googCodecName"]
INDEXED_INTEGERS = [
    "googRtt", "packetsLost", "googNacksReceived", "googPlisReceived", "googFirsReceived", "googAdaptationChanges",
    "googAvgEncodeMs", "googEncodeUsagePercent", "googFrameRateInput", "googFrameRateSent", "bytesSent",
    "bytesReceived",
]
INDEXED_COLUMNS = ["snap_id", "report_id", "ts", "pcId", "ssrc", "mediaType", "reportType", *INDEXED_INTEGERS[:10],
                   "googCodecName", "bytesSent", "bytesReceived", "videoOn"]


def stream_reports_from_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed reports, one per media stream in a snapshot, and the unreadable snapshots with a reason.

    Absent fields and text without leading digits give null. Of a report id that a snapshot repeats, the last one counts.
    """
    parsed = parse_stats(snapshots)
    reason = F.when(F.col("stats").isNull(), "no statistics").when(
        F.col("reports").isNull() | ~F.col("stats").rlike(r"^\s*\{"), "not a JSON object")
    stream = F.regexp_extract("report_id", r"^ssrc_([0-9]+)_(?:send|recv)\z", 1)
    reports = parsed.filter(reason.isNull()).select(
        "snap_id", F.col("client_ts").alias("ts"), "pcId", F.col("video_on").alias("videoOn"),
        F.explode("reports").alias("report_id", "fields")).filter(stream != "")
    typed = reports.select(
        "*", stream.try_cast("bigint").alias("ssrc"),
        F.when(F.col("report_id").endswith("_send"), "sender").otherwise("receiver").alias("reportType"),
        *[F.col("fields")[c].alias(c) for c in INDEXED_TEXT],
        *[leading_integer(F.col("fields")[c]).alias(c) for c in INDEXED_INTEGERS])
    return typed.select(*INDEXED_COLUMNS), parsed.withColumn("reason", reason).filter("reason IS NOT NULL").drop("reports")


def connection_samples(snapshots: DataFrame, low: int = 0, high: int = 30_000) -> DataFrame:
    """Accepted connection samples (low < RTT < high) with the RTT and bytesReceived integers."""
    conn = F.col("reports")[CONNECTION_REPORT]
    parsed = parse_stats(snapshots).select(
        "pcId", "snap_id", "client_ts",
        leading_integer(conn["googRtt"]).alias("rtt"),
        leading_integer(conn["bytesReceived"]).alias("bytes"),
    )
    return parsed.filter((F.col("rtt") > low) & (F.col("rtt") < high))


def connection_throughput(snapshots: DataFrame, low: int = 0, high: int = 30_000,
                          interval_s: float | None = None) -> DataFrame:
    """Per session: RTT, received bitrate since the previous accepted sample, and a running sample count.

    The bitrate divides by the seconds elapsed between the two samples; ``interval_s``
    replaces that with a fixed polling interval (0.5 reproduces a half-second poller).
    """
    s = connection_samples(snapshots, low, high).withColumn(CHUNK, hour_index("client_ts"))
    s = carried_last(s, ["pcId"], SNAP_ORDER, CHUNK, F.struct("client_ts", "bytes"), "_prev")
    # The running count: rank inside the hour plus the accepted samples of earlier hours.
    in_chunk = F.row_number().over(Window.partitionBy("pcId", CHUNK).orderBy(*SNAP_ORDER)) - 1
    per_chunk = s.groupBy("pcId", CHUNK).agg(F.count("*").alias("_n"))
    earlier = per_chunk.select(
        "pcId", CHUNK,
        F.coalesce(F.sum("_n").over(Window.partitionBy("pcId").orderBy(CHUNK)
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    s = s.withColumn("_rank", in_chunk).join(earlier, ["pcId", CHUNK], "left")
    elapsed = seconds_between("client_ts", F.col("_prev.client_ts")) if interval_s is None else F.lit(interval_s)
    bitrate = F.try_divide(reset_delta("bytes", F.col("_prev.bytes")).cast("double"), elapsed)
    return s.select(
        "pcId", "snap_id", "client_ts", "rtt",
        F.when(F.col("_prev").isNotNull(), bitrate).alias("bitrate"),
        (F.col("_rank") + F.col("_before")).cast("long").alias("count"),
    )


def sender_samples(snapshots: DataFrame) -> DataFrame:
    """The video sender's samples from snapshots, with reset-aware increments per (pcId, ssrc)."""
    reports = F.col("reports")
    senders = F.filter(F.map_entries(reports), lambda e: F.map_contains_key(e["value"], SENDER_MARKER))
    sender = F.try_element_at(senders, F.lit(-1))
    used = (parse_stats(snapshots)
            .filter(F.map_contains_key(reports, CONNECTION_REPORT) & F.col("video_on") & (F.size(senders) > 0))
            .select("snap_id", "pcId", "client_ts", sender.alias("s")))
    fields = used.select(
        "snap_id", "pcId", "client_ts",
        F.regexp_extract(F.col("s.key"), r"^ssrc_([0-9]+)_send$", 1).try_cast("bigint").alias("ssrc"),
        *[leading_integer(F.col("s.value")[f]).alias(f) for f in GRADING_FIELDS],
    ).filter(F.col("googRtt").isNotNull() & (F.col("googRtt") != 0))
    counters = {"packetsLost": "PL", "googNacksReceived": "Nacks", "googPlisReceived": "Plis"}
    fields = fields.withColumn(CHUNK, hour_index("client_ts"))
    # Senders without a number in their report id form one stream per session.
    fields = carried_last(fields.withColumn("_stream", F.coalesce("ssrc", F.lit(-1))), ["pcId", "_stream"], SNAP_ORDER,
                          CHUNK, F.struct(*[F.col(c) for c in counters]), "_prev")
    prev = {c: F.when(F.col("_prev").isNull(), F.lit(0).cast("long")).otherwise(F.col("_prev")[c]) for c in counters}
    return fields.select("snap_id", "pcId", "client_ts", "ssrc", "googRtt", CHUNK,
                         *[reset_delta(c, prev[c]).alias(n) for c, n in counters.items()])


def grade_snapshot_windows(snapshots: DataFrame, label_grades: DataFrame, grade_advice: DataFrame,
                           scale: int = 7, duration: str = "10 seconds") -> DataFrame:
    """Grade each session's video sender per window straight from snapshots."""
    from callgrade.operators.grading import BEST_GRADE, GOOD_LABEL, MIN_BAD, grade_to_advice, label_to_grade

    samples = sender_samples(snapshots).withColumn("label", rule_label())
    samples = label_to_grade(samples, label_grades)
    bad = F.col("label") != GOOD_LABEL
    votes = samples.groupBy("pcId", "ssrc", F.window("client_ts", duration).alias("window")).agg(
        F.count("*").alias("samples"),
        F.count_if(bad).alias("bad_samples"),
        F.mode(F.when(bad, F.col("grade")), True).alias("_top"),
    )
    gate = (snapshots.groupBy("pcId", F.window("client_ts", duration).alias("window"))
            .agg(F.max_by("video_on", F.struct(*[F.col(c) for c in SNAP_ORDER])).alias("_on")))
    graded = votes.join(gate, ["pcId", "window"]).filter(F.coalesce("_on", F.lit(False))).select(
        "pcId", "ssrc", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "samples", "bad_samples",
        F.when(F.col("bad_samples") < MIN_BAD, F.lit(BEST_GRADE[scale])).otherwise(F.col("_top"))
        .cast("int").alias("grade"),
    )
    return grade_to_advice(graded, grade_advice, scale, with_message=False)
