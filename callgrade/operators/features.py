"""From raw stream reports to per-sample features.

The core is :func:`sender_timeline`: the deduplicated video-sender reports of each
stream with, on every sample, the previous sample's counter values. It is computed
per (stream, UTC hour) so that a stream with a very large share of all rows is still
spread over many tasks; the previous value across an hour boundary is carried by a
small per-(stream, hour) table. Downstream groupings keep the hour column among
their keys, which lets Spark reuse the single shuffle instead of repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrade.functions.columns import hour_index, normalized_media, reset_delta
from callgrade.operators.sequence import carried_last

STREAM = ["pcId", "ssrc"]
ORDER = ["ts", "row_id"]
CHUNK = "_hour"

# Cumulative counters and the feature names of their increments.
BASIC_COUNTERS = {"packetsLost": "PL", "googNacksReceived": "Nacks", "googPlisReceived": "Plis"}
EXTENDED_COUNTERS = {
    "googAdaptationChanges": "AdaptationChanges",
    "googFirsReceived": "Firs",
    "packetsLost": "PL",
    "googNacksReceived": "Nacks",
    "googPlisReceived": "Plis",
}
EXTENDED_GAUGES = ["googAvgEncodeMs", "googEncodeUsagePercent", "googFrameRateInput", "googFrameRateSent",
                   "googCodecName"]


def video_sender_filter(df: DataFrame, media: str = "video", report: str = "sender") -> DataFrame:
    """Keep reports of one media kind and direction; media is matched trimmed and case-blind."""
    return df.filter((F.col("reportType") == report) & (normalized_media("mediaType") == media))


def valid_rtt(rtt: str = "googRtt") -> Column:
    """A sample needs a measured round-trip time: not null and not 0."""
    return F.col(rtt).isNotNull() & (F.col(rtt) != 0)


def dedupe_reports(df: DataFrame, keys: tuple[str, ...] = ("pcId", "ssrc", "ts"), order: str = "row_id") -> DataFrame:
    """One row per report: among rows sharing keys, the one with the lowest row_id.

    ``row_number() = 1`` lets Spark keep only the first copy per key in each task before
    the shuffle; a key holds only the copies of one report, so no partition runs hot.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_copy", first).filter(F.col("_copy") == 1).drop("_copy")


def sender_timeline(reports: DataFrame, counters: list[str], require_video_on: bool = False,
                    keep_columns: list[str] | None = None) -> DataFrame:
    """Deduplicated video-sender reports with the previous sample's counters on each row.

    A sample is a report with a valid RTT (and videoOn true when ``require_video_on``);
    other reports stay in the output with ``is_sample`` false, because window gates need
    them, but they never feed a previous value. ``prev_<counter>`` is the counter in the
    stream's previous sample in (ts, row_id) order, 0 before the first sample.
    """
    needed = ["row_id", "ts", "pcId", "ssrc", "googRtt", "videoOn", *counters, *(keep_columns or [])]
    needed = list(dict.fromkeys(needed))
    vs = video_sender_filter(reports).select(*needed).withColumn(CHUNK, hour_index("ts"))

    w = Window.partitionBy(*STREAM, CHUNK).orderBy(*ORDER)
    # Copies of one report share (pcId, ssrc, ts) and so sit next to each other in this order;
    # the first of them has the lowest row_id.
    dedup = vs.withColumn("_prev_ts", F.lag("ts").over(w)) \
        .filter(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))).drop("_prev_ts")

    sample = valid_rtt("googRtt")
    if require_video_on:
        sample = sample & F.coalesce(F.col("videoOn"), F.lit(False))
    dedup = dedup.withColumn("is_sample", sample)

    values = F.struct(*[F.col(c).alias(c) for c in counters])
    # The last sample of each (stream, hour), from the scanned rows with a map-side partial
    # aggregate: among copies of the last report the lowest row_id wins, as in deduplication.
    raw_sample = F.when(sample, values)
    last_key = F.struct(F.col("ts"), F.negative(F.col("row_id")).alias("neg_row_id"))
    tails = vs.groupBy(*STREAM, CHUNK).agg(
        F.max_by(raw_sample, F.when(raw_sample.isNotNull(), last_key)).alias("_tail"))
    dedup = carried_last(dedup, STREAM, ORDER, CHUNK, F.when(F.col("is_sample"), values), "_prev", tails=tails)
    prev = F.col("_prev")
    return dedup.select(
        *[F.col(c) for c in needed], CHUNK, "is_sample",
        (F.col("is_sample") & prev.isNull()).alias("first_sample"),
        *[F.when(prev.isNull(), F.lit(0).cast("long")).otherwise(prev[c]).alias(f"prev_{c}") for c in counters],
    )


def with_deltas(timeline: DataFrame, counters: dict[str, str]) -> DataFrame:
    """Add reset-aware increments named by ``counters`` (counter -> feature)."""
    return timeline.select("*", *[reset_delta(c, f"prev_{c}").alias(name) for c, name in counters.items()])


FEATURE_COLUMNS = ["row_id", "ts", "pcId", "ssrc", "googRtt", "PL", "Nacks", "Plis"]


def extract_sender_features(reports: DataFrame) -> DataFrame:
    """Per-sample RTT and reset-aware PL, Nacks and Plis of every video sender; videoOn is ignored."""
    tl = sender_timeline(reports, list(BASIC_COUNTERS))
    return with_deltas(tl.filter("is_sample"), BASIC_COUNTERS).select(*FEATURE_COLUMNS)


EXTENDED_COLUMNS = [
    "row_id", "ts", "pcId", "ssrc", "googRtt", "AdaptationChanges", "googAvgEncodeMs", "googEncodeUsagePercent",
    "Firs", "PL", "Nacks", "Plis", "googFrameRateInput", "googFrameRateSent", "googCodecName",
]


def extended_features(reports: DataFrame) -> DataFrame:
    """The eight-feature form: adds adaptation and full-frame increments and the encoder gauges."""
    tl = sender_timeline(reports, list(EXTENDED_COUNTERS), keep_columns=EXTENDED_GAUGES)
    return with_deltas(tl.filter("is_sample"), EXTENDED_COUNTERS).select(*EXTENDED_COLUMNS)


def counter_resets(reports: DataFrame) -> DataFrame:
    """Every restart of a basic counter among samples: a value below the previous sample's, both non-null.

    A stream's first sample has no previous sample and is never a restart.
    """
    tl = sender_timeline(reports, list(BASIC_COUNTERS)).filter("is_sample AND NOT first_sample")
    entries = [
        F.struct(F.lit(c).alias("counter"), F.col(f"prev_{c}").alias("previous"), F.col(c).alias("value"))
        for c in BASIC_COUNTERS
    ]
    return (tl.select("row_id", "pcId", "ssrc", "ts", F.explode(F.array(*entries)).alias("r"))
            .filter(F.col("r.value") < F.col("r.previous"))
            .select("row_id", "pcId", "ssrc", "ts", "r.counter", "r.previous", "r.value"))
