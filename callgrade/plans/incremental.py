"""Maintain the feature table incrementally as reports arrive in ingest batches.

Each run takes the reports indexed since the last one. It reads nothing older than the 13 hours in which reports may still
arrive late, but for the last sample of each stream before that, whose counters the next sample continues. Features of
those hours are computed again, so a late report takes its place, the next sample's delta is corrected, and a re-delivery with
a lower row_id replaces the kept copy. Older features are final and stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.operators.features import BASIC_COUNTERS, extract_sender_features, valid_rtt, video_sender_filter
from callgrade.session import work_dir
from callgrade.sources.tables import FEATURES, read_table
from callgrade.sources.versioned import VersionedTable
from callgrade.streaming.late import late_results, update_late

LATENESS_US = 13 * 3600 * 1_000_000
_NEEDED = ["row_id", "ts", "pcId", "ssrc", "mediaType", "reportType", "googRtt", "videoOn", *BASIC_COUNTERS]


def run_ingest_batch(spark: SparkSession, reports: DataFrame, table: str, until: dt.datetime) -> bool:
    """Add the reports indexed up to ``until`` and after the last run; returns False when they were added before.

    A run that was stopped has changed nothing, and the next one makes up for it.
    """
    target = VersionedTable(spark, table)
    end = F.unix_micros(F.lit(until))
    end_us = spark.range(1).select(end).first()[0]
    done = target.current().done.get("ingest")
    new = reports.where(F.col("ingest_ts") <= F.timestamp_micros(F.lit(end_us)))
    if done is not None:
        new = new.where(F.col("ingest_ts") > F.timestamp_micros(F.lit(done)))
    return update_late(target, "ingest", end_us, video_sender_filter(new).select(*_NEEDED), end_us - LATENESS_US,
                       extract_sender_features, "ts", valid_rtt())


def feature_table(spark: SparkSession, table: str) -> DataFrame:
    """The features of all reports added so far."""
    return late_results(VersionedTable(spark, table), FEATURES)


def incremental_feature_upsert(spark: SparkSession, data_dir: str, batches: int = 8) -> DataFrame:
    """Build the feature table from ``batches`` consecutive ingest-time ranges, then read it."""
    reports = read_table(spark, data_dir, "stream_reports")
    low, high = reports.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    table = work_dir(spark, "incremental-features")
    for i in range(batches):
        run_ingest_batch(spark, reports, table, high if i == batches - 1 else low + (high - low) / batches * (i + 1))
    return feature_table(spark, table)
