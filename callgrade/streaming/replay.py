"""Running a streaming job over an archived table, in the order its rows once arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callgrade.sources.tables import STREAM_REPORTS

#: Time spans of equal length that an archive is cut into.
BATCHES = 6
#: Whether a job runs without new rows, only to bring out what has become final.
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _show(spark: SparkSession, written: str, landing: str, name: str) -> None:
    """Move a written folder, if there is one, to where the stream sees all its rows at once."""
    ready, target = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (written, f"{landing}/{name}"))
    files = ready.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(ready) and not files.rename(ready, target):
        raise RuntimeError(f"cannot move {ready} to {target}")


def _land(rows: DataFrame, landing: str, name: str) -> None:
    rows.write.parquet(f"{landing}-{name}")
    _show(rows.sparkSession, f"{landing}-{name}", landing, name)


def replay(rows: DataFrame, arrived: str, landing: str, start: Callable[[str], StreamingQuery], batches: int | None = None,
           closing: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a job over ``rows`` in ``batches`` (by default BATCHES), cut by the time in column ``arrived``.

    ``start(every)`` starts the job on the folder ``landing``, which must be new. Each batch lands when the job is done with the
    one before. ``closing`` makes rows that end the stream, see :func:`closing_report`; they arrive with the last batch, and once
    more after it, as results that have become final come out with the next rows to arrive.
    """
    batches = batches or BATCHES
    spark, written = rows.sparkSession, f"{landing}-batches"
    _land(rows.limit(0), landing, "columns")
    time = F.unix_micros(arrived)
    low, high = rows.agg(F.min(time), F.max(time)).first()
    if low is not None:
        step = (high - low) // batches + 1
        # All batches are written in one pass over the archive.
        dealt = rows.where(time.isNotNull()).withColumn("_batch", F.expr(f"(unix_micros({arrived}) - {low}L) div {step}L"))
        dealt.write.partitionBy("_batch").parquet(written)
        if closing is not None:
            end = closing(rows).coalesce(1).persist()
            end.write.mode("append").parquet(f"{written}/_batch={batches - 1}")
            end.write.parquet(f"{written}/_batch={batches}")
            end.unpersist()
        _show(spark, f"{written}/_batch=0", landing, "batch-0")
    query = _started(spark, start)
    try:
        query.processAllAvailable()
        for i in range(1, batches + 1):
            _show(spark, f"{written}/_batch={i}", landing, f"batch-{i}")
            query.processAllAvailable()
    finally:
        query.stop()


def _started(spark: SparkSession, start: Callable[[str], StreamingQuery]) -> StreamingQuery:
    """Start a job that doesn't go through its whole state again between two batches; the session's setting stays."""
    idle = spark.conf.get(IDLE_BATCHES)
    spark.conf.set(IDLE_BATCHES, "false")
    try:
        return start("0 seconds")
    finally:
        spark.conf.set(IDLE_BATCHES, idle)


def closing_report(reports: DataFrame) -> DataFrame:
    """A report that stands for later traffic: it moves the watermark past all others, so that every window closes.

    It belongs to no call and has no round-trip time. Its own window stays open, so it appears in no result.
    """
    values = {"row_id": F.lit(-1), "ts": F.col("end") + F.expr("interval 15 hours"), "ingest_ts": F.col("end") + F.expr("interval 15 hours"),
              "pcId": F.lit(""), "ssrc": F.lit(0), "mediaType": F.lit("video"), "reportType": F.lit("sender")}
    return reports.agg(F.max("ts").alias("end")).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STREAM_REPORTS.fields])
