"""Video-call quality telemetry on Spark.

Turns cumulative per-stream WebRTC counters into per-sample features, labels
quality classes with MLlib, rebalances them with distributed nearest-neighbour
resampling, trains random-forest graders, and grades every call window with a
matching piece of advice, in batch and with Structured Streaming.

Layout:

- ``sources``: declared table schemas, readers and writers (JSON lines, CSV,
  delimited text, partitioned parquet).
- ``functions``: column expressions (counter deltas, rule scorer, hash draws,
  integer parsing, vector arithmetic).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs; each query function takes ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the grading and ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
