"""Balanced shards by longest-processing-time scheduling.

Texts that are equal must land in one shard. Groups of them are taken by falling size, each by the
least-loaded shard from a heap. Only groups that are large against a shard are scheduled one by one; the small ones are
first bundled by hash, so the schedule has a bounded number of entries however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, number_rows, stored

#: Bundles of small groups for each shard; a group above a bundle's share of all bytes is scheduled by itself.
BUNDLES = 512


def schedule(sizes: list[tuple[tuple, int]], shards: int) -> dict[tuple, int]:
    """Shard of each (unit, size): by falling size, to the shard with the least so far. Ties go by unit and shard number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[unit] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add size (UTF-8 bytes of the text plus 1), shard and slot to ``docs`` (doc_id, text and any others).

    Rows with equal texts share a shard; null and empty texts are equal here. A slot is a row's place in its shard,
    from 0 without a gap; rows that are equal in all columns are interchangeable. Columns with a result's name are
    replaced. An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("group"), size.alias("size"))
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    bundles = shards * BUNDLES
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") > total / bundles).select(F.col("group").alias("large"), "size")
    # Fewer than ``bundles`` groups can be above that share, and there are ``bundles`` bundles.
    bundle = F.pmod("group", F.lit(bundles))
    small = groups.where(F.col("size") <= total / bundles).groupBy(bundle.alias("unit")).agg(F.sum("size").alias("size"))
    units = [((True, r["large"]), r["size"]) for r in large.collect()] + [((False, r["unit"]), r["size"]) for r in small.collect()]
    placed = [(alone, unit, shard) for (alone, unit), shard in schedule(units, shards).items()]
    plan = docs.sparkSession.createDataFrame(placed, "alone boolean, unit long, shard int")
    alone = F.broadcast(plan.where("alone").select(F.col("unit").alias("group"), F.col("shard").alias("own_shard")))
    bundled = F.broadcast(plan.where("not alone").select("unit", F.col("shard").alias("bundle_shard")))
    rows = (rows.withColumn("unit", bundle).join(alone, "group", "left").join(bundled, "unit", "left")
            .withColumn("shard", F.coalesce("own_shard", "bundle_shard")).select("row", "size", "shard"))
    rows = number_rows(rows.withColumn("id", F.col("row.doc_id")).withColumn("key", F.xxhash64("row")), "shard", ["id", "key"], "slot")
    own = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return rows.select(*(F.col("row")[c].alias(c) for c in own), "size", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select("doc_id", "text", F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
