"""Mixing sources to target weights by capped water-filling.

Every source gets its share of the mix by weight. One that would repeat more than ``most`` times is clamped there and
its excess goes to the others by weight, until none is above its cap. Sources are then repeated in whole, and
the remaining fraction is the documents with the smallest seeded hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, stored

#: A source's documents fall into so many cells by hash; only the cell that holds the cut is looked at by row.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources take the weights in turn, in code point order with null last. With the caps reached in order of cap by
    weight, the level up to which the others fill follows from running sums, which is where clamping
    again and again ends.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Add size, source_size, target and times (how often the mix takes the row) to ``docs`` (doc_id, text, source, ...).

    Size is the number of words; null and empty texts have none and are taken as often as their source is
    repeated in whole. A null source is a source of its own. Rows that share a doc_id are taken alike. Columns with a
    result's name are replaced. The same rows give the same mix, however they are partitioned.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2)
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    rows = rows.withColumn("cell", F.shiftright("draw", 62 - (CELLS - 1).bit_length()))
    cells = stored(rows.groupBy("source", "cell").agg(F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    def known(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    cut = (known(cells.withColumn("upto", upto), targets).where("upto >= rest").groupBy("source", "rest")
           .agg(F.min(F.struct("cell", "upto", "words")).alias("cut"))
           .select("source", F.col("cut.cell").alias("cut_cell"), (F.col("rest") - F.col("cut.upto") + F.col("cut.words")).alias("left")))
    # A row at the cut is in if that brings the source nearer to its target.
    sums = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = (known(rows.select("source", "size", "draw", "cell"), cut).where("cell = cut_cell").withColumn("sum", sums)
            .where("sum - size / 2 <= left").groupBy("source").agg(F.max("draw").alias("last")))
    plan = known(known(targets, cut, "left"), last, "left").select(
        "source", "source_size", "target", "whole", F.coalesce(
            "last", F.shiftleft("cut_cell", 62 - (CELLS - 1).bit_length()) - 1, F.lit(-1)).alias("last"))
    plan = stored(plan, "mix-plan")
    times = F.col("whole") + F.when((F.col("rest_open")) & (F.col("draw") <= F.col("last")), 1).otherwise(0)
    out = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "times": times}
    mixed = known(rows, plan.withColumn("rest_open", F.col("target") > F.col("whole") * F.col("source_size")))
    own = [c for c in docs.columns if c.lower() not in out]
    return mixed.select(*(F.col("row")[c].alias(c) for c in own), *(v.alias(n) for n, v in out.items()))


def repeated_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the same columns."""
    mixed = mix_sources(docs.select(F.struct("*").alias("whole"), "doc_id", "text", "source"), **settings)
    return mixed.select("whole", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("whole.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the default mix takes from every document, and its source's target."""
    mixed = mix_sources(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                        "source", F.col("times").cast("int").alias("times"))
