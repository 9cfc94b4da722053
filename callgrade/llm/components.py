"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrade.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    ``links`` has two long columns, a and b. Large-star and small-star steps (Kiveris et al. 2014) rewire the links until
    every component is a star around its smallest id; each step is a grouped minimum and a join, so no
    component is ever gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_star(both, "b > a"), "large-star")
        links = stored(_star(links, "true"), "small-star")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _star(links: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours of each a (those that ``moved`` picks), and a itself, to the smallest id among them all."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.bitwise_not("a").alias("key"), F.least("a", "low").alias("low"))
    near = links.where(moved).withColumn("key", F.bitwise_not("a")).join(least, "key").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select(F.bitwise_not("key").alias("a"), F.col("low").alias("b"))
    return near.unionByName(own).where("a <> b").distinct()
