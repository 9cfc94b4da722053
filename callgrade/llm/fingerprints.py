"""Document fingerprints by consistent weighted sampling, in SQL expressions only.

A document is a set of terms weighted by how often they occur. For each of ``SAMPLES`` samples every weighted term draws a
value from gamma variables that depend on the term alone, and the smallest one is kept (Ioffe 2010). Two
documents agree in a sample with a probability equal to their generalised Jaccard similarity. A term is the 64-bit hash of a
word, and its variables come from further hashes of it, so no vocabulary is too large.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents

SAMPLES = 64
#: Documents in a range of doc_ids, and the most ranges there are.
PER_RANGE, MOST_RANGES = 1000, 10_000
NO_ID = -(1 << 63)


_draw = random.Random(8)
_KEYS = [[_draw.getrandbits(63) for _ in range(3)] for _ in range(SAMPLES)]


def drawn_value(sample: int) -> Column:
    """What ``term`` draws in a sample when it occurs ``n`` times, as exp(-value): the largest is kept.

    With uniform u, v and w, the variables c = -ln(v w) and r = -ln(u x), where x = ln(v) / ln(v w), are gamma(2, 1), and
    b = ln(u) / ln(u x) is uniform; c, r and b are independent. The value c exp(-r (t - b + 1)) with t = floor(ln(n) / r + b) is
    then -ln(v) (u x)^t. As t is 0 while n x < 1, that is while w < v^(n - 1), most terms need no logarithm.
    """
    u, v, w = (f"((shiftrightunsigned(xxhash64(term ^ {key}L), 12) + 0.5D) * {2.0 ** -52!r}D)" for key in _KEYS[sample])
    x = f"(ln({v}) / ln({v} * {w}))"
    steps = f"floor(-ln(n / {u}) / ln({u} * {x}))"
    return F.expr(f"case when n = 1 then {v} when {w} < power({v}, n - 1) then {v} else power({v}, power({u} * {x}, {steps})) end")


def sampled(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The kept value of every sample for each text: the key columns and ``kept``, an array.

    Where ``texts`` are already partitioned by one of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.count("*").alias("n"))
    least = [F.max(drawn_value(i)).alias(f"s{i}") for i in range(SAMPLES)]
    return terms.groupBy(*keys).agg(*least).select(*keys, F.array(*(f"s{i}" for i in range(SAMPLES))).alias("kept"))


def shortened(kept: Column) -> Column:
    """16 bits of each sample's value."""
    return F.transform(kept, lambda x: F.xxhash64(x).bitwiseAND(F.lit(0xFFFF)).cast("int"))


def written(samples: Column) -> Column:
    """The fingerprint as text: four hexadecimal digits for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two documents agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / SAMPLES


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of doc_id; each range also gets the document that follows its last one, as a guest."""
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
    n = min(MOST_RANGES, docs.count() // PER_RANGE + 1)
    bounds = sorted(set(docs.select("id").approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    upto = F.array(*(F.lit(int(b)) for b in bounds)) if bounds else F.expr("array(cast(null as long))")
    docs = docs.withColumn("part", F.size(F.filter(upto, lambda b: b < F.col("id"))))
    firsts = [(r["part"], r["id"]) for r in docs.groupBy("part").agg(F.min("id").alias("id")).orderBy("part").collect()]
    guests = [(part, following) for (part, _), (_, following) in zip(firsts, firsts[1:] + firsts[:1])]
    guests = docs.sparkSession.createDataFrame(guests, "guest_of int, id long")  # a row per range
    visiting = docs.drop("part").join(F.broadcast(guests), "id").withColumnRenamed("guest_of", "part").withColumn("guest", F.lit(True))
    # About a task for each range: with several ranges in a task, their words outgrow its memory and spill.
    return docs.withColumn("guest", F.lit(False)).unionByName(visiting).repartition(n, "part")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the beginning of the next document's.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next for each row of
    ``docs`` (doc_id, text). The next document is the one with the next larger doc_id, after the last the first; rows that share a
    doc_id follow each other by a hash of the text, and null doc_ids come first. Null counts as empty; empty texts are equal to each other.
    """
    place = Window.partitionBy("part").orderBy("guest", "id", "tie")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = _in_ranges(docs).withColumn("tie", F.xxhash64("text")).withColumn("at", F.row_number().over(place)).withColumn("following", F.coalesce(F.lead("text").over(place), F.lit("")))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("following"), F.lit(1), half))
    versions = F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), edited.alias("text"))))
    prints = sampled(rows.select("part", "at", versions.alias("v")).select("part", "at", "v.edit", "v.text"), ["part", "at", "edit"])
    prints = prints.groupBy("part", "at").agg(F.max(F.when(F.col("edit") == 0, shortened(F.col("kept")))).alias("own"),
                                              F.max(F.when(F.col("edit") == 1, shortened(F.col("kept")))).alias("other"))
    facts = rows.select("part", "at", "guest", "id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"))
    both = facts.join(prints, ["part", "at"]).withColumn("next", F.lead("own").over(Window.partitionBy("part").orderBy("at")))
    return both.where("not guest").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
        written(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    return compare_with_edits(documents(spark, data_dir))
