"""Exact deduplication: a Bloom filter of repeated hashes decides which rows have to meet.

The first pass counts how often each filter cell is hit and keeps the cells hit twice or more. In the
second pass a row whose cells are not all in the filter has no copy and passes straight through; only the
others are shuffled and compared by SHA-256. A false hit costs a little work and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, stored

#: Cells of each of the filter's two halves: 8 to 16 a row, within these bounds. The upper one holds the broadcast
#: filter to 2**21 rows of 16 bytes; a corpus that outgrows it sends more rows to the comparison.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 26


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_cells(hashes: DataFrame, cells: int) -> DataFrame:
    """The filter: 64 cells a row, with a bit for each cell that two or more hashes hit."""
    hit = hashes.select(F.explode(_cells(F.col("hash"), cells)).alias("cell"))
    twice = hit.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    return twice.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits"))


def _cells(value: Column, cells: int) -> Column:
    return F.array(value.bitwiseAND(F.lit(cells - 1)),
                   F.shiftrightunsigned(value, 32).bitwiseAND(F.lit(cells - 1)) + F.lit(cells))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row of ``docs`` (doc_id, text and any others).

    Rows are copies when their normalised texts are equal. The one with the smallest doc_id stays; among rows
    that also share the doc_id one stays, and a null doc_id counts as larger than any other. Null and empty texts are
    copies of each other. Columns of ``docs`` with a result's name are replaced. An empty table gives an empty one.
    """
    cells = LEAST_CELLS
    while cells < min(8 * docs.count(), MOST_CELLS):
        cells *= 2
    text = normalised(F.col("text"))
    repeated = F.broadcast(stored(repeated_cells(docs.select(F.xxhash64(text).alias("hash")), cells), "repeated-hashes"))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("sha"),
                       _cells(F.xxhash64(text), cells).alias("cells"))
    for i in (0, 1):
        part = repeated.select(F.col("word").alias(f"word{i}"), F.col("bits").alias(f"bits{i}"))
        rows = rows.join(part, F.shiftright(F.col("cells")[i], 6) == F.col(f"word{i}"), "left")
    hit = [F.expr(f"coalesce(getbit(bits{i}, cast(cells[{i}] & 63 as int)), 0) = 1") for i in (0, 1)]
    rows = rows.select("row", "sha", (hit[0] & hit[1]).alias("maybe"))

    single = rows.where(~F.col("maybe")).select(
        "row", "sha", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("size"), F.lit(True).alias("kept"))
    maybe = rows.where("maybe").select("row", "sha", F.col("row.doc_id").alias("id"))
    groups = maybe.groupBy("sha").agg(F.min("id").alias("keep_id"), F.count("*").alias("size"))
    # Joined on a derived key, so that both sides are shuffled for the join and a large group can be split.
    groups = groups.select(F.concat(F.lit("="), "sha").alias("key"), "keep_id", "size")
    first = F.row_number().over(Window.partitionBy("sha", "id").orderBy(F.xxhash64("row"))) == 1
    grouped = (maybe.withColumn("first", first).withColumn("key", F.concat(F.lit("="), "sha")).join(groups, "key")
               .select("row", "sha", "keep_id", "size", (F.col("id").eqNullSafe(F.col("keep_id")) & F.col("first")).alias("kept")))
    both = single.unionByName(grouped)
    out = {"keep_id": "keep_id", "group_size": "size", "kept": "kept", "text_sha256": "sha"}
    own = [c for c in docs.columns if c.lower() not in out]
    return both.select(*(F.col("row")[c].alias(c) for c in own), *(F.col(c).alias(n) for n, c in out.items()))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    marked = mark_copies(docs.select(F.struct("*").alias("whole"), "doc_id", "text"))
    return marked.where("kept").select("whole.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which one of its equal texts stays, and how many there are."""
    return mark_copies(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
