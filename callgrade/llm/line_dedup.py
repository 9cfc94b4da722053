"""Removal of lines that many documents share, such as licences and page furniture.

Each long line becomes a row of its key's hash, document and position. These rows are partitioned by ranges of the hash and
sorted by document and position, so that a key's documents stream past in order and each one's first line with that key
counts it once. What comes back for a document is a bitmap of its lines, not their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, stored

#: Documents of one cell: a line that all documents have is spread over all cells, of which none has many more rows.
CELL_DOCUMENTS = 20_000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["high", "low", "cell"]


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without ASCII white space at its ends, and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """A row for each line whose key has ``min_length`` code points or more; its key is a hash of 128 bits."""
    cells = max(1, docs.count() // CELL_DOCUMENTS)
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    keys = lines.where(F.octet_length("line") >= min_length).withColumn("key", line_key(F.col("line")))
    return keys.where(F.length("key") >= min_length).select(
        F.xxhash64("key").alias("high"), F.xxhash64(F.lit("low"), "key").alias("low"),
        F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"), "doc_id", "version", "position")


def keep_bitmaps(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """The documents that lose lines, as doc_id, version (a hash of the text) and keep.

    ``keep`` lists the words of a bitmap, 64 lines each, in which a line is missing; lines of other words all stay. A line
    goes if its key has ``min_length`` code points and ``min_documents`` documents have it, unless this is the last of
    them. Rows with the same doc_id count as one document, and a null doc_id comes before all others.
    """
    lines = stored(_long_lines(docs, min_length), "long-lines").repartitionByRange(*_KEY)
    order = Window.partitionBy(*_KEY).orderBy(F.col("doc_id").desc(), "version", "position")
    before = F.lag(F.struct("doc_id")).over(order)
    first = before.isNull() | ~before["doc_id"].eqNullSafe(F.col("doc_id"))
    lines = stored(lines.withColumn("first", first), "sorted-lines")

    held = lines.where("first").groupBy(*_KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    key = Window.partitionBy("high", "low")
    repeated = held.select(*_KEY, F.sum("n").over(key).alias("documents"), F.max("last").over(key).alias("last"))
    lost = lines.join(repeated.where(F.col("documents") >= min_documents), _KEY).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    bit = F.expr("shiftleft(1L, position % 64)")
    words = lost.groupBy("doc_id", "version", F.expr("position div 64").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def remove_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Add n_lines, n_dropped and kept_text to every row of ``docs`` (doc_id, text and any others).

    Lines are what lies between line feeds, however long the text; those that :func:`keep_bitmaps` keeps are joined again.
    A null or empty text is one empty line. Repeated rows lose the same lines. Columns of ``docs`` with a result's
    name are replaced. An empty table gives an empty one.
    """
    maps = stored(keep_bitmaps(docs.select("doc_id", "text"), min_length, min_documents), "keep-bitmaps")
    # All words up to the last one with a loss, so that a line finds its own by position.
    gap = lambda word, i: word["word"] - F.coalesce(F.get("keep", i - 1)["word"], F.lit(-1)) - 1
    full = F.flatten(F.transform("keep", lambda word, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(word, i)), F.array(word["bits"]))))
    maps = maps.select(F.struct("doc_id").alias("id"), F.col("version").alias("of"), full.alias("words"))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("own"), F.xxhash64(text).alias("version"), text.alias("text"))
    # Always by a shuffle: a plan that broadcasts small bitmaps would cost much more as soon as they outgrow that.
    rows = rows.join(maps.hint("merge"), (F.col("own") == F.col("id")) & (F.col("version") == F.col("of")), "left")
    stays = lambda line, i: F.coalesce(F.getbit(F.get("words", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1
    kept = F.when(F.col("words").isNotNull(), F.filter(F.split("text", "\n"), stays))
    rows = rows.select("row", "text", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), kept.alias("kept"))
    out = {
        "n_lines": F.col("n_lines"),
        "n_dropped": F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long"),
        "kept_text": F.coalesce(F.array_join("kept", "\n"), "text"),
    }
    own = [c for c in docs.columns if c.lower() not in out]
    return rows.select(*(F.col("row")[c].alias(c) for c in own), *(value.alias(name) for name, value in out.items()))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its lines, how many of them go as repeated, and the hash of what stays."""
    return remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
