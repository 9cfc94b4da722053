"""Packing documents into training sequences of equal length with little padding.

Documents longer than a sequence are cut into full pieces and a rest. The histogram of piece lengths goes to a
cutting-stock plan (``cutting_stock``); its patterns are then dealt to the pieces by their rank among those of
like length, in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm import cutting_stock
from callgrade.llm.frames import documents, number_rows, stored
from callgrade.llm.tokens import document_tokenizer, tokenizer_file

SEQUENCE = 1024
#: Lengths are planned in steps of this many tokens, which pads a piece by less than that.
STEP = 8


def pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Encode every text and cut it: one row per piece, with the CRC-32 of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                total = len(ids) // 4
                for start in range(0, total, sequence):
                    part = ids[4 * start : 4 * (start + sequence)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def deal(patterns: list[tuple[cutting_stock.Pattern, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and pattern: the ranks it takes, its first sequence, and the places it has there."""
    ranks, rows, sequence = {}, [], 0
    for pattern, times in patterns:
        place = 0
        for length, n in sorted(pattern.items(), reverse=True):
            low = ranks.get(length, 0)
            ranks[length] = low + n * times
            rows.append((length, low, ranks[length], sequence, n, place))
            place += n
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence: one row per piece.

    ``start`` is the piece's place in its document, ``offset`` that in sequence ``sequence_id``, where pieces follow
    each other without a gap from 0. Null and empty texts are their end id alone. Repeated rows are packed as often as they
    occur. An empty table gives no pieces.
    """
    cut = stored(pieces(docs, tokenizer, sequence), "pieces").withColumn("steps", F.ceil(F.col("length") / step))
    counts = {r["steps"]: r["count"] for r in cut.groupBy("steps").count().collect()}  # a row per length at most
    places = docs.sparkSession.createDataFrame(
        deal(cutting_stock.plan(counts, sequence // step)), "steps long, low long, high long, first long, n long, place long")
    ranked = number_rows(cut, "steps", ["doc_id", "start", "ids_crc32"], "rank")
    placed = ranked.join(F.broadcast(places), "steps").where("rank >= low and rank < high")
    order = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.expr("first + (rank - low) div n"))
            .withColumn("slot", F.expr("place + (rank - low) % n"))
            .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack(documents(spark, data_dir), tokenizer_file())
