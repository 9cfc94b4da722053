"""Substring deduplication by an exact join of word windows, sifted by anchors.

Each run of ``window`` words has an anchor: the smallest hash among the short word runs in it (winnowing), so equal
windows share theirs. Only windows whose anchor occurs in two or more documents can repeat; they are joined on the hash of all
their words, and those that an earlier document has merge into maximal repeats of at least ``window`` words. Joining
places on anchors instead would make a row for each pair of documents that share a common one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.filters import key_filter, listed, may_be_in
from callgrade.llm.frames import documents, stored
from callgrade.llm.text import hash_words, shingles, signed, slices

WINDOW = 13
#: Words in an anchor; a window has ``window - SEED + 1`` candidates.
SEED = 4


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == width else np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _anchored(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the texts: its hash, its anchor, its row, and the place of its first word in the row."""
    words = hash_words(column)
    whole, at = shingles(words, window)
    if not len(at):
        return whole, whole, at, at
    n = len(words.hash) - SEED + 1
    seeds = np.zeros(n, np.uint64)
    found, where = shingles(words, SEED)
    seeds[where] = found
    anchor = _sliding_minimum(seeds, window - SEED + 1)[at]
    begins = np.cumsum(words.counts) - words.counts
    row = words.row[at]
    return whole, anchor, row, at - begins[row]


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors that occur in two or more documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                _, anchor, row, _ = _anchored(batch.column("text").slice(a, b - a), window)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                ids = batch.column("doc_id").slice(a, b - a).take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([pa.array(signed(anchor[new])), ids], ["anchor", "doc_id"])

    found = docs.mapInArrow(find, "anchor long, doc_id long")
    return (found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last").select("anchor"))


def repeated_starts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where a run of ``window`` words begins that a document with a smaller doc_id has too: doc_id, text_tag, start.

    ``text_tag`` tells apart rows that share a doc_id but not a text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(stored(shared_anchors(docs, window), "anchors"), "anchor"))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                whole, anchor, row, start = _anchored(batch.column("text").slice(a, b - a), window)
                hit = np.flatnonzero(listed(bits.value, anchor))
                mine = batch.slice(a, b - a)
                at = pa.array(row[hit])
                place = mine.column("tag").to_numpy()[row[hit]] << 32 | start[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(whole[hit])), mine.column("doc_id").take(at), pa.array(place)], ["match", "doc_id", "place"])

    tagged = docs.withColumn("tag", _text_tag())
    windows = tagged.mapInArrow(sift, "match long, doc_id long, place long")
    first = windows.groupBy("match").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Joined on a derived key: both sides are then shuffled for the join, and a passage that very many documents share can be split.
    first = first.select(F.bitwise_not("match").alias("key"), "first")
    return (windows.withColumn("key", F.bitwise_not("match")).join(first, "key").where("doc_id > first")
            .select("doc_id", F.shiftright("place", 32).alias("text_tag"), F.expr("place & 4294967295").cast("int").alias("start")))


def _text_tag():
    return F.xxhash64("text").bitwiseAND(F.lit((1 << 30) - 1))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The maximal runs of such windows: doc_id, text_tag and ``spans``, a list of [first word, end)."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([_merged(starts.values.to_numpy(), window) for starts in batch.column("starts")], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_tag"), spans], ["doc_id", "text_tag", "spans"])

    starts = repeated_starts(docs, window).groupBy("doc_id", "text_tag").agg(F.collect_list("start").alias("starts"))
    return starts.mapInArrow(merge, "doc_id long, text_tag long, spans array<array<int>>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove words that repeat an earlier document: doc_id, n_words, n_removed, spans, kept_text.

    A word goes if it lies in a run of ``window`` words that also occurs in a document with a smaller doc_id, whatever is
    removed there. ``spans`` are the maximal removed runs as [first word, end). Words are kept unchanged, joined by one
    space. Null and empty texts have no words; rows without a doc_id neither lose words nor count as earlier; repeated
    rows are treated alike. Only texts that may have repeats are shuffled to meet their spans.
    """
    spans = stored(repeated_spans(docs, window), "repeated-spans")
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                out = []
                for doc_id, text, spans in zip(*(batch.column(c).slice(a, b - a).to_pylist() for c in ("doc_id", "text", "spans"))):
                    words = (text or "").encode().split()
                    n_words = len(words)
                    for begin, end in reversed(spans or []):
                        del words[begin:end]
                    out.append((doc_id, n_words, n_words - len(words), spans or [], b" ".join(words).decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "spans", "kept_text"])

    rows = docs.select("doc_id", "text", may_be_in(spans, "doc_id", "doc_id").alias("listed"))
    untouched = rows.where("not listed").select("doc_id", "text", F.lit(None).cast("array<array<int>>").alias("spans"))
    touched = rows.where("listed").withColumn("text_tag", _text_tag()).join(spans, ["doc_id", "text_tag"], "left")
    return untouched.unionByName(touched.select("doc_id", "text", "spans")).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<array<int>>, kept_text string")


def _merged(starts: np.ndarray, window: int) -> list[list[int]]:
    """Merge the windows at ``starts`` into maximal runs."""
    starts = np.unique(starts)
    new = np.flatnonzero(np.r_[True, starts[1:] > starts[:-1] + window])
    ends = np.r_[starts[new[1:] - 1], starts[-1]] + window
    return np.stack([starts[new], ends], axis=1).tolist()


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how many words repeat earlier ones, and the SHA-256 of what is left."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
