"""Texts rearranged so that a model learns to fill in the middle: prefix and suffix first, then what lies between.

A whole batch is moved at once. The cuts split each text into prefix, middle and suffix; a difference array over the
batch's bytes holds at each part's start how much further its bytes move than those before, and its running sum
is every byte's shift. Bytes are scattered by it, and gathered by it to restore the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, with_columns
from callgrade.llm.text import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are moved together; a longer text is moved alone.
CHUNK = 1 << 20
_MARK = 3


def _draw(seed: int, number: int) -> Column:
    """One of eight whole numbers below 2**32 that depend only on ``seed`` and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _strings(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _layout(sizes: np.ndarray, suffix_first: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where things go in the rearranged texts, from the bytes of each text's prefix, middle and suffix.

    Returns the edges of the new texts, the shift of every byte, and the places of the marks before prefix, suffix and middle.
    """
    prefix, middle, suffix = sizes.T
    edges = np.r_[0, np.cumsum(sizes.sum(1) + 3 * _MARK * moved)]
    begin = edges[:-1]
    to_prefix = begin + np.where(suffix_first, suffix + 2 * _MARK, _MARK * moved)
    to_suffix = begin + np.where(suffix_first, _MARK, prefix + 2 * _MARK)
    to_middle = begin + prefix + suffix + 3 * _MARK
    targets = np.stack([to_prefix, to_middle, to_suffix], 1)
    starts = np.r_[0, np.cumsum(sizes.ravel())]
    # A text that isn't moved is all prefix; its empty other parts must not shift what follows.
    shift = np.where(moved[:, None], targets - starts[:-1].reshape(-1, 3), (to_prefix - starts[:-1:3])[:, None]).ravel()
    change = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(change, starts[:-1], np.diff(shift, prepend=0))
    marks = np.stack([to_prefix, to_suffix, to_middle])[:, moved] - _MARK
    return edges, np.cumsum(change[:-1]), marks


def _rearranged(text: pa.Array, form: pa.Array, prefix: pa.Array, middle: pa.Array) -> pa.Array:
    data, edges = _bytes(text)
    moved = form.to_numpy(zero_copy_only=False) != "plain"
    letters = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]  # where code points begin
    first = np.searchsorted(letters, edges[:-1])
    one = first + np.where(moved, prefix.fill_null(0).to_numpy(), 0)
    two = one + np.where(moved, middle.fill_null(0).to_numpy(), 0)
    cuts = np.stack([edges[:-1], np.where(moved, letters[one], edges[1:]), np.where(moved, letters[two], edges[1:]), edges[1:]], 1)
    new_edges, shift, marks = _layout(np.diff(cuts, axis=1), form.to_numpy(zero_copy_only=False) == "spm", moved)
    out = np.empty(new_edges[-1], np.uint8)
    out[np.arange(len(data)) + shift] = data
    for places, mark in zip(marks, (PREFIX, SUFFIX, MIDDLE)):
        out[places[:, None] + np.arange(_MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return _strings(out, new_edges)


def _restored(text: pa.Array, form: pa.Array) -> pa.Array:
    data, edges = _bytes(text)
    form = form.to_numpy(zero_copy_only=False)
    moved, suffix_first = form != "plain", form == "spm"
    opens = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    opens = opens[np.isin(data[opens + 1], [ord(m[1]) for m in (PREFIX, SUFFIX, MIDDLE)]) & (data[opens + 2] == ord(">"))]
    row = np.searchsorted(edges, opens, "right") - 1
    opens = opens[moved[row] & (opens + 2 < edges[row + 1])].reshape(-1, 3)  # a rearranged text has exactly three marks
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[~moved, 0] = np.diff(edges)[~moved]
    early, late = np.diff(opens, axis=1).T - _MARK
    turned = suffix_first[moved]
    sizes[moved] = np.stack([np.where(turned, late, early), edges[1:][moved] - opens[:, 2] - _MARK, np.where(turned, early, late)], 1)
    _, shift, _ = _layout(sizes, suffix_first, moved)
    return _strings(data[np.arange(len(shift)) + shift], np.r_[0, np.cumsum(sizes.sum(1))])


def _replace_text(docs: DataFrame, change, *columns: str) -> DataFrame:
    """Replace the text column by what ``change`` makes of it and of ``columns``, batch by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column("text"), CHUNK):
                part = batch.slice(at, to - at)
                yield part.set_column(part.schema.get_field_index("text"), "text",
                                      change(part.column("text"), *(part.column(c) for c in columns)))

    return docs.mapInArrow(run, docs.schema)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange the text of every row of ``docs`` (doc_id, text and any others); add n_chars, form, prefix_chars, middle_chars.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, which leaves the text as it is. Empty texts
    and those that contain a mark are plain; null counts as empty. ``seed`` and doc_id alone decide on form and cuts, which
    lie between any two code points, so rows with the same doc_id and text turn out the same. Columns of
    ``docs`` with a result's name are replaced. An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("n_chars") == 0) | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent)
    cuts = [_draw(seed, i) % (F.col("n_chars") + 1) for i in (0, 1)]
    docs = with_columns(docs, text=text, n_chars=F.length(text).cast("long"))
    docs = with_columns(docs, form=F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    docs = with_columns(docs, prefix_chars=F.when(F.col("form") != "plain", F.least(*cuts)),
                        middle_chars=F.when(F.col("form") != "plain", F.greatest(*cuts) - F.least(*cuts)))
    return _replace_text(docs, _rearranged, "form", "prefix_chars", "middle_chars")


def restore(docs: DataFrame) -> DataFrame:
    """Put rearranged texts back in their order, by nothing but text and form."""
    return _replace_text(docs, _restored, "form")


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its form and cuts, and the hashes of the rearranged and of the restored text."""
    moved = fill_in_middle(documents(spark, data_dir).select("doc_id", "text"))
    back = restore(moved.withColumn("output_sha256", F.sha2("text", 256)))
    return back.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("text", 256).alias("restored_sha256"))
