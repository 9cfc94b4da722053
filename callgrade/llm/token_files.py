"""Token sequences of equal length in Arrow files that are read without copying.

All ids run on in document order and are cut into sequences of ``LENGTH``. A file holds a range of documents as record
batches with two fixed-size-list columns, ``ids`` and ``mask`` (false where the last sequence is padded), so the n-th
sequence is found by arithmetic alone. A second file beside it says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.llm.frames import documents, stored
from callgrade.llm.tokens import document_tokenizer, tokenizer_file
from callgrade.session import work_dir

LENGTH = 1024
#: Sequences in a record batch: 2 MB of 16-bit ids.
BATCH = 1024
_MANIFEST = "part int, file string, docs long, tokens long"


def _schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceWriter:
    """Cuts a run of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, wide: bool):
        self.schema, self.length = _schema(length, wide), length
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.held, self.size = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            self._write(False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        full = len(ids) if last else len(ids) // self.length * self.length
        for at in range(0, full, BATCH * self.length):
            part = ids[at : min(at + BATCH * self.length, full)]
            padded = -len(part) % self.length
            mask = np.concatenate([np.ones(len(part), bool), np.zeros(padded, bool)])
            part = np.concatenate([part, np.zeros(padded, part.dtype)])
            values = pa.array(part.astype(self.schema.field("ids").type.value_type.to_pandas_dtype()))
            columns = [pa.FixedSizeListArray.from_arrays(v, self.length) for v in (values, pa.array(mask))]
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.held = [ids[full:]]
        self.size = len(ids) - full

    def close(self) -> None:
        self._write(True)
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Write all ``docs`` (doc_id, text) in ascending doc_id order; return one row per file: part, file, docs, tokens.

    Null texts are empty and give their end id alone. Rows with equal doc_ids follow each other by text, null doc_ids come
    first. ``folder`` is any location that Arrow's file systems reach. Every attempt of a task writes files of its
    own, and only those of the attempt that counted are in the returned table.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_tokenizer(tokenizer)
        wide = encoder.vocabulary > 1 << 16
        part = TaskContext.get().partitionId()
        store, base = pa.fs.FileSystem.from_uri(folder)
        file = f"{part:06d}-{uuid.uuid4().hex}"
        store.create_dir(base, recursive=True)
        index_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        n_docs = n_tokens = 0
        with store.open_output_stream(f"{base}/{file}.arrow") as sink, store.open_output_stream(f"{base}/{file}.docs.arrow") as docs_sink:
            sequences = _SequenceWriter(sink, length, wide)
            with pa.ipc.new_file(docs_sink, index_schema) as index:
                for batch in batches:
                    sizes = []
                    for text in batch.column("text"):
                        ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                        sequences.add(ids)
                        sizes.append(len(ids))
                    index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64())], schema=index_schema))
                    n_docs, n_tokens = n_docs + len(sizes), n_tokens + sum(sizes)
            sequences.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [f"{folder}/{file}"],
                                          "docs": [n_docs], "tokens": [n_tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")


class TokenFile:
    """One written file, open for random access; local files are mapped into memory and not copied."""

    def __init__(self, uri: str):
        store, path = pa.fs.FileSystem.from_uri(f"{uri}.arrow")
        local = isinstance(store, pa.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.index = pa.ipc.open_file(store.open_input_file(path.removesuffix(".arrow") + ".docs.arrow"))

    def sequence(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the n-th sequence."""
        batch = self.reader.get_batch(n // BATCH)
        return (batch.column("ids")[n % BATCH].values.to_numpy(),
                batch.column("mask")[n % BATCH].values.to_numpy(zero_copy_only=False))

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's id and token ids, in order; one batch of sequences is looked at at a time."""
        at, ids = 0, np.zeros(0, np.uint16)
        for i in range(self.index.num_record_batches):
            batch = self.index.get_batch(i)
            for doc_id, size in zip(batch.column("doc_id").to_pylist(), batch.column("n_tokens").to_pylist()):
                parts = [ids[:size]]
                missing, ids = size - len(parts[0]), ids[size:]
                while missing:
                    ids = self.reader.get_batch(at).column("ids").flatten().to_numpy()
                    at += 1
                    parts.append(ids[:missing])
                    missing, ids = missing - len(parts[-1]), ids[len(parts[-1]):]
                yield doc_id, parts[-1] if len(parts) == 1 or not len(parts[0]) and len(parts) == 2 else np.concatenate(parts)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read every file of a manifest: doc_id, start (ids of all documents before it), n_tokens and the ids' CRC-32."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["start"], []
                for doc_id, ids in TokenFile(row["file"]).documents():
                    out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                for at in range(0, len(out), 10_000):
                    columns = zip(*out[at : at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies and its checksum."""
    folder = f"{work_dir(spark, 'token-files')}/files"
    return read_documents(write_token_files(documents(spark, data_dir), folder, tokenizer_file()))
