"""Near-duplicate documents: banded MinHash finds candidates, odd sketches sift them, full sets confirm them.

1. Every text's set of word shingles gets MinHash samples, whose bands put similar sets into common buckets. Equal
   sets are collapsed first. Each bucket links its sets to its smallest id, so a bucket of n sets makes n - 1 links.
2. The connected clusters of those links hold every similar pair, as both ends share a bucket.
3. Within a cluster the samples are folded into parity bitmaps (odd sketches; Mitzenmacher et al. 2014). The bits in which
   two differ bound the samples in which their sets differ; pairs that pass are counted exactly on the full sets.
4. The confirmed links' components are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.llm.components import components
from callgrade.llm.filters import may_be_in
from callgrade.llm.frames import documents, stored
from callgrade.llm.text import STEP, hash_words, mix, shingles, signed, slices

SHINGLE = 5
#: Two sets are linked when their intersection is at least this share of their union, in percent, unless told otherwise.
PERCENT = 85
#: Samples in a band, and the highest probability that a pair that is just similar enough shares no bucket.
ROWS, MISSED = 8, 1.1e-5
SKETCH_BITS = 1024
#: Clusters are compared in blocks of at most so many sets and shingles, each block with each.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20

_HASH_BITS = 50


def band_count(percent: int) -> int:
    """How many bands find pairs of ``percent`` similarity: 36 for 85 %, 63 for 80 %."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** ROWS))


@lru_cache
def _factors(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text and the row of each, by row. A text of fewer words is one shingle."""
    words = hash_words(column, lower=True)
    found, at = shingles(words, SHINGLE)
    row = words.row[at]
    begins = np.cumsum(words.counts) - words.counts
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        whole = sum((words.hash[begins[short] + j] * STEP[j] for j in range(size)), np.zeros(len(short), np.uint64))
        found, row = np.concatenate([found, mix(whole + np.uint64(size))]), np.concatenate([row, short])
    packed = np.sort(row.astype(np.uint64) << np.uint64(_HASH_BITS) | found >> np.uint64(64 - _HASH_BITS))
    packed = packed[np.r_[True, packed[1:] != packed[:-1]]] if len(packed) else packed
    return mix(packed & np.uint64(2**_HASH_BITS - 1)), (packed >> np.uint64(_HASH_BITS)).astype(np.int64)


def minhash(sets: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash samples of each set, one row per sample."""
    return np.stack([np.minimum.reduceat(sets * factor, begins) for factor in _factors(n)])


def _signatures(docs: DataFrame, n_bands: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                sets, row = shingle_sets(batch.column("text").slice(a, b - a))
                sizes = np.bincount(row, minlength=b - a)
                full = np.flatnonzero(sizes)
                content, bands = np.zeros(b - a, np.uint64), np.zeros((b - a, n_bands), np.uint64)
                if len(full):
                    begins = np.searchsorted(row, full)
                    content[full] = np.add.reduceat(mix(sets), begins)
                    samples = minhash(sets, begins, n_bands * ROWS).reshape(n_bands, ROWS, -1)
                    bands[full] = mix((samples * STEP[:ROWS, None]).sum(axis=1) + np.arange(n_bands, dtype=np.uint64)[:, None]).T
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum((sizes > 0) * n_bands)], pa.int32()), pa.array(signed(bands[full].ravel())))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(sizes), pa.array(signed(content)), lists],
                                                 ["doc_id", "n_shingles", "content", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, content long, bands array<long>")


def _clusters(sets: DataFrame) -> DataFrame:
    """Which sets may be similar to any other: id, cluster. Every pair that shares a bucket shares a cluster."""
    buckets = sets.select("id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    hubs = hubs.select(F.bitwise_not("bucket").alias("key"), "hub")
    links = buckets.withColumn("key", F.bitwise_not("bucket")).join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    return components(links).withColumnRenamed("component", "cluster")


def similar_pairs(sets: np.ndarray, row: np.ndarray, side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of at least ``percent`` similarity; if ``side`` has both values, only pairs across."""
    sizes = np.bincount(row)
    begins = np.cumsum(sizes) - sizes
    samples = minhash(sets, begins, band_count(percent) * ROWS)
    n_samples, n = samples.shape
    bit = mix(samples + np.arange(n_samples, dtype=np.uint64)[:, None]) % np.uint64(SKETCH_BITS)
    odd = np.bincount((bit.astype(np.int64) + np.arange(n) * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS) & 1
    sketch = np.packbits(odd.reshape(n, SKETCH_BITS).astype(bool), axis=1).view(np.uint64)
    # Differing samples of a pair at the threshold, plus five standard deviations; each flips two bits at most.
    differ = 1 - percent / 100
    most = 2 * (n_samples * differ + 5 * np.sqrt(n_samples * differ * (1 - differ)))
    left, right = [], []
    across = side.min() != side.max()
    for i in np.flatnonzero(side == 0) if across else range(n):
        others = np.flatnonzero(side == 1) if across else np.arange(i + 1, n)
        flipped = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)
        near = (flipped <= most) & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        right.append(others[near])
        left.append(np.full(near.sum(), i))
    left, right = np.concatenate([*left, np.zeros(0, int)]).astype(int), np.concatenate([*right, np.zeros(0, int)]).astype(int)
    common = _common(sets, row, n, left, right)
    linked = 100 * common >= percent * (sizes[left] + sizes[right] - common)
    return left[linked], right[linked]


def _common(sets: np.ndarray, row: np.ndarray, n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact size of each pair's intersection, from bitmaps over the shingles that two or more sets have."""
    _, shingle, count = np.unique(sets, return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[shingle] > 1
    column, row = number[shingle[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros(len(left), np.int64)
    width = 1 << 14
    for low in range(0, int((count > 1).sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), bool)
        has[row[a:b], column[a:b] - low] = True
        bits = np.packbits(has, axis=1).view(np.uint64)
        for at in range(0, len(left), 4096):
            part = slice(at, at + 4096)
            common[part] += np.bitwise_count(bits[left[part]] & bits[right[part]]).sum(axis=1, dtype=np.int64)
    return common


def _confirmed(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each cluster, enough to connect all that are connected: a, b."""

    def confirm(table: pa.Table) -> pa.Table:
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        sets, row = [], []
        texts = table.column("text").combine_chunks()
        for a, b in slices(texts):
            found, at = shingle_sets(texts.slice(a, b - a))
            sets.append(found)
            row.append(at + a)
        left, right = similar_pairs(np.concatenate(sets), np.concatenate(row), side, percent)
        low = np.arange(len(ids))
        while True:  # the smallest row that each one reaches
            before = low.copy()
            np.minimum.at(low, left, before[right])
            np.minimum.at(low, right, before[left])
            low = low[low]
            if (low == before).all():
                break
        out = low != np.arange(len(ids))
        return pa.table({"a": ids[out], "b": ids[low[out]]})

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("m"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("m") / BLOCK_SHINGLES))
    members = clusters.join(sizes.select(F.col("cluster"), blocks.alias("blocks")), "cluster").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks"))
    members = stored(members.select("id", "cluster", "block", "blocks"), "cluster-members")
    texts = docs.where(may_be_in(members, "id", "doc_id")).select(F.col("doc_id").alias("id"), "text").join(members, "id")
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", "text", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    return pairs.groupBy("cluster", "low", "high").applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group near-duplicate texts: doc_id, n_shingles, component_id, kept, one row per row of ``docs`` (doc_id, text).

    Texts are compared as sets of five-word shingles, with A-Z in lower case. Documents are linked at ``percent``
    similarity, and a group is all that links connect; its smallest doc_id stays. Null texts and texts without words have no shingles and stay by
    themselves. So do rows without a doc_id, whose component is null. Rows that repeat a doc_id are kept or dropped alike.
    """
    signed_docs = stored(_signatures(docs, band_count(percent)), "signatures")
    known = signed_docs.where("n_shingles > 0 and doc_id is not null")
    sets = stored(known.groupBy("content", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("least")).select(
        "content", "n_shingles", F.col("least.doc_id").alias("id"), F.col("least.bands").alias("bands")), "distinct-sets")
    clusters = _clusters(sets).join(sets.select("id", "n_shingles"), "id")
    found = components(_confirmed(docs, stored(clusters, "clusters"), percent))
    groups = sets.select("id", "n_shingles", F.bitwise_not("content").alias("key")).join(found, "id", "left").select(
        "key", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    lone = signed_docs.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    both = known.withColumn("key", F.bitwise_not("content")).join(groups, ["key", "n_shingles"]).select("doc_id", "n_shingles", "component_id")
    return both.unionByName(lone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = stored(near_duplicates(docs, percent).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its group of near duplicates and whether it stays."""
    return near_duplicates(documents(spark, data_dir))
