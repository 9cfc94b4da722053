"""Exact k nearest neighbours over rows with repeated feature vectors.

Telemetry samples repeat the same small integer vectors many times, so the search runs
on *distinct* vectors and expands back to rows:

1. Collapse rows to distinct vectors per group.
2. Split the vectors into blocks of at most ``block_size``, level by level: a block that is
   too large is cut at the quantiles of its widest feature, and a value that many vectors
   share gets a block of its own, which the next level cuts along another feature.
3. Search every block once for its own vectors. The distance at which a query vector has
   found k + 1 rows (its own rows count) bounds what other blocks can add.
4. Each query vector descends the levels again and visits only the blocks whose range on
   all features comes within its own bound.
5. Hand each row the k + 1 nearest candidate rows minus itself, ranked by
   (distance, neighbour id).

Distances are compared squared, in feature order, so integer features tie exactly. The
blocks and the first search are checkpointed, so lost executors never repeat them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrade.session import ensure_checkpoint_dir

BLOCK_SIZE = 2048
PIECES = 8
QUERY_CHUNK = 1024


def _squared_distances(xq: np.ndarray, xc: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, summed in feature order (the same order SQL would use)."""
    d2 = np.zeros((len(xq), len(xc)))
    for j in range(xq.shape[1]):
        diff = xq[:, j:j + 1] - xc[None, :, j]
        d2 += diff * diff
    return d2


def _nearest(xq: np.ndarray, bound: np.ndarray, xc: np.ndarray, m: int):
    """Yield (query, candidate, squared distance) of each query's m first candidates within its bound.

    Ties go to the earlier candidate. Queries are taken in chunks, so memory grows with the
    number of candidates, not with its square.
    """
    for start in range(0, len(xq), QUERY_CHUNK):
        part = slice(start, start + QUERY_CHUNK)
        d2 = _squared_distances(xq[part], xc)
        limit = bound[part]
        if m < len(xc):
            limit = np.minimum(limit, np.partition(d2, m - 1, axis=1)[:, m - 1])
        qi, ci = np.nonzero(d2 <= limit[:, None])
        found = d2[qi, ci]
        order = np.lexsort((ci, found, qi))
        qi, ci, found = qi[order], ci[order], found[order]
        keep = np.arange(len(qi)) - np.searchsorted(qi, qi) < m
        yield qi[keep] + start, ci[keep], found[keep]


def _own_block_kernel(k: int, fx: list[str]):
    """Within one block: each vector's k + 1 nearest vectors, itself first, and the bound ``u`` they prove."""
    def kernel(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vid")
        vid, cnt, x = block["vid"].to_numpy(), block["cnt"].to_numpy(), block[fx].to_numpy("float64")
        parts = []
        for qi, ci, d2 in _nearest(x, np.full(len(x), np.inf), x, k + 1):
            total = np.cumsum(cnt[ci])
            first = np.searchsorted(qi, qi)
            rows = total - total[first] + cnt[ci[first]]
            u = np.full(len(x), np.inf)
            np.minimum.at(u, qi[rows > k], d2[rows > k])
            parts.append(pd.DataFrame({"grp": key[0], "q": vid[qi], "w": vid[ci], "d2": d2, "u": u[qi]}))
        return pd.concat(parts, ignore_index=True)
    return kernel


def _other_block_kernel(k: int, fx: list[str]):
    """Across two blocks: each query vector's k + 1 nearest candidates within its bound ``u``."""
    def kernel(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"grp": [], "q": [], "w": [], "d2": []})
        block = block.sort_values("r_vid")
        qid, vid = queries["vid"].to_numpy(), block["r_vid"].to_numpy()
        found = _nearest(queries[fx].to_numpy("float64"), queries["u"].to_numpy("float64"),
                         block[[f"r_{c}" for c in fx]].to_numpy("float64"), k + 1)
        return pd.concat([pd.DataFrame({"grp": key[0], "q": qid[qi], "w": vid[ci], "d2": d2})
                          for qi, ci, d2 in found], ignore_index=True)
    return kernel


def _ranges(fx: list[str]) -> list[Column]:
    return [F.min(c).alias(f"lo_{c}") for c in fx] + [F.max(c).alias(f"hi_{c}") for c in fx]


def _to_range(fx: list[str], farthest: bool = False) -> Column:
    """Squared distance from a vector to the nearest (or farthest) point of a block's range."""
    def side(c: str) -> Column:
        below, above = F.col(f"lo_{c}") - F.col(c), F.col(c) - F.col(f"hi_{c}")
        return F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0))
    return reduce(add, [side(c) * side(c) for c in fx])


def split_blocks(vectors: DataFrame, fx: list[str], block_size: int) -> tuple[DataFrame, int]:
    """Add ``path``, the blocks that hold a vector from the whole group down to at most ``block_size`` vectors.

    All paths have the same length; a block that is small enough repeats itself on the levels
    below. Returns the vectors and the number of levels below the whole group. Each level cuts
    every block that is too large: distinct vectors always differ in the widest feature.
    """
    vectors = vectors.withColumn("path", F.array(F.lit(0).cast("long"))).checkpoint()
    shares = [i / PIECES for i in range(1, PIECES)]
    levels = 0
    while True:
        width = [F.struct((F.max(c) - F.min(c)).alias("width"), F.lit(i).alias("feature"),
                          F.percentile_approx(c, shares, 1000).alias("cuts")) for i, c in enumerate(fx)]
        large = (vectors.groupBy("grp", F.element_at("path", -1).alias("node"))
                 .agg(F.count("*").alias("size"), F.array_max(F.array(*width)).alias("by"))
                 .filter(F.col("size") > block_size).select("grp", "node", "by").checkpoint())
        if large.isEmpty():
            return vectors, levels
        x = F.array(*fx)[F.col("by.feature")]
        below = F.size(F.filter("by.cuts", lambda cut: cut < x))
        shared = F.size(F.filter("by.cuts", lambda cut: cut == x)) > 1
        piece = F.xxhash64("node", below, shared)
        vectors = (vectors.withColumn("node", F.element_at("path", -1)).join(large, ["grp", "node"], "left")
                   .withColumn("path", F.concat("path", F.array(F.when(F.col("by").isNull(), F.col("node"))
                                                                .otherwise(piece))))
                   .drop("node", "by").checkpoint())
        levels += 1


def _from_other_blocks(vectors: DataFrame, own: DataFrame, fx: list[str], k: int, levels: int) -> DataFrame:
    """Candidates outside each query vector's own block, from the blocks within its bound."""
    nodes = (vectors.select("grp", "cnt", *fx, "path", F.posexplode("path").alias("level", "node"))
             .withColumn("parent", F.when(F.col("level") > 0, F.col("path")[F.col("level") - 1]))
             .groupBy("grp", "level", "parent", "node").agg(F.sum("cnt").alias("rows"), *_ranges(fx)).checkpoint())
    queries = own.filter("q = w AND u > 0").select("grp", F.col("q").alias("vid"), "u").join(vectors, ["grp", "vid"])

    # A block with too few rows proves no bound; the smallest enclosing block with enough rows does.
    proven = (queries.filter(F.col("u") == float("inf")).select("grp", "vid", *fx, F.explode("path").alias("node"))
              .join(nodes.filter(F.col("rows") > k), ["grp", "node"])
              .groupBy("grp", "vid").agg(F.min(_to_range(fx, farthest=True)).alias("_proven")))
    queries = queries.join(proven, ["grp", "vid"], "left").withColumn("u", F.least("u", "_proven"))

    visits = queries.select("grp", "vid", "u", *fx, F.element_at("path", -1).alias("home"),
                            F.col("path")[0].alias("node"))
    for level in range(1, levels + 1):
        inner = nodes.filter(F.col("level") == level).select(
            "grp", F.col("parent").alias("node"), F.col("node").alias("_inner"),
            *[f"lo_{c}" for c in fx], *[f"hi_{c}" for c in fx])
        visits = (visits.join(inner, ["grp", "node"]).filter(_to_range(fx) <= F.col("u"))
                  .select("grp", "vid", "u", *fx, "home", F.col("_inner").alias("node")))
    visits = visits.filter("node <> home").checkpoint()

    # One task per pair of blocks holds at most two blocks of vectors, however often a block is visited.
    visited = (vectors.select("grp", F.element_at("path", -1).alias("node"), "vid", *fx)
               .join(visits.select("grp", "node", "home").distinct(), ["grp", "node"]))
    # Both sides come from the same tables: new names tell their columns apart.
    visited = visited.select([F.col(c).alias(f"r_{c}") for c in visited.columns])
    return (visits.groupBy("grp", "node", "home").cogroup(visited.groupBy("r_grp", "r_node", "r_home"))
            .applyInPandas(_other_block_kernel(k, fx), "grp long, q long, w long, d2 double"))


def knn(points: DataFrame, features: list[str], k: int, id_col: str = "row_id", by: str | None = None,
        block_size: int = BLOCK_SIZE) -> DataFrame:
    """For each row, its k nearest other rows (of the same ``by`` value when given).

    Returns (id, rank, neighbor_id, distance), rank 1..k by (distance, neighbour id). A row
    whose group has fewer than k + 1 rows gets all the others. The row itself is excluded
    by id, so an identical vector is a neighbour at distance 0.
    """
    ensure_checkpoint_dir(points.sparkSession)
    fx = [f"x{i}" for i in range(len(features))]
    grp = F.col(by).cast("long") if by else F.lit(0).cast("long")
    rows = points.select(F.col(id_col).alias("_id"), grp.alias("grp"),
                         *[F.col(c).cast("double").alias(x) for c, x in zip(features, fx)])
    vkey = ["grp", *fx]
    vectors, levels = split_blocks(rows.groupBy(*vkey).agg(F.min("_id").alias("vid"), F.count("*").alias("cnt")),
                                   fx, block_size)

    own = (vectors.select("grp", F.element_at("path", -1).alias("node"), "vid", "cnt", *fx).groupBy("grp", "node")
           .applyInPandas(_own_block_kernel(k, fx), "grp long, q long, w long, d2 double, u double").checkpoint())
    found = own.drop("u")
    if levels:
        found = found.unionByName(_from_other_blocks(vectors, own, fx, k, levels))

    # Only the k + 1 lowest ids of a vector can ever be chosen.
    row_vec = rows.join(vectors.select(*vkey, "vid"), vkey).select("_id", "grp", F.col("vid").alias("q"))
    lowest = (row_vec.withColumn("_rn", F.row_number().over(Window.partitionBy("grp", "q").orderBy("_id")))
              .filter(F.col("_rn") <= k + 1).select("grp", F.col("q").alias("w"), F.col("_id").alias("nid")))
    top = (found.join(lowest, ["grp", "w"])
           .withColumn("_r", F.row_number().over(Window.partitionBy("grp", "q").orderBy("d2", "nid")))
           .filter(F.col("_r") <= k + 1))
    lists = top.groupBy("grp", "q").agg(F.array_sort(F.collect_list(F.struct("d2", "nid"))).alias("_list"))

    picked = F.slice(F.filter(F.col("_list"), lambda e: e["nid"] != F.col("_id")), 1, k)
    return row_vec.join(lists, ["grp", "q"]).select(
        F.col("_id").alias(id_col), F.posexplode(picked).alias("_pos", "_e")).select(
        id_col, (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.nid").alias("neighbor_id"),
        F.sqrt(F.col("_e.d2")).alias("distance"))
