"""Ordered look-back within a key, split into hour chunks so no key lands in one task.

``lag`` over ``Window.partitionBy(stream)`` sends a whole stream to a single task. Here
the window is partitioned by (key, chunk), and the value that crosses a chunk boundary
comes from a small table with one row per (key, chunk) that is itself ordered per key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_CHUNK = -(1 << 63)


def carried_last(df: DataFrame, keys: list[str], order: list[str], chunk: str, value: Column, out: str,
                 include_current: bool = False, reverse: bool = False, tails: DataFrame | None = None
                 ) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the key's earlier rows (or up to this row).

    Rows are ordered by ``order`` inside ``chunk``, and chunks must increase with ``order``.
    With ``reverse`` the order is flipped: the result is the first non-null value among
    later rows. The result is null when no such row exists. Nothing is carried across the chunks of a null key.
    """
    ordering = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, chunk).orderBy(*ordering)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    within = df.withColumn("_within", F.last(value, ignorenulls=True).over(frame))

    if tails is None:
        order_key = F.struct(*[F.col(c) for c in order])
        pick = F.min_by if reverse else F.max_by
        # From the input rows, not the windowed ones: the aggregate then runs partially in each
        # task before its (small) shuffle instead of reusing nothing of the window's shuffle.
        tails = (df.groupBy(*keys, chunk)
                 .agg(pick(value, F.when(value.isNotNull(), order_key)).alias("_tail")))
    chunk_order = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    before = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    # The rows join on the plain columns they are already partitioned by, so only the small carry table moves.
    # Its own keys are made non-null, or Spark would push not-null filters below it and shuffle the rows anew for
    # that branch; entries of null keys get a chunk that no row has.
    complete = reduce(and_, [F.col(c).isNotNull() for c in keys])
    filled = [F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(f"_k_{c}") for c in keys]
    carry = tails.select(*filled, F.coalesce(F.when(complete, F.col(chunk)), F.lit(NO_CHUNK)).alias("_k_chunk"),
                         F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    same = reduce(and_, [F.col(c) == F.col(f"_k_{c}") for c in keys], F.col(chunk) == F.col("_k_chunk"))
    joined = within.join(carry, same, "left")
    return joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))).drop(
        "_within", "_carry", "_k_chunk", *[f"_k_{c}" for c in keys])
