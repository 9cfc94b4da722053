"""A bit array of bounded size that tells which rows may have a partner, so that only those are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 32 to 64 for each key within these bounds (at most 32 MB on each worker). A fuller filter lets
#: more rows through to the join behind it and changes no result.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit array in which the bit of every key is set, by its low bits; the length is a power of two."""
    size = LEAST_BITS
    while size < min(32 * keys.count(), MOST_BITS):
        size *= 2
    at = F.expr(f"({key} & {size - 1}) + 1")
    blocks = keys.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():
        begin = (row["block"] - 1) * 4096
        out[begin : begin + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those of the filter; false only for keys that are not."""
    cell = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_be_in(keys: DataFrame, key: str, column: str) -> Column:
    """Whether a long column's value may be among ``keys``; null is not."""
    bits = keys.sparkSession.sparkContext.broadcast(key_filter(keys, key))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(listed(bits.value, values.fillna(0).to_numpy(np.int64)) & values.notna().to_numpy())

    return test(column)
