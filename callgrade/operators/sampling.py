"""Seeded sampling that does not depend on partitioning.

Every draw is a hash of (seed, purpose, row id), so a row's fate is the same whatever
the partitioning, order or run. Exact-size selections (undersampling, the remainder of
oversampling quotas) find each class's cut point from a histogram of the draws instead
of sorting the class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrade.functions.columns import any_nonzero, uniform
from callgrade.operators.grading import small_lookup

HISTOGRAM_BUCKETS = 1 << 16


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 5043,
                     id_col: str = "row_id") -> DataFrame:
    """Add ``side`` ('train' or 'test'); the side depends only on seed and id."""
    cut = weights[0] / float(sum(weights))
    u = uniform(seed, "split", id_col)
    return df.withColumn("side", F.when(u < cut, F.lit("train")).otherwise(F.lit("test")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 1, id_col: str = "row_id",
                     salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(uniform(seed, salt, id_col) < fraction)


def thin_quiet_rows(features: DataFrame, seed: int = 3213, quiet_fraction: float = 0.006,
                    nack_fraction: float | None = 0.2) -> DataFrame:
    """Strata in one scan: every impaired row, a share of quiet rows, and a second copy of single-NACK rows.

    Strata may overlap, so a row appears once per stratum it is drawn into (column ``stratum``).
    """
    pl0, plis0 = F.col("PL") == 0, F.col("Plis") == 0
    impaired = any_nonzero("PL", "Nacks", "Plis")
    quiet = pl0 & (F.col("Nacks") == 0) & plis0
    strata = [
        F.when(impaired, F.lit("impaired")),
        F.when(quiet & (uniform(seed, "quiet", "row_id") < quiet_fraction), F.lit("quiet")),
    ]
    if nack_fraction is not None:
        single = pl0 & (F.col("Nacks") == 1) & plis0
        strata.append(F.when(single & (uniform(seed, "nack_copy", "row_id") < nack_fraction), F.lit("nack_copy")))
    tagged = features.withColumn("_strata", F.filter(F.array(*strata), lambda s: s.isNotNull()))
    return tagged.select("*", F.explode("_strata").alias("stratum")).drop("_strata")


def exact_sample_per_class(df: DataFrame, counts: DataFrame, seed: int, salt: str, id_col: str = "row_id",
                           label: str = "label") -> DataFrame:
    """Choose exactly ``take`` rows of each class, uniformly without replacement.

    ``counts`` has (label, take). Rows are ordered by a hash draw; a histogram of the
    draws per class locates the bucket holding the cut, and only that bucket's rows are
    ranked. Classes absent from ``counts`` select nothing. Adds nothing; returns the chosen rows.
    """
    u = uniform(seed, salt, id_col)
    drawn = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * HISTOGRAM_BUCKETS).cast("int"))
    takes = small_lookup(counts.select(F.col(label).alias("_label"), F.col("take").alias("_take")))
    hist = drawn.groupBy(label, "_b").agg(F.count("*").alias("_n"))
    cum = hist.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cut = (cum.join(takes, F.col(label) == F.col("_label"))
           .filter((F.col("_before") < F.col("_take")) & (F.col("_before") + F.col("_n") >= F.col("_take")))
           .select(F.col(label).alias("_cl"), F.col("_b").alias("_cut_b"), (F.col("_take") - F.col("_before"))
                   .alias("_need")))
    cut = small_lookup(cut)
    joined = drawn.join(cut, F.col(label) == F.col("_cl"))
    below = joined.filter(F.col("_b") < F.col("_cut_b"))
    at = joined.filter(F.col("_b") == F.col("_cut_b"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_u", id_col))
    at = at.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(at).drop("_u", "_b", "_cl", "_cut_b", "_need")


def undersample_to_targets(df: DataFrame, targets: dict[int, int], seed: int = 513, id_col: str = "row_id",
                           label: str = "label") -> DataFrame:
    """Cut each listed class with more rows than its target to exactly the target; others pass through."""
    spark = df.sparkSession
    tdf = spark.createDataFrame([(int(k), int(v)) for k, v in targets.items()], f"{label} int, target long")
    sizes = df.groupBy(label).agg(F.count("*").alias("_size"))
    over = sizes.join(tdf, label).filter(F.col("_size") > F.col("target")).select(label, F.col("target").alias("take"))
    over = small_lookup(over)
    keep = df.join(over.select(label), label, "left_anti")
    chosen = exact_sample_per_class(df.join(over.select(label), label, "left_semi"), over, seed, "under", id_col, label)
    return keep.unionByName(chosen.select(*df.columns))
