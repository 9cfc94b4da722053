"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrade.session import work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that every executor can read, also after one is lost.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(docs: DataFrame, **columns) -> DataFrame:
    """Add columns; one that the input already has under the same name, in any case, is replaced."""
    taken = {name.lower() for name in columns}
    return docs.select(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken),
                       *(value.alias(name) for name, value in columns.items()))


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, per_cell: int = 20_000) -> DataFrame:
    """Number the rows of each group from 0 without a gap, never ordering a whole group in one task.

    A row's cell comes from a hash of its order columns. Rows are numbered inside their cell, and each
    cell starts where the ones before it end; only one count per cell is summed over a group.
    """
    cells = max(1, rows.count() // per_cell)
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = rows.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order))
    return (rows.withColumn("_at", inside).join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_at") - 1).drop("_cell", "_at", "_start"))
