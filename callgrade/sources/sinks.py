"""Writers and round trips: JSON lines, CSV, delimited text, partitioned parquet."""

from __future__ import annotations

import glob as globlib
import os

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep microseconds and the zone through text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT}
#: Rows in a CSV file, at most. Values may hold line breaks, so one task reads a file from end to end.
CSV_ROWS = 250_000


def json_sink(df: DataFrame, path: str, drop: tuple[str, ...] = ("features", "scaledFeatures"),
              parts: int | None = None) -> str:
    """Write rows as JSON lines, without the listed vector columns; ``parts`` sets the file count."""
    out = df.drop(*[c for c in drop if c in df.columns])
    if parts is not None:
        out = out.repartition(parts)
    out.write.mode("overwrite").options(**TEXT_OPTIONS).json(path)
    return path


def json_scan(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON lines from a folder, a glob or a list of files, with a declared schema."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS).json(paths)


def part_files(path: str, suffix: str = ".json") -> list[str]:
    """The data files a Spark write left in a local or mounted folder, in name order."""
    return sorted(p for p in globlib.glob(os.path.join(path, "part-*")) if p.endswith(suffix) or suffix in p)


def training_set_sink(df: DataFrame, features: list[str], label: str, path: str) -> str:
    """Write features and label as doubles into exactly one JSON-lines file.

    One file means one writer: the rows are computed in parallel and shuffled to a
    single task only for the final write.
    """
    cols = [F.col(c).cast("double").alias(c) for c in [*features, label]]
    df.select(*cols).repartition(1).write.mode("overwrite").json(path)
    return path


def delimited_sink(df: DataFrame, columns: list[str], path: str, delimiter: str = ",") -> str:
    """Write rows as delimited text lines, no header. Doubles print in a form that parses back exactly."""
    line = F.concat_ws(delimiter, *[F.col(c).cast("double").cast("string") for c in columns]).alias("value")
    df.select(line).write.mode("overwrite").text(path)
    return path


def csv_roundtrip(spark: SparkSession, df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write CSV with a header (ISO timestamps with microseconds, nulls as empty fields, empty strings quoted) and read it back."""
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
            "escape": '"', **TEXT_OPTIONS}
    df.select(*[f.name for f in schema.fields]).write.mode("overwrite").options(**opts, maxRecordsPerFile=CSV_ROWS).csv(path)
    # An empty field is null whatever ``nullValue`` says; no text may be taken for null besides.
    return spark.read.schema(schema).options(**opts, nullValue="\0", emptyValue="").csv(path)


def table_sink(df: DataFrame, fmt: str, path: str, options: dict | None = None, partition_by: list[str] | None = None
               ) -> str:
    """Write to any Spark format."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def vector_json_roundtrip(spark: SparkSession, df: DataFrame, vector_cols: list[str], path: str) -> DataFrame:
    """Write vector columns through JSON lines and read them back as vectors.

    MLlib writes a vector as its struct form (type, size, indices, values); reading with
    the vector type in the schema restores it.
    """
    df.write.mode("overwrite").options(**TEXT_OPTIONS).json(path)
    schema = T.StructType([
        T.StructField(f.name, VectorUDT() if f.name in vector_cols else f.dataType, True) for f in df.schema.fields
    ])
    return spark.read.schema(schema).options(**TEXT_OPTIONS).json(path)


__all__ = [
    "array_to_vector", "vector_to_array", "json_sink", "json_scan", "training_set_sink", "delimited_sink",
    "csv_roundtrip", "table_sink", "vector_json_roundtrip", "part_files",
]
