"""Exports and text round trips: JSON lines, vectors, delimited points."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrade.functions.columns import uniform
from callgrade.operators import models as M
from callgrade.operators import parsing as PA
from callgrade.operators.neighbors import knn
from callgrade.operators.rebalance import interpolate_rows, pick_neighbors
from callgrade.session import ensure_checkpoint_dir, work_dir
from callgrade.sources.sinks import delimited_sink, json_scan, json_sink, training_set_sink, vector_json_roundtrip
from callgrade.sources.tables import LABELLED_SAMPLES, read_table

FEATURES = ["googRtt", "PL", "Nacks", "Plis"]
POINT_FEATURES = ["f1", "f2", "f3", "f4"]


def labelled_json_roundtrip(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Labelled samples written as several JSON-lines parts and read back with the declared schema.

    The folder, a glob of its parts and the list of parts all read the same rows.
    """
    path = json_sink(read_table(spark, data_dir, "labelled_samples"), work_dir(spark, "labelled-json"), parts=parts)
    return json_scan(spark, path, LABELLED_SAMPLES)


def labelled_json_reads(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The three ways to read an export: its folder, a glob of its parts, and the list of part files."""
    folder = json_scan(spark, path, LABELLED_SAMPLES)
    parts = sorted(folder.inputFiles())
    return {"folder": folder, "glob": json_scan(spark, os.path.join(path, "part-*"), LABELLED_SAMPLES),
            "list": json_scan(spark, parts, LABELLED_SAMPLES)}


def export_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label as doubles in exactly one JSON-lines file, read back."""
    path = training_set_sink(read_table(spark, data_dir, "labelled_samples"), FEATURES, "label",
                             work_dir(spark, "training-set"))
    return spark.read.schema("googRtt double, PL double, Nacks double, Plis double, label double").json(path)


def vector_json_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and standardized feature vectors through a JSON export, read back as vectors."""
    rows = M.no_null(read_table(spark, data_dir, "labelled_samples"), FEATURES)
    z = M.standardize(rows.select("row_id", *FEATURES), FEATURES, suffix="_z")
    vecs = z.select(
        "row_id",
        array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"),
        array_to_vector(F.array(*[F.col(c + "_z") for c in FEATURES])).alias("scaledFeatures"),
    )
    back = vector_json_roundtrip(spark, vecs, ["features", "scaledFeatures"], work_dir(spark, "vector-json"))
    return back.select("row_id", vector_to_array("features").alias("features"),
                       vector_to_array("scaledFeatures").alias("scaledFeatures"))


def parse_point_lines(spark: SparkSession, data_dir: str, keep_label: float = 1.0) -> DataFrame:
    """Delimited points of one class; malformed lines are rejected."""
    ok, _ = PA.delimited_scan(read_table(spark, data_dir, "point_lines"), keep_label)
    return ok


def point_line_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected point lines per reason."""
    _, bad = PA.delimited_scan(read_table(spark, data_dir, "point_lines"), None)
    return bad.groupBy("reason").agg(F.count("*").alias("lines"))


def export_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted point written back as 'label,f1,...,f4' text lines, read back as text."""
    ok, _ = PA.delimited_scan(read_table(spark, data_dir, "point_lines"), None)
    path = delimited_sink(ok, ["label", *POINT_FEATURES], work_dir(spark, "point-lines"))
    return spark.read.schema("value string").text(path)


def smote_minority_lines(spark: SparkSession, data_dir: str, fraction: float = 0.5, k: int = 5, seed: int = 7,
                         keep_label: float = 1.0) -> DataFrame:
    """Every input line plus one synthetic minority line per sampled minority row, written as text."""
    ensure_checkpoint_dir(spark)
    lines = read_table(spark, data_dir, "point_lines")
    # Lines carry no id; their position in the scan (stable for a given input) serves as one.
    with_id = lines.withColumn("_lid", F.monotonically_increasing_id())
    parsed = PA.parse_points(with_id)
    minority = parsed.filter(F.col("reason").isNull() & (F.col("label") == keep_label)).select(
        "_lid", *POINT_FEATURES)
    minority = minority.checkpoint()
    edges = knn(minority, POINT_FEATURES, k, id_col="_lid")
    sampled = minority.filter(uniform(seed, "smote_sample", "_lid") < fraction).select(
        F.col("_lid").alias("_pid"), F.lit(1).alias("_copy"))
    chosen = pick_neighbors(sampled, edges, "_lid", seed)
    synth = interpolate_rows(chosen, minority, POINT_FEATURES, "_lid", seed)
    synth_lines = synth.select(F.concat_ws(",", F.lit("1.0"), *[F.col(c).cast("string") for c in POINT_FEATURES])
                               .alias("value"))
    out = work_dir(spark, "smote-lines")
    lines.select("value").unionByName(synth_lines).write.mode("overwrite").text(out)
    return spark.read.schema("value string").text(out)


__all__ = ["labelled_json_roundtrip", "labelled_json_reads", "export_training_set", "vector_json_roundtrip_query",
           "parse_point_lines", "export_point_lines", "smote_minority_lines", "point_line_rejections"]

# Reference SQL for the accepted minority points.
PARSE_POINT_LINES_SQL = r"""
WITH t AS (SELECT string_split(value, ',') AS tok FROM point_lines),
v AS (
  SELECT tok, list_transform(tok[1:5], lambda x: CASE
      WHEN regexp_full_match(trim(x, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trim(x, E' \t\n\r') AS DOUBLE) END) AS d
  FROM t WHERE len(tok) >= 5
)
SELECT d[1] AS label, d[2] AS f1, d[3] AS f2, d[4] AS f3, d[5] AS f4 FROM v
WHERE len(list_filter(d, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AND d[1] = 1.0
"""
