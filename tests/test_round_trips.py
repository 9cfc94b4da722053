"""Text that round trips and parsers must not change or accept by mistake."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrade.functions.columns import INTEGER_TOKEN
from callgrade.operators.parsing import parse_points, parse_sample_lines
from callgrade.session import work_dir
from callgrade.sources import sinks
from callgrade.sources.sinks import csv_roundtrip


def test_csv_keeps_every_string(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    rows = [(1, " Video "), (2, ""), (3, None), (4, "two\nlines"), (5, 'a "quoted", part'), (None, "back\\slash")]
    back = csv_roundtrip(spark, spark.createDataFrame(rows, schema), schema, work_dir(spark, "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_integer_tokens_end_at_the_text_end(spark):
    row = spark.createDataFrame([("4\n", "4")], "a string, b string").select(
        F.col("a").rlike(INTEGER_TOKEN), F.col("b").rlike(INTEGER_TOKEN)).first()
    assert tuple(row) == (False, True)


def test_short_lines_have_a_reason(spark):
    assert [r.f4 for r in parse_points(spark.createDataFrame([("1,2",)], "value string")).collect()] == [None]
    assert [r.reason for r in parse_sample_lines(spark.createDataFrame([("7",)], "line string")).collect()] == ["too_few_tokens"]


def test_centres_replace_a_large_class(spark, sf001):
    from callgrade.plans.labelled import centroid_undersample

    out = centroid_undersample(spark, sf001, targets={3: 5})
    of_class = out.where("label = 3").select("centroid").collect()
    assert len(of_class) == 5 and all(r.centroid for r in of_class)


def test_csv_files_hold_a_limited_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS", 30)
    rows = spark.range(100).coalesce(1).selectExpr("id", "concat('first line\\n', id) AS text")
    back = sinks.csv_roundtrip(spark, rows, rows.schema, str(tmp_path / "csv"))
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(rows.collect())
