"""Text inputs: delimited training points and typed sample lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrade.functions.columns import INTEGER_TOKEN, rule_label

# A decimal number: digits with an optional point and exponent (12, 12.0, 1.2000e+01, .5).
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
POINT_COLUMNS = ["label", "f1", "f2", "f3", "f4"]
SAMPLE_COLUMNS = ["googRtt", "PL", "Nacks", "Plis"]


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (spaces, tabs) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_token(token: Column) -> Column:
    """A finite decimal number as a double, else null."""
    t = strip_ws(token)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TOKEN) & ~F.isnan(v) & (F.abs(v) < float("inf")), v)


def parse_points(lines: DataFrame, num_features: int = 4, delimiter: str = ",", column: str = "value") -> DataFrame:
    """Parse 'label,f1..fn' lines; add the parsed doubles and ``reason`` (null when accepted).

    ``delimiter`` is a regular expression. Tokens past the label and n features are ignored.
    """
    tokens = F.split(F.col(column), delimiter)
    names = ["label"] + [f"f{i}" for i in range(1, num_features + 1)]
    values = [decimal_token(F.try_element_at(tokens, F.lit(i + 1))) for i in range(len(names))]
    parsed = lines.select("*", *[v.alias(n) for v, n in zip(values, names)], F.size(tokens).alias("_n"))
    reason = (F.when(F.col("_n") < len(names), F.lit("too_few_fields"))
              .when(F.greatest(*[F.col(n).isNull() for n in names]), F.lit("not_a_finite_number")))
    return parsed.withColumn("reason", reason).drop("_n")


def delimited_scan(lines: DataFrame, keep_label: float | None = 1.0, num_features: int = 4,
                   delimiter: str = ",", column: str = "value") -> tuple[DataFrame, DataFrame]:
    """Accepted points of one class (all classes when ``keep_label`` is None), and rejected lines."""
    parsed = parse_points(lines, num_features, delimiter, column)
    names = ["label"] + [f"f{i}" for i in range(1, num_features + 1)]
    ok = parsed.filter(F.col("reason").isNull())
    if keep_label is not None:
        ok = ok.filter(F.col("label") == float(keep_label))
    return ok.select(*names), parsed.filter(F.col("reason").isNotNull()).select(column, "reason")


def parse_sample_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Split typed lines 'RTT PL NACK PLI' on white space; add the four values and ``reason``."""
    tokens = F.split(strip_ws(F.col(column)), r"\s+")
    vals = [F.try_element_at(tokens, F.lit(i + 1)) for i in range(4)]
    ints = [F.when(v.rlike(INTEGER_TOKEN), v.try_cast("bigint")) for v in vals]
    parsed = lines.select("*", *[x.alias(n) for x, n in zip(ints, SAMPLE_COLUMNS)],
                          F.size(F.filter(tokens, lambda t: t != "")).alias("_n"))
    reason = (F.when(F.col("_n") < 4, F.lit("too_few_tokens"))
              .when(F.greatest(*[F.col(n).isNull() for n in SAMPLE_COLUMNS]), F.lit("not_an_integer")))
    return parsed.withColumn("reason", reason).drop("_n")


def score_sample_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score accepted lines with the rule scorer; return (scored rows, rejected lines with a reason)."""
    parsed = parse_sample_lines(lines)
    ok = parsed.filter(F.col("reason").isNull()).select("line", *SAMPLE_COLUMNS,
                                                        rule_label().alias("label"))
    return ok, parsed.filter(F.col("reason").isNotNull()).select("line", "reason")
