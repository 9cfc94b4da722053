"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# A sign and digits, and nothing else: the integer form of frame tokens and typed samples.
INTEGER_TOKEN = r"^-?[0-9]+\z"
# The integer a browser's parseInt reads from a statistics field: a sign and the leading digits.
LEADING_INTEGER = r"^(-?[0-9]+)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_media(c: str | Column = "mediaType") -> Column:
    """mediaType trimmed and lower-cased: 'Video ' and 'video' are one kind."""
    return F.lower(F.trim(col(c)))


def reset_delta(cur: str | Column, prev: str | Column) -> Column:
    """Increment of a cumulative counter: the value itself after a restart (cur < prev), else cur - prev.

    Null when either side is null.
    """
    cur, prev = col(cur), col(prev)
    return F.when(cur < prev, cur).otherwise(cur - prev)


def rule_label(rtt: str | Column = "googRtt", pl: str | Column = "PL", nacks: str | Column = "Nacks",
               plis: str | Column = "Plis") -> Column:
    """The fixed rule scorer: a quality class 0..9 from one sample; 3 is the good class.

    A comparison with a null value is false, so a null feature falls through to later branches.
    """
    rtt, pl, nacks, plis = col(rtt), col(pl), col(nacks), col(plis)
    return (
        F.when(rtt >= 5000, 2)
        .when(plis >= 3, 7)
        .when(plis == 2, 8)
        .when(plis == 1, 6)
        .when(pl >= 95, 1)
        .when(pl >= 85, 0)
        .when(nacks >= 6, 4)
        .when(pl >= 50, 9)
        .when(pl > 0, 5)
        .otherwise(3)
        .cast("int")
    )


def any_nonzero(*cols: str | Column) -> Column:
    """True when at least one column is non-null and not 0."""
    conds = [F.coalesce(col(c) != 0, F.lit(False)) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def uniform(seed: int, salt: str, *ids: str | Column) -> Column:
    """A pseudo-random draw in [0, 1) that depends only on seed, salt and the ids.

    The same row gets the same draw whatever the partitioning, order or run, which
    ``rand()`` and ``randomSplit`` do not promise.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col(i) for i in ids])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ts, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def hour_index(ts: str | Column) -> Column:
    """Hours since the epoch: a chunk id that nests 10-second windows."""
    return F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR).cast("long")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ts, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds as a double, to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / float(MICROS_PER_SECOND)


def leading_integer(text: str | Column) -> Column:
    """The integer of an optional minus sign and leading digits ('57.6' -> 57); else null."""
    digits = F.regexp_extract(col(text), LEADING_INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def integer_token(token: str | Column) -> Column:
    """A token that is a sign and digits only, as a 64-bit integer; null otherwise."""
    t = col(token)
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint"))


def euclidean(a: list[str | Column], b: list[str | Column]) -> Column:
    """Euclidean distance between two points given as equally ordered column lists."""
    total = None
    for x, y in zip(a, b):
        d = col(x).cast("double") - col(y).cast("double")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def squared_distance_arrays(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance between two array<double> columns, summed in feature order."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def interpolate(x: str | Column, neighbor: str | Column, u: str | Column, direction: str = "toward") -> Column:
    """SMOTE's synthetic point on array columns: x + u (n - x), or x + u (x - n) with direction='away'."""
    u = col(u)
    if direction == "toward":
        return F.zip_with(col(x), col(neighbor), lambda a, n: a + u * (n - a))
    if direction == "away":
        return F.zip_with(col(x), col(neighbor), lambda a, n: a + u * (a - n))
    raise ValueError(f"unknown direction {direction!r}")
