"""Results that late reports can still change, kept up to date batch by batch.

No report is indexed later than a fixed time after its own. Results older than that are settled: they are written once and never
read again. The others are computed anew with each batch, from the reports that are still young enough and the last one of
each stream before those, which holds the counters or the time that the next report is compared with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrade.functions.columns import utc_day
from callgrade.sources.tables import with_fields
from callgrade.sources.versioned import VersionedTable

_HORIZON = "settled before"


def update_late(table: VersionedTable, writer: str, batch: int, arrived: DataFrame, horizon: int,
                compute: Callable[[DataFrame], DataFrame], settled_by: str, counts: Column) -> bool:
    """Bring the results up to date with ``arrived`` reports (pcId, ssrc, ts and what ``compute`` needs).

    ``horizon`` is the time in microseconds before which no report can arrive any more. A result is final once the time in its
    column ``settled_by`` lies before it; null is never final. ``counts`` tells which reports later ones are compared with.
    Returns False, and changes nothing, for a batch that ``writer`` has added before.
    """
    version = table.current()
    if version.done.get(writer, -1) >= batch:
        return False
    since = version.done.get(_HORIZON, -(1 << 62))
    horizon = max(horizon, since)
    reports = table.read("reports", arrived.schema, version).unionByName(arrived).persist()
    time = F.unix_micros(settled_by)
    results = compute(reports).where(time.isNull() | (time >= since)).withColumn("day", utc_day(settled_by)).persist()

    old = F.unix_micros("ts") < horizon
    order = F.struct("ts", *[F.negative("row_id") for c in arrived.columns if c == "row_id"])  # of copies, the lowest row_id
    last = reports.where(old & counts).groupBy("pcId", "ssrc").agg(F.max_by(F.struct(*arrived.columns), order).alias("r")).select("r.*")
    settled = table.write(results.where(time < horizon), "day")
    version = (version.with_added("settled", settled)
               .with_replaced("open", [(table.write(results.where(time.isNull() | (time >= horizon))), 0)])
               .with_replaced("reports", [(table.write(reports.where(~old).unionByName(last)), 0)]))
    version = table.compact(version, "settled", results.schema, lambda rows: rows, "day")
    table.switch(version.with_done(writer, batch).with_done(_HORIZON, horizon))
    results.unpersist()
    reports.unpersist()
    return True


def late_results(table: VersionedTable, schema: T.StructType) -> DataFrame:
    """The results as they stand: settled ones and those that may change."""
    version, stored = table.current(), with_fields(schema, ("day", "date"))
    both = table.read("settled", stored, version).unionByName(table.read("open", stored, version))
    return both.select(*schema.fieldNames())
