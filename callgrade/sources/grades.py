"""Published grades, found by call and time without reading those of other calls."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrade.sources.versioned import VersionedTable

_RANGES = "file string, first_call string, last_call string, first_time timestamp, last_time timestamp"


class GradeStore(VersionedTable):
    """A versioned table of grades whose files are sorted by call and time.

    Beside each folder lies a small table with the calls and times that each file spans, so a lookup opens only files that
    can hold the call. Small folders are merged as they gather, which keeps a call's grades in few files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str):
        super().__init__(spark, path)
        self.schema, self.time = schema, time

    def write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = super().write(rows.repartitionByRange("pcId", self.time).sortWithinPartitions("pcId", self.time), *partition_by)
        stored = self.read_folders([folder], rows.schema)
        spans = stored.groupBy(F.col("_metadata.file_name").alias("name")).agg(
            F.min("pcId").alias("first_call"), F.max("pcId").alias("last_call"),
            F.min(self.time).alias("first_time"), F.max(self.time).alias("last_time"))
        spans = spans.select(F.concat(F.lit(f"{folder}/"), "name").alias("file"), "first_call", "last_call", "first_time", "last_time")
        spans.coalesce(1).write.parquet(os.path.join(self.path, f"ranges_of_{folder}"))
        return folder

    def publish(self, grades: DataFrame, batch_id: int, writer: str, quarantine: DataFrame | None = None) -> None:
        """Add a batch of grades, and rows that could not be graded; a batch that ``writer`` has added before changes nothing."""
        version = self.current()
        if version.done.get(writer, -1) >= batch_id:
            return
        version = version.with_added("grades", self.write(grades.select(*self.schema.fieldNames())))
        version = self.compact(version, "grades", self.schema, lambda rows: rows)
        if quarantine is not None:
            version = version.with_added("quarantine", super().write(quarantine))
        self.switch(version.with_done(writer, batch_id))

    def grades(self) -> DataFrame:
        """All grades."""
        return self.read("grades", self.schema)

    def files_of(self, call: str, start: dt.datetime, end: dt.datetime) -> list[str]:
        """The files that can hold grades of ``call`` from ``start`` to before ``end``."""
        folders = [f"ranges_of_{folder}" for folder in self.current().folders("grades")]
        spans = self.read_folders(folders, T.StructType.fromDDL(_RANGES))
        spans = spans.where((F.col("first_call") <= call) & (F.col("last_call") >= call)
                            & (F.col("first_time") < F.lit(end)) & (F.col("last_time") >= F.lit(start)))
        return [row["file"] for row in spans.select("file").collect()]

    def grades_of(self, call: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """The grades of one call from ``start`` to before ``end``."""
        found = self.read_folders(self.files_of(call, start, end), self.schema)
        return found.where((F.col("pcId") == call) & (F.col(self.time) >= F.lit(start)) & (F.col(self.time) < F.lit(end)))
