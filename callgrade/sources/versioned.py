"""Tables that streaming and incremental jobs update safely.

An update writes new folders of Parquet files first and then one small version file that lists which folders count. Readers
follow the newest version file, so they see all of an update or nothing, and a job stopped at any point leaves the table as
it was. The version also notes the last batch of each writer: a batch that a restarted job runs again is recognised.

One job at a time may write to a table. Folders that no version lists any more, and old version files, can be deleted
while no reader uses them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: This many folders of one size class are merged into one of the next, so a row is rewritten a few times at most.
FAN_IN = 8


@dataclass
class Version:
    """What a table holds: for each part its folders with their size class, oldest first, and each writer's last batch."""

    number: int = 0
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    done: dict[str, int | str] = field(default_factory=dict)

    def folders(self, part: str) -> list[str]:
        return [folder for folder, _ in self.parts.get(part, [])]

    def with_added(self, part: str, folder: str) -> Version:
        return self.with_replaced(part, [*self.parts.get(part, []), (folder, 0)])

    def with_replaced(self, part: str, entries: list[tuple[str, int]]) -> Version:
        return Version(self.number, {**self.parts, part: entries}, self.done)

    def with_done(self, writer: str, batch: int | str) -> Version:
        return Version(self.number, self.parts, {**self.done, writer: batch})


class VersionedTable:
    """A folder of versions and data; ``parts`` are its separate sets of rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _files(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *names))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def current(self) -> Version:
        """The newest version; an empty one for a new table."""
        files, path = self._files("versions")
        if not files.exists(path):
            return Version()
        names = [status.getPath().getName() for status in files.listStatus(path)]
        newest = max((n for n in names if n.endswith(".json") and n[0] != "."), default=None)
        if newest is None:
            return Version()
        found = json.loads(self.spark.read.text(os.path.join(self.path, "versions", newest), wholetext=True).first()[0])
        return Version(int(newest[:-5]), {p: [tuple(e) for e in entries] for p, entries in found["parts"].items()}, found["done"])

    def write(self, rows: DataFrame, *partition_by: str) -> str:
        """Store rows in a new folder, which counts only when a version lists it."""
        folder = f"folder={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.parquet(os.path.join(self.path, folder))
        return folder

    def switch(self, version: Version) -> Version:
        """Make ``version``, which was made from the current one, the newest."""
        number = version.number + 1
        files, temporary = self._files("versions", f".{uuid.uuid4().hex}")
        stream = files.create(temporary, False)
        stream.write(bytearray(json.dumps({"parts": version.parts, "done": version.done}).encode()))
        stream.close()
        target = self._files("versions", f"{number:012d}.json")[1]
        if files.exists(target) or not files.rename(temporary, target):
            raise RuntimeError(f"another job has written version {number} of {self.path}")
        return Version(number, version.parts, version.done)

    def read(self, part: str, schema: T.StructType, version: Version | None = None) -> DataFrame:
        """All rows of a part, as they were written."""
        folders = (version or self.current()).folders(part)
        return self.read_folders(folders, schema)

    def read_folders(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [os.path.join(self.path, f) for f in folders]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.fieldNames())

    def compact(self, version: Version, part: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                *partition_by: str) -> Version:
        """Merge the newest folders wherever FAN_IN of one size class have gathered; ``merge`` settles rows of one key."""
        entries = list(version.parts.get(part, []))
        while len(entries) >= FAN_IN and len({size for _, size in entries[-FAN_IN:]}) == 1:
            rows = merge(self.read_folders([folder for folder, _ in entries[-FAN_IN:]], schema))
            entries[-FAN_IN:] = [(self.write(rows, *partition_by), entries[-1][1] + 1)]
        return version.with_replaced(part, entries)


def merge_batch(table: VersionedTable, writer: str, batch_id: int, rows: DataFrame, part: str,
                merge: Callable[[DataFrame], DataFrame], *partition_by: str, **others: DataFrame) -> None:
    """Add a batch to a keyed part, whose readers apply ``merge`` too, and to ``others``, which are only appended.

    A batch that ``writer`` has added before changes nothing.
    """
    version = table.current()
    if version.done.get(writer, -1) >= batch_id:
        return
    version = version.with_added(part, table.write(rows, *partition_by))
    for name, extra in others.items():
        version = version.with_added(name, table.write(extra))
    version = table.compact(version, part, rows.schema, merge, *partition_by)
    table.switch(version.with_done(writer, batch_id))
