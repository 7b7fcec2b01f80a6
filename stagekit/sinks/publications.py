"""Successive publications of one table, each a CSV folder of its own that never changes.

Readers find the latest whole publication at every moment: a new one counts from the moment in which
its last file, an empty marker, appears, and nothing is moved or overwritten. Readers that opened an
earlier one can finish as long as it is kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagekit.sinks.csv import file_system, read_published, write_counted

#: The empty file that makes a publication complete.
COMPLETE = "_COMPLETE"


class Publications:
    """The publications under ``folder``, of which the latest ``keep`` complete ones are readable.

    One publisher writes at a time; there may be any number of readers. Publications beyond ``keep`` and those
    that were stopped are deleted by the next ``publish`` of the object that made them. Those of other
    runs only stop being readable; :meth:`obsolete` lists them for a clean-up job.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 2) -> None:
        if keep < 1:
            raise ValueError("at least one publication must be kept")
        self.spark, self.folder, self.keep = spark, folder.rstrip("/"), keep
        self._made: set[str] = set()

    def _names(self) -> list[str]:
        """All publications, complete or not, latest first."""
        folder, files = file_system(self.spark, self.folder)
        return sorted((s.getPath().getName() for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []

    def _is_complete(self, name: str) -> bool:
        marker, files = file_system(self.spark, f"{self.folder}/{name}/{COMPLETE}")
        return files.exists(marker)

    def readable(self) -> list[str]:
        """The folders of the latest ``keep`` complete publications, latest first."""
        found: list[str] = []
        for name in self._names():
            if len(found) < self.keep and self._is_complete(name):
                found.append(f"{self.folder}/{name}")
        return found

    def obsolete(self) -> list[str]:
        """The folders of stopped publications and of those beyond ``keep``, latest first."""
        kept = self.readable()
        return [path for name in self._names() if (path := f"{self.folder}/{name}") not in kept]

    def publish(self, df: DataFrame) -> int:
        """Publish the rows of ``df`` as the latest publication; return their number."""
        last = max((int(name.partition("-")[0]) for name in self._names()), default=0)
        path = f"{self.folder}/{last + 1:012d}-{uuid4().hex[:12]}"
        self._made.add(path)
        count = write_counted(df, path, "errorifexists")
        marker, files = file_system(self.spark, f"{path}/{COMPLETE}")
        files.create(marker).close()
        for old in self._made.intersection(self.obsolete()):
            files.delete(file_system(self.spark, old)[0], True)
            self._made.remove(old)
        return count

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows of the latest publication; none before the first one."""
        found = self.readable()
        return read_published(self.spark, found[0], schema) if found else self.spark.createDataFrame([], schema)

    def history(self, schema: T.StructType) -> DataFrame:
        """The rows of all readable publications, with ``current``: whether they are of the latest one."""
        rows = self.spark.createDataFrame([], schema).withColumn("current", F.lit(True))
        for k, path in enumerate(self.readable()):
            rows = rows.unionByName(read_published(self.spark, path, schema).withColumn("current", F.lit(k == 0)))
        return rows
