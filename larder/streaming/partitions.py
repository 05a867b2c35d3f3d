"""Tables of which a run rewrites only the parts it touches.

Version ``n`` of a table holds a folder for each partition that run ``n`` changed. The table is made
of the newest version of every partition, so all other files stay as they are, and a run that fails
before it is committed is repeated over its own folder without a trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.streaming.state import VersionedTable

#: Parts of a table that is split by the hash of its key. Tables keep the number they began with.
BUCKETS = 32


def bucket_of(key: str) -> Column:
    """Part of a row in a table that is split by the hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class PartitionedTable(VersionedTable):
    def paths(self, before: int | None = None) -> list[str]:
        """Folder of the newest version of every partition."""
        fs, _ = self._fs()
        path_of, newest = self.spark._jvm.org.apache.hadoop.fs.Path, {}
        for version in self.versions():
            if before is None or version < before:
                for status in fs.listStatus(path_of(self.path_of(version))):
                    if status.isDirectory() and "=" in (name := status.getPath().getName()):
                        newest[name] = status.getPath().toString()
        return sorted(newest.values())

    def read(self, before: int | None = None) -> DataFrame | None:
        paths = self.paths(before)
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("v") if paths else None

    def write(self, df: DataFrame, version: int, by: str | None = None) -> None:
        """Write whole partitions of the column ``by``. All others keep their rows."""
        df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(by).parquet(self.path_of(version))

    def merge(self, rows: DataFrame, part: Column, change: Callable[[DataFrame | None, DataFrame], DataFrame], version: int) -> None:
        """Write ``change(stored rows, rows)`` for the parts into which ``rows`` fall. ``part`` is a whole
        number, never null, made of a row's key. ``change`` must keep apart rows of different keys, and
        leave no part empty."""
        rows = rows.persist()  # they are read several times, and parsing pages takes longest
        try:
            touched = [r[0] for r in rows.select(part).distinct().collect()]
            stored = self.read(before=version)
            if stored is not None:
                stored = stored.where(F.col("part").isin(touched)).drop("part")
            self.write(change(stored, rows).withColumn("part", part), version, "part")
        finally:
            rows.unpersist()

    def newest(self, before: int | None = None) -> DataFrame | None:
        """Rows of the part with the greatest number; only its files are read."""
        parts = [int(path.rpartition("=")[2]) for path in self.paths(before)]
        return self.rows(before, F.col("part") == max(parts)) if parts else None

    def rows(self, before: int | None = None, where: Column | bool = True) -> DataFrame | None:
        """The table without the column that splits it."""
        table = self.read(before)
        return None if table is None else table.where(where if isinstance(where, Column) else F.lit(where)).drop("part")
