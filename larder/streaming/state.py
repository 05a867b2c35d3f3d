"""Versioned table state for idempotent ``foreachBatch`` merges.

Micro-batch ``n`` reads the newest committed version older than ``n``, merges its rows and writes
version ``n`` to its own folder (overwrite). A replayed micro-batch recomputes and rewrites the
same version from the same input, so replays add nothing, and a reader never sees a half-written
state: a version counts only once its ``_SUCCESS`` marker exists. Paths go through the Hadoop
file-system API, so any cluster store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._fs()
        return fs.exists(path)

    def versions(self) -> list[int]:
        fs, path = self._fs()
        jvm = self.spark._jvm
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(self.path_of(vs[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path_of(version))
