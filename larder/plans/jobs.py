"""Persisted, rerunnable loads: consume each landed file version once and keep the table state.

A run lists the landed file versions not yet in the ledger, merges them into the newest committed
table version, writes the result as the next version and then appends the consumed versions (with
their archive names and the number of the table version) to the ledger. That append is the commit: a
table version that the ledger does not name is never read. A rerun over the same landings changes
nothing, and a run that dies before the append is repeated from the same state, over its own output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.streaming.partitions import PartitionedTable, bucket_of
from larder.streaming.state import VersionedTable

LEDGER_KEYS = ["file_path", "length", "landed_at"]
ARCHIVE_ROOT = "processed_files/"


def archive_path(path, landed_at):
    """processed_files/<path without extension>_<yyyyMMdd>[.<extension>]."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    has_ext = name.contains(".")
    ext = F.regexp_extract(path, r"\.([^./]*)$", 1)
    stem = F.when(has_ext, F.regexp_replace(path, r"\.[^./]*$", "")).otherwise(path)
    day = F.date_format(landed_at, "yyyyMMdd")
    return F.concat(F.lit(ARCHIVE_ROOT), stem, F.lit("_"), day,
                    F.when(has_ext, F.concat(F.lit("."), ext)).otherwise(F.lit("")))


def file_versions(files: DataFrame) -> DataFrame:
    return files.select("file_path", "length", "landed_at").distinct() \
        .withColumn("archive_path", archive_path(F.col("file_path"), F.col("landed_at")))


def work_dirs(spark: SparkSession, name: str, state_dir: str | None, ledger_dir: str | None) -> tuple[str, str]:
    """The given state and ledger folders, or both under a fresh folder of the shared folder."""
    if state_dir is not None and ledger_dir is not None:
        return state_dir, ledger_dir
    from larder.session import new_work_dir
    w = new_work_dir(spark, name)
    return state_dir or f"{w}/table", ledger_dir or f"{w}/ledger"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(ledger_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.parquet(ledger_dir)


def pending(landed: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Rows of ``landed`` whose file version the ledger does not name. Only the three key columns are
    compared with it; the payload is read of new files alone."""
    if ledger is None:
        return landed
    new = landed.select(*LEDGER_KEYS).distinct().join(ledger.select(*LEDGER_KEYS), LEDGER_KEYS, "left_anti")
    return landed.join(new, LEDGER_KEYS, "left_semi")


def next_version(ledger: DataFrame | None) -> int:
    committed = None if ledger is None else ledger.agg(F.max("version")).first()[0]
    return 0 if committed is None else committed + 1


def commit_change(spark: SparkSession, ledger_dir: str, version: int) -> None:
    """Count a table version for which no file was consumed: a ledger row that names it alone."""
    ledger = read_ledger(spark, ledger_dir)
    spark.createDataFrame([(version,)], "version int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ledger.schema if f.name != "version"], "version") \
        .write.mode("append").parquet(ledger_dir)


def consume(spark: SparkSession, landed: DataFrame, ledger_dir: str, store: Callable[[DataFrame, int], None]) -> int:
    """Call ``store`` with the file versions of ``landed`` that were not consumed yet and the number of
    the table version to write, and then commit both. Returns the number of the next version."""
    ledger = read_ledger(spark, ledger_dir)
    version, new = next_version(ledger), pending(landed, ledger).persist()
    try:
        if new.limit(1).count() == 0:
            return version
        store(new, version)
        file_versions(new).withColumn("version", F.lit(version)).write.mode("append").parquet(ledger_dir)
    finally:
        new.unpersist()
    return version + 1


def run_load(spark: SparkSession, landed: DataFrame, state_dir: str, ledger_dir: str,
             merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame | None:
    """One run of a load that writes its whole table anew: merge the unconsumed file versions of
    ``landed`` (rows with file_path, length, landed_at and the payload) into the table state and record
    them in the ledger. Returns the current table state (None while nothing was ever loaded)."""
    table, takes_version = VersionedTable(spark, state_dir), len(inspect.signature(merge).parameters) >= 3

    def store(new: DataFrame, version: int) -> None:
        prev = table.read(before=version)
        table.write(merge(prev, new, version) if takes_version else merge(prev, new), version)

    return table.read(before=consume(spark, landed, ledger_dir, store))


def run_keyed_load(spark: SparkSession, landed: DataFrame, state_dir: str, ledger_dir: str,
                   rows_of: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                   key: str = "id") -> DataFrame | None:
    """As ``run_load``, for merges that treat each ``key`` by itself: only the buckets into which the
    keys of the new rows fall are read and written. ``rows_of`` makes the rows of new files."""
    table = PartitionedTable(spark, state_dir)
    done = consume(spark, landed, ledger_dir, lambda new, version: table.merge(rows_of(new), bucket_of(key), merge, version))
    return table.rows(before=done)
