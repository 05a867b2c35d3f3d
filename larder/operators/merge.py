"""Table maintenance policies over a whole history of runs at once.

A run is one landing time. Instead of looping over runs on the driver, each function expresses the
final state of a sequence of runs as grouped aggregations and joins, which Spark partitions by key.
Keys use plain equality, so a null key part never matches, and a run's repeated keys all enter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_month_rows(batch: DataFrame, date_col: str) -> DataFrame:
    """Batch rows in the calendar month of the batch's newest date."""
    newest = batch.agg(F.trunc(F.max(date_col), "month").alias("__m"))
    return batch.join(F.broadcast(newest), F.trunc(F.col(date_col), "month") == F.col("__m"), "inner").drop("__m")


def _null_key(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def replay_insert_absent(rows: DataFrame, keys: list[str], run: str = "run") -> DataFrame:
    """Final table of an insert-only load applied run by run to an empty target.

    A key enters at the first run that carries it, with every copy of that run; later runs
    never change it. Keys with a null part never match anything and always enter.
    """
    nullk = rows.where(_null_key(keys))
    keyed = rows.where(~_null_key(keys))
    first = keyed.groupBy(*keys).agg(F.min(run).alias("__first"))
    kept = keyed.join(first, keys).where(F.col(run) == F.col("__first")).drop("__first")
    return kept.unionByName(nullk)


def replay_upsert(rows: DataFrame, keys: list[str], run: str = "run") -> DataFrame:
    """Final table of a delete-then-insert upsert applied run by run to an empty target.

    For each key, the rows of the last run that carries it survive (all copies of that run).
    Null keys are never deleted, so every null-key row stays.
    """
    nullk = rows.where(_null_key(keys))
    keyed = rows.where(~_null_key(keys))
    last = keyed.groupBy(*keys).agg(F.max(run).alias("__last"))
    kept = keyed.join(last, keys).where(F.col(run) == F.col("__last")).drop("__last")
    return kept.unionByName(nullk)
