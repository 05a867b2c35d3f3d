"""Small shared pieces of the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` tuple (then the greatest
    remaining values, so the pick is deterministic). A grouped max of a struct, so a key repeated
    in many landings is combined map-side instead of sorted in one task."""
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in cols if c not in order])
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__v"))
            .select(F.col(key), *[F.col(f"__v.__o{i}").alias(c) for i, c in enumerate(order) if c != key],
                    *[F.col(f"__v.{c}").alias(c) for c in cols if c not in order and c != key]))


def epoch_of_midnight_days_before(ts: Column, days: int) -> Column:
    """Epoch seconds of midnight UTC of the date of ``ts`` minus ``days`` days."""
    return F.unix_date(F.date_sub(F.to_date(ts), days)).cast("long") * 86400
