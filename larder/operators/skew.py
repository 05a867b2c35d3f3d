"""Joins on a key of which a few values hold very many rows.

One corporate account places a large share of all orders, so a plain shuffle by user would put all
of them into one task. Rows of such frequent values are dealt to several parts, and the few matching
rows of the other side are repeated for each part. All other values are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value is frequent if it holds more than this share of all rows, and so many rows at least. There
#: are fewer than ``1 / SHARE`` such values, whatever the size of the table.
SHARE = 1 / 10_000
LEAST_ROWS = 100_000


def frequent_values(df: DataFrame, key: str, share: float = SHARE, least: int = LEAST_ROWS) -> dict:
    """Frequent values of ``key``, each with the number of parts over which to deal its rows."""
    limit = max(least, int(df.count() * share))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit)
    return {r[key]: -(-r["rows"] // limit) for r in counts.collect()}


def split_join(large: DataFrame, small: DataFrame, key: str, frequent: dict, spread: Column, how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small`` on the column ``key`` of both, which the result has once.

    ``frequent`` comes from ``frequent_values``. Rows of ``large`` with such a key are dealt out by
    the hash of ``spread``, which should differ between them."""
    if not frequent:
        return large.join(small, key, how)
    kind = large.select(F.col(key).alias("__value")).schema.add("__parts", "integer")
    parts = F.broadcast(large.sparkSession.createDataFrame(list(frequent.items()), kind))

    def parts_of(df: DataFrame) -> DataFrame:
        return df.join(parts, F.col(key) == F.col("__value"), "left")

    left = parts_of(large).withColumn("__part", F.pmod(F.xxhash64(spread), F.coalesce("__parts", F.lit(1))).cast("int"))
    right = parts_of(small).withColumn("__part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)))
    return left.drop("__value", "__parts").join(right.drop("__value", "__parts"), [key, "__part"], how).drop("__part")
