"""Sizes of join sides: broadcast only what the business fixes, and bound the rows of one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size the business fixes (postcodes, shops)."""
    return F.broadcast(df)


#: Rows of a table that a task joins or sorts, if no value of its key is frequent.
ROWS_PER_TASK = 250_000


def dealt(df: DataFrame, rows: int, key: str | list[str], per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df`` by ``key`` (a column or several) to so many tasks that each gets about ``per_task`` of its ``rows``.

    Left alone, a shuffle has as many tasks as the cluster has cores, and their memory grows with the table.
    Small tables stay as they are. ``key`` should have no frequent values."""
    tasks = -(-rows // per_task)
    keys = [key] if isinstance(key, str) else key
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


#: Bits of the largest bitmap that every task gets: 32 MB.
MOST_BITS = 2**28


def maybe_in(df: DataFrame, key: str, wanted: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``wanted``, and a few others.

    A join would first shuffle all of ``df``. This one gets a bitmap of bounded size instead; the more values
    there are in it, the more other rows stay. ``key`` is a hash, and ``wanted`` should be cheap to read twice."""
    bits = min(most_bits, max(2**15, 2 ** (16 * wanted.count()).bit_length()))

    def slot(value: str) -> Column:
        return F.pmod(F.col(value), F.lit(bits))

    maps = wanted.select(slot(wanted.columns[0]).alias("__slot")) \
        .groupBy(F.shiftright("__slot", 15).alias("__map")).agg(F.bitmap_construct_agg(F.col("__slot").bitwiseAND(F.lit(2**15 - 1))).alias("__bits"))
    place = slot(key).bitwiseAND(F.lit(2**15 - 1))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.join(F.broadcast(maps), F.shiftright(slot(key), 15) == F.col("__map")).where(hit).select(*df.columns)
