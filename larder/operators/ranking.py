"""Ranks and positions without large window partitions.

A window partitioned by user sorts all of one user's rows in one task, and one corporate
account owns a large share of all carts. These helpers find rank-1 rows by a grouped ``max`` of
an ordering key (partial aggregation splits hot groups across tasks) and join it back.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import shared_dir


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    return F.lit(0).cast(dtype)


def desc_nulls_first_key(df: DataFrame, *exprs: Column | str) -> Column:
    """A struct that is greatest for the row ranked first by ``ORDER BY e1 DESC NULLS FIRST, ...``.

    Each part becomes (is_null, value with nulls replaced), so the struct has no null fields and
    compares and equals correctly.
    """
    cols = [F.col(e) if isinstance(e, str) else e for e in exprs]
    # One analysis for all parts' types.
    types = df.select(*[c.alias(f"x{i}") for i, c in enumerate(cols)]).schema
    parts = []
    for i, col in enumerate(cols):
        parts.append(col.isNull().alias(f"n{i}"))
        parts.append(F.coalesce(col, _zero(types[f"x{i}"].dataType)).alias(f"v{i}"))
    return F.struct(*parts)


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` sorted by ``order``, with the position of each row (from 1) in the column ``name``.

    Rows are dealt to tasks by ranges of the order and sorted there. A row's position is its place in
    its range plus the number of rows in all ranges before, so no task ever holds the whole table."""
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per task
    before = dict(zip((r["part"] for r in sizes), accumulate((r["count"] for r in sizes), initial=0)))
    starts = df.sparkSession.createDataFrame(list(before.items()), "__part bigint, __before bigint")
    return placed.join(F.broadcast(starts), part == F.col("__part")) \
        .withColumn(name, F.col("__before") + place + 1).drop("__at", "__part", "__before").orderBy(name)
