"""Cut a corpus into shards of nearly equal size without splitting groups of equal texts.

Groups are ordered by a hash of their text and added up in cells of that order. The smallest
capacity with which consecutive cells fill the wanted number of shards is found by binary search;
a greedy pass tells whether a capacity is enough, and the shards are cut where that pass does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_dir

SHARDS = 16
CELL_BITS = 16  # the driver sees one sum for each of 2**16 cells, whatever the size of the corpus


def greedy_cuts(sizes: Sequence[int], capacity: int) -> list[int]:
    """Where new shards start if each takes as many of the sizes, in order, as fit."""
    cuts, filled = [], 0
    for i, size in enumerate(sizes):
        if filled and filled + size > capacity:
            cuts.append(i)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cuts of the contiguous partition into at most ``shards`` whose largest part is smallest.

    One size above an equal share would let all other parts grow as large as itself. It gets a part of
    its own then, and what lies before and after it is cut again for the shards that are left."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    rest = sum(sizes) - low
    if low == max(sizes, default=0) and low * (shards - 1) > rest > 0:
        at = list(sizes).index(low)
        before, after = sizes[:at], sizes[at + 1:]
        if shards > bool(before) + bool(after):
            left = min(max(round((shards - 1) * sum(before) / rest), bool(before)), shards - 1 - bool(after))
            cuts = [*minimax_cuts(before, left), *[at] * bool(before), *[at + 1] * bool(after), *(at + 1 + c for c in minimax_cuts(after, shards - 1 - left))]
            if max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)])) == low:
                return cuts
    return greedy_cuts(sizes, low)


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """Replace the text of every row by ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard``
    and ``slot``, its place in the shard, counted from 0 without gaps.

    Equal texts share a shard, so a group above a shard's share makes that shard larger. A null
    text has size 1 and goes where empty texts go. Fewer groups than shards leave shards empty.
    """
    shared_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    new = {"size", "text_crc32", "shard", "slot", text.lower()}
    kept = [F.col(c) for c in docs.columns if c.lower() not in new]
    rows = docs.select(*kept, (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"), F.xxhash64(whole).alias("_order")).checkpoint()
    cell = F.shiftright("_order", 64 - CELL_BITS)
    cells = sorted(rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect())
    starts = [cells[i]["cell"] for i in minimax_cuts([r["size"] for r in cells], shards)]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda s: s <= cell))
    order = ["shard", "_order", *(c for c in docs.columns if c.lower() not in new and dict(docs.dtypes)[c] in ("bigint", "int", "string"))]
    ranged = rows.withColumn("shard", shard).repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).checkpoint()
    parts = ranged.groupBy("shard", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).collect()
    before: dict[int, int] = {}
    offsets = []
    for r in sorted(parts, key=lambda r: (r["shard"], r["_part"])):
        offsets.append((r["shard"], r["_part"], before.get(r["shard"], 0) - r["_first"]))
        before[r["shard"]] = before.get(r["shard"], 0) + r["_n"]
    shifts = docs.sparkSession.createDataFrame(offsets, "shard int, _part int, _shift bigint")
    return ranged.join(shifts, ["shard", "_part"]).withColumn("slot", F.col("_row") + F.col("_shift")) \
        .drop("_part", "_row", "_shift", "_order")


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
