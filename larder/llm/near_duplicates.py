"""Near-duplicate documents: a Jaccard self-join of shingle sets that treats small and large sets apart.

Documents with one shingle set count as one. Two small sets are similar enough exactly if they share
a subset of a certain size, so each small set lists its subsets of the sizes that can matter, and
sets that meet in a list are linked without further work. For larger sets the subsets are too many:
these are cut by hash into so many parts that two similar sets agree in at least one, every part has
an inverted list, and the sets that meet in a list are compared. A set is small while listing its
subsets costs less than the comparisons its parts are likely to bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import NOT_SPACE, U64, Powers, Words, grams, mix, within
from larder.operators.graph import connected_components
from larder.session import shared_dir

COMPARISON = 8  # cost of the comparisons that one part brings, in listed subsets
#: Listed parts of a set with more; of those, parts of fewer than two shingles are left out, as texts
#: that have nothing in common agree in them. Hashing spreads the differences of two similar sets over
#: the parts, so each listed part is equal with a probability of 0.33, and all differ once in 10**8 pairs.
LISTED = 48
COLUMNS = 4096  # shingles that are compared in one product of matrices
SIDE = 1024  # sets on each side of such a product
BLOCK = 1 << 19  # shingles of one side that a task compares at once
SHINGLE_POWERS = Powers(0xA0761D6478BD642F)


class Threshold:
    """Similarity of at least ``top / bottom``, in whole numbers."""

    def __init__(self, top: int, bottom: int):
        self.top, self.bottom = top, bottom
        self.light = 0
        while self.subsets(self.light + 1) <= COMPARISON * (self.differences(self.light + 1) + 1):
            self.light += 1
        #: Sizes from one edge to the next share a number of parts.
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 5 // 4))

    def similar(self, common, a, b):
        return self.bottom * common >= self.top * (a + b - common)

    def least(self, size: int) -> int:
        """The smallest set that can be similar to one of ``size``."""
        return -(-self.top * size // self.bottom)

    def subsets(self, size: int) -> int:
        return sum(comb(size, c) for c in range(self.least(size), size + 1))

    def differences(self, size: int) -> int:
        """Elements in one but not both of two similar sets of at most ``size``."""
        return 2 * size * (self.bottom - self.top) // (self.bottom + self.top)


class Shingles:
    """Sorted distinct shingles of a batch of texts."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts, NOT_SPACE, fold=True)
        marks = words.fingerprints()
        at = np.flatnonzero(within(words.bounds, n))
        values, owners = grams(marks, n, SHINGLE_POWERS)[at], np.searchsorted(words.bounds, at, "right") - 1
        short = np.flatnonzero((words.counts > 0) & (words.counts < n))
        whole = [int(grams(marks[words.bounds[i]:words.bounds[i + 1]], int(words.counts[i]), SHINGLE_POWERS)[0]) for i in short]
        values, owners = np.concatenate([values, np.array(whole, U64)]), np.concatenate([owners, short])
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        self.values, self.owners = values[new], owners[new]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(self.values + U64(1)), dtype=U64)])
        #: One fingerprint for each set, whatever text it came from.
        self.sets = mix((self.sums[self.bounds[1:]] - self.sums[self.bounds[:-1]]) ^ mix(self.counts.astype(U64)))

    def parts(self, i: int, sizes: Threshold) -> Iterator[np.ndarray]:
        """Keys of the inverted lists of set i: one for each part, at each level where a similar set
        of another text may be listed."""
        a, b = self.bounds[i], self.bounds[i + 1]
        size = int(b - a)
        largest = size * sizes.bottom // sizes.top
        level = int(np.searchsorted(sizes.edges, size, "right"))
        while largest > sizes.light and sizes.edges[level - 1] <= largest:
            n = sizes.differences(min(sizes.edges[level] - 1, 1 << 31)) + 1
            some = min(n, LISTED)
            cuts = a + np.searchsorted(self.values[a:b], np.array([((k << 64) - 1) // n for k in range(1, some + 1)], U64), "right")
            sums = np.diff(self.sums[np.concatenate([[a], cuts])])
            keys = mix(sums ^ mix(np.arange(some, dtype=U64) + U64(level << 40)))
            yield keys[np.diff(cuts, prepend=a) > 1] if n > LISTED else keys
            level += 1

    def subsets(self, i: int, sizes: Threshold) -> Iterator[tuple[int, int]]:
        """(key, size) of the subsets of set i that a similar set may share."""
        values = mix(self.values[self.bounds[i]:self.bounds[i + 1]] + U64(1)).tolist()
        for size in range(sizes.least(len(values)), len(values) + 1):
            for left_out in combinations(values, len(values) - size):
                yield (sum(values) - sum(left_out) + size * 0x9E3779B97F4A7C15) % (1 << 64), size


def signed(keys: np.ndarray) -> np.ndarray:
    return np.asarray(keys, U64).view(np.int64)


def similar_sets(sets: list[np.ndarray], sizes: Threshold) -> np.ndarray:
    """For each set the first one to which links between similar sets lead.

    ``SIDE`` sets are compared with as many others at a time, so memory does not grow with the square of
    their number. Where all of these are connected already, nothing is left to find."""
    lengths = np.array([len(s) for s in sets])
    _, kinds, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = counts[kinds] > 1
    columns, rows = (np.cumsum(counts > 1) - 1)[kinds[often]], np.repeat(np.arange(len(sets)), lengths)[often]
    labels, places = np.arange(len(sets)), np.full(int(columns.max(initial=-1)) + 1, -1)
    for i in range(0, len(sets), SIDE):
        first, last = np.searchsorted(rows, [i, i + SIDE])
        own = np.unique(columns[first:last])
        places[own] = np.arange(len(own))
        for j in range(i, len(sets), SIDE):
            a, b = slice(i, i + SIDE), slice(j, j + SIDE)
            if (labels[a] == labels[i]).all() and (labels[b] == labels[i]).all():
                continue
            c, d = np.searchsorted(rows, [j, j + SIDE])
            common = products(rows[first:last] - i, places[columns[first:last]], rows[c:d] - j, places[columns[c:d]], len(labels[a]), len(labels[b]), len(own))
            labels = connected(labels, sizes.similar(common, lengths[a, None], lengths[b]), a, b)
        places[own] = -1
    return labels


def products(rows_a: np.ndarray, columns_a: np.ndarray, rows_b: np.ndarray, columns_b: np.ndarray, n_a: int, n_b: int, width: int) -> np.ndarray:
    """How many columns each row of one side shares with each row of the other."""
    common = np.zeros((n_a, n_b), np.float32)
    for first in range(0, width, COLUMNS):
        sides = []
        for rows, columns, n in ((rows_a, columns_a, n_a), (rows_b, columns_b, n_b)):
            here = (columns >= first) & (columns < first + COLUMNS)
            table = np.zeros((n, min(COLUMNS, width - first)), np.float32)
            table[rows[here], columns[here] - first] = 1
            sides.append(table)
        common += sides[0] @ sides[1].T
    return common.astype(np.int64)


def connected(labels: np.ndarray, links: np.ndarray, a: slice, b: slice) -> np.ndarray:
    """``labels`` after the ``links`` between the sets ``a`` and ``b``; a label is the first set of its group."""
    while True:
        to = np.arange(len(labels))
        np.minimum.at(to, labels[a], np.where(links, labels[b], len(labels)).min(axis=1))
        np.minimum.at(to, labels[b], np.where(links, labels[a, None], len(labels)).min(axis=0))
        while (to[to] != to).any():
            to = to[to]
        if (to[labels] == labels).all():
            return labels
        labels = to[labels]


def near_duplicate_groups(docs: DataFrame, n: int, top: int, bottom: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document is the set of its distinct shingles of ``n`` words, A-Z in lower case, parted by ASCII
    white space; with fewer words all of them are one shingle. Sets whose Jaccard similarity is at
    least ``top / bottom`` are linked, and the component is the smallest id that links lead to.
    Documents without words or text have no shingles and stay alone. A null id counts only where a
    component has no other.
    """
    shared_dir(docs.sparkSession)
    sizes = Threshold(top, bottom)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = Shingles(batch.column("text"), n)
        parts, subsets = [], []
        for i, size in enumerate(sets.counts):
            found = [signed(x) for x in sets.parts(i, sizes)] if size else []
            parts.append(np.concatenate(found) if found else np.zeros(0, np.int64))
            subsets.append([{"key": k - (1 << 64) * (k >> 63), "common": c} for k, c in sets.subsets(i, sizes)] if 0 < size <= sizes.light else [])
        offsets = pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
        return [pa.array(sets.counts, pa.int64()), pa.array(signed(sets.sets)), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts))),
                pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("common", pa.int64())])))]

    rows = add_columns(texts, describe, "n_shingles bigint, class bigint, parts array<bigint>, subsets array<struct<key:bigint,common:bigint>>", drop=("text",)).checkpoint()
    classes = rows.where("n_shingles > 0").groupBy("class") \
        .agg(F.min("doc_id").alias("doc_id"), F.min("_row").alias("_row"), F.first("n_shingles").alias("size"), F.first("parts").alias("parts"), F.first("subsets").alias("subsets"))

    # Small sets: all sets in a list have its subset in common, and if any two are similar, the
    # smallest is similar to both.
    small = classes.where(F.size("subsets") > 0).select("class", "size", F.inline("subsets"))
    smallest = small.groupBy("key", "common").agg(F.min(F.struct("size", "class")).alias("hub"))
    light = small.join(smallest, ["key", "common"]).where(sizes.similar(F.col("common"), F.col("size"), F.col("hub.size"))) \
        .select(F.col("class").alias("src"), F.col("hub.class").alias("dst")).where("src != dst")

    # Larger sets: lists with the same first member are compared as one, long ones in pairs of blocks.
    key, group = Window.partitionBy("key"), Window.partitionBy("list")
    lists = classes.select("_row", "class", "size", F.explode("parts").alias("key")) \
        .select("_row", "class", "size", F.min("class").over(key).alias("list"), F.max("class").over(key).alias("last")) \
        .where("list < last").dropDuplicates(["list", "class"]) \
        .select("_row", "class", "list", F.ceil(F.sum("size").over(group) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class", F.lit(1)), F.col("blocks")).cast("int")
    spread = lists.select("_row", "class", "list", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("_row", "class", "list", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = spread.join(texts.select("_row", "text"), "_row")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = Shingles(group["text"].combine_chunks() if isinstance(group["text"], pa.ChunkedArray) else group["text"], n)
        values = [sets.values[a:b] for a, b in zip(sets.bounds[:-1], sets.bounds[1:])]
        names = group["class"].to_numpy()
        to = names[similar_sets(values, sizes)]
        return pa.table({"src": names[names != to], "dst": to[names != to]})

    heavy = members.groupBy("list", "i", "j").applyInArrow(compare, "src bigint, dst bigint")
    edges = light.unionByName(heavy).distinct().checkpoint()
    names = classes.select("class", "doc_id")
    joined = names.join(connected_components(edges), F.col("class") == F.col("node"), "left").select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    owners = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = joined.join(owners, "component").select("class", "component_id").checkpoint()
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(found, "class", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, top: int = 80, bottom: int = 100) -> DataFrame:
    """``docs`` with the document of the smallest id of each group; rows that share an id share its
    fate, and rows without an id stay."""
    gone = near_duplicate_groups(docs, n, top, bottom).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=3, top=90, bottom=100)
