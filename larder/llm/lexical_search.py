"""Rank all documents for each query text by shared terms, exactly, with ball trees.

A document is a sparse vector with one weighted component per query term it holds; a query is the
vector of its terms, so a score is an inner product. Every task puts its documents, block by block,
into trees of balls. Centroid and radius bound the scores inside a ball from above, so the search
opens the most promising ball first and stops where no ball can reach the best results so far. As
documents share few terms, a ball also has a radius along each term, which bounds most scores better.
Only whole-number scores, computed at the leaves, decide about results.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import ALPHANUMERIC, Words
from larder.session import shared_dir

TOP = 50
QUERY_BYTES = 128 << 10  # query text searched at once; more is searched in blocks of about this size
BLOCK_DOCS, BLOCK_TERMS = 8192, 1 << 21  # a tree holds up to so many documents, or entries of their vectors
LEAF_DOCS = 32
SUBGROUPS = 64  # parts of a query's candidates that are ranked apart before they meet


def term_ids(texts: pa.Array, vocabulary: pa.Array | None) -> tuple[Words, np.ndarray, pa.Array]:
    """Words of the texts, the place of each in the vocabulary (-1: not in it), and the vocabulary,
    which is made from the words where it is None."""
    words = Words(texts, ALPHANUMERIC, fold=True)
    edges = np.zeros(2 * len(words.starts) + 1, np.int64)  # words at even places, what parts them at odd ones
    edges[:-1:2], edges[1::2] = words.starts, words.ends
    edges[-1] = words.ends.max(initial=0)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(words.bytes))])
    if vocabulary is None:
        vocabulary = pc.unique(parts.take(pa.array(np.arange(0, len(parts), 2))))
    return words, pc.index_in(parts, vocabulary).fill_null(-1).to_numpy()[::2].astype(np.int64), vocabulary


class Queries(NamedTuple):
    vocabulary: pa.Array
    terms: list[np.ndarray]  # distinct vocabulary places of each query

    @classmethod
    def of(cls, texts: list[str]) -> Queries:
        words, ids, vocabulary = term_ids(pa.array(texts, pa.string()), None)
        return cls(vocabulary, [np.unique(ids[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])])


def vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, number of ``words``, and ``terms`` of the vocabulary with their ``counts``."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, ids, _ = term_ids(batch.column("text"), vocabulary)
        keys, counts = np.unique((np.repeat(np.arange(len(batch)), words.counts) * len(vocabulary) + ids)[ids >= 0], return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * len(vocabulary)).astype(np.int32))
        return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array((keys % max(1, len(vocabulary))).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))]

    return add_columns(docs.select("doc_id", "text"), compute, "words bigint, terms array<int>, counts array<int>", drop=("text",))


def weights(found: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term, number of documents with words, and number of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "docs"])

    n, length = found.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    frequency = np.zeros(size, np.int64)
    for term, docs in found.select("terms").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect():
        frequency[term] = docs
    return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64), n, length


class BallTree:
    """Documents of one block in a balanced tree of balls.

    Level k has 2**k balls of equal size. ``order`` lists the documents leaf by leaf; the entries of
    their vectors follow that order too."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, docs: int, size: int):
        depth = max(0, math.ceil(math.log2(max(1, docs / LEAF_DOCS))))
        x = values.astype(np.float64)
        squares = np.bincount(rows, x * x, docs)
        self.order, at = np.arange(docs), np.zeros(docs, np.int64)  # at: ball of each document on this level
        for level in range(depth):
            balls = 1 << level
            centres = self.centres(at, rows, terms, x, balls, size)
            far = self.farthest(self.distances(at, rows, terms, x, squares, centres), at, balls)
            ends = self.dense(far, rows, terms, x, docs, size)
            other = self.farthest(self.distances(at, rows, terms, x, squares, ends), at, balls)
            along = np.bincount(rows, x * (ends - self.dense(other, rows, terms, x, docs, size))[at[rows], terms], docs)
            self.order = np.lexsort((along, at))
            at[self.order] = np.arange(docs) * (2 * balls) // docs
        leaves = 1 << depth
        self.bounds = np.searchsorted(at[self.order], np.arange(leaves + 1))
        centres, radii, counts = [self.centres(at, rows, terms, x, leaves, size)], [], [np.diff(self.bounds)]
        most = [np.zeros((leaves, size))]
        np.maximum.at(most[0], (at[rows], terms), x)
        while len(centres[-1]) > 1:
            c, n = centres[-1], counts[-1]
            most.append(np.maximum(most[-1][::2], most[-1][1::2]))
            counts.append(n[::2] + n[1::2])
            centres.append((c[::2] * n[::2, None] + c[1::2] * n[1::2, None]) / np.maximum(1, counts[-1])[:, None])
        for k, c in enumerate(centres):
            apart = np.zeros(len(c))
            np.maximum.at(apart, at >> k, self.distances(at >> k, rows, terms, x, squares, c))
            radii.append(apart)
        self.centres_of, self.radii = np.vstack(centres[::-1]), np.concatenate(radii[::-1])  # ball i has the halves 2i + 1 and 2i + 2
        self.reaches = np.vstack(most[::-1]) - self.centres_of  # radius of each ball along each term
        place = np.empty(docs, np.int64)
        place[self.order] = np.arange(docs)
        entries = np.argsort(place[rows], kind="stable")
        self.terms, self.values = terms[entries], values[entries]
        self.edges = np.searchsorted(place[rows][entries], np.arange(docs + 1))

    @staticmethod
    def centres(at, rows, terms, x, balls, size) -> np.ndarray:
        sums = np.bincount(at[rows] * size + terms, x, balls * size).reshape(balls, size)
        return sums / np.maximum(1, np.bincount(at, minlength=balls))[:, None]

    @staticmethod
    def distances(at, rows, terms, x, squares, points) -> np.ndarray:
        """Distance of each document from the point of its ball, never too small: a part in 10**12 of
        the squares covers all rounding."""
        norms = (points * points).sum(axis=1)[at]
        inner = np.bincount(rows, x * points[at[rows], terms], len(at))
        return np.sqrt(np.maximum(0, squares - 2 * inner + norms) + 1e-12 * (squares + norms))

    @staticmethod
    def farthest(distances, at, balls) -> np.ndarray:
        order = np.lexsort((distances, at))
        return order[np.searchsorted(at[order], np.arange(balls), "right") - 1]

    @staticmethod
    def dense(chosen, rows, terms, x, docs, size) -> np.ndarray:
        """Vectors of the chosen documents, one for each ball."""
        ball = np.full(docs, -1)
        ball[chosen] = np.arange(len(chosen))
        mine = ball[rows] >= 0
        out = np.zeros((len(chosen), size))
        out[ball[rows[mine]], terms[mine]] = x[mine]
        return out

    def limits(self, query: np.ndarray) -> np.ndarray:
        """No document inside a ball scores more than this; the last factor covers rounding."""
        apart = np.minimum(math.sqrt(len(query)) * self.radii, self.reaches[:, query].sum(axis=1))
        return (self.centres_of[:, query].sum(axis=1) + apart) * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, least: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores above 0, with all that can be among the ``keep`` best; those below
        ``least`` may be missing."""
        limits, leaves = self.limits(query).tolist(), len(self.bounds) - 1
        wanted = np.zeros(self.centres_of.shape[1], np.int64)
        wanted[query] = 1
        heap, found, scores, best = [(-limits[0], 0)], [], [], np.zeros(0, np.int64)
        while heap and -heap[0][0] >= max(1, least):
            _, ball = heapq.heappop(heap)
            if ball < leaves - 1:
                for half in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(heap, (-limits[half], half))
                continue
            a, b = self.bounds[ball - leaves + 1], self.bounds[ball - leaves + 2]
            edges = self.edges[a:b + 1]
            sums = np.zeros(edges[-1] - edges[0] + 1, np.int64)
            np.cumsum(self.values[edges[0]:edges[-1]] * wanted[self.terms[edges[0]:edges[-1]]], out=sums[1:])
            score = np.diff(sums[edges - edges[0]])
            good = np.flatnonzero(score >= max(1, least))
            if len(good):
                found.append(self.order[a:b][good])
                scores.append(score[good])
                best = np.sort(np.concatenate([best, score[good]]))[-keep:]
                least = max(least, int(best[0])) if len(best) == keep else least
        return (np.concatenate(found), np.concatenate(scores)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of the vectors in tables that fit one tree."""
    waiting, docs, terms = [], 0, 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy())
        start = 0
        while start < len(batch):
            used = int(ends[start - 1]) if start else 0
            stop = max(start + (docs == 0), min(start + BLOCK_DOCS - docs, int(np.searchsorted(ends, used + BLOCK_TERMS - terms, "right"))))
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
                docs, terms = docs + stop - start, terms + int(ends[stop - 1]) - used
            if stop < len(batch):
                yield pa.Table.from_batches(waiting)
                waiting, docs, terms = [], 0, 0
            start = stop
    if waiting:
        yield pa.Table.from_batches(waiting)


def search_block(docs: DataFrame, items: list[tuple], kind: str, top: int) -> DataFrame:
    """``items`` (id, text) against all documents: item_no, doc_id, score."""
    queries = Queries.of([text for _, text in items])
    size = len(queries.vocabulary)
    found = vectors(docs, queries.vocabulary).checkpoint()
    weight, n, length = weights(found, size)
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, weight = shared.value
        best: list[pa.Table | None] = [None] * len(terms_of)
        least = [1] * len(terms_of)
        for block in blocks(batches):
            lists = block.column("terms").combine_chunks()
            sizes = pc.list_value_length(lists).to_numpy()
            rows, terms = np.repeat(np.arange(len(block)), sizes), lists.flatten().to_numpy().astype(np.int64)
            counts = block.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            share = 50 + 50 * block.column("words").to_numpy() * n // max(1, length)
            values = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * share[rows]))
            tree = BallTree(rows, terms, values, len(block), size)
            for k, query in enumerate(terms_of):
                at, scores = tree.search(query, least[k], top)
                if len(at):
                    new = pa.table({"doc_id": block.column("doc_id").take(pa.array(at)), "score": pa.array(scores)})
                    both = pa.concat_tables([new] + [best[k]] * (best[k] is not None))
                    best[k] = both.take(pc.sort_indices(both, [("score", "descending"), ("doc_id", "ascending")])[:top])
                    least[k] = best[k].column("score")[-1].as_py() if len(best[k]) == top else 1
        for k, rows in enumerate(best):
            if rows is not None:
                yield from rows.add_column(0, "item_no", pa.array([k] * len(rows), pa.int32())).combine_chunks().to_batches()

    return found.select("doc_id", "words", "terms", "counts").mapInArrow(run, f"item_no int, doc_id {kind}, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` best documents of each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. Only scores above
    0 count; of equal scores the smaller doc_id comes first, and a missing one last. Null and empty
    texts match nothing. Equal rows of items count once; rows that share only their id are ranked
    apart. Repeated documents are ranked as often as they occur. More than ``query_bytes`` of items is
    searched in blocks, each of which scans the documents once.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = items.select("item_id", "text").where("text is not null").distinct()
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(1, -(-total // query_bytes))
    results = None
    for k in range(count):
        block = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).orderBy("item_id", "text").collect()]
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item_no int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        found = search_block(docs, block, kind, top).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SUBGROUPS)))
        near = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_no", "part").orderBy(*order))).where(F.col("rank") <= top)
        best = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_no").orderBy(*order))).where(F.col("rank") <= top)
        best = best.join(names, "item_no").select("item_id", "rank", "doc_id", "score")
        results = best if results is None else results.unionByName(best)
    return results


def search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
