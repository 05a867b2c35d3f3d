"""Remove long passages that an earlier document already has.

The windows of 50 words are the edges of a de Bruijn graph over the corpus. Consecutive edges with
the same minimizer (the least fingerprint among their 25-word parts) form a path, and equal paths of
all documents are merged by Spark before any single edge is compared. Only paths whose minimizer
occurs in two documents are looked at. Every occurrence then gets back, edge by edge, the first
document that has it, and its words are removed if that document comes earlier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import NOT_SPACE, OTHER_POWERS, Words, grams, mix, within
from larder.session import shared_dir

WINDOW = 50
LONGEST_PATH = 64  # edges; a longer path, as in text that repeats itself, is cut


class Paths:
    """Runs of consecutive windows with one minimizer, over a batch of texts."""

    def __init__(self, texts: pa.Array, n: int):
        self.words = Words(texts, NOT_SPACE, fold=False)
        self.marks = self.words.fingerprints()
        least, span = grams(self.marks, n // 2), 1
        wide = n - n // 2 + 1  # parts of a window
        while span < wide:  # the least of ``span`` parts from each position on
            step = min(span, wide - span)
            least, span = np.minimum(least[:len(least) - step], least[step:]), span + step
        inside = np.flatnonzero(within(self.words.bounds, n))
        least, texts_of = least[inside], np.searchsorted(self.words.bounds, inside, "right") - 1
        new = np.ones(len(inside), bool)
        new[1:] = (least[1:] != least[:-1]) | (texts_of[1:] != texts_of[:-1])
        heads = np.flatnonzero(new)
        new[(np.arange(len(inside)) - np.repeat(heads, np.diff(np.append(heads, len(inside))))) % LONGEST_PATH == 0] = True
        heads = np.flatnonzero(new)
        #: First word, number of edges, minimizer and text of each path.
        self.starts, self.sizes = inside[heads], np.diff(np.append(heads, len(inside))).astype(np.int64)
        self.minimizers, self.texts = least[heads], texts_of[heads]

    def by_text(self, values: pa.Array, texts: np.ndarray) -> pa.Array:
        counts = np.bincount(texts, minlength=len(self.words.counts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def repeated_words(docs: DataFrame, n: int) -> DataFrame:
    """``_row`` and the first words of its windows that a document with a smaller id also has."""
    def minimizers(batch: pa.RecordBatch) -> list[pa.Array]:
        paths = Paths(batch.column("text"), n)
        return [paths.by_text(pa.array(paths.minimizers.view(np.int64)), paths.texts)]

    met = add_columns(docs, minimizers, "minimizers array<bigint>", drop=("text",)).checkpoint() \
        .select("_row", "doc_id", F.explode(F.array_distinct("minimizers")).alias("minimizer"))
    shared = met.groupBy("minimizer").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = met.join(shared, "minimizer", "left_semi").groupBy("_row").agg(F.collect_set("minimizer").alias("shared"))

    def edges(batch: pa.RecordBatch) -> list[pa.Array]:
        paths = Paths(batch.column("text"), n)
        shared = batch.column("shared")
        owners = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        known = mix(shared.flatten().to_numpy().view(np.uint64) ^ mix(owners.astype(np.uint64) + np.uint64(1)))
        at = np.flatnonzero(np.isin(mix(paths.minimizers ^ mix(paths.texts.astype(np.uint64) + np.uint64(1))), known))
        starts, sizes, texts = paths.starts[at], paths.sizes[at], paths.texts[at]
        windows = grams(paths.marks, n)
        ends = np.cumsum(sizes)
        each = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        up, down = OTHER_POWERS.get(len(paths.marks) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(paths.marks * up[:-1], dtype=np.uint64)])
        whole = mix((sums[starts + sizes + n - 1] - sums[starts]) * down[starts] + sizes.astype(np.uint64))
        runs = pa.StructArray.from_arrays([
            pa.array(starts - paths.words.bounds[texts]), pa.array(whole.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(windows[each].view(np.int64)))], names=["start", "path", "edges"])
        return [paths.by_text(runs, texts)]

    runs = add_columns(docs.join(wanted, "_row"), edges, "runs array<struct<start:bigint,path:bigint,edges:array<bigint>>>", drop=("text", "shared")) \
        .select("_row", "doc_id", F.inline("runs"))
    paths = runs.groupBy("path").agg(F.min("doc_id").alias("owner"), F.first("edges").alias("edges"))
    owners = paths.select("path", "owner", F.posexplode("edges").alias("at", "edge")) \
        .select("path", "at", F.min("owner").over(Window.partitionBy("edge")).alias("owner")).groupBy("path").agg(F.array_sort(F.collect_list(F.struct("at", "owner"))).alias("owners"))
    earlier = F.filter("owners", lambda x: x["owner"] < F.col("doc_id"))
    return runs.drop("edges").join(owners, "path") \
        .select("_row", F.transform(earlier, lambda x: x["at"] + F.col("start")).alias("windows")).where(F.size("windows") > 0) \
        .groupBy("_row").agg(F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows"))


def remove_repeats(docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """``docs`` with the words left in ``text``, joined by one space, and with ``n_words`` and
    ``n_removed``.

    Words are parted by ASCII white space and compared as they are. A word goes if one of the
    windows of ``n`` words around it also starts in a document with a smaller ``doc_id``; all windows
    are judged on the texts as given. Null texts have no words and come back empty. Rows with one id
    do not affect each other, and a row without an id neither loses words nor makes others lose any.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = repeated_words(keyed, n)  # the same columns as below, so that texts are shuffled once for both joins

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, totals, removed = [], [], []
        for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows")):
            words = (text or "").encode().split()
            totals.append(len(words))
            if windows.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                at = windows.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + n, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]

    return add_columns(keyed.join(found, "_row", "left"), cut, "text string, n_words bigint, n_removed bigint", drop=("_row", "windows"))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
