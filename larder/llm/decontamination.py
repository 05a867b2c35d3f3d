"""Remove benchmark passages from training text.

The benchmark's word n-grams form a hash set that every task holds. Each document's word windows
are looked up in it by fingerprint and then compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import ALPHANUMERIC, Words, grams, within
from larder.session import shared_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text that a task holds at once
FILTER_BITS = 20


class WindowSet:
    """Windows of benchmark items by length: sorted fingerprints, their words and their items."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        texts = Words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, fold=True)
        marks = texts.fingerprints()
        found: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        for k, (item, _) in enumerate(items):
            a, b = texts.bounds[k], texts.bounds[k + 1]
            size = int(min(n, b - a))
            if size:
                for i, mark in enumerate(grams(marks[a:b], size).tolist(), a):
                    found.setdefault(size, {}).setdefault(mark, {}).setdefault(texts.text(i, i + size), set()).add(item or "")
        self.sizes = {}
        for size, windows in found.items():
            keys = np.array(sorted(windows), np.uint64)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[keys & np.uint64((1 << FILTER_BITS) - 1)] = True
            self.sizes[size] = windows, keys, maybe

    def hits(self, words: Words):
        """(first word, size, items) of every window of the texts that is in the set."""
        marks = words.fingerprints()
        for size, (windows, keys, maybe) in self.sizes.items():
            here = grams(marks, size)
            at = np.flatnonzero(maybe[here & np.uint64((1 << FILTER_BITS) - 1)] & within(words.bounds, size))
            at = at[keys[np.minimum(np.searchsorted(keys, here[at]), len(keys) - 1)] == here[at]]
            for i in at.tolist():
                if items := windows[int(here[i])].get(words.text(i, i + size)):
                    yield i, size, items


def mark_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of words inside a benchmark window) and
    ``hit_items`` (ids, as text, of the items with such windows) to every document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Items of fewer
    than ``n`` words are one window; items without words match nothing. A null text has no words. A
    null item id is reported as an empty string, and repeated items count once. A benchmark of more
    than ``block_bytes`` of text is handled in blocks of about that size, one scan for each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    marked = docs.withColumns({"hit_words": F.array().cast("array<bigint>"), "hit_items": F.array().cast("array<string>")})
    for block in range(blocks):
        windows = WindowSet([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], n)
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def compute(batch: pa.RecordBatch, shared=shared) -> list[pa.Array]:
            words = Words(batch.column("text"), ALPHANUMERIC, fold=True)
            hit, named = np.zeros(len(words.starts), bool), {}
            for i, size, found in shared.value.hits(words):
                hit[i:i + size] = True
                named.setdefault(int(np.searchsorted(words.bounds, i, "right")) - 1, set()).update(found)
            rows = [np.flatnonzero(hit[a:b]).tolist() if k in named else [] for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:]))]
            if blocks > 1:
                rows = [sorted({*old, *new}) for old, new in zip(batch.column("hit_words").to_pylist(), rows)]
                for k, old in enumerate(batch.column("hit_items").to_pylist()):
                    named.setdefault(k, set()).update(old)
            return [pa.array(words.counts, pa.int64()), pa.array(rows, pa.list_(pa.int64())),
                    pa.array([sorted(named.get(k, ())) for k in range(len(rows))], pa.list_(pa.string()))]

        marked = add_columns(marked, compute, "n_words bigint, hit_words array<bigint>, hit_items array<string>")
        if blocks > 1:
            shared_dir(docs.sparkSession)
            marked = marked.checkpoint()
    return marked


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, spans: bool = False) -> DataFrame:
    """Documents without benchmark windows, or with ``spans`` all documents less their hit words."""
    marked = mark_contamination(docs, benchmark, n)
    if not spans:
        return marked.where(F.size("hit_words") == 0).select(*docs.columns)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, texts = Words(batch.column("text"), ALPHANUMERIC, fold=True), []
        for k, (text, hit) in enumerate(zip(batch.column("text").to_pylist(), batch.column("hit_words").to_pylist())):
            if hit:
                raw, kept, at = text.encode(), [], 0
                for i in hit:
                    a, b = words.starts[words.bounds[k] + i] - words.edges[k], words.ends[words.bounds[k] + i] - words.edges[k]
                    kept.append(raw[at:a])
                    at = b
                text = b"".join([*kept, raw[at:]]).decode()
            texts.append(text)
        return [pa.array(texts, pa.string())]

    return add_columns(marked, compute, "text string").select(*docs.columns)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and in those of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("text")
    return marked.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
                         (F.size("hit_words") > 0).alias("contaminated"))
