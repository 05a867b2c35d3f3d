"""Pack documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions. Sorting by the position on a
Hilbert curve through that space puts similar documents side by side, and sequences are filled in
that order, so a sequence holds related text.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import mix
from larder.session import shared_dir

LENGTH = 2048
END = 1  # id that closes every document
DIMENSIONS, BITS = 4, 8
CACHED_WORDS = 400_000
TOKENIZER = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space around a space lets the tokenizer join what a cut at that space would part.
UNSAFE = re.compile(r"\s (?:\s|$)")


class Encoder(dict):
    """Token ids of words that follow a space, as bytes. The byte-level tokenizer never joins a word
    to what precedes its space, so each distinct word is encoded once and then looked up."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.after_space = np.zeros(max(ranks.values()) + 1, bool)
        self.after_space[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_ordinary(text)).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words as one text and part it again at the tokens that start with a space."""
        plain = [w for w in words if w and not w[0].isspace()]
        self.update((w, self.ids(f" {w}")) for w in words if not w or w[0].isspace())
        raw = self.ids("".join([f" {w}" for w in plain]))
        cuts = (np.flatnonzero(self.after_space[np.frombuffer(raw, "<u4")]) * 4).tolist()
        self.update(zip(plain, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)]))))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, closed by ``END``."""
        if len(self) > CACHED_WORDS:
            self.clear()
        end = array("I", [END]).tobytes()
        parts = [[t] if UNSAFE.search(t) else t.split(" ") for t in texts]
        first = [self.ids(p[0]) for p in parts]
        for p in parts:
            del p[0]
        self.learn(list(set().union(*parts) - self.keys()))
        for ids, p in zip(first, parts):
            yield np.frombuffer(b"".join([ids, *map(self.__getitem__, p), end]), "<u4")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of coordinates below 2**bits (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, p = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the ``width`` of token ids in bytes, the ids (little-endian, unsigned) in place of
    the text, and the place on the curve. Two bytes an id are enough for most vocabularies."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoders: list[Encoder] = []  # made once in each worker
    signs: dict[str, np.ndarray] = {}

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not encoders:
            encoders.append(Encoder(path))
            codes = mix(np.arange(1, encoders[0].tokenizer.n_vocab + 1, dtype=np.uint64))
            signs["of"] = np.stack([(codes >> np.uint64(k) & np.uint64(1)).astype(np.float32) * 2 - 1 for k in range(DIMENSIONS)], 1)
        ids = list(encoders[0].encode([t or "" for t in batch.column("text").to_pylist()]))
        means = np.stack([signs["of"][x].mean(axis=0) for x in ids])
        points = np.clip((1 / (1 + np.exp(-8 * means)) * (1 << BITS)).astype(np.int64), 0, (1 << BITS) - 1)
        width = 2 if encoders[0].tokenizer.n_vocab <= 1 << 16 else 4
        return [pa.array([width] * len(ids), pa.int32()), pa.array([x.astype(f"<u{width}").tobytes() for x in ids], pa.binary()), pa.array(hilbert_key(points, BITS))]

    return add_columns(docs, compute, "width int, ids binary, curve bigint", drop=("text",))


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents, in sequences of at most ``length`` tokens (a power of two).

    A piece has ``doc_id``, ``start`` (tokens of its document before it), ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Every sequence is full, or has another power of two as its length
    where a partition of the curve ends, so none needs padding. A null or empty text is its closing
    token alone; repeated rows are packed as often as they occur.
    """
    shared_dir(docs.sparkSession)
    placed = tokenized(docs.select("doc_id", "text"), tokenizer).checkpoint()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # pieces of the sequence that is being filled

        def filled(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
            """The first ``size`` tokens as rows of one sequence, and what is left."""
            nonlocal sequence
            rows, offset = [], 0
            for k, (doc, start, ids, total) in enumerate(pieces):
                take = min(len(ids), size - offset)
                rows.append((doc, start, ids[:take].tobytes(), total, sequence, offset))
                offset += take
                if offset == size:
                    sequence += 1
                    return rows, [(doc, start + take, ids[take:], total)] * (take < len(ids)) + pieces[k + 1:]
            raise AssertionError("fewer tokens than asked for")

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [ids_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

        ids_type, held = pa.int64(), 0
        for one in batches:
            ids_type, rows = one.column("doc_id").type, []
            for doc, width, raw in zip(one.column("doc_id").to_pylist(), one.column("width").to_pylist(), one.column("ids")):
                ids = np.frombuffer(raw.as_buffer(), f"<u{width}").astype("<u4")
                waiting.append((doc, 0, ids, len(ids)))
                held += len(ids)
                while held >= length:
                    done, waiting = filled(waiting, length)
                    rows += done
                    held -= length
            if rows:
                yield batch(rows)
        rows = []
        while held:
            size = 1 << held.bit_length() - 1
            done, waiting = filled(waiting, size)
            rows += done
            held -= size
        if rows:
            yield batch(rows)

    kind = placed.schema["doc_id"].dataType.simpleString()
    return placed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id") \
        .mapInArrow(pack, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
