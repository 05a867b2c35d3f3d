"""Align the tokens of two tokenizers over the same texts.

Both token sequences of a text spell the same bytes. Where a token of each ends at the same byte, the
two are linked, and such places cut the text into groups of tokens that cover the same bytes. How
often a pair of token ids is linked in the whole corpus shows which tokens stand for one another.

Tokens are Arrow lists: they are flattened with the index of their document, running sums of their
lengths give their ends, and a hash join on document and end finds the links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.columns import add_columns
from larder.llm.packing import Encoder
from larder.session import shared_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


class TokenizerPair:
    """Ids of space and text by a byte-level tokenizer (A) and by a sentence-piece one (B), which adds
    the space itself, and the bytes of each of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece

        self.byte_level = Encoder(os.path.join(folder, BYTE_TOKENIZER)).tokenizer
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        a = [self.byte_level.decode_single_token_bytes(i) for i in range(self.byte_level.n_vocab)]
        b = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size()))]
        self.bytes = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        #: Decimal ids followed by what parts them from the next one: inside a group, after A and after B.
        self.names = [pa.array([f"{i}{mark}" for mark in marks for i in range(len(x))], pa.large_string()) for x, marks in ((a, ",|"), (b, ",;"))]

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        found = [self.byte_level.encode_ordinary(f" {t}") for t in texts], self.pieces.encode(texts, num_threads=1)
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                         pa.array(np.concatenate([np.asarray(r, np.int32) for r in rows] or [np.zeros(0, np.int32)]))) for rows in found]


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets and joined bytes of an array that starts at its first value."""
    _, offsets, data = texts.buffers()
    return np.frombuffer(offsets, np.int64)[:len(texts) + 1], memoryview(data or b"").cast("B")


def same_bytes(pair: TokenizerPair, tokens: list[pa.ListArray], texts: list[str]) -> list[bool]:
    """Which texts both token sequences spell exactly, with the space before them."""
    good = [bool(t) for t in texts]
    for spelled, rows in zip(pair.bytes, tokens):
        offsets, data = buffer_of(spelled.take(rows.flatten()))
        edges = offsets[rows.offsets.to_numpy()].tolist()
        good = [ok and data[x:y] == f" {t}".encode() for ok, t, x, y in zip(good, texts, edges, edges[1:])]
    return good


def flat(rows: pa.ListArray, spelled: pa.Array, name: str) -> pa.Table:
    """One row for each token: its document, the byte of the text at which it ends, and its place."""
    ids, document = rows.flatten(), pc.list_parent_indices(rows)
    ends = np.cumsum(pc.binary_length(spelled).take(ids).to_numpy())
    before = np.concatenate([[0], ends])[rows.offsets.to_numpy()[:-1]]
    return pa.table({"document": document, "end": pa.array(ends - before[document.to_numpy()]), name: pa.array(np.arange(len(ids)))})


def group_digests(pair: TokenizerPair, tokens: list[pa.ListArray], cuts: list[np.ndarray]) -> list[str]:
    """Digest of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    firsts = [np.concatenate([[0], c + 1]) for c in cuts]  # place of the first token of each group
    parts, places = [], []
    for side, (rows, cut, name) in enumerate(zip(tokens, cuts, pair.names)):
        ids = rows.flatten().to_numpy()
        place = np.arange(len(ids))
        group = np.searchsorted(cut, place)
        last = np.zeros(len(ids), np.int64)
        last[cut] = len(name) // 2
        parts.append(name.take(pa.array(ids + last)))
        places.append(place + firsts[1 - side][group + side])
    order = np.empty(sum(map(len, places)), np.int64)
    order[np.concatenate(places)] = np.arange(len(order))
    offsets, data = buffer_of(pa.concat_arrays(parts).take(pa.array(order)))
    edges = offsets[sum(rows.offsets.to_numpy() for rows in tokens)].tolist()
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])]


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` without their text, with the numbers of tokens (``n_a``, ``n_b``) and of groups that
    cover the same bytes (``n_groups``), the ``links`` (id of A times the size of B's vocabulary, plus
    id of B), and a digest of all groups.

    Every whole text is encoded without special tokens. Null and empty texts, and those that a
    tokenizer does not spell exactly, have no tokens: zeros, an empty list and an empty digest. Rows
    are neither dropped nor merged. Columns of ``docs`` with these names give way.
    """
    path = folder or os.environ["TOKENIZER_DIR"]
    pairs: list[TokenizerPair] = []  # made once in each worker

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not pairs:
            pairs.append(TokenizerPair(path))
        pair = pairs[0]
        texts = [t or "" for t in batch.column("text").to_pylist()]
        tokens = pair.encode(texts)
        good = same_bytes(pair, tokens, texts)
        tokens = [pc.if_else(pa.array(good, pa.bool_()), rows, pa.scalar([], rows.type)) for rows in tokens]
        a, b = (flat(rows, spelled, name) for rows, spelled, name in zip(tokens, pair.bytes, "ab"))
        links = a.join(b, ["document", "end"], join_type="inner", use_threads=False).sort_by("a")
        at = [links.column(x).to_numpy() for x in "ab"]
        ids = [rows.flatten().to_numpy().astype(np.int64)[x] for rows, x in zip(tokens, at)]
        counts = np.bincount(links.column("document").to_numpy(), minlength=len(texts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return [*(pc.list_value_length(rows).cast(pa.int64()) for rows in tokens), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array((ids[0] * len(pair.bytes[1]) + ids[1]).astype(np.int32))),
                pa.array(group_digests(pair, tokens, at), pa.string())]

    return add_columns(docs, compute, "n_a bigint, n_b bigint, n_groups bigint, links array<int>, groups_sha256 string", drop=("text",))


def pieces(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` links, or one longer document."""
    for batch in batches:
        ends, start = np.cumsum(pc.list_value_length(batch.column("links")).to_numpy()), 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in the whole corpus. Of two tokens that end together
    one ends with all of the other, so there are never more pairs than bytes in both vocabularies."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            table = pa.table({"pair": batch.column("links").flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from table.rename_columns(["pair", "links"]).combine_chunks().to_batches()

    return aligned.select("links").mapInArrow(count, "pair int, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def score_links(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """Replace the ``links`` of each document by their number ``n_links``, by ``n_best``, those whose
    pair is the most frequent one of its B id (ties included), and by ``count_sum``, the sum of the
    corpus-wide counts of their pairs. ``vocabulary`` is the size of B's."""
    counts = count_links(aligned).toArrow().sort_by("pair")  # bounded by the vocabularies
    pairs, number = counts.column("pair").combine_chunks(), counts.column("links").to_numpy()
    most = np.zeros(vocabulary, np.int64)
    np.maximum.at(most, pairs.to_numpy() % vocabulary, number)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, number, number == most[pairs.to_numpy() % vocabulary]))

    kept = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, number, best = shared.value
        for batch in pieces(batches):
            links = batch.column("links")
            at = pc.index_in(links.flatten(), pairs).to_numpy()
            edges = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())]).astype(np.int64)
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[edges] for x in (best, number)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *(pa.array(np.diff(x), pa.int64()) for x in (edges, *sums))],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    schema = StructType([aligned.schema[c] for c in kept])
    return aligned.mapInArrow(score, schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long"))


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of both tokenizers agree in every document, and how typical its links are."""
    import sentencepiece

    shared_dir(spark)
    aligned = align(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).checkpoint()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    return score_links(aligned, pieces.vocab_size()).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
