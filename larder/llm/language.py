"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary. The likelihood of a
word is the sum over all ways to cut it into pieces, which a forward pass computes in one sweep;
the likelihood of a text is the product over its words.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import NOT_SPACE, Words

SAMPLE_ROWS = 1000  # labelled documents per language, about, that the model is fitted on
LONGEST = 40  # bytes; a longer run without white space is scored in stretches of this length
FILTER_BITS = 20
MASK = np.uint64((1 << FILTER_BITS) - 1)
SMOOTHING = 0.1
UNKNOWN = 1e-7  # probability, in any language, of a byte outside the pieces
LETTER = re.compile(r"[^\W\d_]")
SPACE = "▁"  # how the vocabulary writes the start of a word
VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fit_languages(labelled: DataFrame, vocabulary: str | None = None, sample_rows: int = SAMPLE_ROWS) -> dict[str, dict[str, float]]:
    """Piece probabilities by language, from columns ``text`` and ``lang``.

    About ``sample_rows`` documents of each language, picked by a hash of the text, are cut into
    pieces; a language with fewer is used whole. Rows without text or language are left out.
    """
    path = vocabulary_path(vocabulary)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        import sentencepiece

        cutter = sentencepiece.SentencePieceProcessor(model_file=path)
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, ids in zip(batch.column("lang").to_pylist(), cutter.encode(batch.column("text").to_pylist(), num_threads=1)):
                counts.setdefault(lang, np.zeros(cutter.get_piece_size(), np.int64))
                counts[lang] += np.bincount(ids, minlength=cutter.get_piece_size())
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(n[at])], names=["lang", "piece", "n"])

    import sentencepiece

    cutter = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(cutter.get_piece_size()) if not (cutter.is_control(i) or cutter.is_unknown(i) or cutter.is_byte(i))]
    counts = {lang: np.zeros(cutter.get_piece_size()) for lang in sorted(sizes)}
    for r in sample.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
        counts[r["lang"]][r["piece"]] = r["n"]
    model = {}
    for lang, n in counts.items():
        smooth = n[pieces] + SMOOTHING
        model[lang] = dict(zip((cutter.id_to_piece(i) for i in pieces), (smooth / smooth.sum()).tolist()))
    return model


class PieceTable:
    """Probabilities of pieces in each language, found by the fingerprint of their bytes."""

    def __init__(self, pieces: dict[bytes, list[float]]):
        words = Words(pa.array(list(pieces), pa.binary()), np.ones(256, bool), fold=False)
        sums, down = words.sums()
        marks = (sums[words.ends] - sums[words.starts]) * down[words.starts]
        order = np.argsort(marks)
        self.keys, self.odds = marks[order], np.array(list(pieces.values()))[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys & MASK] = True
        self.lengths = {len(p) for p in pieces}

    def find(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the fingerprints are pieces, and the probabilities of those."""
        at = np.flatnonzero(self.maybe[marks & MASK])
        row = np.minimum(np.searchsorted(self.keys, marks[at]), len(self.keys) - 1)
        same = self.keys[row] == marks[at]
        return at[same], self.odds[row[same]]


class Scorer:
    """Log-likelihood of texts in each language of a model."""

    def __init__(self, model: dict[str, dict[str, float]]):
        self.languages = list(model)
        pieces = {p: [model[lang][p] for lang in self.languages] for p in model[self.languages[0]]}
        cut = {p.removeprefix(SPACE).encode(): p for p in pieces if p.startswith(SPACE)}
        self.first = PieceTable({b: pieces[p] for b, p in cut.items() if 0 < len(b) <= LONGEST})
        self.inner = PieceTable({p.encode(): x for p, x in pieces.items() if not p.startswith(SPACE) and len(p.encode()) <= LONGEST})
        self.start = np.array(pieces.get(SPACE, [UNKNOWN] * len(self.languages)))
        #: Scores of words met before. A new word takes the slot of an older one, so this never grows.
        self.seen, self.logs = np.zeros(MASK + np.uint64(1), np.uint64), np.zeros((MASK + np.uint64(1), len(self.languages)))

    def forward(self, starts: np.ndarray, sizes: np.ndarray, marks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word; the longest come first.
        ``marks`` are the running sums and factors that give fingerprints of byte ranges."""
        run, down = marks
        most = int(sizes[0])
        longer = np.searchsorted(-sizes, -np.arange(most + 1), "right")  # words of at least so many bytes
        sums = np.zeros((most + 1, len(sizes), len(self.languages)))
        sums[0] = self.start
        for i in range(most):
            at = starts[:longer[i + 1]] + i
            base, factor = run[at], down[at]
            sums[i + 1, :len(at)] += sums[i, :len(at)] * UNKNOWN
            for size in range(1, most - i + 1):
                n = longer[i + size]
                here = (run[at[:n] + size] - base[:n]) * factor[:n]
                if i == 0:
                    found, odds = self.first.find(here)
                    sums[size, found] += odds
                found, odds = self.inner.find(here)
                sums[i + size, found] += sums[i, found] * odds
        return np.log(sums[sizes, np.arange(len(sizes))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """One row for each text and one column for each language."""
        words = Words(texts, NOT_SPACE, fold=False)
        parts = -(-(words.ends - words.starts) // LONGEST)
        if len(parts) and parts.max() > 1:
            rank = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            words.starts = np.repeat(words.starts, parts) + rank * LONGEST
            words.ends = np.minimum(np.repeat(words.ends, parts), words.starts + LONGEST)
        totals = np.zeros((len(words.starts) + 1, len(self.languages)))
        if len(words.starts):
            marks, one, which = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
            slots = marks & MASK
            logs, new = self.logs[slots], np.flatnonzero(self.seen[slots] != marks)
            if len(new):
                starts, sizes = words.starts[one[new]], (words.ends - words.starts)[one[new]]
                order = np.argsort(-sizes, kind="stable")
                new = new[order]
                logs[new] = self.forward(starts[order], sizes[order], words.sums())
                self.seen[slots[new]], self.logs[slots[new]] = marks[new], logs[new]
            np.cumsum(logs[which], axis=0, out=totals[1:])
        return np.diff(totals[np.searchsorted(words.starts, words.edges)], axis=0)


def identify_language(docs: DataFrame, model: dict[str, dict[str, float]], text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of the whole text, and ``score``, its probability
    with all languages equally likely beforehand.

    A text that is null or has no letter gets ``und`` and 0, as does every text when the model has
    no language. Equal likelihoods go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []  # made once in each worker

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not scorers and shared.value:
            scorers.append(Scorer(shared.value))
        texts = batch.column(text)
        known = np.array([bool(scorers and x and LETTER.search(x)) for x in texts.to_pylist()])
        if not known.any():
            return [pa.array(["und"] * len(texts), pa.string()), pa.array([0.0] * len(texts))]
        logs = scorers[0].score(texts)
        odds = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(known, np.array(scorers[0].languages, object)[logs.argmax(axis=1)], "und")
        return [pa.array(names, pa.string()), pa.array(np.where(known, odds, 0.0))]

    return add_columns(docs, compute, "lang_pred string, score double", text, drop)


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of their id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), model, drop=("text",)) \
        .select("doc_id", "held_out", "lang_pred", "score")
