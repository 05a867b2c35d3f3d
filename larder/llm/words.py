"""Words, n-grams and their fingerprints for whole Arrow columns of text.

Everything works on the UTF-8 bytes of many documents at once, so no Python object is made per
word. Fingerprints depend only on the words, never on the batch they arrive in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 20  # text handled at once; a longer document is a chunk of its own


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the public SplitMix64 generator)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Word bytes of the two definitions in use: all but white space, and letters, digits and non-ASCII.
NOT_SPACE = ~SPACES
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 0x20


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, U64), np.ones(1, U64)]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, U64)
                steps[0] = 1
                self.tables[k] = np.cumprod(steps, dtype=U64)
        return self.tables[0][:n], self.tables[1][:n]


BYTE_POWERS, WORD_POWERS, OTHER_POWERS = Powers(0x2545F4914F6CDD1D), Powers(0x9FB21C651E98DF25), Powers(0xD6E8FEB86659FD93)


class Words:
    """The words of a column of texts: byte range, document and fingerprint of each."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, fold: bool):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[edges[0]: edges[-1]] if data is not None else np.zeros(0, np.uint8)
        self.edges = edges - edges[0]
        self.bytes = FOLD[raw] if fold else raw
        inside = word_bytes[self.bytes]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.edges[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(raw))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Words of document i are bounds[i]:bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.edges)
        self.counts = np.diff(self.bounds)

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sums s and factors d: (s[b] - s[a]) * d[a] depends only on the bytes from a to b."""
        up, down = BYTE_POWERS.get(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, U64)
        np.cumsum(BYTE_CODES[self.bytes] * up[:-1], out=sums[1:])
        return sums, down

    def fingerprints(self) -> np.ndarray:
        sums, down = self.sums()
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def text(self, i: int, j: int) -> bytes:
        """Words i to j (exclusive), joined by one space."""
        return b" ".join(self.bytes[a:b].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j]))


def grams(words: np.ndarray, n: int, powers: Powers = WORD_POWERS) -> np.ndarray:
    """Fingerprint of the n words from each position on; the last n - 1 positions have none."""
    if len(words) < n:
        return np.zeros(0, U64)
    up, down = powers.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[: len(words) - n + 1])


def within(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which positions start n words of one document, for the positions that ``grams`` returns."""
    total = int(bounds[-1])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(n, total + 1) <= ends[: max(0, total - n + 1)] if total >= n else np.zeros(0, bool)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_binary())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(edges, edges[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
