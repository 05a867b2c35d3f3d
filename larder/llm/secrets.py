"""Find credentials in texts with a trigram index.

Each rule's regular expression yields a Boolean query over three-byte strings that any match must
contain. Every block of documents gets an inverted index of those trigrams; intersecting and
uniting its postings leaves the few documents on which the expression has to run. A rule without
mandatory trigrams, such as a run of hexadecimal digits, runs on every document.
"""

from __future__ import annotations

import re
from re import _constants as sre
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.llm.words import FOLD


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Runs of one class of characters carry their least length in the pattern: shorter runs never match.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("git_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

MOST_STRINGS = 64  # a longer list of alternatives starts a new clause; the query only gets weaker


def strings(op, arg) -> set[str] | None:
    """All strings a node can match, in lower case, or None if they are too many to list."""
    if op is sre.LITERAL:
        return {chr(arg).lower()}
    if op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is sre.SUBPATTERN:
        return joined(arg[3])
    if op is sre.BRANCH:
        options = [joined(x) for x in arg[1]]
        return None if None in options else set().union(*options)
    if op is sre.MAX_REPEAT and arg[0] == 0 and arg[1] == 1:
        inner = joined(arg[2])
        return None if inner is None else inner | {""}
    return None


def joined(nodes) -> set[str] | None:
    found = {""}
    for op, arg in nodes:
        more = strings(op, arg)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """Clauses that all hold for a text with a match. A clause lists alternatives, each a set of
    trigrams that occur together. An empty list means that every text has to be searched."""
    clauses: list[list[frozenset[bytes]]] = []

    def close(found: set[str]) -> None:
        parts = [{s[i:i + 3] for i in range(len(s) - 2)} for s in (x.encode() for x in found)]
        if all(parts):
            clauses.append(sorted(map(frozenset, parts), key=sorted))

    def walk(nodes) -> None:
        found = {""}
        for op, arg in nodes:
            more = strings(op, arg)
            if more is not None and len(found) * len(more) <= MOST_STRINGS:
                found = {a + b for a in found for b in more}
                continue
            close(found)
            found = {""}
            if op is sre.SUBPATTERN:
                walk(arg[3])
            elif op is sre.MAX_REPEAT and arg[0] > 0:
                walk(arg[2])
        close(found)

    walk(_parser.parse(pattern))
    return clauses


class Index:
    """Postings of chosen trigrams over one block of texts, upper and lower case taken as equal."""

    def __init__(self, trigrams: set[bytes]):
        self.codes = {t: t[0] << 16 | t[1] << 8 | t[2] for t in trigrams}
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[list(self.codes.values())] = True

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = FOLD[np.frombuffer(data, np.uint8)[edges[0]: edges[-1]]].astype(np.uint32) if data is not None else np.zeros(0, np.uint32)
        if len(raw) < 3:
            return {t: np.zeros(len(texts), bool) for t in self.codes}
        codes = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        at = np.flatnonzero(self.wanted[codes])
        documents, codes = np.searchsorted(edges - edges[0], at, "right") - 1, codes[at]
        found = {}
        for trigram, code in self.codes.items():
            found[trigram] = np.zeros(len(texts), bool)
            found[trigram][documents[codes == code]] = True
        return found


def candidates(query: list[list[frozenset[bytes]]], postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """Positions of the texts for which the query holds."""
    left = np.ones(n, bool)
    for clause in query:
        left &= np.logical_or.reduce([np.logical_and.reduce([postings[t] for t in sorted(x)]) for x in clause])
    return np.flatnonzero(left)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of each secret in the whole
    text, by start and then by the order of the rules. Matches of one rule do not overlap. A null or
    empty text has an empty list; rows are neither dropped nor merged."""
    plans = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    trigrams = {t for _, _, query in plans for clause in query for part in clause for t in part}
    indexes: list[Index] = []  # made once in each worker

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not indexes:
            indexes.append(Index(trigrams))
        texts = batch.column(text)
        postings, whole = indexes[0].postings(texts), texts.to_pylist()
        found: list[list[tuple[int, int, int]]] = [[] for _ in whole]
        for k, (rule, pattern, query) in enumerate(plans):
            for i in candidates(query, postings, len(whole)):
                for m in pattern.finditer(whole[i] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), k, m.end()))
        spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
        return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return add_columns(docs, compute, "secrets array<struct<kind:string,start:bigint,end:bigint>>", text, drop)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the spans of the first
    three kinds, by which two scans can be compared."""
    docs = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), drop=("text",))
    base = [r.kind for r in RULES[:3]]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
