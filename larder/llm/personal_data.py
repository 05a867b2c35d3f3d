"""Find personal data by letting several weak labelers vote.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers always count. Further
spans (names, streets, bank accounts, loosely written numbers and addresses) are candidates: a
format check, gazetteers, the words before the span, its neighbours and its shape each vote for or
against one, or abstain. Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and the resulting probabilities train the classifier that decides.

Only counts of equal vote patterns leave the executors, and there are at most ``PATTERNS`` of them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import add_columns
from larder.session import shared_dir

CERTAIN = ("email", "ip", "card", "phone")
POSSIBLE = ("spelled_email", "account", "local_phone", "long_number", "address", "name")
KINDS = CERTAIN + POSSIBLE

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A run of digits is tried once, from its start, so that long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

GIVEN_NAMES = (
    "Alejandro Alexander Alice Andrea Andrew Angela Anthony Antonio Barbara Beatriz Benjamin Brigitte Carlos Carmen "
    "Catherine Charles Charlotte Christian Christine Christopher Claudia Cristina Daniel David Deborah Dieter Dolores "
    "Dorothy Edward Elena Elizabeth Emily Emma Francisco Frank Gabriel George Gerhard Hannah Helen Helmut Isabel Jacques "
    "James Javier Jennifer Jessica Joanna John Jonathan Joseph Juan Julia Karen Katharina Kenneth Klaus Laura Linda Luis "
    "Manuel Margaret Maria Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy Nicolas Olivia Pablo Patricia "
    "Patrick Paul Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Ronald Rosa Sabine Samuel Sandra Sarah Sophie "
    "Stefan Stephen Steven Susan Thomas Ursula Victoria William Wolfgang").split()
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Sr Sra Monsieur Madame Mme".split()
STREETS = "Street Road Avenue Lane Drive Boulevard Court Square Way".split()
FOREIGN_STREETS = "Calle Avenida Plaza Paseo rue avenue boulevard".split()

CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
#: How each possible span may look. A span of an earlier kind keeps its characters from later ones.
SHAPES = {
    "spelled_email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,24}+){1,4}"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "local_phone": re.compile(r"(?<![0-9.+-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[.-][0-9])"),
    "long_number": re.compile(r"(?<![0-9.])[0-9]{12,19}+(?!\.[0-9])"),
    "address": re.compile(rf"(?<![0-9])[0-9]{{1,5}} (?:{CAPITALISED} ){{1,3}}(?:{'|'.join(STREETS)})\b|\b(?:{'|'.join(FOREIGN_STREETS)}) (?:d[eu] (?:la )?)?{CAPITALISED},? [0-9]{{1,4}}\b|\b{CAPITALISED[:-1]}{{2,30}}stra(?:ß|ss)e [0-9]{{1,4}}\b"),
    "name": re.compile(rf"\b(?=[A-Z])(?:(?:{'|'.join(TITLES)})\.? {CAPITALISED}(?: {CAPITALISED})?|(?:{'|'.join(GIVEN_NAMES)}) {CAPITALISED})\b"),
}
WITH_DIGITS = ("account", "local_phone", "long_number", "address")

CUES = re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|e-?mail|mail|contact|card|visa|mastercard|iban|account|name|named|signed|dear|lives?|address|teléfono|correo|tarjeta|cuenta|nombre|telefon|karte|konto|anschrift|téléphone|carte|compte|adresse)\b")
COUNTER_CUES = re.compile(r"(?i)\b(?:isbn|issn|doi|version|order|invoice|serial|ticket|part|item|page|chapter|population|total|figure|table|pedido|factura|bestellung|rechnung|commande|facture)\b")
CONTEXT = 40  # characters before a span in which words count
NEARBY = 200  # characters within which another certain span makes a possible one likelier


class Span(NamedTuple):
    start: int
    end: int
    kind: int  # position in KINDS


def beside_certain(spans: list[Span]) -> list[bool]:
    """Which of the spans, sorted by start, have another certain one within ``NEARBY`` characters."""
    near, last = [], -NEARBY
    for s in spans:
        near.append(s.start < last + NEARBY)
        last = max(last, s.end) if s.kind < len(CERTAIN) else last
    following = None
    for i in reversed(range(len(spans))):
        near[i] |= following is not None and following < spans[i].end + NEARBY
        following = spans[i].start if spans[i].kind < len(CERTAIN) else following
    return near


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and without overlaps within a kind, by start and then by kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        after = at + 1
        if domain := DOMAIN.match(text, after):
            local = at - len(text[free:at]) + len(text[free:at].rstrip(LOCAL_PART))
            if local < at:
                found.append(Span(local, domain.end(), 0))
                after = domain.end()
        free = after
        at = text.find("@", after)
    found += [Span(*m.span(), 1) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(Span(*m.span(), 2))
    found += [Span(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind))


def possible_spans(text: str, taken: list[Span], digits: bool = True) -> list[Span]:
    """Candidates of the further kinds, apart from ``taken`` and from one another."""
    found: list[Span] = []
    used = bytearray(len(text)) if taken else None
    for s in taken:
        used[s.start:s.end] = b"\1" * (s.end - s.start)
    for kind, shape in SHAPES.items():
        if "at)" in text or "at]" in text if kind == "spelled_email" else digits or kind not in WITH_DIGITS:
            for m in shape.finditer(text):
                used = used or bytearray(len(text))
                if 1 not in used[m.start():m.end()]:
                    used[m.start():m.end()] = b"\1" * (m.end() - m.start())
                    found.append(Span(*m.span(), KINDS.index(kind)))
    return found


def check_format(text: str, span: Span, near: bool) -> int:
    """Check digits and lengths."""
    kind, found = KINDS[span.kind], text[span.start:span.end]
    if kind in ("card", "long_number"):
        return 1 if passes_luhn(digits_of(found)) else -1
    if kind == "account":
        plain = found.replace(" ", "")
        return 1 if 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    if kind in ("phone", "local_phone"):
        return 1 if 9 <= len(digits_of(found)) <= 15 else -1
    return 0


def look_up(text: str, span: Span, near: bool) -> int:
    """Given names, first digits of card issuers, and endings of well-known domains."""
    kind, found = KINDS[span.kind], text[span.start:span.end]
    if kind == "name":
        return 1 if any(w in GIVEN_NAMES for w in found.split()) else 0
    if kind in ("card", "long_number"):
        return 1 if found[0] in "3456" else -1
    if kind in ("email", "spelled_email"):
        return 1 if found.rpartition(".")[2].lower().strip(" )]") in ("com", "org", "net", "edu", "de", "es", "fr", "uk") else 0
    return 0


def read_context(text: str, span: Span, near: bool) -> int:
    """Words before the span that announce personal data, or numbers of another sort."""
    before = text[max(0, span.start - CONTEXT):span.start]
    return bool(CUES.search(before)) - bool(COUNTER_CUES.search(before))


def see_neighbours(text: str, span: Span, near: bool) -> int:
    """Personal data often stand together."""
    return int(near)


def judge_shape(text: str, span: Span, near: bool) -> int:
    """Placeholders repeat few digits or count up; written numbers have many different ones."""
    digits = digits_of(text[span.start:span.end])
    if len(digits) < 7:
        return 0
    return -1 if len(set(digits)) < 4 or digits[:7] in "01234567890123456" else 1 if len(set(digits)) > 5 else 0


LABELERS: tuple[Callable[[str, Span, bool], int], ...] = (check_format, look_up, read_context, see_neighbours, judge_shape)
PATTERNS = len(KINDS) * 3 ** len(LABELERS)


def pattern_of(kind: int, votes: list[int]) -> int:
    for v in votes:
        kind = 3 * kind + v + 1
    return kind


def votes_of(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind, and vote (0 against, 1 none, 2 for) of each labeler, of each pattern."""
    votes = np.stack([patterns // 3 ** k % 3 for k in reversed(range(len(LABELERS)))], 1)
    return patterns // 3 ** len(LABELERS), votes


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a span of each pattern is personal, and each labeler's probability of voting
    against, not at all or for, given that a span is not (0) or is (1).

    Expectation-maximisation starts from the sum of the votes. A few imagined spans on which every
    labeler is right two times out of three keep rare votes from being certain."""
    kinds, votes = votes_of(patterns)
    personal = 1 / (1 + np.exp(-(votes - 1).sum(axis=1).astype(float)))
    personal[kinds < len(CERTAIN)] = 1.0
    imagined = np.array([[4.0, 6.0, 2.0], [2.0, 6.0, 4.0]])
    for _ in range(rounds):
        before, weights = personal, np.stack([counts * (1 - personal), counts * personal])
        shares = np.stack([[np.bincount(v, w, 3) for v in votes.T] for w in weights]) + imagined[:, None]
        shares /= shares.sum(axis=2, keepdims=True)
        by_kind = np.stack([np.bincount(kinds, w, len(KINDS)) for w in weights]) + 1.0
        chance = np.log(by_kind / by_kind.sum(axis=0))[:, kinds]
        for k, v in enumerate(votes.T):
            chance = chance + np.log(shares[:, k, v])
        personal = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
        personal[kinds < len(CERTAIN)] = 1.0
        if np.abs(personal - before).max(initial=0) < 1e-9:
            break
    return personal, shares


def features(patterns: np.ndarray) -> np.ndarray:
    kinds, votes = votes_of(patterns)
    return np.hstack([np.eye(len(KINDS))[kinds], (votes == 2).astype(float), (votes == 0).astype(float)])


def train(patterns: np.ndarray, counts: np.ndarray, personal: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic classifier of spans, fitted to their estimated probabilities."""
    x = features(patterns)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)),
                               x.T @ (counts * (personal - p)) - ridge * weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def accepted_patterns(candidates: DataFrame, threshold: float) -> list[int]:
    """Patterns that the classifier, fitted to the votes on all spans of the corpus, takes as personal."""
    rows = candidates.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns, counts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)
    if not len(patterns):
        return []
    personal, _ = estimate(patterns, counts)
    scores = 1 / (1 + np.exp(-np.clip(features(patterns) @ train(patterns, counts, personal), -30, 30)))
    return patterns[scores >= threshold].tolist()


def find_personal_data(docs: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``personal``: kind, start and end (code points, end
    exclusive) of each span in the whole text, by start and then in the order of ``KINDS``.

    Spans of the certain kinds are always kept. Those of the other kinds overlap nothing and stay if
    the classifier gives them at least ``threshold``. A null or empty text has an empty list; rows,
    repeated ones too, are neither dropped nor merged. A column named ``personal`` gives way.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.int32())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for whole in batch.column(text).to_pylist():
            whole = whole or ""
            digits = re.search("[0-9]", whole) is not None
            certain = certain_spans(whole) if digits or "@" in whole else []
            spans = sorted(certain + possible_spans(whole, certain, digits), key=lambda s: (s.start, s.kind))
            rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end,
                          "pattern": pattern_of(s.kind, [label(whole, s, near) for label in LABELERS])}
                         for s, near in zip(spans, beside_certain(spans))])
        return [pa.array(rows, pa.list_(item))]

    shared_dir(docs.sparkSession)
    found = add_columns(docs, compute, "spans array<struct<kind:string,start:bigint,end:bigint,pattern:int>>", text, drop=(text, "personal")).checkpoint()
    accepted = accepted_patterns(found, threshold)
    kept = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN) | s["pattern"].isin(accepted))
    return found.withColumn("personal", F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"]))).drop("spans")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, all spans, and a digest of the
    certain ones, by which two scans can be compared."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("personal", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in CERTAIN),
                        F.sha2(listed(of(*CERTAIN)), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
