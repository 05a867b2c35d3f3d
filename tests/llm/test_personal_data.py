"""Certain spans against the plain expressions that define them, and what the vote adds to them.

All addresses, numbers and names are made up for the tests.
"""

import random
import re

import numpy as np

from larder.llm import personal_data as pd_


def plain(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        if 12 <= len(d) <= 19 and luhn(d):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_certain_spans_equal_the_plain_expressions():
    r = random.Random(1)
    parts = ["a", "b.c", "@", "@x.yz", ".", "_", "%", "-", " ", "+", "+1 (555) 010-", "4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "00012", "7", "é", "\n", "٣", "(", ")"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randrange(1, 14)))
        assert [tuple(s) for s in pd_.certain_spans(text)] == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" + " " * 300_000, "1.2." * 80_000, "Ana " * 80_000, "x1@y.zz " * 30_000, f"{'0' * 9000}.1.1.1"):
        certain = pd_.certain_spans(text)
        assert len(pd_.beside_certain(certain)) == len(certain)
        pd_.possible_spans(text, certain)


def test_reliabilities_are_recovered():
    """Votes drawn for spans of which 40 % are personal, by labelers of different reliability."""
    r = np.random.default_rng(2)
    truth, right = r.random(40_000) < 0.4, np.array([0.95, 0.8, 0.7, 0.85, 0.6])
    votes = np.where(r.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None])
    kind = pd_.KINDS.index("name")
    patterns, where, counts = np.unique([pd_.pattern_of(kind, (2 * v.astype(int) - 1).tolist()) for v in votes], return_inverse=True, return_counts=True)
    personal, shares = pd_.estimate(patterns, counts.astype(float))
    assert np.abs(shares[1, :, 2] - right).max() < 0.03 and np.abs(shares[0, :, 0] - right).max() < 0.03
    weights = pd_.train(patterns, counts.astype(float), personal)
    taken = (pd_.features(patterns) @ weights > 0)[where]
    assert (taken == truth).mean() > ((votes.sum(axis=1) > 2) == truth).mean() > 0.85


def test_whole_texts_with_odd_rows(spark):
    texts = [None, "", "no data here", "Write to Dr. Maria Vidal, phone 555-010-7788 or maria@mail.example.com.",
             "Invoice 123456789012345 total", "Card 4111111111111111 4111111111111111", "x " * 50_000 + "call +1 (555) 010-7788"]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, texts[3], "other"), (None, "1.2.3.4", None)]
    got = pd_.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, personal string").repartition(3)).collect()
    by_id = {r.doc_id: [tuple(s) for s in r.personal] for r in got}
    assert len(got) == len(rows) and not (by_id[0] or by_id[1] or by_id[2] or by_id[4])
    assert {k for k, _, _ in by_id[3]} == {"email", "name", "local_phone"}
    assert by_id[5] == [("long_number", 5, 21), ("long_number", 22, 38)]
    assert by_id[6] == [("phone", 100_005, 100_022)] and by_id[None] == [("ip", 0, 7)]
    none = pd_.find_personal_data(spark.createDataFrame([], "doc_id bigint, text string"))
    assert none.columns == ["doc_id", "personal"] and none.count() == 0


def test_report_counts_and_digest(spark, tmp_path):
    import hashlib

    text = "ip 10.0.0.1, a.b@mail.example.com"
    spark.createDataFrame([(7, text), (8, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd_.personal_data_report(spark, str(tmp_path)).collect()}
    spans = "ip:3:11,email:13:33"
    assert tuple(got[7])[1:] == (1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert got[8].spans == "" and got[8].base_sha256 == hashlib.sha256(b"").hexdigest()
