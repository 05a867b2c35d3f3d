"""The ball-tree search against scores computed one by one, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import lexical_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    df, rows = Counter(t for _, b in bags for t in b), []
    for item, text in set(items):
        scored = []
        for doc, bag in bags:
            m = 100 - 50 + (50 * sum(bag.values()) * n) // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, k + 1, x[3], -x[0]) for k, x in enumerate(sorted(scored)[:top])]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
def test_results_equal_one_by_one_scores(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 100)
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.7)) % 400}" for _ in range(3000)]
    docs = [(i, " ".join(r.choices(words, k=r.randrange(1, 60)))) for i in range(600)]
    docs += [(i, docs[7][1]) for i in range(1000, 1080)] + [(3, docs[3][1]), (None, docs[3][1]), (2000, None), (2001, ""), (2002, "... É _"), (2003, "W1 " * 50_000)]
    items = [(f"q{i}", docs[i][1].upper()) for i in range(12)] + [("q0", docs[0][1].upper()), ("q1", "w2 w2, É"), ("none", None), ("empty", " "), ("odd", "unknown"), (None, "w1")]
    d = spark.createDataFrame([(*x, 1) for x in docs], "doc_id bigint, text string, words int").repartition(3)
    q = spark.createDataFrame([(*x, 1) for x in items], "item_id string, text string, score int")
    got = lexical_search.search(d, q, 50, query_bytes).collect()
    assert sorted(map(tuple, got), key=repr) == plain(docs, [x for x in items if x[1]], 50)


def test_no_ball_holds_a_better_document_than_its_limit():
    """Also for equal vectors and for values of very different size."""
    r = np.random.default_rng(6)
    docs, size = 700, 90
    held = r.random((docs, size)) < 0.1
    held[100:300] = held[100]
    rows, columns = np.nonzero(held)
    values = (10 ** r.uniform(0, 11, len(rows))).astype(np.int64)
    tree = lexical_search.BallTree(rows, columns, values, docs, size)
    full = np.zeros((docs, size), np.int64)
    full[rows, columns] = values
    assert sorted(tree.order) == list(range(docs))
    for _ in range(200):
        query = np.flatnonzero(r.random(size) < r.choice([0.02, 0.3]))
        scores, limits = full[:, query].sum(axis=1), tree.limits(query)
        leaves = len(tree.bounds) - 1
        for ball in range(2 * leaves - 1):
            level = (ball + 1).bit_length() - 1
            wide = leaves >> level
            a = (ball + 1 - (1 << level)) * wide
            inside = tree.order[tree.bounds[a]:tree.bounds[a + wide]]
            assert scores[inside].max(initial=0) <= limits[ball]
        at, found = tree.search(query, 1, 20)
        assert sorted(found)[-20:] == sorted(scores[scores > 0])[-20:] and (scores[at] == found).all()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [("x", 1, 1)]
