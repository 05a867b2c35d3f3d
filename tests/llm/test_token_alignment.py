"""Alignment against a plain version that walks through both token lists, with the public vocabularies."""

import hashlib
import os
import random
from collections import Counter

import pytest

from larder.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level vocabulary writes bytes that do not print as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}

    def encode(text):
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        whole = f" {text}".encode()
        return (left, right) if text and b"".join(x for _, x in left) == b"".join(x for _, x in right) == whole else ([], [])

    return encode


def plain(texts, encode):
    rows, counts = [], Counter()
    for text in texts:
        left, right = encode(text or "")
        ends = []
        for tokens in (left, right):
            at, found = 0, {}
            for i, x in tokens:
                at += len(x)
                found[at] = i
            ends.append(found)
        cuts = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][c], ends[1][c]) for c in cuts]
        groups = [",".join(str(i) for e, i in sorted(ends[0].items()) if a < e <= c) + "|" + ",".join(str(i) for e, i in sorted(ends[1].items()) if a < e <= c) for a, c in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((len(left), len(right), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if left else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(a, b, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), d) for a, b, x, d in rows]


def test_alignment_equals_a_walk_through_both_lists(spark, tokenizers, tmp_path):
    r = random.Random(3)
    parts = ["the", "Alignment", " ", "  ", "\n", "\t", "é", "ñandú", "中文", "🙂", "<|endoftext|>", "</s>", "<0x41>", "123456", "don't", ".", "...", "▁", "\x00", " ", "é"]
    texts = [None, "", " ", "   ", "a", "the", "the", "x" * 2000, "long text, " * 100]
    texts += ["".join(r.choice(parts[:-5] if k % 4 else parts) + r.choice(["", " "]) for _ in range(r.randrange(1, 40))) for k in range(300)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id bigint, text string, links string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, token_alignment.alignment_report(spark, str(tmp_path)).collect()))
    assert [x[1:] for x in got] == plain(texts, tokenizers)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.alignment_report(spark, str(tmp_path)).count() == 0
