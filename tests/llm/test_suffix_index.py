"""Removed bytes equal those of a plain search for every 50-byte string."""

import random

from vectorlane.llm import suffix_index


def plain_cut(docs):
    first = {}
    for i, text in sorted(docs, key=lambda d: 2**63 if d[0] is None else d[0]):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    result = {}
    for i, text in docs:
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            f = first[text[p : p + 50]]
            if f is not None and (i is None or f < i):
                gone[p : p + 50] = b"\1" * 50
        spans = sum(1 for p in range(len(text)) if gone[p] and not (p and gone[p - 1]))
        result[i] = (len(text), spans, bytes(b for b, g in zip(text, gone) if not g))
    return result


def test_equals_plain_search(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up texts that copy stretches of one another, some just under or at the limit.
    texts = ["", "é" * 25, "é" * 25, "a" * 300, "a" * 120, "ab" * 100]
    for _ in range(60):
        text = "".join(rng.choice("abcdé \n") for _ in range(rng.randint(0, 200)))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(texts)
            at = rng.randint(0, len(source))
            text += source[at : at + rng.choice([48, 49, 50, 51, 120])] + rng.choice("xyz")
        texts.append(text)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + [(None, texts[20] + texts[21])]
    docs = spark.createDataFrame([*rows, (1001, None)], "doc_id long, text string")
    want = plain_cut([(i, t.encode()) for i, t in rows]) | {1001: (0, 0, b"")}
    for batches in (1, 5):
        monkeypatch.setattr(suffix_index, "BATCHES", batches)
        found = suffix_index.remove_repeated_bytes(docs).collect()
        assert {r.id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in found} == want
    assert suffix_index.remove_repeated_bytes(docs.limit(0)).count() == 0
