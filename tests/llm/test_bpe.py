"""Chunked encoding equals encoding in one go, and decoding restores every text."""

import random

import pytest

from vectorlane.llm import bpe


def made_up_texts():
    # Runs of one kind, longer than an overlap, and contractions test the stitches.
    rng = random.Random(4)
    parts = ["word", "don't", " ", "  ", "\n\n", "\t", "漢字", "é", "12345", "!?", "'s", "'", "😀", "x" * 40, " " * 40, "\n" * 30]
    texts = [None, "", " ", "<|endoftext|>", "a" * 700, " " * 700, "'" * 500 + "s" * 300]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return texts


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (97, 50), (1 << 16, 1 << 10)])
def test_equals_encoding_in_one_go(spark, monkeypatch, chunk, overlap):
    monkeypatch.setattr(bpe, "CHUNK", chunk)
    monkeypatch.setattr(bpe, "OVERLAP", overlap)
    ranks = bpe.read_ranks()
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, ids string, _number int")
    # Tasks get the chunk size with the functions, as the module's own values stay as they are there.
    monkeypatch.setattr(bpe, "pretoken_ends", with_sizes(chunk, overlap))
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) and rows[0].__fields__ == ["doc_id", "_number", "ids", "decoded"]
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == bpe.encoding(ranks).encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def with_sizes(chunk, overlap):
    original = bpe.pretoken_ends

    def run(text, number):
        bpe.CHUNK, bpe.OVERLAP = chunk, overlap
        return original(text, number)

    return run


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, bpe.read_ranks()).count() == 0
