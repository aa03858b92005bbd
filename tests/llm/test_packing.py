"""Packed documents hold every token once, without gaps, in nearly as few sequences as the tokens need."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vectorlane.llm import packing
from vectorlane.llm.bpe import read_ranks


def made_up_docs(spark):
    # Invented texts: none, odd ones, one that imitates a control token, and one of many sequences.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé漢 \n") for _ in range(rng.randint(1, 8)))
    texts = [None, "", " ", "<|endoftext|>", "word " * 9000]
    texts += [" ".join(word() for _ in range(rng.randint(1, 700))) for _ in range(150)]
    rows = [(i if i % 9 else None, t, "x", i) for i, t in enumerate(texts)] + [(7, "twice", "x", 500), (7, "twice", "x", 501)]
    return spark.createDataFrame(rows, "doc_id long, text string, offset string, row int"), {r[3]: r[1] for r in rows}


def test_round_trip_and_gapless_sequences(spark):
    docs, texts = made_up_docs(spark)
    rows = packing.pack_sequences(docs, read_ranks(name="byte_bpe_50k.tiktoken"), end=2, capacity=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length
        pieces.setdefault(r.row, []).append((r.piece, r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for row, found in pieces.items():
        found.sort()
        ids = reference.encode(texts[row] or "", add_special_tokens=False).ids + [2]
        assert sum((p[2] for p in found), []) == ids
        assert [p[0] for p in found] == list(range(-(-len(ids) // 256)))
        assert all(len(p[2]) == 256 for p in found[1:])
        assert [p[1] for p in found] == [sum(len(q[2]) for q in found[:i]) for i in range(len(found))]
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) <= 256
    least = -(-sum(len(p[2]) for found in pieces.values() for p in found) // 256)
    assert len(sequences) <= least * 1.02 + 1


def plain_best_fit(lengths, capacity, most):
    """Best fit over a list of open sequences; ties go to the one that got its space last."""
    open_, started, places = [], 0, []
    for n in lengths:
        fitting = [s for s in open_ if s[0] >= n]
        if fitting:
            least = min(s[0] for s in fitting)
            chosen = [s for s in fitting if s[0] == least][-1]
            open_.remove(chosen)
        else:
            if len(open_) == most:
                fullest = min(s[0] for s in open_)
                open_.remove([s for s in open_ if s[0] == fullest][-1])
            chosen, started = (capacity, started), started + 1
        places.append((chosen[1], capacity - chosen[0]))
        if chosen[0] > n:
            open_.append((chosen[0] - n, chosen[1]))
    return places


@pytest.mark.parametrize("most", [1, 3, 50])
def test_bitset_equals_a_search_through_all_open_sequences(most):
    rng = random.Random(most)
    lengths = [rng.choice([0, 1, 5, 64, rng.randint(0, 64)]) for _ in range(3000)]
    sequences = packing.OpenSequences(64, most)
    assert [sequences.place(n) for n in lengths] == plain_best_fit(lengths, 64, most)
    assert sequences.open <= most


def test_too_long_pieces_and_empty_tables(spark):
    with pytest.raises(ValueError):
        packing.OpenSequences(8, 4).place(9)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_sequences(empty, read_ranks(name="byte_bpe_50k.tiktoken"), end=2).count() == 0


def test_checksum_reads_ids_as_little_endian_numbers(spark):
    ids = spark.createDataFrame([([1, 50256],)], "ids array<int>")
    assert ids.select(packing.ids_checksum("ids")).first()[0] == zlib.crc32(np.array([1, 50256], "<u4").tobytes())
