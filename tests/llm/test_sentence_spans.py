"""Repeated passages go, wherever they stand and however their sentences are cut; the rest stays."""

import random

from vectorlane.llm import sentence_spans as spans


def test_every_copy_but_the_first_goes(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgilmnorstué") for _ in range(rng.randint(2, 9)))
    sentence = lambda n: " ".join(word() for _ in range(n)) + rng.choice([". ", "! ", ".\n", "\n"])
    prose = lambda: "".join(sentence(rng.randint(2, 30)) for _ in range(8))
    # Passages of just over 50 words: one endless sentence, a few long ones, many short ones.
    passages = [sentence(55), sentence(26) + sentence(26), "".join(sentence(5) for _ in range(11))]
    texts, own = [], []
    for i in range(30):
        before, after = prose() + "\n", prose()
        own.append((before, after))
        texts.append(before + passages[i % 3].replace(" ", "  " if i > 20 else " ") + after)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _id string").repartition(4)
    rows = spans.remove_repeats(docs).collect()
    assert len(rows) == 30 and rows[0].__fields__ == ["doc_id", "text", "_id", "removed_spans"]
    for r in rows:
        assert r.text == (texts[r.doc_id] if r.doc_id < 3 else "".join(own[r.doc_id])), r.doc_id
        assert bool(r.removed_spans) == (r.doc_id >= 3)


def test_passages_inside_sentences_go_at_any_offset(spark):
    # Made-up words without stops; the passage of 51 words follows 0 to 39 others.
    passage = [f"shared{i}" for i in range(51)]
    own = {i: ([f"before{i}x{j}" for j in range(i)], [f"after{i}x{j}" for j in range(i % 7)]) for i in range(40)}
    docs = spark.createDataFrame([(i, " ".join(a + passage + b)) for i, (a, b) in own.items()], "doc_id long, text string")
    for r in spans.remove_repeats(docs).collect():
        words, (before, after) = r.text.split(), own[r.doc_id]
        assert [w for w in words if not w.startswith("shared")] == before + after
        left = [w for w in words if w.startswith("shared")]
        assert left == passage if r.doc_id == 0 else not set(left) & set(passage[15:-15]), r.doc_id


def test_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(2, passage), (2, passage), (None, passage), (None, None), (1, ""), (3, "Short. Text. Here."), (4, "Short. Text. Here.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 99, r.text or "-") for r in spans.remove_repeats(docs).collect())
    assert found == [(1, "-"), (2, passage), (2, passage), (3, "Short. Text. Here."), (4, "Short. Text. Here."), (99, "-"), (99, "-")]
    assert spans.remove_repeats(docs.limit(0)).count() == 0
