"""The pipeline keeps clean documents and takes out what each stage is for."""

import os
import random

from vectorlane.llm import bpe
from vectorlane.session import checkpoint_root

import corpus_pipeline


def made_up_words(rng, count):
    # Invented prose with stops and common words, so that it passes as clean text.
    word = lambda: rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.35 else "".join(rng.choice("abcdefgilmnorstu") for _ in range(rng.randint(3, 9)))
    words = [word() for _ in range(count)]
    for i in range(9, count, 10):
        words[i] += "."
    return words


def test_every_stage_takes_effect(spark, workdir):
    rng = random.Random(8)
    clean = [" ".join(made_up_words(rng, 150)) for _ in range(12)]
    passage, item = " ".join(made_up_words(rng, 80)), " ".join(made_up_words(rng, 30))
    texts = clean + [
        clean[0],                                          # 12: exact copy
        clean[1] + " and a few more words.",               # 13: near copy
        clean[2][:400] + " " + item + " " + " ".join(made_up_words(rng, 120)),    # 14: holds a benchmark item
        " ".join(made_up_words(rng, 100)) + ". " + passage + " " + " ".join(made_up_words(rng, 100)),  # 15: first to hold the passage
        " ".join(made_up_words(rng, 100)) + ". " + passage + " " + " ".join(made_up_words(rng, 100)),  # 16: repeats it
        "buy now " * 100,                                  # 17: poor text
        None, "",                                          # 18, 19
    ]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "ids"]
    found = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(result, bpe.read_ranks()).collect()}
    assert set(found) == {*range(12), 15, 16}
    assert all(found[i] == texts[i] for i in [*range(12), 15])
    assert len(found[16].split()) < 230 and passage not in found[16]
    # Of all staged tables only the result stays.
    left = [name for name in set(os.listdir(root)) - before if "token-encoding" in name or os.path.exists(f"{root}/{name}/_SUCCESS")]
    assert len(left) == 1


def test_empty_table(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
