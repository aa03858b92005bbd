"""The quality measures equal a plain Python count, and the cascade's order never changes a verdict."""

import random
import re

from pyspark.sql import functions as F

from vectorlane.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def made_up_texts():
    # Texts made up for the test: few different words, so that windows repeat, and odd white space.
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a a a", "a a a a", "a b c a b c", "x\ny\nx\n\n\nx", "é é 漢字 # | é é 漢字 #"]
    for n in (5, 40, 60, 300, 2000):
        for kinds in (2, 6, 40):
            texts.append("".join(rng.choice("abcdefé漢") * rng.randint(1, kinds // 6 + 1) + rng.choice([" ", "  ", "\n", "\t", "\x0b"]) for _ in range(n)))
    return texts


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for row in quality.grade(docs).collect():
        want = measured(texts[row.doc_id])
        assert {k: row[k] for k in want} == want, texts[row.doc_id]
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert row.base_failed == failed and isinstance(row.kept, bool) and not (failed and row.kept)


def test_cascade_keeps_prose_and_every_column(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(120)) + "."
    good = [prose() for _ in range(20)]
    bad = [None, "short", "buy now " * 80, " ".join(w + "###" for w in prose().split()), prose().replace(" ", "!! ")]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(good + bad)], "doc_id long, text string, n_words int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_order_of_rules_does_not_change_verdicts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts())], "doc_id long, text string")
    parts = quality.with_parts(docs)
    columns = quality.measures(F.col("text"), F.col("_words"), F.col("_lines"))
    verdicts = []
    for rules in (list(quality.RULES), list(reversed(quality.RULES))):
        rows = parts.select("doc_id", quality.first_rejection(rules, columns.__getitem__).isNull().alias("kept")).collect()
        verdicts.append(sorted((r.doc_id, r.kept) for r in rows))
    assert verdicts[0] == verdicts[1]
