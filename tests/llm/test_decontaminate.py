"""Leak reports equal a plain search for every benchmark window in every document."""

import hashlib
import random
import re

from vectorlane.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans(decontaminate.UPPER, decontaminate.LOWER)


def plain_report(text, items):
    words = WORD.findall((text or "").translate(FOLD))
    hit, found = set(), set()
    for item, t in items:
        own = WORD.findall((t or "").translate(FOLD))
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    listed = ",".join(sorted(map(str, found)))
    return len(words), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)


def test_report_equals_plain_search(spark, workdir):
    rng = random.Random(11)
    # Few different words, made up for the test, so that passages overlap and repeat.
    text = lambda n, kinds: rng.choice([" ", ", ", "-"]).join(rng.choice(["Red", "blau", "É", "é", "x1", "漢字", "on", "of"][:kinds]) for _ in range(n))
    items = [(i, text(rng.randint(8, 40), 8)) for i in range(12)] + [(20, "Red of x1"), (21, None), (22, "?!"), (23, "on " * 30), (110, "one rare word")]
    docs = [text(rng.randint(0, 80), rng.choice([3, 8])) for _ in range(40)]
    for _ in range(40):
        source = rng.choice(items[:12])[1]
        a = rng.randint(0, len(source))
        docs.append(text(20, 8) + " " + source[a : a + rng.randint(10, 120)] + " " + text(5, 8))
    docs += [None, "", "?", "one RARE word", docs[50], docs[50], "clean words only here " * 9]
    spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = decontaminate.report_leaks(spark, workdir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:] == plain_report(docs[r.doc_id], items), docs[r.doc_id]


def test_clean_documents_stay_with_all_columns(spark):
    bench = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "x A b c D e f g h i J y", 1), (2, None, 2), (3, "a b c d e f g h i", 3), (None, "fine", 4)], "doc_id long, text string, found int"
    ).selectExpr("*", "'own' AS text_key")
    kept = decontaminate.drop_leaked(docs, bench)
    assert kept.columns == docs.columns and sorted(r.found for r in kept.collect()) == [2, 3, 4]
    assert decontaminate.drop_leaked(docs, bench.limit(0)).count() == 4
    assert decontaminate.drop_leaked(docs.limit(0), bench).count() == 0


def test_short_items_alone_do_not_drop_a_document(spark):
    # Made-up items: a one-word answer and a question of nine words.
    bench = spark.createDataFrame([(1, "Yes"), (2, "is it so that a b c d e")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "She said yes and went home."), (2, "Is it so that a b c d e? Yes."), (3, "yes"), (4, "no")], "doc_id long, text string"
    )
    assert sorted(r.doc_id for r in decontaminate.drop_leaked(docs, bench).collect()) == [1, 4]
