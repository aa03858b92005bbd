"""Groups of near copies equal those of a comparison of all pairs."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from vectorlane.llm import near_duplicates as near


def shingles(text, n):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


def all_pairs(rows, n):
    """Smallest id reachable over links, by brute force."""
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_rows(seed, groups, copies):
    # Invented texts with edited copies; the edits put many pairs close to the limit.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghilmnorstué") for _ in range(rng.randint(1, 7)))
    texts = [None, "", " \n", "one", "ONE", "two words", "É é", "é É"]
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, copies)):
            edited = list(base)
            for _ in range(rng.randint(0, len(base) // 30)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(rng.choice([" ", "\n"]).join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows(1, 12, 12)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.id: (r.n_shingles, r.component) for r in near.near_duplicates(docs, shingle_words=4).collect()}
    assert found == all_pairs(rows, 4)


def test_clusters_of_many_chunks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near, "CHUNK", 7)
    rows = made_up_rows(2, 3, 60)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component) for r in near.near_duplicates(docs, shingle_words=4).collect()}
    assert found == all_pairs(rows, 4)


def test_documents_of_other_chunks_connect_two_groups():
    # Made-up texts: 2 and 3 are alike; 3 is also like 1, which is asked first and must not hide the other link.
    words = [str(i) for i in range(100)]
    texts = [" ".join(words), " ".join(words[16:] + ["x"] * 4), " ".join(words[8:] + ["x"] * 3)]
    rows = {"id": [1, 2, 3], "root": [1, 2, 3], "asks": [True, True, False], "seeks": [False, False, True], "text": [t.encode() for t in texts]}
    links = near.link_chunk(1, 80)(pa.table(rows))
    assert sorted(map(sorted, zip(*links.to_pydict().values()))) in ([[1, 2], [1, 3]], [[1, 3], [2, 3]])


def test_texts_without_words_are_not_compared():
    rows = {"id": [1, 2], "root": [1, 2], "asks": [True, True], "seeks": [True, True], "text": [b"", b" "]}
    assert near.link_chunk(1, 80)(pa.table(rows)).num_rows == 0


def test_odd_rows_and_kept_columns(spark):
    long = "some words that make up a text of more than a few words in all"
    other = long.replace("text", "page")
    rows = [(None, long, "d"), (5, long.upper(), "c"), (3, long, "a"), (3, long, "a"), (7, None, "e"), (8, None, "f"), (None, other, "g"), (None, other, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").withColumns({"_row": F.lit("own"), "doc": F.lit("own")})
    kept = near.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == ["a", "e", "f", "g"]
    assert {(r._row, r.doc) for r in kept.collect()} == {("own", "own")}
    assert near.keep_first_copies(docs.limit(0)).count() == 0
