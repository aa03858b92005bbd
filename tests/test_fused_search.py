"""Searches that combine vectors, words and lengths equal their direct computation on small rows."""

import math
import random
import unicodedata

import numpy as np
import pyarrow as pa

from vectorlane.operators import mutual_choice, term_scores as scoring
from vectorlane.operators.candidate_ranks import count_values, ranks_by_value
from vectorlane.operators.mutual_choice import mutual_choices
from vectorlane.operators.term_scores import BestScores, asked_terms, best_by_terms, term_scores, term_weights
from vectorlane.plans.answer_context import passages_in_reach
from vectorlane.plans.hybrid import fused_search

VECTORS = "key string, vector array<float>"


def random_vector(rng, size=8):
    return [float(np.float32(rng.uniform(-1, 1))) for _ in range(size)]


def test_ranks_beyond_the_shortlists_are_exact(spark):
    rng = random.Random(3)
    common, rare = ["de", "la", "ville"], [f"nom{i}" for i in range(40)]
    contents = {f"{i:03d}": " ".join(rng.choices(common, k=rng.randint(0, 6)) + rng.choices(rare, k=2)) for i in range(260)}
    vectors = {f"{i:03d}": random_vector(rng) for i in range(10, 300)}
    vectors["011"] = vectors["010"]
    asked = {"La VILLE de nom3": random_vector(rng), "nom7 nom8": random_vector(rng), "absent": random_vector(rng)}

    docs = {i: text.split() for i, text in contents.items()}
    mean = sum(map(len, docs.values())) / len(docs)

    def score(query, words):
        total = 0.0
        for term in set(query.lower().split()):
            n, f = sum(term in d for d in docs.values()), words.count(term)
            total += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        return round(total, 6)

    want = set()
    for query, vector in asked.items():
        near = sorted(vectors, key=lambda i: (round(float(np.linalg.norm(np.subtract(vectors[i], vector))), 6), i))
        worded = sorted((i for i in docs if score(query, docs[i]) > 0), key=lambda i: (-score(query, docs[i]), i))
        ranks = {i: (near.index(i) + 1 if i in vectors else None, worded.index(i) + 1 if i in worded else None) for i in {*near, *worded}}
        fused = {i: round(sum(1 / (60 + r) for r in pair if r), 9) for i, pair in ranks.items()}
        want |= {(query, place, i, *ranks[i]) for place, i in enumerate(sorted(fused, key=lambda i: (-fused[i], i))[:5], 1)}

    texts = spark.createDataFrame(list(asked.items()), "query string, vector array<float>")
    articles = spark.createDataFrame([*contents.items(), ("999", None)], "key string, content string")
    index = spark.createDataFrame([*vectors.items(), ("998", None), ("997", [float("nan")] * 8)], VECTORS).repartition(5)
    found = fused_search(texts, articles, index).collect()
    assert {(r.query, r.rank, r.key, r.vector_rank, r.word_rank) for r in found} == want
    assert fused_search(texts, articles.limit(0), index.limit(0)).count() == 0


def test_accents_and_case_agree(spark):
    texts = spark.createDataFrame([("a", unicodedata.normalize("NFD", "Été à LYON")), ("b", "lyon2"), ("c", "")], "key string, content string")
    queries = spark.createDataFrame([("été",), ("Lyon!",), ("?",)], "query string")
    found = term_scores(texts, queries, key="key", text="content", query="query").collect()
    assert sorted((r.query, r.key) for r in found) == [("Lyon!", "a"), ("été", "a")]


def test_best_texts_and_ranks_equal_the_scores_of_all_texts(spark):
    rng = random.Random(6)
    # Short texts of few words, so that many scores are equal.
    texts = spark.createDataFrame([(f"{i:03d}", " ".join(rng.choices("abcdefgh", k=3))) for i in range(300)], "key string, content string").repartition(3)
    queries = spark.createDataFrame([("a b",), ("c",), ("h a x",), ("z",)], "query string")
    every = {}
    for row in term_scores(texts, queries, key="key", text="content", query="query").collect():
        every.setdefault(row.query, []).append((-round(row.score, 6), row.key))
    want = {(query, rank, key) for query, rows in every.items() for rank, (_, key) in enumerate(sorted(rows), 1)}

    asked = asked_terms(queries, "query")
    weights = term_weights(texts, asked, key="key", text="content")
    best = best_by_terms(weights, asked, 7)
    assert {(r.query, r.key) for r in best.collect()} == {(query, key) for query, rank, key in want if rank <= 7}
    some = spark.createDataFrame([(query, f"{i:03d}") for query in ("a b", "c", "h a x", "z") for i in range(0, 300, 3)], "query string, key string")
    assert {(r.query, r["rank"], r.key) for r in ranks_by_value(weights, asked, some).collect()} == {row for row in want if int(row[2]) % 3 == 0}


def test_tied_rows_are_counted_between_tied_candidates():
    limits, names = np.array([-5, -5, -3, -3]), np.array(["b", "d", "a", "c"], object)
    keys, values = pa.array(["a", "c", "e", "b", "z"]), np.array([-5, -5, -5, -3, -1])
    assert count_values(keys, values, limits, names).tolist() == [1, 1, 1, 1, 1]


def test_a_task_keeps_few_of_the_texts_that_share_a_term(monkeypatch):
    monkeypatch.setattr(scoring, "CELLS", 100)
    found = BestScores(2, 3)
    for start in range(0, 5000, 50):
        found.add(pa.array([f"{i:04d}" for i in range(start, start + 50)]), np.tile(np.arange(start, start + 50) % 97 + 1.0, (2, 1)))
        assert found.held <= found.limit
    assert found.best()["key"].to_pylist() == ["0096", "0193", "0290"] * 2


def test_contexts_do_not_depend_on_the_first_look(spark):
    rng = random.Random(4)
    rows = [(f"{i:03d}", str(i), "x" * rng.choice([1, 5, 30]), random_vector(rng)) for i in range(90)]
    passages = spark.createDataFrame(rows, "place string, pageid string, passage string, vector array<float>")
    asked = {"long": random_vector(rng), "wide": random_vector(rng)}
    prompts = spark.createDataFrame(list(asked.items()), "prompt string, _qvec array<float>")
    for limit in (3, 200, 10_000):
        want = set()
        for prompt, vector in asked.items():
            used = 0
            for rank, row in enumerate(sorted(rows, key=lambda r: np.linalg.norm(np.subtract(r[3], vector))), 1):
                used += len(row[2])
                if rank > 1 and used > limit:
                    break
                want.add((prompt, rank, row[1]))
        for first_look in (1, 32):
            found = passages_in_reach(passages, prompts, limit, first_look).collect()
            assert {(r._query, r.rank, r.pageid) for r in found} == want


def test_mutual_choices(spark):
    rng = random.Random(5)
    sides = [{f"{side}{i}": random_vector(rng, 4) for i in range(40)} for side in "ab"]
    # A copy ties with its original, and one row lies near everything.
    sides[1]["b0copy"], sides[1]["centre"] = sides[1]["b0"], [0.0] * 4
    left, right = sides
    distance = {(a, b): float(np.linalg.norm(np.subtract(left[a], right[b]))) for a in left for b in right}
    reach = {a: np.mean(sorted(distance[a, b] for b in right)[:10]) for a in left} | {b: np.mean(sorted(distance[a, b] for a in left)[:10]) for b in right}
    gap = {(a, b): round(2 * d - reach[a] - reach[b], 6) for (a, b), d in distance.items()}
    forth = {a: min(right, key=lambda b: (gap[a, b], b)) for a in left}
    back = {b: min(left, key=lambda a: (gap[a, b], a)) for b in right}

    odd = [("none", None), ("nan", [float("nan")] * 4)]
    tables = [spark.createDataFrame([*side.items(), *odd], VECTORS).repartition(3) for side in sides]
    found = {(r.left_key, r.right_key): r for r in mutual_choices(*tables).collect()}
    assert set(found) == {(a, b) for a, b in forth.items() if back[b] == a}
    assert all(abs(r.dst - distance[pair]) < 1e-9 and abs(r.gap - gap[pair]) < 1e-5 for pair, r in found.items())
    assert mutual_choices(tables[0], tables[1].limit(0)).count() == 0


def test_few_rows_are_measured_to_find_a_choice(monkeypatch):
    rng = np.random.default_rng(9)
    vectors, queries = (rng.standard_normal((n, 32)).astype(np.float32) for n in (500, 20))
    reach, own = rng.uniform(5, 6, 500), rng.uniform(5, 6, 20)
    measured = []
    exact = mutual_choice.exact_distances
    monkeypatch.setattr(mutual_choice, "exact_distances", lambda rows, query: measured.append(len(rows)) or exact(rows, query))
    best = [None] * 20
    for start in (0, 250):
        rows = slice(start, start + 250)
        lists = pa.array(vectors[rows].tolist(), pa.list_(pa.float32()))
        batch = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(500)][rows]), lists, pa.array(reach[rows])], ["key", "vector", "reach"])
        mutual_choice.choose_in_batch(batch, queries, own, best)
    gaps = 2 * np.linalg.norm(queries[:, None].astype(float) - vectors[None], axis=2) - reach
    assert [int(found[1]) for found in best] == gaps.argmin(axis=1).tolist()
    assert sum(measured) < 100
