import math

import numpy as np
import pyarrow as pa
import pytest

from vectorlane.operators.knn import _PartialTopK, _QuerySet, nearest_neighbours


def brute_force(index_rows, query_rows, k, exclude_same=False):
    """Exact ranking: distance ascending, NULL last, ties by key."""
    out = {}
    for qkey, qvec, qk in query_rows:
        scored = []
        for key, vec in index_rows:
            if exclude_same and key == qkey:
                continue
            if vec is None:
                scored.append((1, 0.0, key, None))
            else:
                diff = np.asarray(vec, np.float64) - np.asarray(qvec, np.float64)
                d = math.sqrt(float(np.cumsum(diff * diff)[-1]))
                scored.append((0, d, key, d))
        scored.sort()
        limit = k if qk is None else qk
        out[qkey] = [(s[2], s[3]) for s in scored[:limit]]
    return out


def index_df(spark, rows):
    return spark.createDataFrame(rows, "key string, vec array<float>").repartition(3)


def query_df(spark, rows):
    return spark.createDataFrame(rows, "qid long, qvec array<float>, k int")


def run(spark, index_rows, query_rows, k, **options):
    got = nearest_neighbours(
        index_df(spark, index_rows), query_df(spark, query_rows), k=k, index_key="key", index_vector="vec",
        query_key="qid", query_vector="qvec", k_column="k", **options,
    ).collect()
    out = {}
    for r in sorted(got, key=lambda r: (r.qid, r.rank)):
        out.setdefault(r.qid, []).append((r.key, r.dst))
    return out


def random_case(seed, n=60, q=7, dim=8):
    rng = np.random.default_rng(seed)
    base = rng.integers(-2, 3, size=(n, dim)).astype(np.float32)
    index_rows = [(f"k{i:03d}", None if i % 11 == 0 else base[i].tolist()) for i in range(n)]
    index_rows.append(("dup", base[1].tolist()))  # an exact copy makes a tie at equal distance
    queries = [(j, rng.integers(-2, 3, size=dim).astype(np.float32).tolist(), [None, 0, 3, 100, 5][j % 5]) for j in range(q)]
    return index_rows, queries


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    index_rows, queries = random_case(seed)
    expected = brute_force(index_rows, queries, 5)
    got = run(spark, index_rows, queries, 5)
    for qid, exp in expected.items():
        assert [k for k, _ in got.get(qid, [])] == [k for k, _ in exp]
        for (_, a), (_, b) in zip(got.get(qid, []), exp):
            assert (a is None and b is None) or abs(a - b) < 1e-12


def test_several_query_blocks_equal_one(spark):
    index_rows, queries = random_case(5)
    assert run(spark, index_rows, queries, 5) == run(spark, index_rows, queries, 5, max_query_rows=2)


def test_rows_held_do_not_grow_with_batches():
    rng = np.random.default_rng(4)
    vectors = lambda n: pa.array(list(rng.integers(0, 9, (n, 3)).astype(np.float32)), pa.list_(pa.float32()))
    queries = pa.table({"q": pa.array(range(300)), "v": vectors(300)})
    best = _PartialTopK(_QuerySet(queries, "q", "v", None, 4, False), "key")
    batches = [pa.RecordBatch.from_arrays([pa.array(range(b * 50, b * 50 + 50)), vectors(50)], ["key", "v"]) for b in range(40)]
    for batch in batches:
        best.add(batch, "v")
        assert best.held <= 2 * 4 * 300 + 1000
    schema = pa.schema([("q", pa.int64()), ("key", pa.int64()), ("dst", pa.float64())])
    found = pa.Table.from_batches(best.result(schema, "q", "q")).to_pandas().groupby("q")["key"].agg(list)
    stored = np.concatenate([np.stack(b.column(1).to_pylist()) for b in batches])
    for q, vector in enumerate(queries["v"].to_pylist()):
        distance = np.sqrt(((stored - vector) ** 2).sum(axis=1))
        assert found[q] == np.lexsort((np.arange(len(stored)), distance))[:4].tolist()


def test_exclude_same_key(spark):
    rows = [("a", [0.0, 0.0]), ("b", [0.0, 0.0]), ("c", [1.0, 0.0]), ("d", None)]
    idx = spark.createDataFrame(rows, "word string, vec array<float>")
    got = nearest_neighbours(
        idx, idx.where("vec is not null"), k=5, index_key="word", index_vector="vec", query_key="word",
        query_vector="vec", query_key_alias="q", exclude_same_key=True,
    ).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r.q, r.rank)):
        by_q.setdefault(r.q, []).append((r.word, r.dst))
    assert by_q["a"] == [("b", 0.0), ("c", 1.0), ("d", None)]
    assert by_q["c"] == [("a", 1.0), ("b", 1.0), ("d", None)]


def test_two_hop_fixture(spark):
    """Query (4, 0); articles s1 (0, 0) and s2 (10, 0); the second hop ranks by s1's vector."""
    words = [("nearq", [4.0, 1.0]), ("neara", [-1.0, 0.0]), ("tiea", [3.0, 4.0]), ("tieb", [4.0, 3.0]), ("novec", None)]
    articles = [("s1", [0.0, 0.0]), ("s2", [10.0, 0.0])]
    widx = spark.createDataFrame(words, "word string, vec array<float>")
    aidx = spark.createDataFrame(articles, "pageid string, vec array<float>")
    q = spark.createDataFrame([(1, [4.0, 0.0])], "qid long, qvec array<float>")
    hop1 = nearest_neighbours(aidx, q, k=1, index_key="pageid", index_vector="vec", query_key="qid", query_vector="qvec", keep_vector=True)
    first = hop1.collect()[0]
    assert first.pageid == "s1"
    seed = hop1.select("pageid", "vec")
    hop2 = nearest_neighbours(widx, seed, k=10, index_key="word", index_vector="vec", query_key="pageid", query_vector="vec", query_key_alias="seed")
    ranked = [(r.word, None if r.dst is None else round(r.dst, 6)) for r in sorted(hop2.collect(), key=lambda r: r.rank)]
    assert ranked == [("neara", 1.0), ("nearq", 4.123106), ("tiea", 5.0), ("tieb", 5.0), ("novec", None)]
    direct = nearest_neighbours(widx, q, k=10, index_key="word", index_vector="vec", query_key="qid", query_vector="qvec")
    assert [r.word for r in sorted(direct.collect(), key=lambda r: r.rank)] == ["nearq", "tieb", "tiea", "neara", "novec"]


def test_spaces_keep_indexes_apart(spark):
    rows = [("a", "x", [0.0]), ("b", "y", [0.1]), ("c", "x", [5.0])]
    idx = spark.createDataFrame(rows, "key string, space string, vec array<float>")
    q = spark.createDataFrame([(1, "x", [0.1]), (1, "y", [0.1])], "qid long, space string, qvec array<float>")
    got = nearest_neighbours(idx, q, k=1, index_key="key", index_vector="vec", query_key="qid", query_vector="qvec", space="space").collect()
    assert sorted((r.space, r.key) for r in got) == [("x", "a"), ("y", "b")]


def test_empty_index_and_short_index(spark):
    empty = spark.createDataFrame([], "key string, vec array<float>")
    q = query_df(spark, [(1, [0.0, 0.0], None)])
    assert nearest_neighbours(empty, q, k=3, index_key="key", index_vector="vec", query_key="qid", query_vector="qvec").count() == 0
    two = index_df(spark, [("a", [1.0, 0.0]), ("b", [0.0, 1.0])])
    assert nearest_neighbours(two, q, k=3, index_key="key", index_vector="vec", query_key="qid", query_vector="qvec").count() == 2


def test_unequal_lengths_fail(spark):
    idx = index_df(spark, [("a", [1.0, 0.0, 0.0])])
    q = query_df(spark, [(1, [0.0, 0.0], None)])
    with pytest.raises(Exception):
        nearest_neighbours(idx, q, k=1, index_key="key", index_vector="vec", query_key="qid", query_vector="qvec").collect()


def test_vectors_that_are_not_finite_rank_last_and_hide_no_other(spark):
    index_rows, queries = random_case(9)
    broken = [("nan", [float("nan")] + [0.0] * 7), ("inf", [float("inf")] + [0.0] * 7)]
    # A vector without a distance ranks like a missing one.
    expected = brute_force(index_rows + [(key, None) for key, _ in broken], queries, 100)
    got = run(spark, index_rows + broken, queries, 100)
    for qid, exp in expected.items():
        assert [k for k, _ in got.get(qid, [])] == [k for k, _ in exp]
    assert all(dst is None for rows in got.values() for key, dst in rows if key in ("nan", "inf"))


def as_lists(vectors):
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * vectors.shape[1], pa.int32()), pa.array(vectors.reshape(-1)))


def unit_vectors(count, seed=6):
    found = np.random.default_rng(seed).standard_normal((count, 16)).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def test_a_task_reads_query_vectors_in_place():
    table = pa.table({"_qkey": list("abc"), "_qvec": as_lists(unit_vectors(3))})
    queries = _QuerySet(table, "_qkey", "_qvec", None, 2, False)
    stored = table.column("_qvec").chunk(0).values.to_numpy()
    assert np.shares_memory(queries.matrix, stored) and np.shares_memory(queries.matrix32, stored)


def test_later_batches_add_only_rows_that_may_be_nearest():
    queries = _QuerySet(pa.table({"_qkey": ["a"], "_qvec": as_lists(unit_vectors(1))}), "_qkey", "_qvec", None, 1, False)
    best = _PartialTopK(queries, "word")
    rows = unit_vectors(200, seed=7)
    rows = rows[np.argsort(np.linalg.norm(rows - queries.matrix[0], axis=1))]
    for start in range(0, 200, 50):
        words = pa.array([f"w{i:03d}" for i in range(start, start + 50)])
        best.add(pa.RecordBatch.from_arrays([words, as_lists(rows[start : start + 50])], ["word", "embedding"]), "embedding")
    assert best.held == 1


def test_rows_of_the_same_key_do_not_limit_a_search():
    vectors = unit_vectors(30)
    words = [f"w{i:03d}" for i in range(30)]
    queries = _QuerySet(pa.table({"_qkey": words, "_qvec": as_lists(vectors)}), "_qkey", "_qvec", None, 2, True)
    best = _PartialTopK(queries, "word")
    best.add(pa.RecordBatch.from_arrays([pa.array(words), as_lists(vectors)], ["word", "embedding"]), "embedding")
    apart = np.linalg.norm(vectors[:, None].astype(float) - vectors[None], axis=2)
    assert np.allclose(best.bound, np.sort(apart, axis=1)[:, 2])
