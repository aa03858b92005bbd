import numpy as np
import pytest

from vectorlane.operators import vector_lists
from vectorlane.operators.vector_lists import lists_within, nearest_in_lists, open_lists, tree_shape

NAMES = dict(index_key="id", index_vector="v", query_key="q", query_vector="w")


def clustered(clusters=12, each=40, dim=16):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((clusters, dim)) * 10
    points = (centres.repeat(each, axis=0) + rng.standard_normal((clusters * each, dim))).astype(np.float32)
    points[5:25] = points[4]
    return points


def brute(points, query, k):
    diff = points.astype(np.float64) - np.asarray(query, np.float64)
    dst = np.sqrt(np.cumsum(diff * diff, axis=1)[:, -1])
    return [(int(i), float(dst[i])) for i in np.lexsort((np.arange(len(points)), dst))[:k]]


def answers(result):
    found = {}
    for row in result.orderBy("q", "rank").collect():
        found.setdefault(row.q, []).append((row.id, row.dst))
    return found


def test_equals_brute_force_and_skips_lists(spark, workdir, monkeypatch):
    monkeypatch.setattr(vector_lists, "TASK_ROWS", 30)
    points = clustered()
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    # Made-up odd vectors: they have no distance and must not disturb the others.
    rows += [(9001, None, "x"), (9002, [float("nan")] * 16, "x"), (9003, [float("inf")] * 16, "x")]
    index = spark.createDataFrame(rows, "id long, v array<float>, note string")
    asked = {0: points[4].tolist(), 1: (points[50] + 0.1).tolist(), 2: points[51].tolist()}
    queries = spark.createDataFrame([*asked.items(), (3, None)], "q long, w array<float>")
    store = open_lists(index, "id", "v", f"{workdir}/store")
    assert store[1].groupBy().sum("rows").first()[0] == len(points)
    got = answers(nearest_in_lists(store, queries, k=10, index_columns=("note",), **NAMES))
    assert got == {q: brute(points, v, 10) for q, v in asked.items()}

    reach = [(q, v, brute(points, v, 10)[-1][1]) for q, v in asked.items()]
    reach = spark.createDataFrame(reach, "_qkey long, _qvec array<float>, _reach double")
    read = store[1].join(lists_within(store[1], reach, 0.0), "_list").groupBy().sum("rows").first()[0]
    assert read < len(points) / 2

    # A second call finds the store and doesn't need the vectors again.
    again = open_lists(index.limit(0), "id", "v", f"{workdir}/store")
    assert answers(nearest_in_lists(again, queries, k=10, **NAMES)) == got


def test_asks_further_lists_until_there_are_enough_rows(spark, workdir):
    points = clustered(clusters=6, each=5)[:27]
    index = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<float>")
    queries = spark.createDataFrame([(0, points[0].tolist())], "q long, w array<float>")
    store = open_lists(index, "id", "v", f"{workdir}/store")
    assert answers(nearest_in_lists(store, queries, k=40, **NAMES)) == {0: brute(points, points[0], 40)}


def test_slack_bounds_the_distances(spark, workdir):
    points = np.random.default_rng(8).standard_normal((300, 8)).astype(np.float32)
    index = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<float>")
    asked = {i: (points[i] + 0.2).tolist() for i in range(20)}
    store = open_lists(index, "id", "v", f"{workdir}/store")
    got = answers(nearest_in_lists(store, spark.createDataFrame([*asked.items()], "q long, w array<float>"), k=5, slack=0.2, **NAMES))
    for q, vector in asked.items():
        for (_, found), (_, best) in zip(got[q], brute(points, vector, 5), strict=True):
            assert found <= 1.2 * best


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_store(spark, workdir, rows):
    index = spark.createDataFrame(rows, "id long, v array<float>")
    queries = spark.createDataFrame([(0, [1.0, 2.0])], "q long, w array<float>")
    store = open_lists(index, "id", "v", f"{workdir}/store")
    assert answers(nearest_in_lists(store, queries, k=3, **NAMES)) == {}


def test_tasks_hold_a_slowly_growing_part_of_the_tree():
    assert tree_shape(10**4) == (10, 10)
    assert tree_shape(10**12) == (1000, 1000)
