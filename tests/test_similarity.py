import math

import numpy as np

from vectorlane.operators.components import connected_components
from vectorlane.operators.kmeans import kmeans
from vectorlane.operators.pairs import SKETCH_LENGTH, near_sketches, similar_pairs_exact, similar_pairs_lsh, sketches


def vectors(seed=4, n=80, dim=16):
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, dim))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    rows = [(f"u{i:03d}", base[i].astype(np.float32).tolist()) for i in range(n)]
    # near copies, an exact copy group and a chain a-b-c where a and c are far apart
    rows += [(f"n{i:03d}", (base[i] + 0.01 * rng.standard_normal(dim)).astype(np.float32).tolist()) for i in range(10)]
    rows += [(f"c{i}", base[20].astype(np.float32).tolist()) for i in range(4)]
    step = np.zeros(dim)
    step[0] = 0.08
    rows += [(f"chain{i}", (base[30] + i * step).astype(np.float32).tolist()) for i in range(4)]
    rows.append(("nullvec", None))
    return rows


def brute_pairs(rows, t):
    live = [(k, np.asarray(v, np.float64)) for k, v in rows if v is not None]
    out = {}
    for i in range(len(live)):
        for j in range(i + 1, len(live)):
            diff = live[i][1] - live[j][1]
            d = math.sqrt(float(np.cumsum(diff * diff)[-1]))
            if d <= t:
                a, b = sorted((live[i][0], live[j][0]))
                out[(a, b)] = d
    return out


def test_exact_and_lsh_pairs(spark):
    rows = vectors()
    df = spark.createDataFrame(rows, "uuid string, v array<float>")
    expected = brute_pairs(rows, 0.1)
    exact = {(r.key_a, r.key_b): r.dst for r in similar_pairs_exact(df, "uuid", "v", 0.1, block_rows=16).collect()}
    assert set(exact) == set(expected)
    assert all(abs(exact[p] - expected[p]) < 1e-12 for p in expected)
    approx = {(r.key_a, r.key_b) for r in similar_pairs_lsh(df, "uuid", "v", 0.1).collect()}
    assert approx <= set(expected)
    assert len(approx) >= 0.9 * len(expected)
    crowded = {(r.key_a, r.key_b) for r in similar_pairs_lsh(df, "uuid", "v", 0.1, bits=2, block_rows=3).collect()}
    assert crowded <= set(expected)
    assert len(crowded) >= 0.9 * len(expected)


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("e", "e")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def lloyd(X, C, steps=20):
    prev = None
    for _ in range(steps):
        d = np.array([[math.sqrt(float(np.cumsum((x - c) ** 2)[-1])) for c in C] for x in X])
        a = d.argmin(1)
        if prev is not None and (a == prev).all():
            break
        for c in range(len(C)):
            if (a == c).any():
                C[c] = X[a == c].mean(0)
        prev = a
    d = np.array([[math.sqrt(float(np.cumsum((x - c) ** 2)[-1])) for c in C] for x in X])
    return d.argmin(1), d.min(1)


def test_kmeans_matches_numpy(spark):
    rows = sorted((r for r in vectors() if r[1] is not None), key=lambda r: r[0])
    df = spark.createDataFrame(rows, "uuid string, v array<float>")
    X = np.array([r[1] for r in rows], dtype=np.float64)
    assign, dist = lloyd(X, X[:4].copy())
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = {r.uuid: (r.cluster, r.dst) for r in kmeans(df, "uuid", "v", k=4)[0].collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    for i, (key, _) in enumerate(rows):
        assert got[key][0] == assign[i]
        assert abs(got[key][1] - dist[i]) < 1e-9


def test_sketches_keep_near_vectors_near_and_others_apart():
    rng = np.random.default_rng(3)
    far = rng.standard_normal((300, 1024))
    far /= np.linalg.norm(far, axis=1, keepdims=True)
    near = far + 0.09 * (step := rng.standard_normal(far.shape)) / np.linalg.norm(step, axis=1, keepdims=True)
    left, right = sketches(far), sketches(near)
    assert left.shape == (300, SKETCH_LENGTH)
    assert [(a, b) for a, b in zip(*near_sketches(left, right, 0.1))] == [(i, i) for i in range(300)]


def test_pairs_of_long_vectors_without_clusters(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 200))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    moved = base[:20] + 0.006 * rng.standard_normal((20, 200))
    rows = [(f"u{i:03d}", v.astype(np.float32).tolist()) for i, v in enumerate(np.vstack([base, moved]))]
    found = similar_pairs_exact(spark.createDataFrame(rows, "uuid string, v array<float>"), "uuid", "v", 0.1, block_rows=32).collect()
    assert len(found) == len(expected := brute_pairs(rows, 0.1)) > 10
    assert {(row.key_a, row.key_b): row.dst for row in found} == expected
