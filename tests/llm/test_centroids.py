"""Clusters equal those of a plain loop over all vectors and centroids."""

import hashlib
import math
import random

from vectorlane.llm import centroids


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1])
    centers = [v for _, v in sorted(kept, key=draw)[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    place = lambda v: min((distance(v, c), i) for i, c in enumerate(centers))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centers = [[sum(column) // len(groups[i]) for column in zip(*groups[i])] if i in groups else c for i, c in enumerate(centers)]
    return sorted((str(k), place(v)[1], place(v)[0]) for k, v in kept), centers


def made_up_vectors(count, dimensions):
    # Invented vectors on a coarse grid, so that ties occur, and unusable ones.
    rng = random.Random(count)
    rows = [(i, [rng.randint(-6, 6) / 8 + rng.choice([0, 2]) for _ in range(dimensions)]) for i in range(count)]
    rows += [(1000 + i, [0.5] * dimensions) for i in range(count // 3)]
    bad = [None, [], [0.1] * (dimensions + 1), [float("nan")] * dimensions, [float("inf")] * dimensions, [None] * dimensions]
    return rows + [(None, rows[0][1]), rows[1], rows[1]] + [(5000 + i, v) for i, v in enumerate(bad)]


def compare(spark, rows, dimensions, clusters, rounds):
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, cluster string").repartition(4)
    found, centers = centroids.cluster_vectors(table, "vec_id", "embedding", dimensions, clusters, rounds)
    expected = plain_clusters(rows, dimensions, clusters, rounds)
    assert (sorted((str(r.id), r.cluster, r.distance) for r in found.collect()), centers) == expected


def test_equals_plain_clustering(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 17)
    compare(spark, made_up_vectors(200, 5), 5, 4, 5)


def test_fewer_vectors_than_clusters_and_empty_tables(spark):
    compare(spark, made_up_vectors(2, 3), 3, 8, 2)
    compare(spark, [(1, None)], 3, 8, 2)
