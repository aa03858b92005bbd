"""Centroid clustering of vectors in exact integers, with distances from lookup tables.

Vectors are rounded down to integers on a fixed grid.  Once, before the rounds,
each block of vectors is dictionary-encoded: for every dimension it keeps the
values that occur and, for every vector, the place of its value among them.  In
each round a task tabulates the squared difference between every occurring value
and every centroid's component; a vector's distances are then sums of table
entries.  The vectors themselves never move: a round sends only counts and sums
per cluster to the driver, whose number depends on centroids and dimensions alone.

Vectors of another size, and those with a NULL, NaN or infinite component, are left
out.  Ties in distance go to the smaller cluster.  Repeated rows count each time,
and a missing key does not matter, but that row is among the last to start a
cluster.  With fewer vectors than clusters each vector starts one.  An empty table
gives an empty result.  Other columns than key and vector are not carried along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.llm.common import python_ready, read_table, stage

#: Grid points per unit.
SCALE = 1024

#: Vectors encoded together; bounds the tables of a task.
BLOCK_ROWS = 4096

#: From here on squared distances could exceed 64 bits.
LARGEST = 1 << 27

BLOCK_SCHEMA = "ids array<long>, values array<long>, counts array<int>, codes binary"


def to_grid(vectors: np.ndarray, scale: int) -> np.ndarray:
    grid = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(grid).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST // scale}")
    return grid.astype(np.int64)


def encode_blocks(dimensions: int, scale: int):
    """A function that turns (key, vector) batches into dictionary-encoded blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                grid = to_grid(part.column(1).flatten().to_numpy().reshape(-1, dimensions), scale)
                values, codes = zip(*(np.unique(column, return_inverse=True) for column in grid.T))
                yield pa.RecordBatch.from_pylist(
                    [{
                        "ids": part.column(0).to_pylist(),
                        "values": np.concatenate(values),
                        "counts": [len(v) for v in values],
                        "codes": np.array(codes, np.uint16).tobytes(),
                    }],
                    pa.schema([("ids", pa.list_(pa.int64())), ("values", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("codes", pa.binary())]),
                )

    return run


def nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Cluster and squared distance of each vector of a block, and its vectors' components by dimension."""
    codes = np.frombuffer(block["codes"], np.uint16).reshape(len(block["counts"]), -1)
    values = np.split(np.array(block["values"], np.int64), np.cumsum(block["counts"])[:-1])
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for dimension, column in enumerate(codes):
        table = (values[dimension][:, None] - centroids[:, dimension]) ** 2
        distances += table[column]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster], [v[c] for v, c in zip(values, codes)]


def sum_clusters(centroids: np.ndarray):
    """A function that returns, for each cluster of its blocks, the number of vectors and their sum by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                cluster, _, columns = nearest(block, centroids)
                members += np.bincount(cluster, minlength=len(centroids))
                for dimension, column in enumerate(columns):
                    # Sums over one block are far below 2**53, so counting with weights is exact.
                    sums[:, dimension] += np.bincount(cluster, column, len(centroids)).astype(np.int64)
        found = np.flatnonzero(members)
        place = np.indices((len(found), centroids.shape[1])).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[place[0]]), pa.array(place[1]), pa.array(members[found][place[0]]), pa.array(sums[found].ravel())],
            ["cluster", "dimension", "members", "total"],
        )

    return run


def assign(centroids: np.ndarray):
    """A function that returns (id, cluster, distance) for each vector of its blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                cluster, distance, _ = nearest(block, centroids)
                columns = [pa.array(block["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, key: str, vector: str, dimensions: int, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = SCALE
) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` for every usable vector, and the final centroids on the grid.

    The first centroids are the vectors whose keys have the smallest SHA-256 of
    ``seed:key``.  A centroid without vectors stays where it is.
    """
    python_ready(vectors)
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    if not starts:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = to_grid(np.array([row.vector for row in starts]), scale)
    blocks = stage(kept.mapInArrow(encode_blocks(dimensions, scale), BLOCK_SCHEMA), "vector-blocks")
    for _ in range(rounds):
        parts = blocks.mapInArrow(sum_clusters(centroids), "cluster long, dimension long, members long, total long")
        totals = parts.groupBy("cluster", "dimension").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect()
        for row in totals:
            centroids[row.cluster, row.dimension] = row.total // row.members
    return blocks.mapInArrow(assign(centroids), "id long, cluster int, distance long"), centroids.tolist()


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, the spread of the cluster and of all, and a digest of the centroid."""
    table = read_table(spark, data_dir, "embeddings")
    found, centroids = cluster_vectors(table, "vec_id", "embedding", dimensions=64)
    found = stage(found, "clusters")
    spread = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame(
        [(number, spread.get(number, 0), sum(spread.values()), digest) for number, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
