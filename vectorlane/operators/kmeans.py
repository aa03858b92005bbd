"""Lloyd's k-means over a vector column, with centroids broadcast to the data.

Each step is one pass over the points: every partition assigns its points to
the nearest centroid (ties to the lower cluster id) and emits per-cluster
partial sums, which an ordinary aggregation combines.  Only the ``k`` new
centroids come back to the driver and go out again as a broadcast, so memory
on either side is bounded by ``k`` times the dimension.  The same pass also
assigns the points to the previous centroids, which tells whether any
assignment changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from vectorlane.operators.knn import _arrow_schema, _vectors


def _nearest(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid per row (lowest id on ties) and the exact distance to it.

    A BLAS screen finds, per row, the centroids that can be nearest given the
    rounding error of the screen; only rows with several such centroids are
    decided by exact distances.  The returned distance is always exact,
    summed left to right in double.
    """
    n, d = X.shape
    if n == 0 or len(C) == 0:
        return np.zeros(n, dtype=np.int64), np.zeros(n)
    xx = np.einsum("ij,ij->i", X, X)
    cc = np.einsum("ij,ij->i", C, C)
    best = np.empty(n, dtype=np.int64)
    gamma = 2.0 * (d + 8) * 2.0**-52
    cmax = float(np.sqrt(cc.max()))
    for start in range(0, n, 4096):
        stop = min(start + 4096, n)
        approx = xx[start:stop, None] + cc[None, :] - 2.0 * (X[start:stop] @ C.T)
        low = approx.min(axis=1)
        err = gamma * (np.sqrt(xx[start:stop]) + cmax) ** 2
        close = approx <= (low + 2.0 * err)[:, None]
        best[start:stop] = np.argmax(close, axis=1)
        for i in np.nonzero(close.sum(axis=1) > 1)[0].tolist():
            cands = np.nonzero(close[i])[0]
            diff = C[cands] - X[start + i]
            exact = np.cumsum(diff * diff, axis=1)[:, -1]
            best[start + i] = cands[int(np.argmin(exact))]
    diff = X - C[best]
    dist = np.sqrt(np.cumsum(diff * diff, axis=1)[:, -1]) if d else np.zeros(n)
    return best, dist


def _add_up(parts: pa.Table) -> pa.Table:
    """One row for a cluster: the sums over what each partition reports of it."""
    totals = parts["totals"].combine_chunks().flatten().to_numpy().reshape(parts.num_rows, -1).sum(axis=0)
    n, changed = (pa.array([parts[name].to_numpy().sum()], pa.int64()) for name in ("n", "changed"))
    return pa.table([parts["cluster"].combine_chunks()[:1], n, pa.array([totals], pa.list_(pa.float64())), changed], ["cluster", "n", "totals", "changed"])


def kmeans(
    points: DataFrame, key: str, vector: str, k: int = 16, max_steps: int = 20, initial: np.ndarray | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``points`` into ``k`` groups; returns ``(key, cluster, dst)`` rows and the centroids.

    Without ``initial`` centroids, cluster ``c`` starts at the point with the
    ``(c+1)``-th smallest key.  Stops when no assignment changes or after
    ``max_steps`` steps; an empty cluster keeps its centroid.
    """
    from vectorlane.session import ship_library

    spark = points.sparkSession
    ship_library(spark)
    # Every step passes over the points again: keep them in executor memory,
    # spilling to local disk; a lost block is recomputed from the scan.
    data = points.where(F.col(vector).isNotNull()).select(key, vector).persist(StorageLevel.MEMORY_AND_DISK)
    if initial is None:
        seeds = data.orderBy(key).limit(k).collect()
        if not seeds:
            data.unpersist()
            empty = T.StructType([T.StructField(key, data.schema[key].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("dst", T.DoubleType())])
            return spark.createDataFrame([], empty), np.zeros((0, 0))
        centroids = np.array([np.asarray(r[vector], dtype=np.float64) for r in seeds])
    else:
        centroids = np.asarray(initial, dtype=np.float64)
    n_clusters, dim = centroids.shape

    part_schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("totals", T.ArrayType(T.DoubleType())),
            T.StructField("changed", T.LongType()),
        ]
    )
    arrow_part = _arrow_schema(part_schema)
    previous: np.ndarray | None = None
    for _ in range(max_steps):
        shared = spark.sparkContext.broadcast((centroids, previous))

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, before = shared.value
            kc, d = current.shape
            sums = np.zeros((kc, d))
            counts = np.zeros(kc, dtype=np.int64)
            changed = 0
            for batch in batches:
                _, X = _vectors(batch.column(vector), d)
                if len(X) == 0:
                    continue
                assign, _ = _nearest(X, current)
                if before is not None:
                    changed += int((_nearest(X, before)[0] != assign).sum())
                np.add.at(sums, assign, X)
                counts += np.bincount(assign, minlength=kc)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(kc, dtype=np.int32)),
                    pa.array(counts),
                    pa.array(list(sums), pa.list_(pa.float64())),
                    pa.array(np.full(kc, changed, dtype=np.int64)),
                ],
                schema=arrow_part,
            )

        partials = data.mapInArrow(partial_sums, part_schema)
        rows = partials.groupBy("cluster").applyInArrow(_add_up, part_schema).collect()
        # Every partition reports its count of changed assignments on each of its rows.
        changes = sum(r["changed"] for r in rows if r["cluster"] == 0)
        new = centroids.copy()
        sums = np.zeros_like(centroids)
        counts = np.zeros(n_clusters, dtype=np.int64)
        for r in rows:
            sums[r["cluster"]] = r["totals"]
            counts[r["cluster"]] = r["n"]
        filled = counts > 0
        new[filled] = sums[filled] / counts[filled, None]
        if previous is not None and changes == 0:
            break
        previous, centroids = centroids, new
    # The last pass reads the points from their source, so that nothing stays cached after the caller is done.
    data.unpersist()
    final = spark.sparkContext.broadcast(centroids)
    out_schema = T.StructType(
        [T.StructField(key, data.schema[key].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("dst", T.DoubleType())]
    )
    arrow_out = _arrow_schema(out_schema)

    def assign_final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        C = final.value
        for batch in batches:
            positions, X = _vectors(batch.column(vector), C.shape[1])
            if len(positions) == 0:
                continue
            assign, dist = _nearest(X, C)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(positions)), pa.array(assign.astype(np.int32)), pa.array(dist)],
                schema=arrow_out,
            )

    assigned = data.mapInArrow(assign_final, out_schema)
    return assigned, centroids
