"""Rows of two tables that choose each other, corrected for rows that lie near everything.

In a space of many dimensions some vectors are near to most others and would be
everyone's nearest.  The distance between two rows is therefore doubled and reduced
by the mean distance of each to its own nearest rows on the other side.  Each row
chooses the one with the smallest such gap, and only choices that are returned count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from vectorlane.operators.knn import (
    _vectors, is_finite, measurable, nearest_neighbours, query_vectors, score_in_blocks, screen_error, squared_lengths,
)
from vectorlane.session import materialize

#: Decimals that gaps are compared at.
DIGITS = 6

#: Queries compared with a batch at once.
CHUNK = 256

CHOICE = "_qkey string, key string, rounded double, gap double, dst double"


def with_reach(rows: DataFrame, others: DataFrame, neighbours: int) -> DataFrame:
    """``(key, vector, reach)``: each row's mean distance to its nearest rows among ``others``."""
    near = nearest_neighbours(
        others, rows, k=neighbours, index_key="key", index_vector="vector", query_key="key", query_vector="vector", query_key_alias="_own"
    )
    reach = near.groupBy("_own").agg(F.avg("dst").alias("reach"))
    return materialize(rows.join(reach, F.col("key") == F.col("_own")).drop("_own"))


def choose_in_batch(batch: pa.RecordBatch, queries: np.ndarray, own: np.ndarray, best: list[tuple | None]) -> None:
    """Let the rows (key, vector, reach) of one batch compete to be each query's ``best``: ``(rounded gap, key, gap, distance)``."""
    positions, vectors = measurable(*_vectors(batch.column(1), queries.shape[1], np.float32))
    if not len(positions):
        return
    keys, reach = batch.column(0), batch.column(2).to_numpy()[positions]
    norms = np.einsum("ij,ij->i", vectors, vectors)
    longest = np.sqrt(float(norms.max()))
    for at in range(0, len(queries), CHUNK):
        chunk = queries[at : at + CHUNK]
        squares = squared_lengths(chunk)
        error = screen_error(vectors.shape[1]) * (np.sqrt(squares) + longest) ** 2
        # No row's gap is smaller than its value here; the few that may be the smallest are measured exactly.
        least = chunk.astype(np.float32, copy=False) @ vectors.T
        least *= -2
        least += norms
        least += (squares - error)[:, None].astype(np.float32)
        np.sqrt(np.maximum(least, 0, out=least), out=least)
        least *= 2
        least -= reach.astype(np.float32)
        nearest = least.argmin(axis=1)
        for i, first in enumerate(nearest.tolist()):
            slack = 10.0**-DIGITS + 1e-6 * (1 + float(np.sqrt(squares[i])) + longest + float(reach.max()))
            known = np.inf if best[at + i] is None else best[at + i][2] + float(own[at + i])
            if least[i, first] > known + slack:
                continue
            limit = min(known, 2 * float(exact_distances(vectors[[first]], chunk[i])[0]) - float(reach[first]))
            rows = np.flatnonzero(least[i] <= limit + slack)
            for row, distance in zip(rows.tolist(), exact_distances(vectors[rows], chunk[i]).tolist()):
                gap = 2 * distance - float(own[at + i]) - float(reach[row])
                found = (round(gap, DIGITS), keys[int(positions[row])].as_py(), gap, distance)
                if best[at + i] is None or found < best[at + i]:
                    best[at + i] = found


def exact_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    difference = vectors.astype(np.float64) - query
    return np.sqrt(np.cumsum(difference * difference, axis=1)[:, -1])


def choices(chosen: DataFrame, choosers: DataFrame) -> DataFrame:
    """For each chooser, the row of ``chosen`` with the smallest gap; ties go to the smaller key."""

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            queries, own = query_vectors(table.column("_qvec")), table.column("reach").to_numpy()
            best: list[tuple | None] = [None] * len(queries)
            for batch in batches:
                if len(queries):
                    choose_in_batch(batch, queries, own, best)
            asked = table.column("_qkey").to_pylist()
            rows = [(key, found[1], found[0], found[2], found[3]) for key, found in zip(asked, best) if found]
            if rows:
                types = [pa.string(), pa.string(), *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["_qkey", "key", "rounded", "gap", "dst"])

        return run

    asked = choosers.select(F.col("key").alias("_qkey"), F.col("vector").alias("_qvec"), "reach")
    found = score_in_blocks(chosen.select("key", "vector", "reach"), asked, scorer, T.StructType.fromDDL(CHOICE))
    return found.groupBy("_qkey").agg(F.min(F.struct("rounded", "key", "gap", "dst")).alias("best")).select("_qkey", "best.key", "best.gap", "best.dst")


def mutual_choices(left: DataFrame, right: DataFrame, neighbours: int = 10) -> DataFrame:
    """``(left_key, right_key, dst, gap)`` for rows (key string, vector) that choose each other.

    Rows whose vector is NULL or not finite take no part.  Each key appears once at most.
    """
    left, right = (side.select("key", "vector").where(is_finite("vector")) for side in (left, right))
    left, right = with_reach(left, right, neighbours), with_reach(right, left, neighbours)
    forth = choices(right, left).select(F.col("_qkey").alias("left_key"), F.col("key").alias("right_key"), "dst", "gap")
    back = choices(left, right).select(F.col("key").alias("left_key"), F.col("_qkey").alias("right_key"))
    return forth.join(back, ["left_key", "right_key"]).select("left_key", "right_key", "dst", "gap")
