"""The rank at which a search would return a known answer, without ranking anything.

The distance between query and answer is known, so one pass over the index can count
the rows that come before it.  A task returns one number per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from vectorlane.operators.knn import _vectors, measurable, score_in_blocks, screen_error
from vectorlane.session import ship_library

#: Queries compared with a batch at once.
CHUNK = 256


def count_before(batch: pa.RecordBatch, queries: np.ndarray, limits: np.ndarray, answers: list) -> np.ndarray:
    """How many rows (key, vector) are nearer to each query than its answer, or equally near with a smaller key."""
    positions, vectors = measurable(*_vectors(batch.column(1), queries.shape[1], np.float32))
    before = np.zeros(len(queries), np.int64)
    if not len(positions):
        return before
    keys = batch.column(0)
    norms = np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
    longest = np.sqrt(norms.max())
    for at in range(0, len(queries), CHUNK):
        chunk = queries[at : at + CHUNK]
        own = np.einsum("ij,ij->i", chunk, chunk)
        squared = own[:, None] + norms - 2.0 * (chunk.astype(np.float32) @ vectors.T)
        away = squared - limits[at : at + CHUNK, None] ** 2
        error = screen_error(vectors.shape[1]) * (np.sqrt(own)[:, None] + longest) ** 2
        before[at : at + CHUNK] += (away < -error).sum(axis=1)
        # Rows about as near as the answer are measured exactly.
        for i, row in zip(*np.nonzero(np.abs(away) <= error)):
            difference = vectors[row].astype(np.float64) - chunk[i]
            distance = np.sqrt(np.cumsum(difference * difference)[-1])
            limit = limits[at + i]
            before[at + i] += distance < limit or (distance == limit and keys[int(positions[row])].as_py() < answers[at + i])
    return before


def answer_ranks(index: DataFrame, queries: DataFrame, *, key: str, vector: str, query_key: str, query_vector: str, answer: str, distance: Column) -> DataFrame:
    """``(_qkey, found_rank)``: 1 plus the number of index rows that come before each query's ``answer``.

    ``distance`` is that between the query's vector and the answer's.  Ties go to the
    smaller key; index rows without a finite vector don't count.
    """
    ship_library(index.sparkSession)
    asked = queries.select(F.col(query_key).alias("_qkey"), F.col(query_vector).alias("_qvec"), F.col(answer).alias("_answer"), distance.alias("_limit"))
    schema = T.StructType([asked.schema["_qkey"], T.StructField("before", T.LongType())])

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            vectors, limits = _vectors(table.column("_qvec"), None)[1], table.column("_limit").to_numpy()
            answers, before = table.column("_answer").to_pylist(), np.zeros(table.num_rows, np.int64)
            for batch in batches:
                if len(vectors):
                    before += count_before(batch, vectors, limits, answers)
            yield pa.RecordBatch.from_arrays([table.column("_qkey").combine_chunks(), pa.array(before)], schema.names)

        return run

    counted = score_in_blocks(index.select(key, vector).where(F.col(key).isNotNull()), asked, scorer, schema)
    return counted.groupBy("_qkey").agg((F.sum("before") + 1).alias("found_rank"))
