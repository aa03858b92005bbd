"""Exact ranks of a few candidates for each query, without sorting all rows.

The candidates of a query are put in order.  Every row is then counted at the place
where it falls between them, and a candidate's rank is the number of rows up to its
place.  Tasks return counts only, so no query's rows ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from vectorlane.functions.vectors import l2_distance
from vectorlane.operators.knn import _vectors, is_finite, measurable, score_in_blocks
from vectorlane.operators.term_scores import QUERIES_AT_ONCE, in_steps, places_of_terms, score_value, scores_in_batch, shared_weight
from vectorlane.session import materialize, ship_library

#: Decimals that distances are compared at.
DIGITS = 6


def in_order(candidates: DataFrame) -> DataFrame:
    """``(query, ordered)``: the candidates (query, value, key) of each query, smallest value first, then by key."""
    return candidates.groupBy("query").agg(F.sort_array(F.collect_set(F.struct("value", "key"))).alias("ordered"))


def ranks_from_counts(counts: DataFrame, ordered: DataFrame) -> DataFrame:
    """``(query, key, rank)`` from the number ``n`` of rows at each ``place`` among the ordered candidates."""
    totals = counts.groupBy("query", "place").agg(F.sum("n").alias("n"))
    reached = totals.withColumn("rank", F.sum("n").over(Window.partitionBy("query").orderBy("place")))
    placed = ordered.select("query", F.posexplode("ordered").alias("place", "candidate"))
    return placed.join(reached, ["query", "place"]).select("query", "candidate.key", "rank")


def count_values(keys: pa.Array, values: np.ndarray, limits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """How many rows (key, value) fall before each candidate (name, limit), and in the last place behind all."""
    places, ends = np.searchsorted(limits, values), np.searchsorted(limits, values, "right")
    tied = np.flatnonzero(places < ends)
    if len(tied):
        own = np.array(keys.take(pa.array(tied)).to_pylist(), object)
        starts = places[tied]
        for start in np.unique(starts):
            same = starts == start
            places[tied[same]] += np.searchsorted(names[start : ends[tied[same][0]]], own[same])
    return np.bincount(places, minlength=len(limits) + 1)


def ranks_by_value(weights: DataFrame, asked: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ranks of ``candidates`` (query, key) among all texts that share a term with their query, highest score first.

    ``weights`` (key, terms, weights) and ``asked`` (query, terms) are those of the term scores.
    Candidates without a shared term get no rank.
    """
    ship_library(weights.sparkSession)
    held = weights.withColumnRenamed("terms", "held")
    scored = candidates.join(held, "key").join(asked, "query").select("query", "key", shared_weight("terms", "held", "weights").alias("score"))
    ordered = materialize(in_order(scored.where(F.col("score") > 0).select("query", "key", score_value(F.col("score")).alias("value"))))
    schema = T.StructType([asked.schema["query"], T.StructField("place", T.IntegerType()), T.StructField("n", T.LongType())])

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            places = places_of_terms(table["_qvec"])
            limits = [np.array(own, np.int64) for own in table["limits"].to_pylist()]
            names = [np.array(own, object) for own in table["keys"].to_pylist()]
            found = [np.zeros(len(own) + 1, np.int64) for own in limits]
            for batch in batches:
                for keys, scores in scores_in_batch(batch, places, len(limits)):
                    for i, own in enumerate(scores):
                        rows = np.flatnonzero(own)
                        if len(rows):
                            found[i] += count_values(keys.take(pa.array(rows)), in_steps(own[rows]), limits[i], names[i])
            yield from counted(table, found, schema)

        return run

    blocks = asked.join(ordered, "query").select(
        F.col("query").alias("_qkey"), F.col("terms").alias("_qvec"), F.col("ordered.value").alias("limits"), F.col("ordered.key").alias("keys")
    )
    return ranks_from_counts(score_in_blocks(weights, blocks, scorer, schema, max_query_rows=QUERIES_AT_ONCE), ordered)


def counted(table: pa.Table, found: list[np.ndarray], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """The places of each query of a block that hold rows, with their number."""
    names = table.column("_qkey").combine_chunks()
    for i, counts in enumerate(found):
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(np.full(len(places), i))), pa.array(places.astype(np.int32)), pa.array(counts[places])], schema.names)


def count_places(batch: pa.RecordBatch, query: np.ndarray, limits: np.ndarray, keys: list[str], vectors: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How many rows (key, vector) of a batch fall before each candidate, and in the last place behind all."""
    squared = np.einsum("ij,ij->i", vectors, vectors) + query @ query - 2 * (vectors @ query)
    distances = np.round(np.sqrt(np.maximum(squared, 0)), DIGITS)
    places, ends = np.searchsorted(limits, distances - 10.0 ** -(DIGITS + 2)), np.searchsorted(limits, distances + 10.0 ** -(DIGITS + 2))
    for row in np.flatnonzero(places < ends).tolist():
        own = batch.column(0)[int(positions[row])].as_py()
        places[row] += sum(key < own for key in keys[places[row] : ends[row]])
    return np.bincount(places, minlength=len(limits) + 1)


def ranks_by_distance(index: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ranks of ``candidates`` (query, key) among the rows of ``index`` (key string, vector), nearest first.

    ``queries`` has the columns query and vector.  Candidates without a finite vector get no rank.
    """
    ship_library(index.sparkSession)
    index = index.where(is_finite("vector"))
    asked = queries.select("query", F.col("vector").alias("_qvec"))
    distance = F.round(l2_distance("vector", "_qvec"), DIGITS).alias("value")
    ordered = materialize(in_order(candidates.join(index, "key").join(asked, "query").select("query", "key", distance)))
    schema = T.StructType([asked.schema["query"], T.StructField("place", T.IntegerType()), T.StructField("n", T.LongType())])

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            vectors = _vectors(table.column("_qvec"), None)[1]
            limits, keys = ([np.array(v) if name == "limits" else v for v in table.column(name).to_pylist()] for name in ("limits", "keys"))
            found = [np.zeros(len(own) + 1, np.int64) for own in keys]
            for batch in batches:
                positions, rows = measurable(*_vectors(batch.column(1), vectors.shape[1] if len(vectors) else None))
                for i in range(len(vectors) if len(rows) else 0):
                    found[i] += count_places(batch, vectors[i], limits[i], keys[i], rows, positions)
            yield from counted(table, found, schema)

        return run

    blocks = asked.join(ordered, "query").select(
        F.col("query").alias("_qkey"), "_qvec", F.col("ordered.value").alias("limits"), F.col("ordered.key").alias("keys")
    )
    return ranks_from_counts(score_in_blocks(index.select("key", "vector"), blocks, scorer, schema), ordered)
