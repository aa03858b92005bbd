"""Scores of texts for the words they share with a query (Okapi BM25).

Only words that some query holds are counted per text, so most of a corpus never
reaches a shuffle.  Rare words weigh more, repeated ones ever less, and long texts
are discounted.

Scores of all texts for all queries would be far more rows than either table has.  Each
task therefore scores its own texts for a block of queries, and returns the best ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from vectorlane.operators.knn import score_in_blocks
from vectorlane.session import materialize, ship_library

#: How soon repetitions stop counting, and how strongly long texts are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75

#: Decimals that scores are compared at.
DIGITS = 6

#: Queries that a task holds, and scores that it computes at once.
QUERIES_AT_ONCE, CELLS = 4096, 1_000_000

BETWEEN_TERMS = r"[^\p{L}\p{Nd}]+"


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode's composed form (NFC), in which equal words are equal strings."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def terms(text: Column) -> Column:
    """Runs of letters and decimal digits in lower case."""
    return F.array_remove(F.split(F.lower(composed(text)), BETWEEN_TERMS), "")


def asked_terms(queries: DataFrame, query: str) -> DataFrame:
    """``(query, terms)``: the distinct terms of every query text that has some."""
    return queries.select(query).distinct().select(query, F.array_distinct(terms(F.col(query))).alias("terms")).where(F.size("terms") > 0)


def term_weights(texts: DataFrame, asked: DataFrame, *, key: str, text: str) -> DataFrame:
    """``(key, terms, weights)``: what each asked term that a text holds adds to its score, in the order of the terms."""
    split = texts.where(F.col(text).isNotNull()).select(key, terms(F.col(text)).alias("terms"))
    size = split.agg(F.count("*").alias("texts"), F.avg(F.size("terms")).alias("mean")).first()
    found = split.select(key, F.size("terms").alias("size"), F.explode("terms").alias("term"))
    found = found.join(asked.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
    counts = materialize(found.groupBy("term", key, "size").agg(F.count("*").alias("n")))
    holders = counts.groupBy("term").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (size["texts"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    discount = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.lit(size["mean"]))
    weight = (rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + discount)).alias("weight")
    held = counts.join(holders, "term").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term", weight))).alias("held"))
    return held.select(key, F.col("held.term").alias("terms"), F.col("held.weight").alias("weights"))


def shared_weight(asked: str, held: str, weights: str) -> Column:
    """The score of one text for one query, added up in the order of the terms as :func:`scores_in_batch` does."""
    parts = F.zip_with(held, weights, lambda term, weight: F.when(F.array_contains(asked, term), weight).otherwise(0.0))
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def term_scores(texts: DataFrame, queries: DataFrame, *, key: str, text: str, query: str) -> DataFrame:
    """``(query, key, score)`` for every text (not NULL, one row a key) that shares a term with a query text.

    These are up to queries x texts rows; :func:`best_by_terms` returns the best ones only.
    """
    asked = asked_terms(queries, query)
    weights = term_weights(texts, asked, key=key, text=text)
    single = weights.select(key, F.explode(F.arrays_zip("terms", "weights")).alias("held")).select(key, "held.terms", "held.weights")
    return asked.select(query, F.explode("terms").alias("terms")).join(single, "terms").groupBy(query, key).agg(F.sum("weights").alias("score"))


def places_of_terms(asked: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Which queries of a block ask for each term."""
    places: dict[str, list[int]] = {}
    for place, own in enumerate(asked.to_pylist()):
        for term in own:
            places.setdefault(term, []).append(place)
    return {term: np.array(found) for term, found in places.items()}


def scores_in_batch(batch: pa.RecordBatch, places: dict[str, np.ndarray], queries: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Keys and scores (queries x texts, 0 without a shared term) of the rows (key, terms, weights), a few texts at a time."""
    step = max(1, CELLS // max(queries, 1))
    for start in range(0, batch.num_rows, step):
        keys, held, weights = batch.slice(start, step).columns
        rows, values = pc.list_parent_indices(held).to_numpy(), pc.list_flatten(weights).to_numpy()
        coded = pc.list_flatten(held).dictionary_encode()
        order = np.argsort(coded.indices.to_numpy(), kind="stable")
        ends = np.cumsum(np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)))
        scores = np.zeros((queries, len(keys)))
        for term, code in sorted((term, code) for code, term in enumerate(coded.dictionary.to_pylist()) if term in places):
            own = order[ends[code - 1] if code else 0 : ends[code]]
            scores[np.ix_(places[term], rows[own])] += values[own]
        yield keys, scores


def in_steps(scores: np.ndarray) -> np.ndarray:
    """Scores as whole millionths, negative so that the best come first; :func:`score_value` gives the same numbers."""
    return -np.floor(scores * 10.0**DIGITS + 0.5).astype(np.int64)


def score_value(score: Column) -> Column:
    return -F.floor(score * F.lit(10.0**DIGITS) + F.lit(0.5))


class BestScores:
    """The ``most`` best texts of every query in a block, over the batches of one task."""

    def __init__(self, queries: int, most: int):
        self.most, self.limit = most, 2 * most * queries + CELLS
        self.parts: list[pa.Table] = []
        self.held = 0
        #: Value of each query's last place so far.
        self.bound = np.full(queries, np.iinfo(np.int64).max)

    def add(self, keys: pa.Array, scores: np.ndarray) -> None:
        # Half a step of slack; the values decide.
        lowest = np.maximum((-self.bound - 1.0) / 10.0**DIGITS, 0.0)
        query, row = np.nonzero((scores > 0) & (scores >= lowest[:, None]))
        value = in_steps(scores[query, row])
        kept = value <= self.bound[query]
        self.parts.append(pa.table({"query": query[kept], "value": value[kept], "key": keys.take(pa.array(row[kept]))}))
        self.held += int(kept.sum())
        if self.held > self.limit:
            self.best()

    def best(self) -> pa.Table:
        rows = pa.concat_tables(self.parts).sort_by([(name, "ascending") for name in ("query", "value", "key")]).combine_chunks()
        query = rows["query"].to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = np.flatnonzero(place == self.most - 1)
        self.bound[query[last]] = rows["value"].to_numpy()[last]
        self.parts = [rows.filter(pa.array(place < self.most))]
        self.held = self.parts[0].num_rows
        return self.parts[0]


def best_by_terms(weights: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """``(query, key, value)``: for each query of ``asked`` the ``most`` texts with the highest scores, ties to the smaller key.

    ``weights`` comes from :func:`term_weights` with the key column ``key``.  Blocks of queries
    are scored where the texts are, and a task sends on its best rows only.
    """
    ship_library(weights.sparkSession)
    schema = T.StructType([asked.schema["query"], weights.schema["key"], T.StructField("value", T.LongType())])

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, places = shared.value["_qkey"].combine_chunks(), places_of_terms(shared.value["_qvec"])
            found = BestScores(len(names), most)
            for batch in batches:
                for keys, scores in scores_in_batch(batch, places, len(names)):
                    found.add(keys, scores)
            if found.parts:
                best = found.best()
                yield from pa.table({"query": pc.take(names, best["query"]), "key": best["key"], "value": best["value"]}).to_batches()

        return run

    blocks = asked.select(F.col("query").alias("_qkey"), F.col("terms").alias("_qvec"))
    rows = score_in_blocks(weights, blocks, scorer, schema, max_query_rows=QUERIES_AT_ONCE)
    place = F.row_number().over(Window.partitionBy("query").orderBy("value", "key"))
    return rows.withColumn("place", place).where(F.col("place") <= most).drop("place")
