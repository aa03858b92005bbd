import math
import sys

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark import cloudpickle

from vectorlane.functions.embedding import HashingTrigramEmbedder
from vectorlane.operators.knn import nearest_neighbours
from vectorlane.plans import search

# The counting embedder below is defined here and must reach the executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranking(rows):
    return [(r.qid, r.rank, r.key, None if r.dst is None else round(r.dst, 12)) for r in sorted(rows, key=lambda r: (r.qid, r.rank))]


@settings(max_examples=5, deadline=None)
@given(
    partitions=st.integers(min_value=1, max_value=9),
    seed=st.integers(min_value=0, max_value=10_000),
    k=st.integers(min_value=1, max_value=12),
)
def test_ranking_does_not_depend_on_partitioning(spark, partitions, seed, k):
    rng = np.random.default_rng(seed)
    rows = [(f"k{i:02d}", rng.integers(-3, 4, size=4).astype(np.float32).tolist()) for i in range(30)]
    queries = spark.createDataFrame([(j, rng.integers(-3, 4, size=4).astype(np.float32).tolist()) for j in range(4)], "qid long, qvec array<float>")
    base = spark.createDataFrame(rows, "key string, vec array<float>")
    options = dict(k=k, index_key="key", index_vector="vec", query_key="qid", query_vector="qvec")
    one = ranking(nearest_neighbours(base.coalesce(1), queries, **options).collect())
    many = ranking(nearest_neighbours(base.repartition(partitions), queries, **options).collect())
    assert one == many
    for qid, rank, key, dst in one:
        q = np.asarray(queries.collect()[qid].qvec, np.float64)
        v = np.asarray(dict(rows)[key], np.float64)
        assert abs(dst - math.sqrt(float(((v - q) ** 2).sum()))) < 1e-9


def test_search_plan_has_no_global_sort(spark, tiny, capsys):
    search.search_words(spark, tiny).explain()
    plan = capsys.readouterr().out.lower()
    assert "mapinarrow" in plan and "rangepartitioning" not in plan


class CountingEmbedder(HashingTrigramEmbedder):
    """The hashing embedder, counting every text it is asked to embed."""

    def __init__(self, counter):
        super().__init__(1024)
        self.counter = counter

    def embed(self, texts):
        self.counter.add(len(texts))
        return super().embed(texts)
