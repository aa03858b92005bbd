"""Exact nearest-neighbour search that reads only the lists that can hold a neighbour.

Stored vectors are kept in lists of vectors that lie close together.  Each list has a
centre and a radius, so no vector in it is nearer to a query than the distance to the
centre less the radius.  A search first reads the lists whose centres are nearest.  The
``k``-th distance found there rules out most other lists when the vectors form clusters,
and only the remaining ones are read.  Vectors without any structure leave little to skip.

There are about as many lists as the square root of the number of vectors.  Centres form
a tree of two levels: a vector goes to the nearest group, then to the nearest list of that
group.  What a task holds of the tree therefore grows with the fourth root of the table,
and so does the number of centres that pass through Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window, functions as F, types as T

from vectorlane.operators.kmeans import _nearest, kmeans
from vectorlane.operators.knn import _arrow_schema, _vectors, is_finite, nearest_neighbours, score_in_blocks
from vectorlane.session import materialize, ship_library

#: Centres are fitted on about this many vectors for each list; every vector is then assigned.
SAMPLE_PER_LIST = 64

#: Rounds of k-means for each level of the tree.
FIT_ROUNDS = 5

#: Most vectors that one task assigns to the lists of a group.
TASK_ROWS = 20_000

#: Lists that every query reads before any is ruled out.
FIRST_LISTS = 3

CENTRES = "_group int, _list int, centre array<float>"


def tree_shape(rows: int) -> tuple[int, int]:
    """The number of groups, and of lists in each group, for a table of this size."""
    groups = max(1, round(rows**0.25))
    return groups, math.ceil(math.sqrt(rows) / groups)


def _add_group(rows: DataFrame, vector: str, centres: np.ndarray) -> DataFrame:
    """Add the number of the nearest group."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)
    schema = T.StructType([*rows.schema.fields, T.StructField("_group", T.IntegerType())])
    arrow = _arrow_schema(schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _vectors(batch.column(vector), shared.value.shape[1])
            group, _ = _nearest(vectors, shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32())], schema=arrow)

    return rows.mapInArrow(assign, schema)


def _fit_lists(sample: DataFrame, vector: str, lists: int) -> DataFrame:
    """Up to ``lists`` centres for each group, from its sampled vectors in ``_rank`` order."""

    def fit(part: pa.Table) -> pa.Table:
        _, vectors = _vectors(part.sort_by("_rank").column(vector), None)
        centres = np.unique(vectors[:lists], axis=0)
        for _ in range(FIT_ROUNDS):
            nearest, _ = _nearest(vectors, centres)
            used, nearest = np.unique(nearest, return_inverse=True)
            centres = np.zeros((len(used), vectors.shape[1]))
            np.add.at(centres, nearest, vectors)
            centres /= np.bincount(nearest)[:, None]
        group = part.column("_group")[0].as_py()
        number = group * (lists + 1) + 1 + np.arange(len(centres))
        columns = [pa.array([group] * len(centres), pa.int32()), pa.array(number, pa.int32()), pa.array(list(centres.astype(np.float32)))]
        return pa.table(columns, ["_group", "_list", "centre"])

    return sample.groupBy("_group").applyInArrow(fit, CENTRES)


def _add_list(grouped: DataFrame, vector: str, key: str, centres: DataFrame) -> DataFrame:
    """Add the nearest list of each vector's group, and the distance to its centre; large groups are spread over tasks."""
    sizes = grouped.groupBy("_group").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("_parts"))
    sizes = F.broadcast(materialize(sizes))
    rows = grouped.join(sizes, "_group").withColumn("_part", F.pmod(F.xxhash64(key), "_parts").cast("int")).drop("_parts")
    copies = centres.join(sizes, "_group").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    kept = [field for field in grouped.schema.fields if field.name != "_group"]
    schema = T.StructType([*kept, T.StructField("_away", T.DoubleType()), T.StructField("_list", T.IntegerType())])
    arrow = _arrow_schema(schema)

    def assign(part: pa.Table, lists: pa.Table) -> pa.Table:
        if not part.num_rows:
            return arrow.empty_table()
        _, vectors = _vectors(part.column(vector), None)
        _, known = _vectors(lists.column("centre"), vectors.shape[1])
        nearest, away = _nearest(vectors, known)
        found = lists.column("_list").take(pa.array(nearest))
        return pa.table([*(part.column(field.name) for field in kept), pa.array(away), found], schema=arrow)

    return rows.groupBy("_group", "_part").cogroup(copies.groupBy("_group", "_part")).applyInArrow(assign, schema)


def build_lists(index: DataFrame, key: str, vector: str, path: str) -> None:
    """Store the finite vectors of ``index`` at the new folder ``path``: rows by list, and a table of the lists."""
    spark = index.sparkSession
    ship_library(spark)
    rows = index.where(is_finite(vector))
    total = rows.count()
    groups, lists = tree_shape(total)
    wanted = SAMPLE_PER_LIST * groups * max(lists, 1)
    place = F.xxhash64(F.lit("sample"), key)
    sample = rows.where(F.pmod(place, F.lit(max(1, total // wanted))) == 0).select(key, vector)
    _, tops = kmeans(sample, key, vector, k=groups, max_steps=FIT_ROUNDS)

    order = Window.partitionBy("_group").orderBy(place, key)
    ranked = _add_group(sample, vector, tops).withColumn("_rank", F.row_number().over(order))
    fitted = _fit_lists(ranked.where(F.col("_rank") <= SAMPLE_PER_LIST * max(lists, 1)), vector, max(lists, 1))
    # A group's own centre is a list as well, so that groups without a sampled vector have one.
    own = spark.createDataFrame([(g, g * (max(lists, 1) + 1), top.tolist()) for g, top in enumerate(tops)], CENTRES)
    centres = materialize(fitted.unionByName(own))

    assigned = _add_list(_add_group(rows, vector, tops), vector, key, centres)
    assigned.repartitionByRange("_list", F.xxhash64(key)).write.partitionBy("_list").parquet(f"{path}/rows")
    if total:
        stored = spark.read.parquet(f"{path}/rows").groupBy("_list").agg(F.count("*").alias("rows"), F.max("_away").alias("radius"))
    else:
        stored = spark.createDataFrame([], "_list int, rows long, radius double")
    # Written last: a store without this table is incomplete.
    stored.join(centres, "_list").select("_list", "centre", "radius", "rows").write.parquet(f"{path}/lists")


def open_lists(index: DataFrame, key: str, vector: str, path: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows and the table of lists at ``path``; they are built from ``index`` if there are none yet."""
    spark = index.sparkSession
    try:
        lists = spark.read.parquet(f"{path}/lists")
    except AnalysisException:
        build_lists(index, key, vector, path)
        lists = spark.read.parquet(f"{path}/lists")
    schema = T.StructType([*index.schema.fields, T.StructField("_list", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/rows"), lists


def lists_within(lists: DataFrame, queries: DataFrame, slack: float) -> DataFrame:
    """The lists that may hold a vector within ``_reach`` of a query (``_qkey``, ``_qvec``, ``_reach``)."""

    def scorer(shared):
        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, asked = _vectors(shared.value.column("_qvec"), None)
            reach = shared.value.column("_reach").to_numpy()
            lengths = np.einsum("ij,ij->i", asked, asked)
            for batch in batches:
                _, centres = _vectors(batch.column("centre"), None)
                if not len(asked) or not len(centres):
                    continue
                own = np.einsum("ij,ij->i", centres, centres)
                away = np.sqrt(np.maximum(own[:, None] + lengths - 2 * centres @ asked.T, 0))
                # Far above the rounding error of the product, far below any distance that matters.
                rounding = 1e-6 * (np.sqrt(own)[:, None] + np.sqrt(lengths))
                least = away - rounding - batch.column("radius").to_numpy()[:, None]
                hit = (least * (1 + slack) <= reach).any(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("_list").filter(pa.array(hit))], ["_list"])

        return near

    return score_in_blocks(lists, queries, scorer, T.StructType([T.StructField("_list", T.IntegerType())])).distinct()


def nearest_in_lists(
    stored: tuple[DataFrame, DataFrame], queries: DataFrame, *, k: int, index_key: str, index_vector: str,
    query_key: str, query_vector: str, index_columns: Sequence[str] = (), slack: float = 0.0,
) -> DataFrame:
    """The ``k`` stored rows nearest to each query: ``query_key``, ``rank``, ``index_key``, ``index_columns`` and ``dst``.

    ``stored`` comes from :func:`open_lists`.  The result is exact with ``slack`` 0.
    Otherwise a row may be missed, but only for rows at most ``1 + slack`` times as far
    away, and fewer lists are read.  Queries without a finite vector get no answer, and
    ties go to the smaller key.  Query keys must be unique.
    """
    rows, lists = stored
    asked = materialize(queries.select(F.col(query_key).alias("_qkey"), F.col(query_vector).alias("_qvec")).where(is_finite("_qvec")))
    names = dict(query_key="_qkey", query_vector="_qvec")

    def search(numbers: list[int]) -> DataFrame:
        # The numbers select folders, so other lists aren't opened.
        part = rows.where(F.col("_list").isin(numbers))
        return nearest_neighbours(part, asked, k=k, index_key=index_key, index_vector=index_vector, index_columns=index_columns, **names)

    near = nearest_neighbours(lists, asked, k=FIRST_LISTS, index_key="_list", index_vector="centre", **names)
    first = [row["_list"] for row in near.select("_list").distinct().collect()]
    found = materialize(search(first))
    reach = found.where(F.col("rank") == k).select("_qkey", F.col("dst").alias("_reach"))
    # A query that has not found k rows yet rules nothing out.
    open_queries = asked.join(reach, "_qkey", "left").fillna(float("inf"), ["_reach"])
    rest = lists_within(lists.where(~F.col("_list").isin(first)), open_queries, slack)
    found = found.unionByName(search([row["_list"] for row in rest.collect()]))
    best = Window.partitionBy("_qkey").orderBy("dst", index_key)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.withColumnRenamed("_qkey", query_key)
