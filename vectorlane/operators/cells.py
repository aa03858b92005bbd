"""Cells of vectors around chosen centres, for joins that compare only neighbouring cells.

A vector belongs to the cell of its nearest centre.  If another vector lies beyond the
plane halfway between two centres, it is at least as far away as that plane.  So a
vector within ``reach`` can only be in its own cell or in one whose dividing plane is
within ``reach``; all other cells are left out without losing a pair.

Centres form two levels, groups and the cells of each group, and the same rule holds on
both.  There are about as many cells as the square root of the number of vectors, and a
task holds only the fourth root of it in centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from vectorlane.operators.kmeans import _nearest
from vectorlane.operators.knn import _arrow_schema, _vectors
from vectorlane.operators.vector_lists import TASK_ROWS, tree_shape
from vectorlane.session import materialize, ship_library

CENTRES = "_group int, _cell long, _centre array<double>"


def cells_in_reach(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and a matrix that tells which cells may hold a vector within ``reach`` of it."""
    home, _ = _nearest(vectors, centres)
    own, sizes = (np.einsum("ij,ij->i", m, m) for m in (vectors, centres))
    squares = own[:, None] + sizes - 2 * vectors @ centres.T
    between = np.sqrt(np.maximum(sizes[:, None] + sizes - 2 * centres @ centres.T, 0))
    past_home = squares - squares[np.arange(len(vectors)), home][:, None]
    # Far above the rounding error of the products, so that it can only add cells.
    rounding = 1e-6 * (1 + reach) * (own[:, None] + sizes.max() + 1)
    return home, past_home <= 2 * reach * between[home] + rounding


def _moves(home: np.ndarray, near: np.ndarray, guests: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, is home)``: each vector in its own cell and as a guest in nearby cells before it.

    As only the later of two cells sends guests, each pair of vectors meets once.  Rows
    marked in ``guests`` live in another group and visit every nearby cell.
    """
    everywhere = np.zeros(len(home), bool) if guests is None else guests
    cells = np.arange(near.shape[1])
    wanted = near & (everywhere[:, None] | (cells <= home[:, None]))
    wanted[np.arange(len(home)), home] = True
    row, cell = np.nonzero(wanted)
    return row, cell, (cell == home[row]) & ~everywhere[row]


def _choose_centres(rows: DataFrame, key: str, vector: str) -> tuple[np.ndarray, DataFrame]:
    """Vectors drawn by the hash of their key: centres of the groups, and of the cells of each group."""
    total = rows.count()
    groups, cells = tree_shape(total)
    cells = max(cells, 1)
    order = [F.xxhash64(F.lit("centre"), key), F.col(key)]
    tops = np.array([row[vector] for row in rows.orderBy(*order).limit(groups).select(vector).collect()], np.float64)
    if not len(tops):
        return tops, rows.sparkSession.createDataFrame([], CENTRES)
    shared = rows.sparkSession.sparkContext.broadcast(tops)

    def group_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _vectors(batch.column(1), shared.value.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(_nearest(vectors, shared.value)[0], pa.int32()), *batch.columns], ["_group", "_order", "_centre"])

    drawn = rows.where(F.pmod(F.xxhash64(F.lit("cell"), key), F.lit(max(1, total // (2 * groups * cells)))) == 0)
    drawn = drawn.select(order[0].alias("_order"), F.col(vector).cast("array<double>").alias("_centre"))
    drawn = drawn.mapInArrow(group_of, "_group int, _order long, _centre array<double>")
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_order"))
    drawn = drawn.withColumn("_rank", rank).where(F.col("_rank") <= cells)
    number = F.col("_group").cast("long") * (cells + 1)
    # A group's own centre is the centre of a cell too, so that every group has one.
    own = rows.sparkSession.createDataFrame([(g, g * (cells + 1), top.tolist()) for g, top in enumerate(tops)], CENTRES)
    return tops, materialize(own.unionByName(drawn.select("_group", (number + F.col("_rank")).alias("_cell"), "_centre")))


def neighbouring_cells(rows: DataFrame, key: str, vector: str, reach: float) -> DataFrame:
    """``(key, vector, _cell, _home)``: every row in its own cell, and as a guest where a row within ``reach`` may be.

    Any two rows within ``reach`` share exactly one cell in which at least one of them is
    at home.  Vectors must be finite and of one length.
    """
    ship_library(rows.sparkSession)
    rows = rows.select(key, vector)
    tops, centres = _choose_centres(rows, key, vector)
    shared = rows.sparkSession.sparkContext.broadcast(tops)
    grouped = T.StructType([*rows.schema.fields, T.StructField("_group", T.IntegerType()), T.StructField("_home", T.BooleanType())])
    placed = T.StructType([*rows.schema.fields, T.StructField("_cell", T.LongType()), T.StructField("_home", T.BooleanType())])
    grouped_arrow, placed_arrow = _arrow_schema(grouped), _arrow_schema(placed)

    def to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _vectors(batch.column(1), shared.value.shape[1])
            row, group, home = _moves(*cells_in_reach(vectors, shared.value, reach))
            moved = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*moved.columns, pa.array(group, pa.int32()), pa.array(home)], schema=grouped_arrow)

    def to_cells(part: pa.Table, known: pa.Table) -> pa.Table:
        if not part.num_rows:
            return placed_arrow.empty_table()
        known = known.sort_by("_cell")
        _, vectors = _vectors(part.column(vector), None)
        _, middles = _vectors(known.column("_centre"), vectors.shape[1])
        guests = ~part.column("_home").to_numpy()
        row, cell, home = _moves(*cells_in_reach(vectors, middles, reach), guests)
        moved = part.select([key, vector]).take(pa.array(row))
        return pa.table([*moved.columns, known.column("_cell").take(pa.array(cell)), pa.array(home)], schema=placed_arrow)

    moved = materialize(rows.mapInArrow(to_groups, grouped))
    sizes = moved.groupBy("_group").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("_parts"))
    sizes = F.broadcast(materialize(sizes))
    moved = moved.join(sizes, "_group").withColumn("_part", F.pmod(F.xxhash64(key), "_parts").cast("int")).drop("_parts")
    copies = centres.join(sizes, "_group").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return moved.groupBy("_group", "_part").cogroup(copies.groupBy("_group", "_part")).applyInArrow(to_cells, placed)
