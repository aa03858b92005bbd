"""Exact k-nearest-neighbour search by Euclidean distance.

The index (stored vectors) is large and is never shuffled or crossed with the
queries.  Each index partition computes, for every query, its own best ``k``
rows with NumPy (a BLAS screen followed by an exact recomputation of the
survivors), and a window over the query key merges those partial lists into
the final ranking.  Only ``k`` rows per query per partition cross the shuffle.

The queries are computed once, stored, and broadcast in blocks of bounded size;
each block takes one pass over the index and its result is stored before the
next block is sent.  A task keeps a running top ``k`` per query, so what it holds
does not grow with the rows it reads, and skips rows beyond the ``k``-th distance
found so far.

Ordering follows SQL: distance ascending with NULL distances last, then the index
key ascending.  A NULL vector has no distance, nor has one with a NaN or infinite
element or with a length beyond single precision.  Distances are summed left to right in
double precision, which makes them bit-identical to a SQL fold over the
elements.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

DEFAULT_MAX_QUERY_ROWS = 20_000
DEFAULT_MAX_QUERY_BYTES = 256 * 1024 * 1024
#: A search over many queries reads a stored index anew for each block, which costs little beside the scoring.
SEARCH_QUERY_BYTES = DEFAULT_MAX_QUERY_BYTES // 4
_QUERY_CHUNK = 256


def _vectors(column: pa.Array, dim: int | None, dtype=np.float64) -> tuple[np.ndarray, np.ndarray]:
    """Row positions of non-NULL vectors and the vectors as an (m, dim) matrix of ``dtype``."""
    if isinstance(column, pa.ChunkedArray):
        # Combining copies even a single chunk.
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    valid = np.asarray(column.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    positions = np.nonzero(valid)[0]
    if len(positions) == 0:
        return positions, np.zeros((0, dim or 0), dtype=dtype)
    present = column if column.null_count == 0 else column.filter(pa.array(valid))
    lengths = np.asarray(pc.list_value_length(present).to_numpy(zero_copy_only=False))
    width = int(lengths[0]) if dim is None else dim
    if np.any(lengths != width):
        bad = int(lengths[lengths != width][0])
        raise ValueError(f"vectors of different lengths: {bad} and {width}")
    flat = pc.list_flatten(present)
    if flat.null_count:
        raise ValueError("a vector holds a NULL element")
    matrix = np.asarray(flat.to_numpy(zero_copy_only=False), dtype=dtype).reshape(len(positions), width)
    return positions, matrix


def measurable(positions: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Only the vectors that have a distance; a single other one would spoil the error bound of its whole batch."""
    with np.errstate(over="ignore", invalid="ignore"):
        finite = np.isfinite(np.einsum("ij,ij->i", vectors, vectors))
    return (positions, vectors) if finite.all() else (positions[finite], vectors[finite])


def screen_error(dimensions: int) -> float:
    """Squared distances from single-precision products are off by at most this times ``(|q| + |x|)**2``."""
    return 2.0 * (dimensions + 8) * 2.0**-24


def is_finite(vector: str) -> Column:
    """Whether a vector is set and holds neither NaN nor infinity; the largest element of one with NaN is NaN."""
    return (F.array_max(vector) < float("inf")) & (F.array_min(vector) > float("-inf"))


def score_in_blocks(
    index: DataFrame, queries: DataFrame, scorer: Callable, schema: T.StructType,
    max_query_rows: int = DEFAULT_MAX_QUERY_ROWS, max_query_bytes: int = DEFAULT_MAX_QUERY_BYTES,
) -> DataFrame:
    """Run ``scorer(shared)`` over the batches of ``index``, once for each block of queries.

    ``queries`` has the columns ``_qkey`` and ``_qvec``; ``shared.value`` is a block
    of it as an Arrow table.
    """
    from vectorlane.session import materialize

    queries = materialize(queries)
    size = queries.agg(F.count("*").alias("rows"), F.sum(F.size("_qvec") * 8).alias("bytes")).first()
    blocks = max(1, math.ceil(size["rows"] / max_query_rows), math.ceil((size["bytes"] or 0) / max_query_bytes))
    # The vector takes part in the hash, so that queries of one key are spread as well.
    block = F.pmod(F.xxhash64("_qkey", "_qvec"), F.lit(blocks))
    partial = None
    for number in range(blocks):
        # In one chunk, so that tasks read the vectors in place instead of copying them.
        shared = index.sparkSession.sparkContext.broadcast(queries.where(block == number).toArrow().combine_chunks())
        found = index.mapInArrow(scorer(shared), schema)
        if blocks > 1:
            found = materialize(found)
            shared.unpersist()
        partial = found if partial is None else partial.unionByName(found)
    return partial


def query_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a block of queries in their stored precision, as a wider copy would double a task's memory."""
    return _vectors(column, None, np.float32 if pa.types.is_float32(column.type.value_type) else np.float64)[1]


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Squared lengths in double precision, without a wider copy of the vectors."""
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _sort_key(value):
    # SQL ascending order puts NULL keys first.
    return (0, "") if value is None else (1, value)


class _QuerySet:
    """The query side held by one task: keys, vectors, per-query k, spaces and exclusions."""

    def __init__(
        self, table: pa.Table, key: str, vector: str, k_col: str | None, k: int, exclude_same_key: bool,
        space: str | None = None,
    ):
        self.table = table
        self.keys = table.column(key).to_pylist()
        self.matrix = query_vectors(table.column(vector))
        if len(self.matrix) != table.num_rows:
            raise ValueError("query vectors must not be NULL")
        self.dim = self.matrix.shape[1] if table.num_rows else 0
        self.norm2 = squared_lengths(self.matrix)
        # The BLAS screen runs in single precision, which holds stored vectors exactly.
        self.matrix32 = self.matrix.astype(np.float32, copy=False)
        if k_col is None:
            self.k = np.full(table.num_rows, int(k), dtype=np.int64)
        else:
            self.k = np.asarray(table.column(k_col).to_numpy(zero_copy_only=False), dtype=np.int64)
        self.exclude_same_key = exclude_same_key
        self.groups: dict = {}
        if space is None:
            self.groups[None] = np.arange(table.num_rows)
        else:
            for i, g in enumerate(table.column(space).to_pylist()):
                self.groups.setdefault(g, []).append(i)
            self.groups = {g: np.asarray(v, dtype=np.int64) for g, v in self.groups.items()}


class _PartialTopK:
    """Best rows per query over the index batches of one task."""

    def __init__(self, queries: _QuerySet, key: str, space: str | None = None, keep_vector: bool = False):
        self.q = queries
        self.key = key
        self.space = space
        self.keep_vector = keep_vector
        self.parts: list[tuple[np.ndarray, np.ndarray, pa.Table]] = []
        self.held = 0
        self.most = 2 * int(np.maximum(queries.k, 0).sum()) + 1000
        # Distance of each query's k-th row so far.
        self.bound = np.full(len(queries.k), np.inf)

    def add(self, batch: pa.RecordBatch, vector: str) -> None:
        if batch.num_rows == 0 or len(self.q.keys) == 0:
            return
        if self.space is None:
            self._score(batch, vector, self.q.groups[None])
            return
        spaces = batch.column(self.space).to_pylist()
        for g in set(spaces):
            if g is None or g not in self.q.groups:
                continue
            mask = pa.array([s == g for s in spaces])
            self._score(batch.filter(mask), vector, self.q.groups[g])

    def _score(self, batch: pa.RecordBatch, vector: str, query_rows: np.ndarray) -> None:
        q = self.q
        keys = batch.column(self.key).to_pylist()
        positions, X = measurable(*_vectors(batch.column(vector), q.dim or None, np.float32))
        null_rows = sorted(set(range(batch.num_rows)) - set(positions.tolist()), key=lambda r: _sort_key(keys[r]))
        xx = np.einsum("ij,ij->i", X, X) if len(positions) else np.zeros(0, np.float32)
        xnorm = math.sqrt(float(xx.max())) if len(positions) else 0.0
        # The screen runs in single precision, and every row that could be among the k nearest is rescored exactly in double.
        gamma = screen_error(X.shape[1])
        pos_keys = [keys[p] for p in positions]
        rows_of_key: dict = {}
        if q.exclude_same_key:
            for place, key in enumerate(pos_keys):
                rows_of_key.setdefault(key, []).append(place)
        out_q, out_row, out_dst = [], [], []
        for start in range(0, len(query_rows), _QUERY_CHUNK):
            chunk = query_rows[start : start + _QUERY_CHUNK]
            err = gamma * (np.sqrt(q.norm2[chunk]) + xnorm) ** 2
            # A query's own squared length is the same for all rows, so it is left out on both sides.
            limit = self.bound[chunk] ** 2 - q.norm2[chunk] + 2.0 * err
            hits = np.zeros(len(chunk), np.int64)
            if len(positions):
                approx = q.matrix32[chunk] @ X.T
                approx *= -2.0
                approx += xx
                if q.exclude_same_key:
                    for pos, i in enumerate(chunk.tolist()):
                        approx[pos, rows_of_key.get(q.keys[i], [])] = np.nan
                hits = np.count_nonzero(approx <= limit[:, None].astype(np.float32), axis=1)
            wanting = np.isinf(self.bound[chunk]) if null_rows else False
            for pos in np.flatnonzero((q.k[chunk] > 0) & ((hits > 0) | wanting)).tolist():
                i = int(chunk[pos])
                kq = int(q.k[i])
                chosen: list[tuple[int, float]] = []
                if hits[pos]:
                    a = approx[pos]
                    cand = np.flatnonzero(a <= np.float32(limit[pos]))
                    take = min(kq, len(cand))
                    cand = cand[a[cand] <= np.partition(a[cand], take - 1)[take - 1] + 2.0 * err[pos]]
                    diff = X[cand].astype(np.float64) - q.matrix[i]
                    exact = np.sqrt(np.cumsum(diff * diff, axis=1)[:, -1])
                    order = sorted(range(len(cand)), key=lambda j: (exact[j], _sort_key(pos_keys[cand[j]])))[:take]
                    chosen = [(int(positions[cand[j]]), float(exact[j])) for j in order if exact[j] <= self.bound[i]]
                if len(chosen) < kq and null_rows and np.isinf(self.bound[i]):
                    for r in null_rows:
                        if len(chosen) >= kq:
                            break
                        if q.exclude_same_key and keys[r] == q.keys[i]:
                            continue
                        chosen.append((r, math.nan))
                elif len(chosen) == kq:
                    self.bound[i] = chosen[-1][1]
                for r, d in chosen:
                    out_q.append(i)
                    out_row.append(r)
                    out_dst.append(d)
        if out_q:
            rows = np.asarray(out_row, dtype=np.int64)
            # Keep only the columns the result needs; the vectors are large.
            kept = batch if self.keep_vector else batch.drop_columns([vector])
            picked = pa.Table.from_batches([kept.take(pa.array(rows))])
            self.parts.append((np.asarray(out_q, dtype=np.int64), np.asarray(out_dst, dtype=np.float64), picked))
            self.held += len(rows)
            if self.held > self.most:
                self._keep_best()

    def _keep_best(self) -> None:
        """Reduce the rows held to the best ``k`` of each query."""
        qi = np.concatenate([p[0] for p in self.parts])
        dst = np.concatenate([p[1] for p in self.parts])
        rows = pa.concat_tables([p[2] for p in self.parts])
        far, keys = np.isnan(dst), rows.column(self.key)
        # Rows without a distance come last and NULL keys first.
        sorting = {"query": qi, "far": far, "dst": np.where(far, 0.0, dst), "named": keys.is_valid(), "key": keys}
        order = pc.sort_indices(pa.table(sorting), [(name, "ascending") for name in sorting]).to_numpy()
        place = np.arange(len(order)) - np.searchsorted(qi[order], qi[order])
        keep, place = order[place < self.q.k[qi[order]]], place[place < self.q.k[qi[order]]]
        last = keep[(place == self.q.k[qi[keep]] - 1) & ~far[keep]]
        self.bound[qi[last]] = dst[last]
        self.parts = [(qi[keep], dst[keep], rows.take(pa.array(keep)))]
        self.held = len(keep)

    def result(self, out_schema: pa.Schema, qkey_name: str, qkey_source: str) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        self._keep_best()
        qi, dst, picked = self.parts[0]
        qpick = pa.array(qi)
        columns = {}
        for field in out_schema:
            if field.name == qkey_name:
                columns[field.name] = self.q.table.column(qkey_source).take(qpick)
            elif field.name == "_k":
                columns[field.name] = pa.array(self.q.k[qi], type=pa.int64())
            elif field.name == "dst":
                columns[field.name] = pa.array(dst, type=pa.float64(), mask=np.isnan(dst))
            else:
                columns[field.name] = picked.column(field.name)
        table = pa.table({name: col.cast(out_schema.field(name).type) for name, col in columns.items()})
        yield from table.to_batches()


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    index_key: str,
    index_vector: str,
    query_key: str,
    query_vector: str,
    index_columns: Sequence[str] = (),
    query_key_alias: str | None = None,
    k_column: str | None = None,
    keep_vector: bool = False,
    exclude_same_key: bool = False,
    skip_null_vectors: bool = False,
    space: str | None = None,
    max_query_rows: int = DEFAULT_MAX_QUERY_ROWS,
    max_query_bytes: int = SEARCH_QUERY_BYTES,
) -> DataFrame:
    """The ``k`` index rows nearest to each query vector, with their rank and distance.

    Returns ``query_key_alias`` (default ``query_key``), ``rank`` (1..k),
    ``index_key``, ``index_columns``, ``dst`` and, with ``keep_vector``, the
    stored vector.  ``k_column`` names a per-query limit on the query side
    (0 gives no rows).  A query with fewer candidates than ``k`` gets them all.
    With ``exclude_same_key`` an index row never answers the query of the same
    key.  Index vectors without a distance rank last unless ``skip_null_vectors``
    drops them, and queries without one get no answer.

    With ``space``, a column present on both sides, a query is scored only
    against index rows of the same space, so one pass over several stacked
    indexes answers every query against its own index; results are ranked
    per query and space, and the space column is returned.
    """
    from vectorlane.session import ship_library

    ship_library(index.sparkSession)
    qname = query_key_alias or query_key
    extra = [c for c in index_columns if c not in (index_key, index_vector)]
    idx_cols = [index_key, *extra] + ([space] if space else []) + [index_vector]
    idx = index.select(*idx_cols)
    if skip_null_vectors:
        idx = idx.where(F.col(index_vector).isNotNull())
    q_cols = [F.col(query_key).alias("_qkey"), F.col(query_vector).alias("_qvec")]
    if k_column is not None:
        q_cols.append(F.coalesce(F.col(k_column).cast("bigint"), F.lit(int(k))).alias("_qk"))
    if space:
        q_cols.append(F.col(space))
    qdf = queries.select(*q_cols).where(is_finite("_qvec") | (F.size("_qvec") == 0))

    qkey_type = qdf.schema["_qkey"].dataType
    out_fields = [T.StructField(qname, qkey_type), T.StructField("_k", T.LongType())]
    out_fields += [idx.schema[c] for c in [index_key, *extra] + ([space] if space else [])]
    out_fields.append(T.StructField("dst", T.DoubleType()))
    if keep_vector:
        out_fields.append(idx.schema[index_vector])
    out_schema = T.StructType(out_fields)
    arrow_out = _arrow_schema(out_schema)
    k_col = "_qk" if k_column is not None else None

    def scorer(shared):
        def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            qs = _QuerySet(shared.value, "_qkey", "_qvec", k_col, k, exclude_same_key, space)
            acc = _PartialTopK(qs, index_key, space, keep_vector)
            for b in batches:
                acc.add(b, index_vector)
            yield from acc.result(arrow_out, qname, "_qkey")

        return score_partition

    partial = score_in_blocks(idx, qdf, scorer, out_schema, max_query_rows, max_query_bytes)
    if skip_null_vectors:
        partial = partial.where(F.col("dst").isNotNull())

    order = Window.partitionBy(qname, *([space] if space else [])).orderBy(F.asc_nulls_last("dst"), F.asc(index_key))
    ranked = partial.withColumn("rank", F.row_number().over(order))
    if k_column is None:
        ranked = ranked.where(F.col("rank") <= int(k))
    else:
        ranked = ranked.where(F.col("rank") <= F.col("_k"))
    cols = [qname, *([space] if space else []), "rank", index_key, *extra, "dst"] + ([index_vector] if keep_vector else [])
    return ranked.select(*cols)
