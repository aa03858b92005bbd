"""Similarity self-joins: every pair of rows whose vectors lie within a distance threshold.

Exact pairs come from short sketches of the vectors, which are never farther apart than
the vectors themselves.  Blocks of sketches are broadcast and compared with all others,
so no vector moves more than the pairs that it may be in, and only pairs of near sketches
have their vectors measured.  What a task holds doesn't grow with the number of rows.

Approximate pairs use random-hyperplane locality-sensitive hashing (Charikar,
2002): each row gets ``bands`` signatures of ``bits`` hyperplane signs, rows
sharing a signature meet in one task, and only pairs whose exact distance is
within the threshold are kept.  A pair at angle ``a`` shares one band with
probability ``(1 - a/pi) ** bits``, so close pairs are found with high
probability while far ones rarely meet.

Identical vectors are collapsed to one representative before either join, so
a vector copied across many rows costs one row in the join; its pairs are
expanded afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from vectorlane.functions.vectors import l2_distance
from vectorlane.operators.knn import DEFAULT_MAX_QUERY_ROWS, _arrow_schema, _vectors, is_finite, query_vectors, score_in_blocks, screen_error

#: Rows of a hash bucket that are compared in one task.
DEFAULT_BLOCK_ROWS = 4096

#: Numbers in a sketch. Vectors three times as far apart as the threshold rarely have near sketches.
SKETCH_LENGTH = 128
SKETCHES_AT_ONCE = 256


def _pairs_within(
    left_keys: list, left: np.ndarray, right_keys: list, right: np.ndarray, threshold: float, same_block: bool
) -> tuple[list, list, list]:
    """Pairs (left key, right key, exact distance) within ``threshold``."""
    out_a, out_b, out_d = [], [], []
    if len(left_keys) == 0 or len(right_keys) == 0:
        return out_a, out_b, out_d
    ll = np.einsum("ij,ij->i", left, left)
    rr = np.einsum("ij,ij->i", right, right)
    gamma = 2.0 * (left.shape[1] + 8) * 2.0**-52
    bound = threshold * threshold
    rmax = math.sqrt(float(rr.max()))
    for start in range(0, len(left_keys), 512):
        stop = min(start + 512, len(left_keys))
        approx = ll[start:stop, None] + rr[None, :] - 2.0 * (left[start:stop] @ right.T)
        err = gamma * (np.sqrt(ll[start:stop]) + rmax) ** 2
        rows, cols = np.nonzero(approx <= bound + 2.0 * err[:, None])
        for i, j in zip(rows.tolist(), cols.tolist()):
            li = start + i
            if same_block and j <= li:
                continue
            diff = left[li] - right[j]
            d = math.sqrt(float(np.cumsum(diff * diff)[-1]))
            if d <= threshold:
                a, b = left_keys[li], right_keys[j]
                if a == b:
                    continue
                if b < a:
                    a, b = b, a
                out_a.append(a)
                out_b.append(b)
                out_d.append(d)
    return out_a, out_b, out_d


_PAIR_SCHEMA = T.StructType(
    [T.StructField("key_a", T.StringType()), T.StructField("key_b", T.StringType()), T.StructField("dst", T.DoubleType())]
)


def _distinct_vectors(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, DataFrame]:
    """(one representative per distinct vector, member -> representative map)."""
    hashed = df.where(F.col(vector).isNotNull()).select(key, vector, F.xxhash64(vector).alias("_h"))
    reps = hashed.groupBy("_h", vector).agg(F.min(key).alias("_rep"))
    members = hashed.join(reps, ["_h", vector]).select(F.col(key).alias("_member"), "_rep")
    return reps.select(F.col("_rep").alias(key), vector), members


def _expand(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs between representatives expanded to their members, plus pairs among copies."""
    left = members.select(F.col("_rep").alias("key_a"), F.col("_member").alias("m_a"))
    right = members.select(F.col("_rep").alias("key_b"), F.col("_member").alias("m_b"))
    between = pairs.join(left, "key_a").join(right, "key_b").select(
        F.least("m_a", "m_b").alias("key_a"), F.greatest("m_a", "m_b").alias("key_b"), "dst"
    )
    copies = members.alias("x").join(members.alias("y"), F.col("x._rep") == F.col("y._rep")).where(
        F.col("x._member") < F.col("y._member")
    ).select(F.col("x._member").alias("key_a"), F.col("y._member").alias("key_b"), F.lit(0.0).alias("dst"))
    return between.unionByName(copies)


def sketches(vectors: np.ndarray) -> np.ndarray:
    """Projections onto a few fixed perpendicular directions: no two are farther apart than their vectors."""
    if vectors.shape[1] > SKETCH_LENGTH:
        directions, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((vectors.shape[1], SKETCH_LENGTH)))
        vectors = vectors @ directions
    with np.errstate(over="ignore"):
        return vectors.astype(np.float32)


def near_sketches(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sketches within ``threshold``, and of a few others about as near."""
    # Shortened by more than the rounding error of the products, so that no pair is lost.
    kept = 1 - 4 * screen_error(left.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        own, sizes = (kept * np.einsum("ij,ij->i", m, m) for m in (left, right))
        apart = left @ right.T
        apart *= -2
        apart += sizes
        # Vectors too long for single precision give NaN, which is no reason to leave them out.
        return np.nonzero(~(apart > (threshold**2 * (1 + 1e-6) - own)[:, None]))


def similar_pairs_exact(
    df: DataFrame, key: str, vector: str, threshold: float, block_rows: int = DEFAULT_MAX_QUERY_ROWS, collapse_copies: bool = True
) -> DataFrame:
    """All unordered pairs of rows (``key_a < key_b``) whose vectors are within ``threshold``.

    Sketches are broadcast ``block_rows`` at a time.  Vectors that are NULL or not
    finite are in no pair.
    """
    from vectorlane.session import materialize, ship_library

    spark = df.sparkSession
    ship_library(spark)
    df = df.where(is_finite(vector))
    if collapse_copies:
        reps, members = _distinct_vectors(df, key, vector)
    else:
        reps = df.select(key, vector)
    reps = materialize(reps)
    reach = float(threshold)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _vectors(batch.column(1), None)
            short = sketches(vectors)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(short) + 1) * short.shape[1], pa.int32()), pa.array(short.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["_qkey", "_qvec"])

    def scorer(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, asked = shared.value.column("_qkey").combine_chunks(), query_vectors(shared.value.column("_qvec"))
            for batch in batches:
                _, short = _vectors(batch.column(1), None, np.float32)
                for start in range(0, len(asked) if len(short) else 0, SKETCHES_AT_ONCE):
                    a, b = near_sketches(asked[start : start + SKETCHES_AT_ONCE], short, reach)
                    found = pa.RecordBatch.from_arrays([names.take(pa.array(a + start)), batch.column(0).take(pa.array(b))], ["key_a", "key_b"])
                    # Every pair is met from both sides.
                    yield found.filter(pc.less(found.column(0), found.column(1)))

        return run

    # Sketches are small, so Spark would put them into few partitions, but comparing them takes all cores.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    short = materialize(reps.mapInArrow(shorten, "_qkey string, _qvec array<float>").repartition(parts))
    near = score_in_blocks(short, short, scorer, T.StructType(_PAIR_SCHEMA.fields[:2]), max_query_rows=block_rows).distinct()
    left, right = (reps.select(F.col(key).alias(f"key_{side}"), F.col(vector).alias(f"_{side}")) for side in "ab")
    pairs = near.join(left, "key_a").join(right, "key_b").select("key_a", "key_b", l2_distance("_a", "_b").alias("dst")).where(F.col("dst") <= reach)
    if collapse_copies:
        pairs = _expand(pairs, members)
    return pairs


def similar_pairs_lsh(
    df: DataFrame, key: str, vector: str, threshold: float, bands: int = 12, bits: int | None = None, seed: int = 7,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Pairs within ``threshold`` found through random-hyperplane hashing; never a false pair.

    ``bands`` signatures of ``bits`` signs each; rows sharing any signature are
    compared exactly.  More bands raise recall, more bits shrink the buckets; by
    default there are about as many buckets in a band as rows.
    Only rows that share a bucket have their vectors shuffled.  The rows of a bucket
    with more than ``block_rows`` rows go through the exact join.  Vectors that are NULL or not finite are in no pair.
    """
    from vectorlane.session import materialize, ship_library

    spark = df.sparkSession
    ship_library(spark)
    reps, members = _distinct_vectors(df.where(is_finite(vector)), key, vector)
    reps = materialize(reps)
    bits = bits or max(1, reps.count().bit_length())
    first = reps.select(F.size(vector).alias("n")).limit(1).collect()
    if not first:
        return spark.createDataFrame([], _PAIR_SCHEMA)
    dim = int(first[0]["n"])
    planes = np.random.default_rng(seed).standard_normal((dim, bands * bits))
    shared = spark.sparkContext.broadcast(planes)
    sig_schema = T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("_band", T.IntegerType()), T.StructField("_sig", T.LongType())]
    )
    arrow_sig = _arrow_schema(sig_schema)
    weights = (1 << np.arange(bits, dtype=np.int64)).astype(np.int64)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for batch in batches:
            positions, X = _vectors(batch.column(vector), dim)
            if len(positions) == 0:
                continue
            keys = batch.column(key).take(pa.array(positions))
            bitsm = (X @ p) >= 0.0
            sig = (bitsm.reshape(len(positions), bands, bits).astype(np.int64) * weights).sum(axis=2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(keys.to_numpy(zero_copy_only=False), bands), pa.string()),
                    pa.array(np.tile(np.arange(bands, dtype=np.int32), len(positions)), pa.int32()),
                    pa.array(sig.reshape(-1), pa.int64()),
                ],
                schema=arrow_sig,
            )

    sigs = materialize(reps.mapInArrow(signatures, sig_schema))
    # Only rows that share a bucket with another row need their vectors moved.
    sizes = sigs.groupBy("_band", "_sig").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    shared_rows = sigs.join(sizes, ["_band", "_sig"])
    small = shared_rows.where(F.col("_n") <= block_rows).drop("_n")
    crowded = shared_rows.where(F.col("_n") > block_rows).select(key).distinct()
    bucketed = small.join(reps, key)
    arrow_out = _arrow_schema(_PAIR_SCHEMA)
    t = float(threshold)

    def score(part: pa.Table) -> pa.Table:
        if part.num_rows < 2:
            return arrow_out.empty_table()
        _, xv = _vectors(part.column(vector), dim)
        k = part.column(key).to_pylist()
        a, b, d = _pairs_within(k, xv, k, xv, t, True)
        return pa.table({"key_a": pa.array(a, pa.string()), "key_b": pa.array(b, pa.string()), "dst": pa.array(d, pa.float64())})

    pairs = bucketed.groupBy("_band", "_sig").applyInArrow(score, _PAIR_SCHEMA)
    # Buckets too crowded for one task are compared in blocks instead.
    crowded_rows = materialize(reps.join(crowded, key, "left_semi"))
    if crowded_rows.limit(1).count():
        pairs = pairs.unionByName(similar_pairs_exact(crowded_rows, key, vector, threshold, block_rows, collapse_copies=False))
    return _expand(pairs.dropDuplicates(["key_a", "key_b"]), members)
