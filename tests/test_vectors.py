import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlane.functions.vectors import l2_distance, to_vector, vector_norm, vector_to_text


def test_l2_distance_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).astype(np.float32).tolist(), rng.standard_normal(16).astype(np.float32).tolist()) for i in range(20)]
    rows.append((99, None, [1.0] * 16))
    df = spark.createDataFrame(rows, "id int, a array<float>, b array<float>")
    got = {r.id: r.d for r in df.select("id", l2_distance("a", "b").alias("d")).collect()}
    assert got[99] is None
    for i, a, b in rows[:-1]:
        diff = np.asarray(a, np.float64) - np.asarray(b, np.float64)
        assert got[i] == np.sqrt(np.cumsum(diff * diff)[-1])


def test_unequal_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<float>, b array<float>")
    with pytest.raises(Exception):
        df.select(l2_distance("a", "b")).collect()


def test_vector_text_round_trip(spark):
    values = [0.1, -1.5e-7, 3.4028235e38, 1.0 / 3.0]
    df = spark.createDataFrame([(values,)], "v array<float>")
    back = df.select(to_vector(vector_to_text("v"), 4).alias("w"), "v").collect()[0]
    assert back.w == back.v
    with pytest.raises(Exception):
        df.select(to_vector(vector_to_text("v"), 5)).collect()


def test_norm(spark):
    df = spark.createDataFrame([([3.0, 4.0],), (None,)], "v array<float>")
    assert [r.n for r in df.select(vector_norm("v").alias("n")).collect()] == [5.0, None]
