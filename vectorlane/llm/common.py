"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vectorlane.session import fresh_dir, ship_library

#: Largest table that is ever sent whole to every executor.
BROADCAST_BYTES = 32 << 20

#: Most rows of the bit table that :func:`mark_members` sends to every executor, 64 bits each.
BIT_ROWS = 1 << 20

#: Leading bits of a hash that choose its place in the table of :func:`hash_bits`.
HASH_BITS = 27

#: Text handed to a Python worker at once, so that long documents do not pile up in one batch.
ARROW_BATCH_BYTES = 16 << 20

#: Splits text at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


_RECORDS: list[list[str]] = []


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that runs meanwhile as soon as it ends.

    Otherwise they stay until the driver's garbage collector finds them, and a job of
    many steps keeps the files of all of them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a result is read more than once or where a lost executor should
    not repeat the work before it.
    """
    path = fresh_dir(df.sparkSession, label)
    if _RECORDS:
        _RECORDS[-1].append(path)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_stages(folders: list[str]) -> Iterator[None]:
    """Add the folders that :func:`stage` makes meanwhile to ``folders``, for :func:`drop_stages`."""
    _RECORDS.append(folders)
    try:
        yield
    finally:
        _RECORDS.pop()


def drop_stages(spark: SparkSession, folders: list[str]) -> None:
    """Delete staged tables that nothing reads any more, and empty the list."""
    jvm = spark.sparkContext._jvm
    while folders:
        path = jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def wrapped(df: DataFrame, **added: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``doc``, so that no name clashes with the added ones."""
    return df.select(F.struct("*").alias("doc"), *[column.alias(name) for name, column in added.items()])


def mark_members(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Add ``may_be_member``: false only if the staged table ``members`` doesn't hold the row's ``key``.

    A bit for each key's hash goes to every executor, in a table of bounded size.
    Where few rows have a partner, this spares a join from shuffling the others.
    """
    rows = min(BIT_ROWS, 1 << (members.count() // 4).bit_length())
    digest = F.xxhash64(key)
    place = digest.bitwiseAND(F.lit(rows - 1))
    bit = F.shiftrightunsigned(digest, 58).cast("int")
    one = F.lit(1).cast("long")
    bits = members.select(place.alias("_place"), F.call_function("shiftleft", one, bit).alias("_bit")).groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    joined = wrapped(df, _place=place, _bit=bit).join(F.broadcast(bits), "_place", "left")
    found = F.call_function("shiftrightunsigned", F.col("_bits"), F.col("_bit")).bitwiseAND(one) == 1
    return joined.select("doc.*", F.coalesce(found, F.lit(False)).alias("may_be_member"))


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """A bit table of the one-column table ``hashes``, for :func:`may_hold`.

    It has one size, 16 MB, however long the table is.
    """
    slot = hashes.toDF("hash").select(F.shiftrightunsigned("hash", 64 - HASH_BITS).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (HASH_BITS - 6), np.int64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that the table behind ``bits`` doesn't hold."""
    slot = hashes >> np.uint64(64 - HASH_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def python_ready(df: DataFrame) -> DataFrame:
    """Prepare the session of ``df`` for Python functions of this package on the executors."""
    spark = df.sparkSession
    ship_library(spark)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))
    return df


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a staged table for broadcasting if its counted rows fit the bound; otherwise leave the choice to Spark."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words between ASCII white space; no words for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
