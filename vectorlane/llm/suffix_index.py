"""Removal of repeated byte strings with a logarithmic family of sparse suffix arrays.

Each byte of a document goes if a string of ``LENGTH`` bytes covers it that also
starts in a document with a smaller id.

A full suffix array needs many times the text's size.  So of every string of
``LENGTH`` bytes only one suffix is indexed: the one with the smallest hash of
its first ``HEAD`` bytes.  Equal strings choose equal suffixes, so no match is
lost.  Suffixes are ordered by a hash, which brings equal beginnings together.

New documents arrive in batches.  A batch gets an array of its own and is merged
with each level of the index in one ordered pass, which finds the beginnings
that more than one document has.  Levels of similar size are merged before the
next batch, so there are only about as many levels as the logarithm of the number
of batches, and each entry is rewritten as rarely.

The strings that share one indexed suffix lie next to each other and form a run.
A run that an earlier document has just the same goes as a whole.  Only the first
document with a run compares its single strings, and only where other runs have
the same beginning, which happens at the edges of a match.  Copies of a whole
text are found by hash before any of this.

NULL texts are empty.  Documents without an id come after all others.  Rows that
share id and text are one document.  Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vectorlane.llm.common import drop_stages, hash_bits, may_hold, python_ready, read_table, recorded_stages, stage
from vectorlane.llm.shingles import BLOCK, distinct, mixed

#: Bytes of a string that counts as repeated, and of a suffix's indexed beginning (a power of two).
LENGTH, HEAD = 50, 32

#: Batches in which a whole table is added to an empty index.
BATCHES = 2

#: Beginnings that one task sorts at once, roughly.
BUCKET_HEADS = 1 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = mixed(mixed(np.arange(1, 257, dtype=np.uint64)))


def heads_and_strings(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each string of ``LENGTH`` bytes, the hash of its indexed suffix's beginning and its own hash, block by block."""
    for start in range(0, len(text) - LENGTH + 1, BLOCK):
        grams = _BYTES[np.frombuffer(text[start : start + BLOCK + LENGTH - 1], np.uint8)]
        step = 1
        while step < HEAD:
            grams = mixed(grams[:-step] * _STEP + grams[step:])
            step *= 2
        least, held, window = grams, 1, LENGTH - HEAD + 1
        while held < window:
            step = min(held, window - held)
            least = np.minimum(least[:-step], least[step:])
            held += step
        # Least values are small ones; mixed again they spread evenly over buckets and bits.
        yield start, mixed(least), mixed(grams[: len(least)] * _STEP + grams[LENGTH - HEAD :])


def at_most_twice(heads: np.ndarray) -> np.ndarray:
    """``heads`` in order; those that stand there more than twice are kept twice."""
    heads = np.sort(heads)
    return heads[np.append(np.ones(min(2, len(heads)), bool), heads[2:] != heads[:-2])]


def head_rows(depth: int):
    """A function that lists the beginnings of all indexed suffixes of (id, mark, text) rows.

    It gives ``(bucket, heads)``: the leading ``depth`` bits and all beginnings that have
    them, in order.  One that several documents have stands there twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << depth, dtype=np.uint64) << np.uint64(64 - depth)
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(2):
                parts = [distinct(least) for _, least, _ in heads_and_strings(text.as_py())]
                found.append(distinct(np.concatenate(parts)))
            parts = np.split(heads := at_most_twice(np.concatenate(found)), np.searchsorted(heads, edges))
            held = [(bucket, part.tobytes()) for bucket, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in held], pa.int32()), pa.array([h for _, h in held], pa.binary())], ["bucket", "heads"])

    return run


def merged(group: pa.Table) -> np.ndarray:
    return at_most_twice(np.concatenate([np.frombuffer(heads.as_py(), np.uint64) for heads in group["heads"]]))


def merge_bucket(group: pa.Table) -> pa.Table:
    """All rows of one bucket as one."""
    return pa.table({"bucket": group["bucket"][:1], "heads": pa.array([merged(group).tobytes()], pa.binary())})


def repeated_heads(group: pa.Table) -> pa.Table:
    """``(head)`` for the beginnings in one bucket that more than one document has."""
    heads = merged(group)
    return pa.table({"head": heads[1:][heads[1:] == heads[:-1]].view(np.int64)})


def run_batches(shared: Broadcast):
    """A function that finds the runs of (id, mark, text) rows: neighbouring strings with one indexed suffix.

    It gives ``(id, mark, head, run, begin, until)``, where ``run`` is a hash of all the
    strings.  Beginnings without a bit in ``shared`` occur in one document only and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            found = [np.empty((5, 0), np.int64)]
            for row, text in enumerate(batch.column(2)):
                for start, least, strings in heads_and_strings(text.as_py()):
                    begins = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
                    known = np.flatnonzero(may_hold(bits, least[begins]))
                    if len(known):
                        hashes = np.add.reduceat(strings, begins)[known].view(np.int64)
                        untils = np.append(begins[1:], len(least))[known]
                        begins = begins[known]
                        found.append(np.stack([np.full(len(known), row), least[begins].view(np.int64), hashes, begins + start, untils + start]))
            rows, *columns = np.concatenate(found, axis=1)
            ids, marks = (batch.column(i).to_numpy()[rows] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, marks, *columns)], ["id", "mark", "head", "run", "begin", "until"])

    return run


def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, mark, head, string, begin)`` for the strings of (id, mark, text, runs) rows that begin inside the runs."""
    for batch in batches:
        found = [np.empty((4, 0), np.int64)]
        for row, (text, runs) in enumerate(zip(batch.column(2), batch.column(3))):
            text, edges = text.as_py(), runs.values
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, edges.field("begin").to_numpy(), 1)
            np.add.at(change, edges.field("until").to_numpy(), -1)
            wanted = np.cumsum(change) > 0
            for start, least, strings in heads_and_strings(text):
                begins = np.flatnonzero(wanted[start : start + len(strings)])
                found.append(np.stack([np.full(len(begins), row), least[begins].view(np.int64), strings[begins].view(np.int64), begins + start]))
        rows, *columns = np.concatenate(found, axis=1)
        ids, marks = (batch.column(i).to_numpy()[rows] for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, marks, *columns)], ["id", "mark", "head", "string", "begin"])


class SuffixIndex:
    """Levels of suffix arrays; each is a table of beginnings in order, packed by bucket."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def merge_levels(self) -> None:
        """Merge the newest levels as long as the older one isn't clearly larger."""
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            (_, old), (_, new) = self.levels.pop(-2), self.levels.pop()
            self.push(old.unionByName(new))

    def push(self, heads: DataFrame) -> None:
        level = stage(heads.groupBy("bucket").applyInArrow(merge_bucket, "bucket int, heads binary"), "suffix-level")
        self.levels.append((level.agg(F.sum(F.octet_length("heads"))).first()[0] or 0, level))

    def add(self, heads: DataFrame) -> DataFrame:
        """Index a batch's suffixes and return the beginnings that several documents so far have."""
        self.merge_levels()
        self.push(heads)
        together = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        return together.groupBy("bucket").applyInArrow(repeated_heads, "head long")


def shared_heads(rows: DataFrame) -> DataFrame:
    """The indexed beginnings that more than one row has; rows enter the index in ``BATCHES`` batches by id."""
    parts = [i / BATCHES for i in range(1, BATCHES)] or [1.0]
    found = rows.agg(F.percentile_approx("id", parts, 1000).alias("cuts"), F.sum(F.octet_length("text")).alias("size")).first()
    cuts = sorted(set(found["cuts"] or []))
    batch = sum(((F.col("id") > cut).cast("int") for cut in cuts), F.lit(0))
    # About every tenth string has an indexed suffix of its own.
    depth = max(1, ((found["size"] or 0) // (10 * BUCKET_HEADS)).bit_length())
    index = SuffixIndex()
    for number in range(len(cuts) + 1):
        shared = index.add(rows.where(batch == number).mapInArrow(head_rows(depth), "bucket int, heads binary"))
    return shared


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, mark, spans)``: byte ranges, which may overlap, that an earlier document has too; ``mark`` is the XXH64 of the text."""
    python_ready(docs)
    folders: list[str] = []
    with recorded_stages(folders):
        found = find_repeats(docs, key, text)
    spans = stage(found, "repeated-bytes")
    drop_stages(docs.sparkSession, folders)
    return spans


def find_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of :func:`repeated_bytes`, still to be computed from staged tables."""
    rows = docs.where(F.octet_length(text) >= LENGTH).select(
        F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text")
    )
    same_text = ["mark", "second_mark", "size"]
    texts = rows.select("id", "mark", F.xxhash64(F.lit(1), "text").alias("second_mark"), F.octet_length("text").cast("long").alias("size"))
    firsts = texts.groupBy(*same_text).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    copies = stage(texts.join(firsts, same_text).where("id > first").select("id", "mark", "size").distinct(), "copies")
    rows = rows.join(copies, ["id", "mark"], "left_anti")

    levels: list[str] = []
    with recorded_stages(levels):
        bits = docs.sparkSession.sparkContext.broadcast(hash_bits(shared_heads(rows)))
    drop_stages(docs.sparkSession, levels)
    runs = rows.mapInArrow(run_batches(bits), "id long, mark long, head long, run long, begin long, until long")
    # One shuffle brings equal beginnings together; both windows use its order.
    runs = runs.repartition("head").sortWithinPartitions("head", "run")
    same_run, same_head = Window.partitionBy("head", "run"), Window.partitionBy("head")
    runs = runs.withColumn("first", F.min("id").over(same_run)).withColumn("several", F.min("run").over(same_head) < F.max("run").over(same_head))
    runs = stage(runs.where("id > first OR several").select("id", "mark", "begin", "until", (F.col("id") > F.col("first")).alias("again")), "shared-runs")
    bits.destroy()
    again = runs.where("again")

    edges = runs.where("NOT again").groupBy("id", "mark").agg(F.collect_list(F.struct("begin", "until")).alias("runs"))
    open_texts = rows.join(edges, ["id", "mark"]).select("id", "mark", "text", "runs")
    strings = open_texts.mapInArrow(string_rows, "id long, mark long, head long, string long, begin long")
    # Two hashes together: one alone would agree by chance somewhere in a very large corpus.
    later = strings.withColumn("first", F.min("id").over(Window.partitionBy("head", "string"))).where("id > first")
    later = stage(later.select("id", "mark", "begin"), "edge-strings")

    spans = (
        copies.select("id", "mark", F.lit(0).cast("long").alias("begin"), F.col("size").alias("until"))
        .unionByName(again.select("id", "mark", "begin", (F.col("until") + LENGTH - 1).alias("until")))
        .unionByName(later.select("id", "mark", "begin", (F.col("begin") + LENGTH).alias("until")))
    )
    return spans.groupBy("id", "mark").agg(F.collect_set(F.struct("begin", "until")).alias("spans"))


def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of (id, text, spans) rows where they touch and take them out of the text."""
    pairs = pa.list_(pa.struct([("begin", pa.int64()), ("until", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            text, merged = text.as_py(), []
            if found.is_valid:
                begins, untils = (found.values.field(name).to_numpy() for name in ("begin", "until"))
                order = np.argsort(begins)
                begins, untils = begins[order], np.maximum.accumulate(untils[order])
                fresh = np.append(0, np.flatnonzero(begins[1:] > untils[:-1]) + 1)
                merged = list(zip(begins[fresh].tolist(), untils[np.append(fresh[1:], len(begins)) - 1].tolist()))
            stays = zip([0, *(until for _, until in merged)], [*(begin for begin, _ in merged), len(text)])
            kept.append(b"".join(text[a:b] for a, b in stays))
            spans.append([{"begin": a, "until": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pairs)], ["id", "n_bytes", "kept", "spans"])


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, kept, spans)`` for every row: the bytes that stay and the ranges taken out."""
    repeats = repeated_bytes(docs, key, text).withColumnRenamed("id", "_id")
    whole = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"), F.xxhash64(text).alias("mark"))
    found = whole.withColumn("_id", F.coalesce("id", F.lit(2**63 - 1))).join(repeats, ["_id", "mark"], "left")
    return found.select("id", "text", "spans").mapInArrow(
        cut_rows, "id long, n_bytes long, kept binary, spans array<struct<begin:bigint,until:bigint>>"
    )


def report_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes repeat an earlier one and a digest of the rest."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["until"] - s["begin"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
