"""Removal of repeated passages by sliding sentence spans.

Every run of several consecutive sentences is hashed: the shortest run of at
least ``SENTENCES`` sentences and ``WORDS`` words from each sentence on, and the
shortest one up to each sentence.  Runs are counted over all documents.  The
first occurrence, by document id and place, stays; sentences in any later one
are removed.  Unlike single lines or sentences, such runs hardly ever agree by
chance, so ordinary prose is left alone.

A sentence ends at a full stop, question or exclamation mark before white space,
or at a line break.  Longer ones count as several sentences of at most
``LONGEST`` words.  Where they are cut depends on the words around the cut only,
so a passage is cut alike wherever it stands: any 51 words in a row that two
texts share hold a whole run, even if they begin and end inside a sentence.  Of
such a passage up to 15 words may stay at either end.  White space between words
does not matter.

NULL and empty texts stay as they are.  Rows that share id and text are one
document and stay alike; rows without an id come after all others.  An input
column named like one of the added columns is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.llm.common import BROADCAST_BYTES, python_ready, read_table, stage, wrapped
from vectorlane.llm.shingles import distinct, hashed_words, mixed

#: Least sentences and words of a run.
SENTENCES, WORDS = 3, 20

#: Most words of a sentence before it is cut; 8 is the largest number by which 51 shared words always hold a run.
LONGEST = 8

#: Bits of the filter for repeated runs, as a power of two: 16 MB at any size of the table.
BITS = 27

_STEPS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F))
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True

RUNS = "id long, mark long, hash_a long, hash_b long, begin int, until int"


def sentence_starts(text: bytes, begins: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of the words that start a sentence."""
    data = np.frombuffer(text, np.uint8)
    lines = np.flatnonzero(data == 10)
    broken = np.searchsorted(lines, ends[:-1]) != np.searchsorted(lines, begins[1:])
    fresh = np.flatnonzero(np.concatenate(([True], broken | _STOPS[data[ends[:-1] - 1]])))
    if len(words) < LONGEST:
        return fresh
    # A cut is the smallest word hash of any LONGEST neighbouring words; real starts are smaller than all others.
    rank = mixed(words) | np.uint64(1)
    rank[fresh] = 0
    windows = len(rank) - LONGEST + 1
    least = reduce(np.minimum, (rank[i : i + windows] for i in range(LONGEST)))
    around = np.pad(least, LONGEST - 1)
    return np.flatnonzero(reduce(np.maximum, (around[i : i + len(rank)] for i in range(LONGEST))) == rank)


def run_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray, step: np.uint64) -> np.ndarray:
    """A 64-bit hash of the words ``first`` up to ``last`` for each run, from sums over all words before."""
    powers = np.cumprod(np.full(len(words), step, np.uint64))
    back = np.cumprod(np.full(len(words), pow(int(step), -1, 2**64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
    return mixed((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))


def sentence_runs(text: bytes) -> tuple[np.ndarray, ...] | None:
    """Two hashes, first byte and end of every run; a run ends where the next word begins."""
    begins, ends, words = hashed_words(text)
    if not len(words):
        return None
    edges = np.append(sentence_starts(text, begins, ends, words), len(words))
    place = np.arange(len(edges))
    onward = np.maximum(place + SENTENCES, np.searchsorted(edges, edges + WORDS))
    back = np.minimum(place - SENTENCES, np.searchsorted(edges, edges - WORDS, "right") - 1)
    # Both kinds as one number each, so that a run that is the shortest both ways counts once.
    pairs = np.concatenate(((place * len(edges) + onward)[onward < len(edges)], (back * len(edges) + place)[back >= 0]))
    first, last = (edges[i] for i in np.divmod(distinct(pairs), len(edges)))
    until = np.append(begins, len(text))[last]
    return run_hashes(words, first, last, _STEPS[0]), run_hashes(mixed(words), first, last, _STEPS[1]), begins[first], until


def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first hash of every run of (text) rows."""
    for batch in batches:
        found = [runs[0] for runs in map(sentence_runs, batch.column(0).to_pylist()) if runs is not None]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["hash_a"])


def run_batches(seen: Broadcast):
    """A function that finds the runs of (id, mark, text) rows whose first hash has its bit set in ``seen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen.value
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                runs = sentence_runs(text.as_py())
                if runs is None:
                    continue
                slot = runs[0] >> np.uint64(64 - BITS)
                known = np.flatnonzero(bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                if len(known):
                    rows.append(np.full(len(known), row))
                    found.append([column[known] for column in runs])
            if not found:
                continue
            at = np.concatenate(rows)
            hash_a, hash_b, begin, until = (np.concatenate(column) for column in zip(*found))
            columns = [ids[at], marks[at], hash_a.view(np.int64), hash_b.view(np.int64), begin.astype(np.int32), until.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "mark", "hash_a", "hash_b", "begin", "until"])

    return run


def repeated_bits(texts: DataFrame) -> np.ndarray:
    """A bit for the first ``BITS`` bits of each hash that several runs have.

    Nearly all runs occur once, and this keeps them from being stored and
    compared.  Single runs that share a bit with a repeated one pass as well and
    are told apart later, so the size of the filter does not change the result.
    """
    often = texts.mapInArrow(hash_batches, "hash_a long").groupBy("hash_a").count().where("count > 1")
    slot = often.select(F.shiftrightunsigned("hash_a", 64 - BITS).alias("slot"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.int64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, mark, spans)``: byte ranges of each document that repeat an earlier passage.

    ``mark`` is the XXH64 of the text; rows without an id have the largest one.
    """
    python_ready(docs)
    last = F.lit(2**63 - 1)
    rows = docs.where(F.col(text) != "").select(
        F.coalesce(F.col(key).cast("long"), last).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text")
    )
    seen = docs.sparkSession.sparkContext.broadcast(repeated_bits(rows.select("text")))
    runs = stage(rows.mapInArrow(run_batches(seen), RUNS), "sentence-runs")
    seen.destroy()
    place = F.struct("id", "mark", "begin")
    firsts = runs.groupBy("hash_a", "hash_b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = runs.join(firsts.drop("last"), ["hash_a", "hash_b"]).where(place != F.col("first"))
    found = later.groupBy("id", "mark").agg(F.sort_array(F.collect_set(F.struct("begin", "until"))).alias("runs"))
    # Runs are sorted by begin and by end alike: a range begins and ends where two neighbours do not touch.
    begins = F.filter("runs", lambda run, i: (i == 0) | (run["begin"] > F.get("runs", i - 1)["until"]))
    ends = F.filter("runs", lambda run, i: (i == F.size("runs") - 1) | (run["until"] < F.get("runs", i + 1)["begin"]))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(a["begin"].alias("begin"), b["until"].alias("until")))
    return found.select("id", "mark", spans.alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated passages, and in ``removed_spans`` the byte ranges taken out of each text."""
    spans = stage(repeated_spans(docs, key, text), "repeated-spans")
    whole = F.col("doc")[text]
    data = whole.cast("binary")
    # What stays lies between one range's end and the next one's begin.
    before = lambda i: F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["until"])
    after = lambda i: F.coalesce(F.get("_spans", i)["begin"], F.octet_length(whole))
    between = F.transform(
        F.sequence(F.lit(0), F.size("_spans")),
        lambda i: F.when(after(i) > before(i), F.substring(data, before(i) + 1, after(i) - before(i)).cast("string")).otherwise(""),
    )
    marked = wrapped(docs, _id=F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)), _mark=F.xxhash64(text))
    found = spans.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.col("spans").alias("_spans"))
    size = spans.agg(F.sum(100 + 24 * F.size("spans"))).first()[0] or 0
    joined = marked.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, ["_id", "_mark"], "left")
    cut = F.when(F.col("_spans").isNull(), whole).otherwise(F.array_join(between, ""))
    none = F.array().cast("array<struct<begin:int,until:int>>")
    columns = [(cut if c == text else F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_spans"]
    return joined.select(*columns, F.coalesce("_spans", none).alias("removed_spans"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "removed_spans", (F.size("removed_spans") > 0).alias("repeats"))
