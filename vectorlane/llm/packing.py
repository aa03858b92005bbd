"""Best-fit packing of documents into training sequences of one fixed length.

A document becomes its token ids and an end mark.  Only documents longer than a
sequence are cut: into whole sequences, with what is left over in the first
piece.  The pieces then stream through an online best-fit packer with a fixed
number of open sequences.  A piece goes where it leaves the least space; the bits
of one integer say which amounts of free space are open, so finding the place
takes one shift.  If a piece fits nowhere and no more sequences may be open, the
fullest one closes.

Tasks pack for themselves, and a sequence never spans two tasks.  Pieces are dealt
to them in runs of nearly as many pieces as there are open sequences, each run with
its longest pieces first, so that every run is packed almost as tightly as if all
its sequences stayed open.

NULL and empty texts have only the end mark.  Rows are packed one by one, so
repeated rows and missing keys need no care.  An empty table gives an empty
result.  Input columns named like an added column are replaced.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vectorlane.llm.bpe import encode, read_ranks
from vectorlane.llm.common import python_ready, read_table, stage

#: Tokens of a sequence.
CAPACITY = 1024

#: Sequences that a task fills at the same time, and pieces of a run on average.
OPEN_SEQUENCES, RUN_PIECES = 2048, 1900

#: Runs packed by one task; each task leaves its last sequences partly empty.
RUNS_PER_TASK = 25


class OpenSequences:
    """Sequences that still have space, by how much they have."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces, self.holders = 0, defaultdict(list)
        self.open = self.started = 0

    def take(self, space: int) -> int:
        """Remove one sequence with exactly this space."""
        holders = self.holders[space]
        sequence = holders.pop()
        if not holders:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and where in it the piece begins."""
        if not 0 <= length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {self.capacity}")
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(space)
        else:
            if self.open == self.most:
                self.take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        if space > length:
            self.holders[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; ``length`` must be at most ``capacity``."""
    python_ready(pieces)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage(pieces.select(*[F.col(f"`{c}`") for c in own], F.monotonically_increasing_id().alias("_row")), "pieces")
    runs = -(-rows.count() // RUN_PIECES) or 1
    dealt = (
        rows.withColumn("_run", F.pmod(F.xxhash64("_row"), F.lit(runs)))
        .repartition(-(-runs // RUNS_PER_TASK), "_run")
        .sortWithinPartitions("_run", F.desc(length), "_row")
        .drop("_run", "_row")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task numbers its sequences from its own start on.
        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, OPEN_SEQUENCES)
        for batch in batches:
            places = np.array([sequences.place(n or 0) for n in batch.column(length).to_pylist()], np.int64).reshape(-1, 2)
            added = [pa.array(places[:, 0] + first), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "sequence_id", "offset"])

    added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
    return dealt.mapInArrow(run, T.StructType([*dealt.schema.fields, *added]))


def cut(encoded: DataFrame, end: int, capacity: int = CAPACITY, ids: str = "ids") -> DataFrame:
    """One row per piece: ``piece`` and ``start`` count pieces and tokens of the document before it; ``ids`` ends in ``end`` once a document."""
    others = [F.col(f"`{c}`") for c in encoded.columns if c not in (ids, "piece", "start", "length")]
    marked = encoded.select(*others, F.concat(F.col(ids), F.array(F.lit(end))).alias("_ids"))
    last = F.floor((F.size("_ids") - 1) / capacity).cast("int")
    first_length = F.size("_ids") - capacity * last

    def piece(number):
        start = F.when(number == 0, 0).otherwise(first_length + capacity * (number - 1))
        length = F.when(number == 0, first_length).otherwise(capacity)
        return F.struct(
            number.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
            F.slice("_ids", start + 1, length).alias(ids),
        )

    return marked.select(*others, F.inline(F.transform(F.sequence(F.lit(0), last), piece)))


@F.pandas_udf(T.LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    return ids.map(lambda values: zlib.crc32(np.asarray(values, "<u4").tobytes()))


def pack_sequences(docs: DataFrame, ranks: bytes, end: int, capacity: int = CAPACITY) -> DataFrame:
    """The documents' pieces, token ids included, with their places in training sequences."""
    return pack(cut(encode(docs, ranks), end, capacity), capacity=capacity)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end: int = 2) -> DataFrame:
    """Where every piece of every document goes, with a checksum in place of its token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = cut(encode(docs, read_ranks(tokenizer_dir, "byte_bpe_50k.tiktoken")), end)
    return pack(pieces.select("doc_id", "piece", "start", "length", ids_checksum("ids").alias("ids_crc32")))
