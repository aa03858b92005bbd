"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap.  Each chunk is pre-tokenised on its
own, in parallel, and neighbours are stitched where both see a pre-token end at
the same place.  A chunk may start inside a pre-token, but no pre-token runs on
from a visible character into white space, so at the latest after the first
word both agree for good.  If an overlap holds no such place, the two chunks
are encoded as one piece.  The pieces between the stitches are then encoded,
again in parallel, and their ids put together in order.

Decoding looks up the bytes of every id and concatenates them; it gives back
the text byte for byte, also where an id ends inside a character.

NULL and empty texts give no ids.  Rows are encoded one by one, so repeated rows
and missing keys need no care.  The text column is consumed; other columns are
kept, and one that is named ``ids`` is replaced.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from vectorlane.llm.common import python_ready, read_table

#: How the tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk, and by how many it runs into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10

PIECE = regex.compile(PATTERN)
WORD_END = regex.compile(r"\S(?=\s)")


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> dict[bytes, int]:
    """Byte strings and their ids, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary(ranks), special_tokens={})


@lru_cache(maxsize=2)
def byte_table(ranks: bytes) -> pa.Array:
    """The bytes of every id, at the place of the id."""
    table = [b""] * (max(vocabulary(ranks).values()) + 1)
    for token, rank in vocabulary(ranks).items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def replaced(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch without ``column`` and with ``values`` at the end."""
    kept = [n for n in batch.schema.names if n != column]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])


def encode_column(df: DataFrame, ranks: bytes, text: str) -> DataFrame:
    """Replace the text by its ids, each row in one go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_to_numpy
        for batch in batches:
            # encode_to_numpy has no special tokens to look for here, so every text is ordinary text.
            ids = [encode(t.as_py() or "", disallowed_special=()) for t in batch.column(text)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *(i.astype(np.int32) for i in ids)])
            yield replaced(batch, text, "ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))

    fields = [f for f in df.schema.fields if f.name != text]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def pretoken_ends(chunk: str, number: int) -> tuple[list[int], list[int]]:
    """Places in the first and in the last overlap where a visible pre-token ends, each counted from its overlap's start.

    What a later chunk says about its end counts only after its first word.
    """
    ends = [m.end() for m in PIECE.finditer(chunk) if not m[0][-1].isspace()]
    word = WORD_END.search(chunk)
    sure = 0 if number == 0 else word.end() if word else len(chunk)
    return [e for e in ends if e < OVERLAP], [e - CHUNK for e in ends if max(CHUNK, sure) <= e < len(chunk)]


def find_ends(df: DataFrame) -> DataFrame:
    """Add the pre-token ends of both overlaps to rows with ``_number`` and ``_chunk``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pretoken_ends(c.as_py(), n.as_py()) for c, n in zip(batch.column("_chunk"), batch.column("_number"))]
            head, tail = (pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, head, tail], [*batch.schema.names, "_head", "_tail"])

    ends = [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("_head", "_tail")]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *ends]))


def stitched_pieces(long: DataFrame, text: str) -> DataFrame:
    """Rows (``_row``, ``_rest``, ``_piece``, ``_text``) that cut long texts at common pre-token ends."""
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in long.columns if c != text]).alias("_rest")
    starts = F.sequence(F.lit(0), F.length(text) - 1, F.lit(CHUNK))
    chunks = F.posexplode(F.transform(starts, lambda s: F.substring(F.col(text), s + 1, F.lit(CHUNK + OVERLAP)))).alias("_number", "_chunk")
    rows = find_ends(long.select(F.monotonically_increasing_id().alias("_row"), rest, text).select("_row", "_rest", chunks))
    order = Window.partitionBy("_row").orderBy("_number")
    common = F.array_min(F.array_intersect("_head", F.lag("_tail").over(order)))
    cut = rows.withColumn("_cut", F.when(F.col("_number") == 0, 0).otherwise(common))
    following = F.lead("_cut").over(order)
    begin = F.coalesce("_cut", F.lit(0))
    # Without a common end the next chunk belongs to the same piece and goes on where this one's own part ends.
    end = F.when(F.lead("_number").over(order).isNull(), CHUNK + OVERLAP).otherwise(CHUNK + F.coalesce(following, F.lit(0)))
    parts = cut.select(
        "_row", "_rest", "_number",
        F.count("_cut").over(order).alias("_piece"),
        F.substring(F.col("_chunk"), begin + 1, end - begin).alias("_part"),
    )
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_number", "_part"))), lambda p: p["_part"]), "")
    return parts.groupBy("_row", "_piece").agg(F.first("_rest").alias("_rest"), joined.alias("_text"))


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """The documents with the token ``ids`` of their whole text in place of the text.

    ``ranks`` is the content of a rank file: a token in base 64 and its id per line.
    """
    python_ready(docs)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c == text or c != "ids"])
    is_long = F.coalesce(F.length(text), F.lit(0)) > CHUNK
    short = encode_column(docs.where(~is_long), ranks, text)
    pieces = encode_column(stitched_pieces(docs.where(is_long), text), ranks, "_text")
    ids = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_piece", "ids"))), lambda p: p["ids"]))
    whole = pieces.groupBy("_row").agg(F.first("_rest").alias("_rest"), ids.alias("ids"))
    return short.unionByName(whole.select("_rest.*", "ids").drop("_"))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for."""
    python_ready(encoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(ranks)
        for batch in batches:
            lists = batch.column(ids)
            taken = table.take(lists.flatten())
            at = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1) if len(taken) else np.zeros(1, np.int64)
            rows = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())])
            joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at[rows].copy()), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, joined.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The content of a rank file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    digested = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(digested, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
