"""Text corpora: quoted CSV read by position, and tab-separated members of ZIP archives.

Multi-line CSV and ZIP archives cannot be split, so both readers scale with
the number of files: each file is read by one task.  Source order matters
for "first row wins" loads, so both readers return the position of every
record across the files, taken in path order.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Spark reads an empty field as NULL when it equals the null marker; a marker
# that cannot occur keeps empty quoted fields as '' while missing fields stay NULL.
NO_NULL_MARKER = "\u0000<null>\u0000"

DICTIONARY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("pos", T.StringType()), T.StructField("definition", T.StringType())]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("ortho", T.StringType()),
        T.StructField("lemme", T.StringType()),
        T.StructField("cgram", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("freq", T.DoubleType()),
    ]
)


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def with_file_order(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Add the 0-based position of each record across all files, files in path order.

    Each file is read whole by one task, in order, so a record's position in
    its file is its offset from the file's first record in that task.  One
    small row per file is collected to turn per-file counts into offsets.
    """
    tagged = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_mid", F.monotonically_increasing_id())
    per_file = tagged.groupBy("_file").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets, total = [], 0
    for row in sorted(per_file.collect(), key=lambda r: r["_file"]):
        offsets.append((row["_file"], row["_first"], total))
        total += row["_n"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_file string, _first long, _offset long")
    return (
        tagged.join(F.broadcast(offset_df), "_file")
        .withColumn(seq_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_file", "_mid", "_first", "_offset")
    )


def read_dictionary_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Dictionary lines from quoted CSV files, fields by position: ``seq, word, pos, definition``.

    No header is assumed (a header-like first line is data), quoted fields may
    span lines and hold doubled quotes, fields have no size limit, a missing
    trailing field is NULL and an empty quoted field is ``''``.
    """
    df = (
        spark.read.schema(DICTIONARY_SCHEMA)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("maxCharsPerColumn", -1)
        .option("nullValue", NO_NULL_MARKER)
        .option("emptyValue", "")
        .csv(_paths(path))
    )
    return with_file_order(df).select("seq", "word", "pos", "definition")


def _parse_lines(lines, header: list[str], columns: list[str], types: list[T.DataType]) -> dict[str, list]:
    where = {name: header.index(name) for name in columns if name in header}
    out: dict[str, list] = {c: [] for c in columns}
    for line in lines:
        fields = line.rstrip("\r\n").split("\t")
        for c, t in zip(columns, types):
            i = where.get(c)
            raw = fields[i] if i is not None and i < len(fields) else ""
            if raw == "":
                out[c].append(None)
            elif isinstance(t, T.DoubleType):
                out[c].append(float(raw))
            else:
                out[c].append(raw)
    return out


def _tsv_batches(stream, columns: list[str], types: list[T.DataType], batch_lines: int):
    """Parsed chunks of a tab-separated member, read line by line so memory stays bounded."""
    text = io.TextIOWrapper(stream, encoding="utf-8", newline="\n")
    first = text.readline()
    if not first:
        return
    header = first.rstrip("\r\n").split("\t")
    chunk: list[str] = []
    for line in text:
        if line in ("\n", ""):
            continue
        chunk.append(line)
        if len(chunk) >= batch_lines:
            yield _parse_lines(chunk, header, columns, types), len(chunk)
            chunk = []
    if chunk:
        yield _parse_lines(chunk, header, columns, types), len(chunk)


def read_zipped_tsv(
    spark: SparkSession, path: str | Sequence[str], member: str, schema: T.StructType = LEXICON_SCHEMA,
    batch_lines: int = 50_000,
) -> DataFrame:
    """Rows of the tab-separated ``member`` (with a header line) of every ZIP archive under ``path``.

    Columns are found by header name; every value stays text except numeric
    columns of ``schema``; only an empty field is NULL, so words such as
    ``nan`` or ``null`` stay words.  Other members are ignored.  Each archive
    is decoded by one task.
    """
    columns = [f.name for f in schema.fields]
    types = [f.dataType for f in schema.fields]
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = T.StructType([T.StructField("_path", T.StringType()), *schema.fields, T.StructField("_line", T.LongType())])
    arrow_schema = to_arrow_schema(out_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    if member not in archive.namelist():
                        continue
                    done = 0
                    with archive.open(member) as stream:
                        for values, n in _tsv_batches(stream, columns, types, batch_lines):
                            arrays = [pa.array([file_path] * n, pa.string())]
                            arrays += [pa.array(values[c], type=arrow_schema.field(c).type) for c in columns]
                            arrays.append(pa.array(range(done, done + n), pa.int64()))
                            done += n
                            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    from vectorlane.session import ship_library

    ship_library(spark)
    files = spark.read.format("binaryFile").load(_paths(path)).select("path", "content")
    rows = files.mapInArrow(decode, out_schema)
    return rows.select(*columns, "_path", "_line")


def read_lexicon_zip(spark: SparkSession, path: str | Sequence[str], member: str = "lexicon.tsv") -> DataFrame:
    """The French lexicon from many ZIP archives, as ``ortho, lemme, cgram, genre, nombre, freq``."""
    return read_zipped_tsv(spark, path, member, LEXICON_SCHEMA).drop("_path", "_line")
