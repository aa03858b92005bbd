"""Parquet corpora and stored tables, read with only the columns a job needs.

Selecting columns right after the scan lets the reader prune everything else
at the file level, so a job that needs ``id`` and ``content`` never decodes
the rest of a wide table.  Paths may use any filesystem URI Hadoop supports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files and keep only ``columns``."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping only ``columns``."""
    return scan_parquet(spark, table_path(data_dir, name), columns)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article corpus as ``(id, content)``, every row kept, nothing else read."""
    return read_table(spark, data_dir, "articles", ["id", "content"])


# Reference SQL (DuckDB dialect) for the article read: every row, two columns.
READ_ARTICLES_SQL = "SELECT id, content FROM articles"
