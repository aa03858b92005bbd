"""Index tables kept in an external database, reached over JDBC.

Databases rarely have a float-array type Spark can read, so vectors travel as
text ``[x1,x2,...]``; each float is written so that it reads back exactly.
Reads are split into parallel ranges of the key, so a large table is not pulled
through one connection.  The database names the keys at which equal parts begin, so
the ranges are balanced and hold values of the key's own type, such as UUIDs.  Writes append only rows
whose key the database table does not hold yet, so a rerun adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.vectors import to_vector, vector_to_text
from vectorlane.store.spec import IndexSpec

#: Parallel connections of a read, each for an equal part of the table.
PARTS = 16


def range_starts_sql(table: str, key: str, parts: int = PARTS) -> str:
    """The keys at which equal parts of the table begin, as a query for the database."""
    step = f"((total + {parts - 1} - MOD(total + {parts - 1}, {parts})) / {parts})"
    return (
        f"SELECT {key} FROM (SELECT {key}, ROW_NUMBER() OVER (ORDER BY {key}) AS place, COUNT(*) OVER () AS total"
        f" FROM {table} WHERE {key} IS NOT NULL) numbered WHERE MOD(place - 1, {step}) = 0"
    )


def key_ranges(key: str, starts: Sequence[str]) -> list[str]:
    """WHERE clauses that split the keys into disjoint ranges covering every value, NULL included.

    ``starts`` are in the database's own order; the first range is open below.
    """
    bounds = ["'" + start.replace("'", "''") + "'" for start in dict.fromkeys(starts)][1:]
    if not bounds:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *between, f"{key} >= {bounds[-1]}"]


def read_ranges(spark: SparkSession, url: str, table: str, key: str, properties: dict | None, parts: int = PARTS) -> DataFrame:
    """The whole table, read over up to ``parts`` connections at once."""
    query = f"({range_starts_sql(table, key, parts)} ORDER BY {key}) starts"
    starts = [str(row[0]) for row in spark.read.jdbc(url, query, properties=properties or {}).collect()]
    return spark.read.jdbc(url, table, predicates=key_ranges(key, starts), properties=properties or {})


def read_index_jdbc(
    spark: SparkSession, url: str, table: str, spec: IndexSpec, properties: dict | None = None, parts: int = PARTS
) -> DataFrame:
    """Read an index table over JDBC in parallel key ranges, with vectors converted from text.

    A vector text of a length other than the spec's dimension fails the read.
    """
    raw = read_ranges(spark, url, table, spec.key, properties, parts)
    cols = [F.col(c) for c in spec.text_columns]
    cols += [to_vector(F.col(v), spec.dim).alias(v) for v in spec.vector_columns]
    return raw.select(*cols)


def write_index_jdbc(
    spark: SparkSession, rows: DataFrame, url: str, table: str, spec: IndexSpec, properties: dict | None = None, parts: int = PARTS
) -> int:
    """Append the rows whose key the database table does not hold; vectors are written as text.

    Returns the number of rows appended.
    """
    stored = read_ranges(spark, url, table, spec.key, properties, parts).select(spec.key)
    new = rows.join(stored, spec.key, "left_anti")
    out = new.select(*[F.col(c) for c in spec.text_columns], *[vector_to_text(v).alias(v) for v in spec.vector_columns])
    from vectorlane.session import materialize

    out = materialize(out)
    n = out.count()
    if n:
        out.write.jdbc(url, table, mode="append", properties=properties or {})
    return n
