"""Declared index tables and the rules every write must satisfy.

An index table is a Parquet folder with a fixed schema: a key, optional
attributes, and one or more vector columns of a declared dimension.  Parquet
enforces no constraint, so each write validates its rows first:

* text columns declared with a maximum length behave like SQL ``varchar(n)``:
  excess trailing spaces are cut to the limit, anything else too long fails;
* a UUID key must be canonical lower-case 8-4-4-4-12 hexadecimal;
* every non-NULL vector must have exactly the declared number of elements, and all
  of them must be finite numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from vectorlane.functions.embedding import VECTOR_TYPE
from vectorlane.operators.knn import is_finite
from vectorlane.operators.prepare import UUID_PATTERN

EMBEDDING_DIM = 1024
BROKEN_RULES = "rows break the declared rules"


@dataclass(frozen=True)
class IndexSpec:
    """Schema and rules of one index table."""

    name: str
    key: str
    text_columns: tuple[str, ...]
    vector_columns: tuple[str, ...]
    max_lengths: dict = field(default_factory=dict)
    uuid_key: bool = False
    #: Columns whose trailing spaces beyond the limit are cut rather than refused.
    cut_spaces: tuple[str, ...] = ()
    dim: int = EMBEDDING_DIM

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), not (self.uuid_key and c == self.key)) for c in self.text_columns]
        fields += [T.StructField(v, VECTOR_TYPE, True) for v in self.vector_columns]
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [*self.text_columns, *self.vector_columns]


# The four declared index tables, with key length limits in characters and the
# shared vector dimension.
WORD_EMB = IndexSpec("word_emb", "word", ("word", "language"), ("embedding",), {"word": 30, "language": 2}, cut_spaces=("word",))
DEFINITION_EMB = IndexSpec("definition_emb", "word", ("word", "language"), ("embedding",), {"word": 30, "language": 2}, cut_spaces=("word",))
ARTICLE_EMB = IndexSpec("article_emb", "pageid", ("pageid",), ("embedding",), {"pageid": 5})
CARD_EMB = IndexSpec(
    "card_emb", "uuid", ("uuid", "name"), ("base_embedding", "full_embedding"), {"name": 800}, uuid_key=True
)

SPECS = {s.name: s for s in (WORD_EMB, DEFINITION_EMB, ARTICLE_EMB, CARD_EMB)}


def spec_for(name: str) -> IndexSpec:
    """The declared spec of ``name``; undeclared names are refused."""
    if name not in SPECS:
        raise ValueError(f"{name!r} is not a declared index table; declared: {sorted(SPECS)}")
    return SPECS[name]


def varchar(c: Column, limit: int) -> Column:
    """SQL ``varchar(limit)`` assignment: trailing spaces beyond the limit are cut.

    A value still too long after that is left unchanged for :func:`violations`
    to report.
    """
    trimmed = F.rtrim(c)
    return F.when((F.length(c) > limit) & (F.length(trimmed) <= limit), F.substring(c, 1, limit)).otherwise(c)


def normalize(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Rows cast to the spec's columns and types, with varchar cutting applied."""
    cols = []
    for c in spec.text_columns:
        value = F.col(c).cast("string")
        if c in spec.cut_spaces:
            value = varchar(value, spec.max_lengths[c])
        cols.append(value.alias(c))
    cols += [F.col(v).cast(VECTOR_TYPE).alias(v) for v in spec.vector_columns]
    return df.select(*cols)


def broken_rules(spec: IndexSpec) -> Column:
    """The rules that a normalized row breaks, as an array of ``(problem, column, value)``."""
    checks: list[tuple[str, str, Column, Column]] = []
    for c, limit in spec.max_lengths.items():
        checks.append(("too_long", c, F.length(c) > limit, F.col(c)))
    if spec.uuid_key:
        checks.append(("null_key", spec.key, F.col(spec.key).isNull(), F.lit(None).cast("string")))
        checks.append(("bad_uuid", spec.key, ~F.col(spec.key).rlike(UUID_PATTERN), F.col(spec.key)))
    for v in spec.vector_columns:
        checks.append(
            ("wrong_length", v, F.col(v).isNotNull() & (F.size(v) != spec.dim), F.size(v).cast("string"))
        )
        broken = F.col(v).isNotNull() & (~is_finite(v) | F.exists(v, lambda x: x.isNull()))
        checks.append(("not_finite", v, broken, F.col(spec.key)))
    found = [
        F.when(cond, F.struct(F.lit(p).alias("problem"), F.lit(c).alias("column"), value.cast("string").alias("value")))
        for p, c, cond, value in checks
    ]
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def violations(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """One row ``(problem, column, value)`` per rule a normalized row breaks."""
    return df.select(F.explode(broken_rules(spec)).alias("v")).select("v.problem", "v.column", "v.value")


def refuse_broken(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """The same rows; a job that reads one that breaks the spec fails.

    This checks rows while they are written, without a pass of its own.
    """
    broken = broken_rules(spec)
    message = F.concat(F.lit(f"{spec.name}: {BROKEN_RULES}: "), F.to_json(broken))
    return df.where(F.when(F.size(broken) == 0, True).otherwise(F.raise_error(message).cast("boolean")))


def check_rows(df: DataFrame, spec: IndexSpec, strict_key: bool = False, stored: DataFrame | None = None) -> None:
    """Raise before writing if any row breaks the spec; all rules are checked in one job.

    With ``strict_key`` (a primary key), a NULL key, a key repeated among the
    rows or a key already in ``stored`` also fails the write.
    """
    problems = violations(df, spec)
    if strict_key:
        key = spec.key
        nulls = df.where(F.col(key).isNull()).select(
            F.lit("null_key").alias("problem"), F.lit(key).alias("column"), F.lit(None).cast("string").alias("value")
        )
        repeated = df.groupBy(key).count().where(F.col("count") > 1).select(
            F.lit("repeated_key").alias("problem"), F.lit(key).alias("column"), F.col(key).cast("string").alias("value")
        )
        problems = problems.unionByName(nulls).unionByName(repeated)
        if stored is not None:
            clash = df.select(key).join(stored.select(key), key, "left_semi").select(
                F.lit("stored_key").alias("problem"), F.lit(key).alias("column"), F.col(key).cast("string").alias("value")
            )
            problems = problems.unionByName(clash)
    bad = problems.limit(5).collect()
    if bad:
        raise ValueError(f"{spec.name}: {BROKEN_RULES}: {[tuple(r) for r in bad]}")


def read_index(spark: SparkSession, path: str, spec: IndexSpec) -> DataFrame:
    """Read an index table, refusing a schema or vector length that differs from the spec.

    The vector check scans the table once; the returned DataFrame re-reads it
    lazily with the declared schema.
    """
    df = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in spec.schema.fields:
        if f.name not in actual:
            raise ValueError(f"{spec.name}: column {f.name} is missing")
        if actual[f.name] != f.dataType:
            raise ValueError(f"{spec.name}: column {f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    df = df.select(*spec.columns)
    wrong = [F.sum(F.when(F.col(v).isNotNull() & (F.size(v) != spec.dim), 1).otherwise(0)).alias(v) for v in spec.vector_columns]
    counts = df.agg(*wrong).collect()[0]
    for v in spec.vector_columns:
        if counts[v]:
            raise ValueError(f"{spec.name}: {counts[v]} vectors in {v} do not have {spec.dim} elements")
    return df
