"""Column functions on dense vectors stored as ``array<float>``.

All arithmetic is done in double precision.  Euclidean distance is the only
metric: the square root of the summed squared element differences, smaller is
closer.  Unequal lengths raise an error instead of being padded silently.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from vectorlane.functions.embedding import VECTOR_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def l2_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance in double between two vectors; NULL if either is NULL.

    Evaluated left to right over the elements, so the result is reproducible
    bit for bit.  Raises when the lengths differ or an element is NULL.
    """
    a, b = _col(a), _col(b)
    squares = F.zip_with(
        a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    total = F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    checked = F.when(
        F.size(a) != F.size(b), F.raise_error(F.lit("vectors of different lengths"))
    ).otherwise(F.sqrt(total))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(checked)


def vector_norm(a: Column | str) -> Column:
    """Euclidean norm in double; NULL for a NULL vector."""
    a = _col(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def is_finite_vector(a: Column | str) -> Column:
    """True when no element is NaN or infinite; NULL elements are passed over."""
    a = _col(a)
    return F.forall(a, lambda v: v.isNull() | (~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))))


def to_vector(c: Column | str, dim: int | None = None) -> Column:
    """A float vector parsed from text such as ``[0.1,0.2]``.

    With ``dim`` given, a vector of any other length raises an error; NULL
    stays NULL.
    """
    return _check_dim(F.from_json(_col(c), "array<float>"), dim)


def array_to_vector(c: Column | str, dim: int | None = None) -> Column:
    """Cast any numeric array to ``array<float>``, checking its length."""
    return _check_dim(_col(c).cast(VECTOR_TYPE), dim)


def _check_dim(v: Column, dim: int | None) -> Column:
    if dim is None:
        return v
    return F.when(v.isNull() | (F.size(v) == dim), v).otherwise(
        F.raise_error(F.concat(F.lit(f"vector length is not {dim}: "), F.size(v).cast("string")))
    )


def vector_to_text(c: Column | str) -> Column:
    """Render a vector as ``[x1,x2,...]``; each float is written so it reads back exactly."""
    return F.to_json(_col(c))


def l2_distance_sql(a: str, b: str) -> str:
    """DuckDB expression for the same distance, summed left to right; used as reference SQL in tests."""
    sq = f"(CAST(({a})[i] AS DOUBLE) - CAST(({b})[i] AS DOUBLE)) * (CAST(({a})[i] AS DOUBLE) - CAST(({b})[i] AS DOUBLE))"
    return f"sqrt(list_reduce(list_transform(range(1, len({a}) + 1), lambda i: {sq}), lambda x, y: x + y))"
