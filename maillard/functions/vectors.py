"""Vector expressions over ``array<float>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIMENSION = 64


def as_doubles(v: Column) -> Column:
    return F.transform(v, lambda e: e.cast("double"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length vectors, in double."""
    return F.aggregate(
        F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: x * y),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - a.b / (|a| |b|); null when either norm is zero."""
    return F.lit(1.0) - F.try_divide(dot(a, b), norm(a) * norm(b))


def unusable_reason(v: Column, dimension: int = DEFAULT_DIMENSION) -> Column:
    """Why a stored vector cannot be used, or null when it can.

    Checked in order: 'null', 'dimension', 'zero', then 'element' (NaN or null).
    """
    has_bad_element = F.exists(v, lambda e: e.isNull() | F.isnan(e))
    all_zero = F.forall(v, lambda e: e.isNotNull() & (e == F.lit(0.0)))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != F.lit(dimension), F.lit("dimension"))
        .when(all_zero, F.lit("zero"))
        .when(has_bad_element, F.lit("element"))
    )


def is_usable(v: Column, dimension: int = DEFAULT_DIMENSION) -> Column:
    return unusable_reason(v, dimension).isNull()


def normalized(v: Column) -> Column:
    """The vector scaled to unit length, in double."""
    n = norm(v)
    return F.transform(as_doubles(v), lambda e: e / n)
