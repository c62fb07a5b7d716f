"""Column expressions shared by the operators that run on DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for each row and use it in ``body`` as often as needed."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """An array's running sum, maximum or the like: element k combines elements 0 to k.

    Each step combines every element with the one 1, 2, 4, ... places before it, so an array
    of n elements takes n log n operations; appending to a result array would copy it n times.
    """
    def step(a: Column, stride: Column) -> Column:
        return F.transform(a, lambda x, k: F.when(k >= stride, combine(x, F.get(a, k - stride))).otherwise(x))

    strides = F.array(*[F.lit(1 << k) for k in range(31)])
    return let(values, lambda v: F.aggregate(let(F.size(v), lambda n: F.filter(strides, lambda s: s < n)), v, step))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
