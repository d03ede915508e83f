"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """A column given by itself or by its name."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def int_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Integer division, exact for all 64-bit numbers."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Remember the expression that a function builds from column names.

    Every node of an expression costs calls into the JVM, and streams and crawls ask for the same
    large expressions in each of their batches.
    """
    remembered = lru_cache(lambda context, *names: builder(*names))

    @wraps(builder)
    def build(*arguments, **named) -> Column:
        if named or any(isinstance(argument, Column) for argument in arguments):
            return builder(*arguments, **named)
        return remembered(SparkContext.getOrCreate(), *arguments)

    return build
