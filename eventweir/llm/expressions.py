"""Higher-order column expressions for processing arrays within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix scan of an associative ``combine`` by doubling. Appending one by one would be quadratic."""

    def apply_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 0.5).cast("int")), initial, apply_step
        )

    return let(values, run_scan)
