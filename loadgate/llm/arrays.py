"""Column expressions for processing large arrays within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    Doubling the stride takes log n passes, whereas appending to an accumulator would copy it n times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )
