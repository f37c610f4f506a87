"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending_sequence(first: Column | int, last: Column | int) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, for use with ``explode``.

    Returns null if ``first > last``, where Spark's ``sequence`` would produce a descending array.
    """
    low, high = F.lit(first), F.lit(last)
    return F.when(low <= high, F.sequence(low, high))


def exact_product(left: Column, right: Column | int) -> Column:
    """Multiply two 64-bit counts without overflow, so that fractions can be compared exactly."""
    return left.cast("decimal(19,0)") * F.lit(right).cast("decimal(19,0)")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_col)), F.lit(0))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the given columns to a uniformly distributed value in (0, 1).

    Unlike ``rand``, it is deterministic regardless of row order, partitioning or recomputation.
    """
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
