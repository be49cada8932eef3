"""Array expressions whose cost is linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def join_slice(strings: Column, start: Column, stop: Column) -> Column:
    """Join ``strings[start:stop]`` with spaces. The range must not be empty."""
    return F.array_join(
        F.transform(F.sequence(start, stop - 1), lambda i: strings[i]), " "
    )
