"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[Result](func: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a column-building function per SparkContext.

    Every step in building a column is a JVM call, and the larger expressions need hundreds of them.
    """
    cached_func = cache(lambda context, *args, **kwargs: func(*args, **kwargs))

    @wraps(func)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Result:
        return cached_func(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator to block predicate pushdown.

    Spark inlines an ordinary column's expression into every filter on it and pushes those filters towards the scan. It
    does neither for a generator's output. Use at most one barrier per ``select``.
    """
    return F.explode(F.array(value))
