"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, all null if the struct is null.

    The columns come from a generator, so predicate pushdown cannot duplicate the expression
    into a downstream filter on them.
    """
    return F.inline(F.array(struct))
