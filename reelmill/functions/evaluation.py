"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, posexplode, transform


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without its expression being inlined into downstream filters.

    Predicate pushdown inlines a projected expression into each filter, once per reference.
    The optimiser cannot inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or a nested lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def explode_no_inline(column: str) -> Column:
    """Explode an expensive array column without recomputing it.

    Exploding a plain column reference makes the optimiser infer a filter for null and empty arrays, and
    pushing that filter down evaluates the array two more times. No filter is inferred for an expression.
    """
    return explode(coalesce(column, array()))


def posexplode_no_inline(column: str) -> Column:
    """Apply ``posexplode`` to an expensive array column without recomputing it; see ``explode_no_inline``."""
    return posexplode(coalesce(column, array()))
