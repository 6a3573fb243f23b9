"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it, so later filters reuse its result.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse the same text for every reference. It cannot push the filter through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]
