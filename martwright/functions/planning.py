"""Expressions that control Spark's query optimization without changing results."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters on its column do not re-evaluate it.

    Predicate pushdown inlines an ordinary expression into every filter, repeating work such as
    parsing. Filters on a generator's output are not pushed below the generator.
    """
    return F.explode(F.array(expr))
