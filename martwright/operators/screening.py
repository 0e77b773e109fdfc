"""Validate the rows of an export before loading, and record rejection reasons."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize
from martwright.sources.sizes import repartition_small_input

REASON = "reason"


def filter_valid(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Keep rows for which every reject rule is false, using a filter that can be pushed down."""
    return df.filter(~reduce(or_, reject_rules.values()))


def with_rejection_reason(
    df: DataFrame, reject_rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``reason``: the name of the first reject rule that matches the row, or null."""
    reasons = (F.when(condition, reason) for reason, condition in reject_rules.items())
    return df.withColumn(REASON, F.coalesce(*reasons))


def screen(
    df: DataFrame, reject_rules: Mapping[str, Column], key: str, order_col: str
) -> DataFrame:
    """Apply ``with_rejection_reason``; flag all but the first valid row per key as ``duplicate``."""
    validated = with_rejection_reason(df, reject_rules)
    # Most keys are unique, so join against the duplicate keys only.
    duplicate_keys = (
        filter_accepted(validated)
        .groupBy(key)
        .agg(F.min(order_col).alias("_first"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    duplicate_reason = F.when(F.col(order_col) > F.col("_first"), "duplicate")
    repartitioned = repartition_small_input(validated, order_col)
    joined = skew_join(
        repartitioned, materialize(duplicate_keys), [key], "left", counted_on=df
    )
    return joined.select(
        *df.columns, F.coalesce(REASON, duplicate_reason).alias(REASON)
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``reason`` column."""
    return validated.filter(F.col(REASON).isNull()).drop(REASON)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return validated.filter(F.col(REASON).isNotNull())
