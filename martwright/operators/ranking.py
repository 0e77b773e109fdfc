"""Top-k selection per key or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key
    shuffles at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_with_ties(
    df: DataFrame, measure: str, max_rank: int, *, dense: bool = False
) -> DataFrame:
    """Return all rows ranked up to ``max_rank`` by descending ``measure``, nulls last.

    Uses ``dense_rank`` semantics if ``dense`` is set, otherwise ``rank``. Only the top values are
    broadcast, so any number of rows can tie without being moved into a single partition.
    """
    df = materialize(df)
    values = df.select(F.col(measure).alias("_winning"))
    values = values.distinct() if dense else values
    top_values = values.orderBy(F.desc_nulls_last("_winning")).limit(max_rank)
    return df.join(
        F.broadcast(top_values), F.col(measure).eqNullSafe(F.col("_winning")), "semi"
    )
