"""Gapless row numbers and running totals without moving a table or group into one partition.

Rows are range-partitioned and sorted. Each partition is numbered independently, then offset by the
size of the preceding partitions. Spark resamples the range bounds every time a plan runs, so the
partitioned rows are materialized first.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers from ``start`` as ``output_col``. ``order_by`` should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    partition_starts = accumulate((size for _, _, size in stats), initial=start)
    offsets = {
        index: first - min_id
        for (index, min_id, _), first in zip(stats, partition_starts)
    }
    offsets_json = json.dumps(
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)]
    )
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), F.col("_range"))
    return partitioned.withColumn(output_col, F.col("_slot") + offset).drop(
        "_range", "_slot"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``weight`` per key, including the current row.

    Null keys form their own group. A weight of 1 gives row numbers within each key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier one, so each has at most one offset row.
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("_in", F.sum("_weight").over(preceding))
        .filter(F.col("_in").isNotNull())
        .select("_range", F.struct(*keys).alias("_key"), "_in")
    )
    window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    local_total = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.when(F.struct(*keys) == F.col("_key"), F.col("_in")).otherwise(0)
    return partitioned.join(F.broadcast(offsets), "_range", "left").select(
        *df.columns, (local_total + offset).alias(output_col)
    )
