"""Size-based heuristics for broadcasting and partitioning."""

from pyspark.sql import DataFrame

_SMALL_INPUT_BYTES = 256 << 20
_MIN_TASK_BYTES = 2 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` is within ``max_bytes`` and automatic broadcast joins are enabled."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        conf.autoBroadcastJoinThreshold() > 0 and estimate_size_bytes(df) <= max_bytes
    )


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough that a scan costs far more than launching a job."""
    return estimate_size_bytes(df) > _SMALL_INPUT_BYTES


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Reading a few small Parquet files gives little parallelism. Larger inputs are already split and
    are returned unchanged, so the shuffle stays small even if ``key`` is skewed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not is_large(df) and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, key)
    return df


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a small ``df`` to one partition per core, or more if its input size warrants it.

    Otherwise, a session tuned for the largest table would write a small one as thousands of files.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    return df if input_bytes > _SMALL_INPUT_BYTES else df.coalesce(num_partitions)
