"""Scratch directories under the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached, so that they survive executor
failures.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.locations import Location
from martwright.sources.sizes import coalesce_by_size

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPED_CHECKPOINTS: ContextVar[list[Location] | None] = ContextVar(
    "own_steps", default=None
)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="martwright-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, *, lasting: bool = False, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and giving it size statistics.

    Set ``lasting`` to exclude the result from cleanup by an enclosing ``discarding_steps`` block.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    coalesce_by_size(df).write.parquet(
        path, mode="errorifexists", compression=compression
    )
    if not lasting and (checkpoints := _SCOPED_CHECKPOINTS.get()) is not None:
        checkpoints.append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete only the temporary directories that ``materialize`` created in this block.

    Intended for a job or micro-batch that writes all of its results to stored tables.
    """
    checkpoints: list[Location] = []
    token = _SCOPED_CHECKPOINTS.set(checkpoints)
    try:
        yield
    finally:
        _SCOPED_CHECKPOINTS.reset(token)
        for location in checkpoints:
            location.file_system.delete(location.handle, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in row format, which is much faster than ``materialize`` for vectors."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()
