"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.scratch import discarding_steps, materialize

Batches = Iterable[pa.RecordBatch]

# Number of hash buckets for ids. This bounds the broadcast size for any set of ids.
_MARKS = 1 << 22

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process text a few megabytes at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drops null ids; null text becomes empty."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols,
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text bytes. File sizes are unreliable because duplicates compress well."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents, using a CRC32 of the id that other tools can reproduce."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == 0).alias("held_out")


def select_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, label)`` where ``column`` is 0 or 1. Conflicting labels resolve to 1."""
    typed = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")
    )
    valid = typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def _join_on_id_hash(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    def hash_id(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(_MARKS))

    id_hashes = ids.select(hash_id(F.col("doc_id")).alias("mark")).distinct()
    return docs.join(
        F.broadcast(id_hashes), hash_id(docs["doc_id"]) == id_hashes["mark"], how
    )


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter by id hash so a later join need not shuffle all texts. May keep false positives."""
    return _join_on_id_hash(docs, ids, "semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving all columns."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    ids = materialize(ids.select("doc_id"))
    false_positives = prefilter_by_ids(docs, ids).join(
        ids, docs["doc_id"] == ids["doc_id"], "anti"
    )
    return _join_on_id_hash(docs, ids, "anti").union(false_positives)


def sum_partition_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], Iterable[np.ndarray]], length: int
) -> np.ndarray:
    """Sum the integer vectors that ``vector_fn`` yields for the partitions of ``df``.

    Each task computes a partial sum, then each core reduces one slice of the partial sums. The
    driver therefore collects a single vector of ``length``, regardless of the number of tasks.
    """
    num_slices = min(
        df.sparkSession.sparkContext.defaultParallelism, length // 1024 + 1
    )
    schema = "slice int, sums binary"

    def to_batches(sums: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for index, values in sums:
            yield pa.record_batch(
                {"slice": pa.array([index], pa.int32()), "sums": [values.tobytes()]}
            )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(length, np.int64)
        for vector in vector_fn(batches):
            total += vector
        yield from to_batches(
            enumerate(np.array_split(total, num_slices)) if total.any() else ()
        )

    def sum_slices(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for index, values in zip(batch["slice"].to_pylist(), batch["sums"]):
                totals[index] = totals.get(index, 0) + np.frombuffer(
                    values.as_py(), np.int64
                )
        yield from to_batches(totals.items())

    result = np.zeros(length, np.int64)
    result_slices = np.array_split(result, num_slices)
    partial_sums = df.mapInArrow(sum_partition, schema).repartitionById(
        num_slices, "slice"
    )
    for index, values in partial_sums.mapInArrow(sum_slices, schema).collect():
        result_slices[index] += np.frombuffer(values, np.int64)
    return result


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step is written, and intermediate results on exit.

    A multi-step operator then needs disk space for its largest step rather than for all steps.
    """
    previous_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with discarding_steps():
            yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)
