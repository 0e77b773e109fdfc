"""Ordered inserts: each batch is inserted up to its first document whose id already exists.

When a batch stops, its remaining ids stay available to later batches, so batches depend on one
another. Only ids that occur more than once can cause a stop, so only their rows, the *conflicts*,
are examined. Most conflicts resolve in one pass, because nothing can stop the batch before the id's
first occurrence. The rest link batches into connected components that share no unresolved id, and
each component is replayed independently in insertion order.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.components import connected_components
from martwright.operators.joins import skew_join
from martwright.operators.ranking import top_per_key
from martwright.operators.screening import REASON, with_rejection_reason
from martwright.plans.catalog.model import as_products, with_doc_id
from martwright.sources.scratch import materialize

_INSERT_ATTEMPT_COLUMNS = ("batch_id", "seq", "doc_id")


def _first_duplicate_per_batch(duplicates: DataFrame) -> DataFrame:
    """Return the ``batch_id`` and ``seq`` of each batch's first duplicate."""
    return materialize(duplicates.groupBy("batch_id").agg(F.min("seq").alias("seq")))


def _filter_before_stop(attempts: DataFrame, stops: DataFrame) -> DataFrame:
    joined = skew_join(attempts, stops.toDF("batch_id", "limit"), ["batch_id"], "left")
    return joined.filter(
        F.col("limit").isNull() | (F.col("seq") < F.col("limit"))
    ).drop("limit")


def _find_id_conflicts(attempts: DataFrame) -> DataFrame:
    """Return the rows with a repeated id, each joined to that id's first occurrence.

    ``sure`` is true when the first occurrence is guaranteed to be inserted.
    """
    first = F.min(F.struct("batch_id", "seq")).alias("first")
    repeated_ids = (
        attempts.groupBy("doc_id")
        .agg(first, F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    first_attempts = materialize(
        repeated_ids.select("doc_id", "first.*").toDF(
            "doc_id", "first_batch", "first_seq"
        )
    )
    conflicts = materialize(skew_join(attempts, first_attempts, ["doc_id"]))
    candidate_stops = _first_duplicate_per_batch(
        conflicts.filter("seq != first_seq")
    ).toDF("first_batch", "doubt")
    is_guaranteed = F.col("doubt").isNull() | (F.col("first_seq") < F.col("doubt"))
    return skew_join(conflicts, candidate_stops, ["first_batch"], "left").withColumn(
        "sure", is_guaranteed
    )


def _replay_inserts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay the inserts and yield the first duplicate for each ``batch_id``.

    Rows must be grouped by component (``set``) and in insertion order within each component.
    """
    current_component = stopped_batch_id = None
    inserted_ids: set[str] = set()
    for record_batch in batches:
        duplicate_indices = []
        columns = (
            record_batch[name].to_pylist() for name in ("set", "batch_id", "doc_id")
        )
        for index, (component, batch_id, doc_id) in enumerate(zip(*columns)):
            if component != current_component:
                current_component, inserted_ids = component, set()
            if batch_id != stopped_batch_id:
                if doc_id in inserted_ids:
                    stopped_batch_id = batch_id
                    duplicate_indices.append(index)
                inserted_ids.add(doc_id)
        yield record_batch.select(["batch_id", "seq"]).take(
            pa.array(duplicate_indices, pa.int64())
        )


def _find_stops_by_replay(conflicts: DataFrame) -> DataFrame:
    components = connected_components(conflicts.select("batch_id", "first_batch")).toDF(
        "batch_id", "set"
    )
    attempts = skew_join(
        conflicts.select(*_INSERT_ATTEMPT_COLUMNS), components, ["batch_id"], "left"
    )
    attempts = attempts.withColumn("set", F.coalesce("set", "batch_id")).repartition(
        "set"
    )
    sorted_attempts = attempts.sortWithinPartitions("set", "batch_id", "seq")
    return sorted_attempts.mapInArrow(_replay_inserts, "batch_id bigint, seq bigint")


def _find_batch_stops(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the ``batch_id`` and ``stop_seq`` of every batch that stops on a duplicate id."""
    attempts = df.select(*_INSERT_ATTEMPT_COLUMNS).dropna()
    stops = []
    if existing is not None:
        stops.append(
            _first_duplicate_per_batch(
                skew_join(attempts, existing.select("doc_id"), ["doc_id"], "semi")
            )
        )
        attempts = _filter_before_stop(attempts, stops[-1])
    conflicts = _find_id_conflicts(attempts)
    stops.append(
        _first_duplicate_per_batch(conflicts.filter("sure AND seq != first_seq"))
    )
    # A batch stops no later than its second occurrence of an id, so two rows per batch and id suffice.
    unresolved = _filter_before_stop(conflicts.filter("NOT sure"), stops[-1])
    unresolved = materialize(
        top_per_key(unresolved, ["batch_id", "doc_id"], ["seq"], 2)
    )
    if not unresolved.isEmpty():
        stops.append(_find_stops_by_replay(unresolved))
    return _first_duplicate_per_batch(reduce(DataFrame.union, stops)).toDF(
        "batch_id", "stop_seq"
    )


def insert_in_order(
    feed: DataFrame, existing: DataFrame | None = None, fields: Sequence[str] = ()
) -> DataFrame:
    """Return every feed row with its ``doc_id`` and its rejection ``reason``, if any.

    Batches are applied on top of the ``existing`` documents in ``batch_id`` order, and their rows
    in ``seq`` order. A row that is not a valid document is skipped without stopping its batch. The
    typed ``fields`` are extracted in the same parse as the ids.
    """
    parsed = materialize(as_products(with_doc_id(feed), fields))
    with_stops = skew_join(
        parsed, _find_batch_stops(parsed, existing), ["batch_id"], "left"
    )
    rejection_rules = {
        "not_a_document": F.col("doc_id").isNull(),
        "duplicate_id": F.col("seq") == F.col("stop_seq"),
        "after_duplicate": F.col("seq") > F.col("stop_seq"),
    }
    return with_rejection_reason(with_stops, rejection_rules).select(
        *parsed.columns, REASON
    )


def summarize_batch_outcomes(insert_results: DataFrame) -> DataFrame:
    """Aggregate the output of ``insert_in_order`` into row counts and the stop position per batch."""
    reason = F.col(REASON)
    is_duplicate = reason == "duplicate_id"
    return insert_results.groupBy("batch_id").agg(
        F.count_if(reason.isNull()).alias("inserted"),
        F.count_if(reason != "not_a_document").alias("not_inserted"),
        F.count_if(reason == "not_a_document").alias("skipped"),
        F.max(F.when(is_duplicate, F.col("seq"))).alias("stop_seq"),
        F.max(F.when(is_duplicate, F.col("doc_id"))).alias("duplicate_id"),
    )
