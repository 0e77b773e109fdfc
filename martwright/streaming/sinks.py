"""Idempotent micro-batch writes to stored tables, with cost proportional to the batch size."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.operators.joins import semi_join_batch
from martwright.operators.ranking import first_per_key
from martwright.operators.sieve import Sieve
from martwright.sources.folding import append_with_compaction
from martwright.sources.stored import StoredTable

DataFrameTransform = Callable[[DataFrame], DataFrame]


def is_batch_pending(table: StoredTable, batch_id: str) -> bool:
    """Return whether the batch has yet to be committed to the table.

    Spark replays the last batch after a restart. Each table commits its last batch ID atomically
    with the rows, so it can detect a replay.
    """
    return table.notes.get("batch") != batch_id


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct partition values, such as days or months, in a batch."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def append_once(
    table: StoredTable,
    rows: DataFrame,
    batch_id: str,
    compact: DataFrameTransform = _rebalance,
) -> None:
    """Append the batch unless already committed. ``compact`` rewrites it with small existing parts."""
    if is_batch_pending(table, batch_id):
        append_with_compaction(table, rows, compact, batch=batch_id)


class KeyedTable:
    """A merge-on-read table with one logical row per key. Each batch appends only its own rows.

    ``merge`` reduces the rows of each key to one. It runs on read and during compaction.
    """

    def __init__(
        self, table: StoredTable, keys: Sequence[str], merge: DataFrameTransform
    ):
        self.table = table
        self.keys = list(keys)
        self.merge = merge

    @classmethod
    def of_newest(
        cls, table: StoredTable, keys: Sequence[str], version_columns: Sequence[str]
    ) -> Self:
        """Create a table that keeps the latest row per key, treating null versions as oldest."""
        sort_order = [F.desc_nulls_last(name) for name in version_columns]
        return cls(table, keys, lambda rows: first_per_key(rows, keys, sort_order))

    @classmethod
    def of_sums(cls, table: StoredTable, keys: Sequence[str]) -> Self:
        """Create a table that sums all non-key columns per key."""

        def build_sum_exprs(rows: DataFrame) -> list[Column]:
            return [
                F.sum(name).alias(name) for name in rows.columns if name not in keys
            ]

        return cls(
            table, keys, lambda rows: rows.groupBy(*keys).agg(*build_sum_exprs(rows))
        )

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.table.read(if_missing=if_missing))

    def look_up(self, rows: DataFrame, key_filter: Sieve | None = None) -> DataFrame:
        """Return the stored rows matching the keys in ``rows``, which must have the table's schema.

        A ``key_filter`` of keys that may be on both sides excludes other stored rows from the shuffle.
        """
        stored = self.table.read(if_missing=rows.schema)
        return self.merge(
            semi_join_batch(
                key_filter.possible(stored) if key_filter else stored, rows, self.keys
            )
        )

    def update(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch unless already committed, sorting its rows by key for efficient lookups."""
        rows = rows.sortWithinPartitions(self.keys)
        append_once(
            self.table, rows, batch_id, lambda df: self.merge(df).orderBy(self.keys)
        )
