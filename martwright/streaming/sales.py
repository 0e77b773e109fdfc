"""Base job for streaming point-of-sale exports, deduplicated to each transaction's latest version."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import prune_by_key_range
from martwright.operators.screening import filter_accepted, filter_rejected
from martwright.operators.sieve import Sieve
from martwright.plans.warehouse import cleaning
from martwright.plans.warehouse.cleaning import VERSION_COLUMNS
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.streaming.job import StreamJob
from martwright.streaming.sinks import KeyedTable, append_once, is_batch_pending


class SalesJob(StreamJob):
    """Upserts each transaction's latest valid row into ``sales``; invalid rows go to ``quarantine``.

    ``sales`` is sorted by ID, so a batch reads only the affected ID ranges.
    """

    sale_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.sales = KeyedTable.of_newest(
            self.table("sales"), ["transaction_id"], VERSION_COLUMNS
        )
        self.quarantine = self.table("quarantine")

    @abstractmethod
    def book(self, added: DataFrame, replaced: DataFrame, batch_id: str) -> None:
        """Apply the added versions and retract the replaced ones, exactly once per batch."""

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        validated = cleaning.validate_rows(batch_df)
        valid_sales = cleaning.with_sale_amount(filter_accepted(validated)).select(
            *self.sale_columns, *VERSION_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self._settle(valid_sales, batch_id),
            lambda: append_once(
                self.quarantine, filter_rejected(validated).drop("sale_date"), batch_id
            ),
        )

    def _settle(self, incoming: DataFrame, batch_id: str) -> None:
        if not is_batch_pending(self.sales.table, batch_id):
            return
        incoming = materialize(incoming)
        key = "transaction_id"
        stored = prune_by_key_range(
            self.sales.table.read(if_missing=incoming.schema), incoming, key
        )
        # Most sales arrive only once, so they can skip the version comparison.
        duplicate_filter = Sieve.of_repeats(
            incoming.select(key).union(stored.select(key)), [key]
        )
        candidates = self.sales.merge(duplicate_filter.possible(incoming))
        existing = self.sales.look_up(candidates, duplicate_filter)
        previous = existing.select(key, F.struct(*incoming.columns).alias("was"))
        is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
            *(f"was.{name}" for name in VERSION_COLUMNS)
        )
        changes = materialize(
            candidates.join(previous, key, "left").filter(
                F.col("was").isNull() | is_newer
            )
        )
        added = changes.drop("was").unionByName(duplicate_filter.ruled_out(incoming))
        replaced = changes.dropna(subset="was").select("was.*")
        # Commit the sales table last, so a retry after a partial failure computes the same changes.
        self.book(added, replaced, batch_id)
        self.sales.update(added, batch_id)
