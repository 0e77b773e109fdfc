"""Maintain a fraud score for every sale as point-of-sale exports arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join
from martwright.operators.ranking import first_per_key
from martwright.operators.sieve import Sieve, deduplicate
from martwright.plans.fraud.scoring import (
    LOOKBACK_DAYS,
    SALE_COLUMNS,
    FraudModel,
    filter_history_window,
)
from martwright.sources.scratch import materialize
from martwright.sources.stored import laid_out
from martwright.streaming.sales import SalesJob
from martwright.streaming.sinks import (
    append_once,
    is_batch_pending,
    collect_partition_values,
)

_MONTH = "sale_month"
_ENTRY_KEY_COLUMNS = ("transaction_id", "customer_id", "sale_date")


def _month(offset_days: int = 0) -> Column:
    return F.trunc(F.date_add("sale_date", offset_days), "month")


def _latest_first() -> list[Column]:
    """Order entries newest first. The latest per sale, customer and date is active unless it is a tombstone."""
    return [F.desc("revision"), F.desc("counts")]


def _partition_by_month(entries: DataFrame) -> DataFrame:
    return laid_out(entries.withColumn(_MONTH, _month()), _MONTH, "sale_date")


class FraudScores(SalesJob):
    """Appends each batch's sales to ``scores`` and rescores sales whose lookback window changed.

    The latest scores match a single batch run over all sales, regardless of batch boundaries or
    arrival order. A batch reads only the affected month partitions, filtered to the history windows
    of its customers.
    """

    sale_columns = SALE_COLUMNS

    def __init__(
        self, spark: SparkSession, base_path: str, model: FraudModel | None = None
    ):
        super().__init__(spark, base_path)
        self.scores = self.table("scores", _MONTH)
        self.model = model or FraudModel.untrained(spark)

    def book(self, added: DataFrame, replaced: DataFrame, batch_id: str) -> None:
        if not is_batch_pending(self.scores, batch_id):
            return
        revision = self.scores.version

        def to_entries(sales: DataFrame, is_active: bool) -> DataFrame:
            return sales.withColumns(
                {"revision": F.lit(revision), "counts": F.lit(is_active)}
            )

        added = added.select(*SALE_COLUMNS)
        tombstones = to_entries(replaced.select(*SALE_COLUMNS), False)
        history = to_score = added
        if revision:
            active_sales, affected_sales = self._neighbours(
                to_entries(added, True).union(tombstones), tombstones
            )
            history = added.union(active_sales)
            to_score = added.union(affected_sales)
        scored = to_entries(self.model.scored(to_score, history), True)
        updates = scored.unionByName(tombstones, allowMissingColumns=True).withColumn(
            _MONTH, _month()
        )
        append_once(
            self.scores,
            updates.sortWithinPartitions(_MONTH, "sale_date"),
            batch_id,
            _partition_by_month,
        )

    def _neighbours(
        self, changes: DataFrame, tombstones: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the active stored sales within lookback range of ``changes``, and the subset to rescore."""
        nearby_months = F.explode(
            F.array(_month(-LOOKBACK_DAYS), _month(LOOKBACK_DAYS))
        ).alias(_MONTH)
        stored = self.scores.read(
            collect_partition_values(changes.select(nearby_months), _MONTH)
        ).select(changes.columns)
        day = F.unix_date("sale_date")
        min_day, max_day = stored.agg(
            F.min(day) - LOOKBACK_DAYS, F.max(day) + LOOKBACK_DAYS
        ).first()
        changes = changes.filter(day.between(min_day, max_day))
        customer_entries = filter_history_window(stored, changes, LOOKBACK_DAYS).union(
            tombstones
        )
        active_entries = first_per_key(
            customer_entries, _ENTRY_KEY_COLUMNS, _latest_first()
        ).filter("counts")
        active_sales = materialize(active_entries.select(*SALE_COLUMNS))

        # Encode affected days as one bitmask per 64-day bucket, so a week spans at most two rows.
        affected_day = F.explode(F.sequence(day, day + LOOKBACK_DAYS)).alias("day")
        day_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod("day", F.lit(64))
        )
        day_masks = (
            changes.select("customer_id", affected_day)
            .groupBy("customer_id", F.shiftright("day", 6).alias("stretch"))
            .agg(F.bit_or(day_bit).alias("days"))
        )
        bucketed = active_sales.withColumn("stretch", F.shiftright(day, 6))
        joined = skew_join(bucketed, day_masks, ["customer_id", "stretch"])
        return active_sales, joined.filter(
            F.getbit("days", F.pmod(day, F.lit(64))) == 1
        ).select(*SALE_COLUMNS)

    def result(self) -> DataFrame:
        entries = self.scores.read().drop(_MONTH)
        duplicate_filter = Sieve.of_repeats(entries, ["transaction_id"])
        latest = deduplicate(
            entries, _ENTRY_KEY_COLUMNS, _latest_first(), duplicate_filter
        )
        return latest.filter("counts").drop("revision", "counts")
