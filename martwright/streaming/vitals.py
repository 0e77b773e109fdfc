"""Streaming jobs for bedside vital sign readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    to_micros,
    micros_between,
    utc_date,
    utc_week_start,
)
from martwright.operators.joins import find_new_rows
from martwright.operators.screening import (
    filter_accepted,
    filter_rejected,
    with_rejection_reason,
)
from martwright.plans.hospital import vitals
from martwright.plans.hospital.vitals import DATE_COLUMN
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.stored import laid_out
from martwright.streaming.job import StreamJob
from martwright.streaming.sinks import (
    append_once,
    is_batch_pending,
    collect_partition_values,
)

_WEEK = "measured_week"


class ReadingStore(StreamJob):
    """Appends deduplicated readings to ``readings``, partitioned by date, however late they arrive.

    Readings missing a stay, metric or timestamp go to ``quarantine``. Duplicates share a date, so
    deduplication scans only the batch's date partitions and needs no streaming state.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.readings, self.quarantine = self.table(
            "readings", DATE_COLUMN
        ), self.table("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        validated = materialize(
            with_rejection_reason(batch_df.distinct(), vitals.missing_field_checks())
        )

        def append_readings() -> None:
            valid_readings = vitals.with_measured_date(filter_accepted(validated))
            partition_dates = collect_partition_values(valid_readings, DATE_COLUMN)
            new_readings = find_new_rows(
                valid_readings,
                self.readings.read(partition_dates, valid_readings.schema),
                "reading_id",
            )
            append_once(
                self.readings,
                vitals.in_time_order(new_readings),
                batch_id,
                vitals.in_time_order,
            )

        def append_quarantine() -> None:
            existing = self.quarantine.read(if_missing=validated.schema)
            append_once(
                self.quarantine,
                find_new_rows(filter_rejected(validated), existing, "reading_id"),
                batch_id,
            )

        run_concurrently(self.spark, append_readings, append_quarantine)

    def result(self) -> DataFrame:
        return self.readings.read()


class LiveStatistics(StreamJob):
    """Maintains windowed statistics in ``buckets`` and routes late data to ``late_readings``.

    Lateness depends only on a reading's measured and received timestamps. Readings are deduplicated
    against the IDs in ``counted`` for the batch's weeks. The result is therefore independent of batch
    boundaries and file arrival order, and no reading is dropped for being too old.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        width: timedelta = vitals.HOUR,
        late_after: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, base_path)
        self.width, self.late_after = width, late_after
        self.buckets, self.late_readings = self.table(
            "buckets", DATE_COLUMN
        ), self.table("late_readings")
        self.counted = self.table("counted", _WEEK)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if not is_batch_pending(self.counted, batch_id):
            return
        valid_readings = vitals.filter_valid_readings(batch_df).withColumn(
            _WEEK, utc_week_start(F.col("measured_at"))
        )
        processed_ids = self.counted.read(
            collect_partition_values(valid_readings, _WEEK), valid_readings.schema
        )
        new_readings = materialize(
            find_new_rows(valid_readings.distinct(), processed_ids, "reading_id")
        )
        is_late = micros_between(
            F.col("measured_at"), F.col("received_at")
        ) > to_micros(self.late_after)
        run_concurrently(
            self.spark,
            lambda: self._add_to_buckets(new_readings.filter(~is_late), batch_id),
            lambda: append_once(
                self.late_readings, new_readings.filter(is_late).drop(_WEEK), batch_id
            ),
        )
        # Commit the IDs last, so a retry after a partial failure finds the same new readings.
        partition_by_week = partial(laid_out, partition_by=_WEEK)
        append_once(
            self.counted,
            partition_by_week(new_readings.select("reading_id", _WEEK)),
            batch_id,
            partition_by_week,
        )

    def _add_to_buckets(self, readings: DataFrame, batch_id: str) -> None:
        if not is_batch_pending(self.buckets, batch_id):
            return
        bucket_date = utc_date(F.col("bucket_start"))
        batch_stats = vitals.compute_bucket_statistics(readings, self.width).withColumn(
            DATE_COLUMN, bucket_date
        )
        partition_dates = collect_partition_values(batch_stats, DATE_COLUMN)
        merged = vitals.merge_statistics(
            self.buckets.read(partition_dates, batch_stats.schema).unionByName(
                batch_stats
            )
        )
        self.buckets.replace(
            partition_dates,
            laid_out(merged.withColumn(DATE_COLUMN, bucket_date), DATE_COLUMN),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.buckets.read().drop(DATE_COLUMN)
