"""Bedside vitals: date-partitioned storage, range queries, downsampling and latest values per stay.

Monitors have at-least-once delivery, and duplicates of a reading are identical in all columns.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import bucket_start, utc_date
from martwright.functions.numbers import is_finite
from martwright.sources.stored import StoredTable, laid_out

METRICS = ("heart_rate", "spo2", "resp_rate", "systolic_bp", "temperature")

DATE_COLUMN = "measured_date"
BUCKET_KEYS = ("admission_id", "metric", "bucket_start")
HOUR = timedelta(hours=1)

_REQUIRED_COLUMNS = ("admission_id", "metric", "measured_at")

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DECILE_ACCURACY = 10_000


def missing_field_checks() -> dict[str, Column]:
    """Return a null check for each required column, keyed by rejection reason."""
    return {f"missing_{name}": F.col(name).isNull() for name in _REQUIRED_COLUMNS}


def filter_complete(readings: DataFrame) -> DataFrame:
    """Filter to readings with a non-null admission ID, metric and timestamp, regardless of value."""
    return readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to complete readings with a finite value."""
    return filter_complete(readings).filter(is_finite(F.col("reading")))


def open_series_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the readings table, partitioned by UTC measurement date."""
    return StoredTable(spark, path, DATE_COLUMN)


def with_measured_date(readings: DataFrame) -> DataFrame:
    """Add ``measured_date``, the UTC date of measurement."""
    return readings.withColumn(DATE_COLUMN, utc_date(F.col("measured_at")))


def in_time_order(dated: DataFrame) -> DataFrame:
    """Cluster readings by date and sort them by measurement time for writing."""
    return laid_out(dated, DATE_COLUMN, "measured_at")


def write_series(readings: DataFrame, table: StoredTable) -> StoredTable:
    """Deduplicate the complete readings and write them in time order."""
    return table.write(
        in_time_order(with_measured_date(filter_complete(readings).distinct()))
    )


def read_time_range(table: StoredTable, start: datetime, end: datetime) -> DataFrame:
    """Return the readings in ``[start, end)``, scanning only the matching date partitions."""
    first_day, last_day = (
        bound.astimezone(UTC).date() for bound in (start, end - timedelta.resolution)
    )
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    measured_at = F.col("measured_at")
    return table.read(days).filter((measured_at >= start) & (measured_at < end))


def compute_bucket_statistics(
    readings: DataFrame, width: timedelta = HOUR
) -> DataFrame:
    """Compute count, min, max and mean per stay, metric and time bucket.

    Expects valid, deduplicated readings.
    """
    bucketed = readings.withColumn(
        "bucket_start", bucket_start(F.col("measured_at"), width)
    )
    return bucketed.groupBy(*BUCKET_KEYS).agg(
        F.count("*").alias("reading_count"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    )


def merge_statistics(partial_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``compute_bucket_statistics`` that cover disjoint readings."""
    total_count = F.sum("reading_count")
    return partial_stats.groupBy(*BUCKET_KEYS).agg(
        total_count.alias("reading_count"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        (F.sum(F.col("mean_reading") * F.col("reading_count")) / total_count).alias(
            "mean_reading"
        ),
    )


def downsample(readings: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Drop invalid and duplicate raw readings, then compute statistics per time bucket."""
    return compute_bucket_statistics(
        filter_valid_readings(readings).drop("received_at").distinct(), width
    )


def get_latest_vitals(readings: DataFrame) -> DataFrame:
    """Return each stay's latest value per metric and its latest measurement time across metrics."""

    def get_latest_value(metric: str) -> Column:
        sort_key = F.when(
            F.col("metric") == metric, F.struct("measured_at", "reading_id")
        )
        return F.max_by("reading", sort_key).alias(metric)

    by_stay = filter_valid_readings(readings).groupBy("admission_id")
    return by_stay.agg(
        F.max("measured_at").alias("last_measured_at"), *map(get_latest_value, METRICS)
    )


def estimate_deciles(readings: DataFrame, before: datetime) -> DataFrame:
    """Estimate the nine decile edges of each metric from readings before the given timestamp."""
    is_valid = F.col("metric").isNotNull() & is_finite(F.col("reading"))
    baseline = readings.filter(is_valid & (F.col("measured_at") < before))
    edges = F.percentile_approx(
        "reading", [n / 10 for n in range(1, 10)], _DECILE_ACCURACY
    )
    return (
        baseline.select("reading_id", "metric", "reading")
        .distinct()
        .groupBy("metric")
        .agg(edges.alias("edges"), F.count("*").alias("baseline_count"))
        .select(
            "metric", F.posexplode("edges").alias("index", "edge"), "baseline_count"
        )
        .select(
            "metric", (F.col("index") + 1).alias("decile"), "edge", "baseline_count"
        )
    )
