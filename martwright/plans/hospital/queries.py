"""Hospital job entry points. Each reads ``admissions`` or ``icu_vitals`` from an input folder."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.hospital import monitoring, summaries, vitals
from martwright.sources.outputs import write_once
from martwright.sources.readers import read_table
from martwright.sources.scratch import new_scratch_path

# Models are trained on stays admitted before this UTC date.
GO_LIVE_DATE = date(2024, 1, 1)


def _admissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "admissions")


def _read_vitals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "icu_vitals")


def vitals_time_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 10, 7, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 10, 14, 6, tzinfo=UTC),
) -> DataFrame:
    """Write the readings partitioned by date, then read a time range using partition pruning."""
    series_table = vitals.open_series_table(spark, new_scratch_path(spark, "readings"))
    vitals.write_series(_read_vitals(spark, folder), series_table)
    return vitals.read_time_range(series_table, start, end).drop(
        "received_at", vitals.DATE_COLUMN
    )


def downsample_vitals(
    spark: SparkSession, folder: str, width: timedelta = vitals.HOUR
) -> DataFrame:
    """Write statistics per stay, metric and time bucket (hourly by default)."""
    bucket_stats = vitals.downsample(_read_vitals(spark, folder), width)
    return write_once(bucket_stats, new_scratch_path(spark, "hourly"))


def approx_baseline_deciles(
    spark: SparkSession,
    folder: str,
    before: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Estimate the deciles of each vital sign, for use as bin edges in drift monitoring."""
    return vitals.estimate_deciles(_read_vitals(spark, folder), before)


def nightly_summary_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily summary of all completed stays. It contains no personal identifiers."""
    return summaries.extract_summary(
        _admissions(spark, folder), new_scratch_path(spark, "summary")
    )


def monthly_ward_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report discharges, cost, length of stay and readmission rate by month and ward."""
    return summaries.build_monthly_ward_report(_admissions(spark, folder))


def feature_drift_psi(
    spark: SparkSession, folder: str, live_from: date = GO_LIVE_DATE
) -> DataFrame:
    """Compute each feature's weekly population stability index (PSI) against the training baseline."""
    output_dir = new_scratch_path(spark, "monitoring")
    return monitoring.monitor_features(
        _admissions(spark, folder), live_from, output_dir
    )


def readmission_model(
    spark: SparkSession, folder: str, live_from: date = GO_LIVE_DATE
) -> DataFrame:
    """Train on stays before ``live_from`` and predict readmission risk for later stays."""
    output_dir = new_scratch_path(spark, "readmission")
    return monitoring.train_and_score(_admissions(spark, folder), live_from, output_dir)


def score_drift_psi(
    spark: SparkSession, folder: str, live_from: date = GO_LIVE_DATE
) -> DataFrame:
    """Compute the weekly PSI of the risk scores against the training scores."""
    output_dir = new_scratch_path(spark, "monitoring")
    return monitoring.monitor_scores(_admissions(spark, folder), live_from, output_dir)


def drift_triggered_retraining(
    spark: SparkSession, folder: str, live_from: date = GO_LIVE_DATE
) -> DataFrame:
    """Retrain if the latest full week has drifted, and score the current week."""
    registry_dir = new_scratch_path(spark, "registry")
    return monitoring.retrain_on_drift(
        _admissions(spark, folder), live_from, registry_dir
    )
