"""Management summaries of completed stays. They contain no patient names, IDs or notes."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import to_micros, micros_between, utc_date
from martwright.functions.numbers import money_sum
from martwright.sources.stored import StoredTable


def _get_completed_stays(admissions: DataFrame) -> DataFrame:
    admitted_at = F.col("admitted_at")
    discharged_at = F.col("discharged_at")
    return admissions.filter(discharged_at >= admitted_at).withColumns(
        {
            "discharge_date": utc_date(discharged_at),
            # Integer microseconds sum exactly in any order; use decimal to avoid bigint overflow.
            "stay": micros_between(admitted_at, discharged_at).cast("decimal(18,0)"),
        }
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("discharges"),
        F.count_distinct("patient_id").alias("patients"),
        money_sum("total_cost").alias("total_cost"),
    ]


def build_daily_summary(admissions: DataFrame) -> DataFrame:
    """Aggregate discharges, patients, cost and stay hours by UTC date, ward and diagnosis group."""
    stay_hours = F.sum("stay").cast("double") / to_micros(timedelta(hours=1))
    grouped = _get_completed_stays(admissions).groupBy(
        "discharge_date", "ward", "diagnosis_group"
    )
    return grouped.agg(*_summary_aggregates(), stay_hours.alias("stay_hours"))


def open_summary_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the summary table, partitioned by discharge date."""
    return StoredTable(spark, path, "discharge_date")


def extract_summary(
    admissions: DataFrame,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the summary table for one day or an inclusive date range, and return the full table.

    Only the partitions for those dates are overwritten. With no dates, run a full refresh.
    """
    spark = admissions.sparkSession
    table = open_summary_table(spark, path)

    def summarise(stays: DataFrame) -> DataFrame:
        # The output has few rows but many date partitions, so spread the writes across all cores.
        num_partitions = spark.sparkContext.defaultParallelism
        return build_daily_summary(stays).repartition(num_partitions, "discharge_date")

    if not (first_day or last_day):
        return table.write(summarise(admissions)).read()
    first_day, last_day = first_day or last_day, last_day or first_day
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    start = datetime.combine(first_day, time(), UTC)
    discharged_at = F.col("discharged_at")
    stays = admissions.filter(
        (discharged_at >= start) & (discharged_at < start + timedelta(len(days)))
    )
    return table.replace(days, summarise(stays)).read()


def build_monthly_ward_report(admissions: DataFrame) -> DataFrame:
    """Aggregate discharges, cost, mean length of stay and readmission rate by UTC month and ward."""
    stay_days = F.sum("stay").cast("double") / to_micros(timedelta(days=1))
    return (
        _get_completed_stays(admissions)
        .groupBy(
            F.year("discharge_date").cast("smallint").alias("year"),
            F.month("discharge_date").cast("smallint").alias("month_number"),
            "ward",
        )
        .agg(
            *_summary_aggregates(),
            (stay_days / F.count("*")).alias("avg_stay_days"),
            F.avg(F.col("readmitted_30d").cast("int")).alias("readmission_rate"),
        )
    )
