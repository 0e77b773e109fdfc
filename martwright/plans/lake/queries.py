"""Lake report entry points. Each reads the three lake tables as Parquet from an input folder."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.lake import reports
from martwright.plans.lake.files import Lake
from martwright.sources.readers import read_table


def _read_lake(spark: SparkSession, folder: str) -> Lake:
    return Lake(*(read_table(spark, folder, f"lake_{name}") for name in Lake._fields))


def lake_customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count for every customer."""
    return reports.customer_order_counts(_read_lake(spark, folder))


def lake_top_customers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` customers by total order value."""
    return reports.top_customers(_read_lake(spark, folder), k)


def lake_top_customers_with_ties(
    spark: SparkSession, folder: str, places: int = 3
) -> DataFrame:
    """Return customers whose dense rank by total order value is at most ``places``."""
    return reports.top_customers_with_ties(_read_lake(spark, folder), places)


def lake_city_products(
    spark: SparkSession, folder: str, city: str = "Bangalore"
) -> DataFrame:
    """Return the distinct products purchased by customers in ``city``."""
    return reports.city_products(_read_lake(spark, folder), city)


def lake_reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that do not reconcile with their line items."""
    return reports.unreconciled_orders(_read_lake(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned customer IDs in orders and orphaned order IDs in line items."""
    return reports.orphans(_read_lake(spark, folder))
