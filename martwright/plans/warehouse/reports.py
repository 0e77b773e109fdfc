"""Revenue reports and load checks. Revenue is always gross, before any discount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_name
from martwright.functions.numbers import MONEY_TOTAL_TYPE, money_ratio
from martwright.operators.ranking import top_with_ties
from martwright.plans.warehouse.cleaning import AMOUNT_TYPE
from martwright.plans.warehouse.rollups import Rollups


def _month_labels() -> list[Column]:
    month = F.col("month")
    return [
        F.year(month).cast("smallint").alias("year"),
        month_name(month).alias("month_name"),
    ]


def _avg_sale_amount() -> Column:
    return money_ratio(F.col("revenue"), F.col("transactions")).cast(AMOUNT_TYPE)


def monthly_category_revenue(sales: Rollups) -> DataFrame:
    """Return revenue, units and average sale per category by month, then descending revenue."""
    ordered = sales.by_category(monthly=True).orderBy(
        "month", F.desc("revenue"), "category"
    )
    return ordered.select(
        *_month_labels(),
        "category",
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_units_sold"),
        _avg_sale_amount().alias("avg_transaction_value"),
    )


def _store_totals(sales: Rollups, *extra_columns: Column) -> DataFrame:
    return sales.by_store().select(
        "store_name",
        "city",
        "region",
        F.col("revenue").alias("total_revenue"),
        F.col("transactions").alias("total_transactions"),
        *extra_columns,
    )


def top_stores(sales: Rollups, k: int) -> DataFrame:
    """Return the top ``k`` stores by revenue, breaking ties by name."""
    metrics = _avg_sale_amount().alias("avg_basket_value"), F.col("units").alias(
        "total_units_sold"
    )
    return (
        _store_totals(sales, *metrics)
        .orderBy(F.desc("total_revenue"), "store_name")
        .limit(k)
    )


def top_stores_with_ties(sales: Rollups, max_rank: int) -> DataFrame:
    """Return the stores with a revenue rank of at most ``max_rank``, including ties."""
    return top_with_ties(_store_totals(sales), "total_revenue", max_rank)


def month_over_month(sales: Rollups, *, restart_each_year: bool = False) -> DataFrame:
    """Compare each month's revenue with the most recent earlier month that had sales."""
    # The window input has only one row per calendar month.
    partition_columns = [F.year("month")] if restart_each_year else []
    previous = F.lag("revenue").over(
        Window.partitionBy(*partition_columns).orderBy("month")
    )
    change = (F.col("revenue") - F.col("previous")).cast(MONEY_TOTAL_TYPE)
    with_previous = sales.by_month().withColumn("previous", previous).orderBy("month")
    return with_previous.select(
        *_month_labels(),
        F.col("revenue").alias("current_month_revenue"),
        F.col("units").alias("current_month_units"),
        F.col("previous").alias("prev_month_revenue"),
        change.alias("mom_change_amount"),
        money_ratio(change * 100, F.col("previous")).alias("mom_change_pct"),
    )


def category_revenue(sales: Rollups) -> DataFrame:
    """Return revenue and units by category, ordered by descending revenue."""
    ordered = sales.by_category(monthly=False).orderBy(F.desc("revenue"), "category")
    return ordered.select(
        "category",
        F.col("revenue").alias("gross_revenue"),
        F.col("units").alias("total_units"),
    )


def monthly_revenue(sales: Rollups) -> DataFrame:
    """Return revenue by month, in chronological order."""
    ordered = sales.by_month().orderBy("month")
    return ordered.select(
        *_month_labels(),
        F.month("month").cast("smallint").alias("month_number"),
        F.col("revenue").alias("monthly_revenue"),
    )


def region_store_revenue(sales: Rollups) -> DataFrame:
    """Return revenue by store, ordered by region, then descending revenue."""
    return (
        sales.by_store()
        .select("region", "store_name", "city", F.col("revenue").alias("store_revenue"))
        .orderBy(F.asc_nulls_last("region"), F.desc("store_revenue"), "store_name")
    )
