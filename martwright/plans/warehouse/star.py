"""The stored star schema: four dimension tables and a sales fact table partitioned by month."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_key
from martwright.operators.constraints import ForeignKey, UniqueKey
from martwright.plans.warehouse.cleaning import AMOUNT_TYPE
from martwright.sources.stored import StoredTable, laid_out

MONTH_KEY = "month_key"

FACT_COLUMNS = (
    "sale_id",
    "transaction_id",
    "date_key",
    "store_key",
    "product_key",
    "customer_key",
    "units_sold",
    "unit_price_at_sale",
    "total_sale_amount",
    "discount_amount",
    "net_sale_amount",
)

# Source lineage of each fact row. Merges use it to distinguish corrections from stale resends,
# and to recompute a product's attributes when a correction invalidates its latest sale.
LINEAGE_COLUMNS = (
    "export_date",
    "line_no",
    "first_load",
    "last_load",
    "category_as_given",
)

UNIQUE_KEYS = (
    UniqueKey("dim_date", "date_key"),
    UniqueKey("dim_store", "store_key"),
    UniqueKey("dim_product", "product_key"),
    UniqueKey("dim_customer", "customer_key"),
    UniqueKey("fact_sales", "sale_id"),
    UniqueKey("fact_sales", "transaction_id"),
    ForeignKey("fact_sales", "date_key", "dim_date"),
    ForeignKey("fact_sales", "store_key", "dim_store"),
    ForeignKey("fact_sales", "product_key", "dim_product"),
    ForeignKey("fact_sales", "customer_key", "dim_customer"),
)


class StarSchema(NamedTuple):
    """The warehouse tables. The grain of the fact table is one row per transaction."""

    dim_date: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> StarSchema:
        """Read the tables stored in ``warehouse_dir``."""
        return cls(
            *(
                StoredTable(spark, f"{warehouse_dir}/{name}").read()
                for name in cls._fields
            )
        )


def fact_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the month-partitioned fact table in ``warehouse_dir``."""
    return StoredTable(spark, f"{warehouse_dir}/fact_sales", MONTH_KEY)


def with_measures(sales_df: DataFrame) -> DataFrame:
    """Add price, discount and net amount measures. A missing discount column defaults to zero."""
    discount = (
        F.col("discount_amount") if "discount_amount" in sales_df.columns else F.lit(0)
    )
    return sales_df.withColumns(
        {
            "unit_price_at_sale": F.col("unit_price"),
            "discount_amount": discount.cast(AMOUNT_TYPE),
            "net_sale_amount": (F.col("total_sale_amount") - discount).cast(
                AMOUNT_TYPE
            ),
        }
    )


def by_month(facts_df: DataFrame) -> DataFrame:
    """Derive the month key from ``date_key``, then rebalance and sort for a partitioned write."""
    return laid_out(
        facts_df.withColumn(MONTH_KEY, month_key(F.col("date_key"))),
        MONTH_KEY,
        "date_key",
    )


def partition_by_month_without_shuffle(facts_df: DataFrame) -> DataFrame:
    """Like ``by_month``, but without a shuffle: each task writes one file per month it holds."""
    keyed_df = facts_df.withColumn(MONTH_KEY, month_key(F.col("date_key")))
    return keyed_df.sortWithinPartitions(MONTH_KEY, "date_key")


def filter_facts_by_date_range(
    facts_df: DataFrame, start_key: int, end_key: int
) -> DataFrame:
    """Filter stored facts to an inclusive date key range, pruning other month partitions."""
    return facts_df.filter(
        F.col(MONTH_KEY).between(start_key // 100, end_key // 100)
        & F.col("date_key").between(start_key, end_key)
    )
