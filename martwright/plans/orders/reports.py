"""Reports on the normalised tables, whether stored or computed on the fly.

Orders are aggregated before joining to customers, products or sales reps, which reduces each hot
key to a single row and avoids join skew.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import money_or_zero, money_sum
from martwright.operators.joins import skew_join

# The sketch is exact up to 2^13 distinct customers and has a 1.1% standard error above that.
_SKETCH_LG_NOM_ENTRIES = 13


def _order_value() -> Column:
    return F.col("quantity") * F.col("order_unit_price")


def city_customer_totals(
    customers: DataFrame, orders: DataFrame, city: str
) -> DataFrame:
    """Return total order value per customer in ``city`` (0.00 if no orders), highest first."""
    customer_totals = orders.groupBy("customer_id").agg(
        money_sum(_order_value()).alias("spent")
    )
    return (
        customers.filter(F.col("customer_city") == city)
        .join(customer_totals, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "customer_email",
            money_or_zero("spent").alias("total_order_value"),
        )
        .orderBy(F.desc("total_order_value"), "customer_id")
    )


def top_products_by_quantity(
    products: DataFrame, orders: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products by quantity sold, breaking ties by name, then ID."""
    product_totals = orders.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    return (
        products.select("product_id", "product_name")
        .join(product_totals, "product_id")
        .orderBy(
            F.desc("total_quantity_sold"),
            F.asc_nulls_last("product_name"),
            "product_id",
        )
        .limit(k)
    )


def rep_unique_customers(sales_reps: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the exact distinct customer count for every sales rep."""
    count_col = "unique_customers_handled"
    counts = orders.groupBy("sales_rep_id").agg(
        F.count_distinct("customer_id").alias(count_col)
    )
    return (
        sales_reps.select("sales_rep_id", "sales_rep_name", "sales_rep_email")
        .join(counts, "sales_rep_id", "left")
        .fillna(0, [count_col])
        .orderBy(F.desc(count_col), F.asc_nulls_last("sales_rep_name"), "sales_rep_id")
    )


def high_value_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: Decimal | int,
) -> DataFrame:
    """Return orders worth more than ``threshold`` at the price paid, highest first."""
    with_totals = orders.drop("sales_rep_id").withColumn(
        "order_total_value", _order_value()
    )
    high_value = with_totals.filter(F.col("order_total_value") > threshold)
    enriched = high_value
    for entity_df, join_key, name_col in (
        (customers, "customer_id", "customer_name"),
        (products, "product_id", "product_name"),
    ):
        enriched = skew_join(
            enriched,
            entity_df.select(join_key, name_col),
            [join_key],
            "left",
            counted_on=high_value,
        )
    return enriched.select(
        "order_id",
        "order_date",
        "customer_name",
        "product_name",
        "quantity",
        "order_unit_price",
        "order_total_value",
    ).orderBy(F.desc("order_total_value"), "order_id")


def never_ordered_products(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Return products that have no orders. ``catalogue`` must include ``category_name``."""
    return (
        catalogue.join(orders.select("product_id").distinct(), "product_id", "anti")
        .select("product_id", "product_name", "category_name", "unit_price")
        .orderBy("product_id")
    )


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a bounded-size customer sketch per sales rep and month.

    Theta sketches are used because their merged estimate does not depend on row order.
    """
    month = F.trunc("order_date", "month").alias("month")
    # Hash the ID first because sketches ignore empty strings.
    customer_sketch = F.theta_sketch_agg(
        F.xxhash64("customer_id"), _SKETCH_LG_NOM_ENTRIES
    )
    return orders.groupBy("sales_rep_id", month).agg(
        F.count("*").alias("order_count"), customer_sketch.alias("customers")
    )


def estimate_rep_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches from any period to estimate distinct customers per sales rep."""
    merged_sketch = F.theta_union_agg("customers", _SKETCH_LG_NOM_ENTRIES)
    return sketches.groupBy("sales_rep_id").agg(
        F.sum("order_count").alias("order_count"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_customers"),
    )
