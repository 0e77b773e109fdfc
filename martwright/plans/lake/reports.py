"""Reports and data quality checks on the lake files.

The reports use the raw data as is, including duplicate rows and cancelled orders.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import ISO_DATE_FORMAT, parse_date
from martwright.functions.numbers import money_or_zero, money_ratio, money_sum
from martwright.operators.constraints import find_orphan_keys
from martwright.operators.joins import skew_join
from martwright.operators.ranking import top_with_ties
from martwright.plans.lake.files import Lake

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city")
_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price")

# Order totals are whole currency units, while item totals have cents.
_TOTAL_TOLERANCE = Decimal("0.50")


def _select_customers(lake: Lake) -> DataFrame:
    return lake.customers.withColumnRenamed("name", "customer_name").select(
        *_CUSTOMER_COLUMNS
    )


def _compute_customer_totals(lake: Lake, how: str) -> DataFrame:
    """Compute order totals per customer, equivalent to joining the raw rows and then aggregating.

    To avoid join fan-out, both sides are pre-aggregated and the totals are multiplied by the
    number of identical customer rows.
    """
    customers = (
        _select_customers(lake)
        .groupBy(*_CUSTOMER_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    order_totals = lake.orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("amount"),
        F.count("total_amount").alias("amounts"),
    )
    avg_order_value = money_ratio(F.col("amount"), F.col("amounts"))
    return skew_join(customers, order_totals, ["customer_id"], how).select(
        *_CUSTOMER_COLUMNS,
        F.coalesce(F.col("copies") * F.col("orders"), F.lit(0)).alias("order_count"),
        (F.col("copies") * F.col("amount")).alias("total_order_value"),
        avg_order_value.cast("decimal(22,2)").alias("avg_order_value"),
    )


def customer_order_counts(lake: Lake) -> DataFrame:
    """Return the order count for every customer, in descending order."""
    counts = _compute_customer_totals(lake, "left").select(
        *_CUSTOMER_COLUMNS, F.col("order_count").alias("total_orders")
    )
    return counts.orderBy(
        F.desc("total_orders"), F.asc_nulls_last("customer_name"), "customer_id"
    )


def top_customers(lake: Lake, k: int) -> DataFrame:
    """Return the top ``k`` customers by total order value, breaking ties by customer ID."""
    sort_keys = [
        F.desc_nulls_last("total_order_value"),
        *map(F.asc_nulls_last, _CUSTOMER_COLUMNS),
    ]
    return _compute_customer_totals(lake, "inner").orderBy(sort_keys).limit(k)


def top_customers_with_ties(lake: Lake, max_rank: int) -> DataFrame:
    """Return customers whose dense rank by total order value is at most ``max_rank``."""
    return top_with_ties(
        _compute_customer_totals(lake, "inner"),
        "total_order_value",
        max_rank,
        dense=True,
    )


def city_products(lake: Lake, city: str) -> DataFrame:
    """Return the distinct purchased products and prices per customer name in ``city``."""
    city_customers = _select_customers(lake).filter(F.col("city") == city).distinct()
    # Salting cannot spread identical rows across partitions, so deduplicate before each join.
    order_keys = lake.orders.select("order_id", "customer_id").distinct()
    city_orders = skew_join(
        order_keys, city_customers, ["customer_id"], counted_on=lake.orders
    )
    order_customers = city_orders.select("order_id", "customer_name", "city").distinct()
    items = lake.line_items.select("order_id", *_PRODUCT_COLUMNS).distinct()
    purchases = skew_join(
        items, order_customers, ["order_id"], counted_on=lake.line_items
    )
    distinct_purchases = purchases.select(
        "customer_name", "city", *_PRODUCT_COLUMNS
    ).distinct()
    return distinct_purchases.orderBy(
        *map(F.asc_nulls_last, ("customer_name", "product_name", *_PRODUCT_COLUMNS))
    )


def _with_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row ID so joins and sorts can spread heavily duplicated rows across partitions.

    The ID is deterministic across task retries when ``df`` is a file scan.
    """
    return df.withColumn(id_column, F.monotonically_increasing_id())


def order_lines(lake: Lake) -> DataFrame:
    """Join line items to their orders and customers, sorted by order date and customer name."""
    order_date = parse_date(F.col("order_date"), [ISO_DATE_FORMAT], padded=True).alias(
        "order_date"
    )
    parsed_orders = lake.orders.select("order_id", "customer_id", "status", order_date)
    orders = _with_row_id(parsed_orders, "order_at")
    customers = _with_row_id(_select_customers(lake), "customer_at")
    items = _with_row_id(lake.line_items.drop("line_item_id", "product_id"), "item_at")
    customer_orders = skew_join(orders, customers, ["customer_id"]).drop("customer_id")
    lines = skew_join(items, customer_orders, ["order_id"])
    sort_keys = ("order_date", "customer_name", "customer_at", "order_at", "item_at")
    return lines.orderBy(*map(F.asc_nulls_last, sort_keys)).select(
        "customer_name",
        "order_date",
        "product_name",
        "quantity",
        "category",
        "city",
        "order_id",
        "unit_price",
        "total_price",
        "status",
    )


def unreconciled_orders(lake: Lake) -> DataFrame:
    """Return orders whose total or item count does not match their deduplicated line items."""
    has_order_id = F.col("order_id").isNotNull()
    grouped_orders = lake.orders.filter(has_order_id).groupBy("order_id")
    order_totals = grouped_orders.agg(
        *(F.max(name).alias(name) for name in ("total_amount", "num_items"))
    )
    grouped_items = lake.line_items.filter(has_order_id).distinct().groupBy("order_id")
    item_totals = grouped_items.agg(
        money_sum("total_price").alias("item_total"), F.count("*").alias("item_count")
    )
    joined = (
        order_totals.join(item_totals, "order_id", "left")
        .withColumn("item_total", money_or_zero("item_total"))
        .fillna(0, ["item_count"])
    )
    total = F.col("total_amount").cast("decimal(19,0)")
    within_tolerance = F.col("item_total").between(
        total - _TOTAL_TOLERANCE, total + _TOTAL_TOLERANCE
    )
    checked = joined.withColumns(
        {
            "amount_ok": within_tolerance.eqNullSafe(True),
            "count_ok": F.col("num_items").eqNullSafe(F.col("item_count")),
        }
    )
    return checked.filter(~(F.col("amount_ok") & F.col("count_ok")))


def orphans(lake: Lake) -> DataFrame:
    """Find customer IDs in orders and order IDs in line items that have no parent row."""

    def find_missing_keys(
        child_table: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        return find_orphan_keys(child_df, parent_df, key).select(
            F.lit(child_table).alias("child_table"),
            F.col(key).alias("missing_key"),
            "child_rows",
        )

    return find_missing_keys(
        "lake_orders", lake.orders, lake.customers, "customer_id"
    ).union(
        find_missing_keys("lake_line_items", lake.line_items, lake.orders, "order_id")
    )
