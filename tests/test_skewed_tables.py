"""End-to-end data skew tests: a third of the rows share a key and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from martwright.operators.changes import update_where
from martwright.plans.orders import expected_sql as orders_sql
from martwright.plans.orders import queries as orders
from martwright.plans.orders import reports as order_reports
from martwright.plans.orders.normalize import normalize_orders
from martwright.plans.warehouse import expected_sql as warehouse_sql
from martwright.plans.warehouse import reports as sales_reports
from martwright.plans.warehouse.load import load_warehouse
from martwright.plans.warehouse.rollups import StarRollups
from martwright.plans.warehouse.star import FACT_COLUMNS
from martwright.sources.readers import read_table, get_table_path
from tests.support import assert_matches_sql

SKEWED_COLUMNS = {
    "orders_flat": ["order_id", "customer_id", "product_id", "sales_rep_id"],
    "master_entries": ["customer_id"],
    "retail_transactions": [
        "transaction_id",
        "store_name",
        "product_name",
        "customer_id",
    ],
    "city_regions": [],
}


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    for table, columns in SKEWED_COLUMNS.items():
        df = read_table(spark, str(data_root / "sf0.001"), table)
        for column in columns:
            use_hot_key = F.hash(df.columns[0], F.lit(column)) % 3 == 0
            df = update_where(df, use_hot_key, {column: F.lit("hot")})
        df.write.parquet(get_table_path(output_dir, table))
    return output_dir


def test_order_tables_and_reports_match_sql_on_skewed_data(
    spark, skewed, tmp_path, at_scale
):
    input_paths = get_table_path(skewed, "orders_flat"), get_table_path(
        skewed, "master_entries"
    )
    _, products_df, customers_df, reps_df, orders_df = normalize_orders(
        spark, *input_paths, str(tmp_path)
    )
    high_value_df = order_reports.high_value_orders(
        orders_df, customers_df, products_df, 10000
    )
    for result_df, sql in (
        (orders_df, orders_sql.NORMALIZED_ORDERS),
        (high_value_df, orders_sql.HIGH_VALUE_ORDERS),
        (
            order_reports.rep_unique_customers(reps_df, orders_df),
            orders_sql.REP_UNIQUE_CUSTOMERS,
        ),
        (orders.update_anomaly_rows(spark, skewed), orders_sql.NON_CANONICAL_CELLS),
    ):
        assert_matches_sql(result_df, sql, skewed)


def test_warehouse_tables_and_reports_match_sql_on_skewed_data(
    spark, skewed, tmp_path, at_scale
):
    input_paths = get_table_path(skewed, "retail_transactions"), get_table_path(
        skewed, "city_regions"
    )
    rollups = StarRollups(load_warehouse(spark, *input_paths, str(tmp_path)))
    for result_df, sql in (
        (rollups.schema.fact_sales.select(*FACT_COLUMNS), warehouse_sql.SALES_FACTS),
        (
            sales_reports.monthly_category_revenue(rollups),
            warehouse_sql.MONTHLY_CATEGORY_REVENUE,
        ),
        (sales_reports.month_over_month(rollups), warehouse_sql.MONTH_OVER_MONTH),
        (
            sales_reports.region_store_revenue(rollups),
            warehouse_sql.REGION_STORE_REVENUE,
        ),
        (rollups.table_sizes(), warehouse_sql.TABLE_ROW_COUNTS),
    ):
        assert_matches_sql(result_df, sql, skewed)
