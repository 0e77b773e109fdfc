"""Order jobs that read ``orders_flat`` and ``master_entries`` from an input folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import constraints, entities
from martwright.operators.changes import delete_where
from martwright.operators.dependencies import measure_dependencies
from martwright.operators.joins import skew_join
from martwright.plans.orders import model, normalize, reports, upkeep
from martwright.plans.orders.model import CUSTOMER, ENTITIES, PRODUCT, SALES_REP
from martwright.sources.outputs import write_all, write_once
from martwright.sources.readers import read_table, get_table_path
from martwright.sources.scratch import new_scratch_path
from martwright.sources.sizes import repartition_small_input

RETENTION_START = date(2023, 1, 1)


def _read_flat_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "orders_flat")


def _read_master_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "master_entries")


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.extract_orders(_read_flat_orders(spark, folder))


def _read_entity_table(
    spark: SparkSession, folder: str, entity: entities.Entity
) -> DataFrame:
    return entities.build_entity_table(
        _read_flat_orders(spark, folder), entity, _read_master_entries(spark, folder)
    )


def normalize_orders_3nf(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate the five normalised tables; return the orders."""
    flat_path = get_table_path(folder, "orders_flat")
    entries_path = get_table_path(folder, "master_entries")
    return normalize.normalize_orders(
        spark, flat_path, entries_path, new_scratch_path(spark, "orders")
    ).orders


def extract_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the categories and products tables; return them joined on ``category_id``."""
    categories, products = normalize.split_categories(
        _read_entity_table(spark, folder, PRODUCT)
    )
    tables = {"categories": categories, "products": products}
    stored = write_all(tables, new_scratch_path(spark, "orders"))
    return skew_join(
        stored["products"], stored["categories"], ["category_id"], "left"
    ).select("product_id", "product_name", "category_id", "category_name", "unit_price")


def apply_master_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalised tables, upsert the master data entries and return the changes."""
    database_path = new_scratch_path(spark, "orders")
    normalize.decompose(_read_flat_orders(spark, folder)).store(database_path)
    return upkeep.apply_entries(_read_master_entries(spark, folder), database_path)


def purge_old_orders(
    spark: SparkSession, folder: str, keep_from: date = RETENTION_START
) -> DataFrame:
    """Write the tables, purge old orders and count deleted and retained orders per customer."""
    database_path = new_scratch_path(spark, "orders")
    normalize.decompose(
        _read_flat_orders(spark, folder), _read_master_entries(spark, folder)
    ).store(database_path)
    return upkeep.purge_orders(spark, database_path, keep_from)


def insert_orders_checked(
    spark: SparkSession, folder: str, offered_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Load rows dated before ``offered_from``, then insert the rest with constraints enforced."""
    database_path = new_scratch_path(spark, "orders")
    flat_orders = _read_flat_orders(spark, folder)
    is_before_cutoff = F.col("order_date") < offered_from
    normalize.decompose(
        flat_orders.filter(is_before_cutoff), _read_master_entries(spark, folder)
    ).store(database_path)
    screened = upkeep.insert_orders(
        delete_where(flat_orders, is_before_cutoff), database_path
    )
    is_inserted = F.col("reason").isNull().alias("inserted")
    return screened.select("line_no", "order_id", is_inserted, "reason")


def check_entity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find column rule violations in the normalised customers, products and sales reps."""
    violations = (
        normalize.find_entity_violations(
            entity, _read_entity_table(spark, folder, entity)
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.union, violations)


def city_customer_totals(
    spark: SparkSession, folder: str, city: str = "Mumbai"
) -> DataFrame:
    """Return the total order value for each customer in ``city``."""
    customers = _read_entity_table(spark, folder, CUSTOMER)
    return reports.city_customer_totals(customers, _read_orders(spark, folder), city)


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by quantity sold."""
    products = _read_entity_table(spark, folder, PRODUCT.only("product_name"))
    return reports.top_products_by_quantity(products, _read_orders(spark, folder), k)


def rep_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers per sales rep."""
    reps = _read_entity_table(
        spark, folder, SALES_REP.only("sales_rep_name", "sales_rep_email")
    )
    return reports.rep_unique_customers(reps, _read_orders(spark, folder))


def high_value_orders(
    spark: SparkSession, folder: str, threshold: int = 10000
) -> DataFrame:
    """Return orders worth more than ``threshold``, with customer and product names."""
    customers = _read_entity_table(spark, folder, CUSTOMER.only("customer_name"))
    products = _read_entity_table(spark, folder, PRODUCT.only("product_name"))
    return reports.high_value_orders(
        _read_orders(spark, folder), customers, products, threshold
    )


def never_ordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that have no orders."""
    catalogue = _read_entity_table(spark, folder, PRODUCT).withColumnRenamed(
        "category", "category_name"
    )
    return reports.never_ordered_products(catalogue, _read_orders(spark, folder))


def approx_rep_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches and merge them to estimate distinct customers per sales rep."""
    sketches = reports.monthly_customer_sketches(_read_orders(spark, folder))
    return reports.estimate_rep_customers(
        write_once(sketches, new_scratch_path(spark, "rep_months"))
    )


def canonical_entity_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent value of each customer, product and sales rep attribute."""
    return entities.canonical_values(_read_flat_orders(spark, folder), ENTITIES)


def update_anomaly_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Report entity attributes with conflicting values, summarising the rows for each variant."""
    return entities.find_conflicting_values(
        _read_flat_orders(spark, folder), ENTITIES, "line_no"
    )


def update_anomaly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells that differ from the canonical value and would change during normalisation."""
    cells = entities.find_noncanonical_cells(
        _read_flat_orders(spark, folder), ENTITIES, ["line_no", "order_id"]
    )
    return cells.select(
        "line_no",
        "attribute",
        "order_id",
        "entity",
        "entity_id",
        "found_value",
        "canonical_value",
    )


def delete_anomaly_report(
    spark: SparkSession, folder: str, keep_from: date = RETENTION_START
) -> DataFrame:
    """Find entities that would be lost by purging flat rows dated before ``keep_from``."""
    return entities.find_deletion_anomalies(
        _read_flat_orders(spark, folder),
        ENTITIES,
        F.col("order_date") < keep_from,
        F.count("*").alias("purged_rows"),
        F.max("order_date").alias("last_order_date"),
    )


def insert_anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find master data entities with no order row, which the flat file cannot represent."""
    return entities.find_unreferenced_entities(
        _read_flat_orders(spark, folder), _read_master_entries(spark, folder), ENTITIES
    )


def discover_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Measure functional dependencies between flat-file columns to justify the decomposition."""
    return measure_dependencies(
        repartition_small_input(_read_flat_orders(spark, folder), "line_no"),
        model.FLAT_COLUMNS,
    )


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find flat-file cells that are null, non-positive or too long."""
    rules = [
        *map(constraints.not_null, model.FLAT_COLUMNS),
        *map(constraints.positive, ("quantity", "unit_price")),
        *(
            constraints.max_length(name, limit)
            for name, limit in model.MAX_LENGTHS.items()
        ),
    ]
    violations = constraints.find_rule_violations(
        _read_flat_orders(spark, folder), rules, ["line_no", "order_id"]
    )
    return violations.select("line_no", "column_name", "rule", "order_id")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order and transaction IDs, and emails shared within an entity type."""
    flat_orders = _read_flat_orders(spark, folder)
    checks = [
        (flat_orders, "order_id", None),
        (read_table(spark, folder, "retail_transactions"), "transaction_id", None),
        *(
            (flat_orders, email_col, entity.key)
            for entity, email_col in model.EMAIL_COLUMNS.items()
        ),
    ]
    duplicates = (
        constraints.find_duplicate_values(
            df, column, holder=entity_key, position="line_no"
        ).select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("key_value"),
            "holders",
            "first_line_no",
        )
        for df, column, entity_key in checks
    )
    return reduce(DataFrame.union, duplicates)
