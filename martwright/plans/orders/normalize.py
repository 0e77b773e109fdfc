"""Normalise the flat order file into third normal form."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import constraints
from martwright.operators.entities import Entity, build_entity_table
from martwright.operators.joins import skew_join
from martwright.operators.numbering import number_rows
from martwright.operators.ranking import first_per_key
from martwright.operators.screening import (
    filter_accepted,
    filter_valid,
    filter_rejected,
    screen,
)
from martwright.plans.orders import model
from martwright.plans.orders.model import CUSTOMER, PRODUCT, SALES_REP, OrderTables
from martwright.session import run_concurrently
from martwright.sources.exports import read_export
from martwright.sources.scratch import discarding_steps, materialize
from martwright.sources.stored import store_all

_REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "sales_rep_id",
    "quantity",
    "unit_price",
    "order_date",
)


def row_rejection_rules() -> dict[str, Column]:
    """Return the row-level rejection conditions for flat orders, keyed by reason."""
    return {
        "missing_value": reduce(
            or_, (F.col(name).isNull() for name in _REQUIRED_COLUMNS)
        ),
        "not_positive": (F.col("quantity") <= 0) | (F.col("unit_price") <= 0),
    }


def select_order_columns(flat_orders: DataFrame) -> DataFrame:
    """Project flat rows onto the orders table schema."""
    return flat_orders.select(*_REQUIRED_COLUMNS).withColumnRenamed(
        "unit_price", "order_unit_price"
    )


def extract_orders(flat_orders: DataFrame) -> DataFrame:
    """Build the orders table from the first valid row for each ``order_id``."""
    return select_order_columns(
        first_per_key(
            filter_valid(flat_orders, row_rejection_rules()), ["order_id"], ["line_no"]
        )
    )


def split_categories(
    products: DataFrame, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Extract ``category`` into a table with surrogate keys; return categories and products.

    Categories in ``known`` keep their IDs. New categories get the next IDs in name order.
    """
    products = materialize(products.withColumnRenamed("category", "category_name"))
    new_names = products.select("category_name").dropna().distinct()
    max_id = 0
    if known is not None:
        new_names = new_names.join(known, "category_name", "anti")
        max_id = known.agg(F.max("category_id")).first()[0] or 0
    categories = number_rows(new_names, ["category_name"], "category_id", max_id + 1)
    categories = categories.select("category_id", "category_name")
    if known is not None:
        categories = known.unionByName(categories)
    joined = skew_join(products, categories, ["category_name"], "left")
    return categories, joined.select(
        "product_id", "product_name", "category_id", "unit_price"
    )


def decompose(flat_orders: DataFrame, entries: DataFrame | None = None) -> OrderTables:
    """Split flat orders into five tables, with master data ``entries`` taking precedence."""
    categories, products = split_categories(
        build_entity_table(flat_orders, PRODUCT, entries)
    )
    return OrderTables(
        categories=categories,
        products=products,
        customers=build_entity_table(flat_orders, CUSTOMER, entries),
        sales_reps=build_entity_table(flat_orders, SALES_REP, entries),
        orders=extract_orders(flat_orders),
    )


def find_entity_violations(entity: Entity, entity_df: DataFrame) -> DataFrame:
    """Find null or overlong attributes, non-positive prices and duplicate emails."""
    rules = [constraints.not_null(name) for name in entity.attributes]
    rules += [
        (
            constraints.max_length(name, model.MAX_LENGTHS[name])
            if name in model.MAX_LENGTHS
            else constraints.positive(name)
        )
        for name in entity.attributes
    ]
    if email_col := model.EMAIL_COLUMNS.get(entity):
        entity_df = skew_join(
            entity_df,
            constraints.find_duplicate_values(entity_df, email_col),
            [email_col],
            "left",
        )
        rules.append(constraints.Rule(email_col, "unique", F.col("holders").isNull()))
    return constraints.find_rule_violations(entity_df, rules, [entity.key]).select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("entity_id"),
        F.col("column_name").alias("attribute"),
        "rule",
    )


def find_all_entity_violations(tables: OrderTables) -> DataFrame:
    """Find violations in all entity tables. Invalid rows are kept to avoid orphaning orders."""
    products = tables.catalogue().withColumnRenamed("category_name", "category")
    entity_tables = {
        CUSTOMER: tables.customers,
        PRODUCT: products,
        SALES_REP: tables.sales_reps,
    }
    return reduce(
        DataFrame.union,
        (find_entity_violations(*pair) for pair in entity_tables.items()),
    )


@discarding_steps()
def normalize_orders(
    spark: SparkSession, flat_path: str, entries_path: str | None, folder: str
) -> OrderTables:
    """Load a flat order file (Parquet or CSV) into the order database at ``folder``.

    In addition to the five tables, writes ``rejected_orders`` with a reason for each row,
    ``entity_findings`` and an ``audit`` of keys and row counts. Fails on any audit violation.
    """
    flat_orders = read_export(spark, flat_path, "orders_flat")
    entries = (
        read_export(spark, entries_path, "master_entries") if entries_path else None
    )
    screened, tables = run_concurrently(
        spark,
        lambda: materialize(
            screen(flat_orders, row_rejection_rules(), "order_id", "line_no")
        ),
        lambda: decompose(flat_orders, entries),
    )
    tables = tables._replace(
        orders=select_order_columns(filter_accepted(screened))
    ).store(folder)
    key_audit = constraints.audit_keys(
        tables._asdict(), model.UNIQUE_KEYS + model.FOREIGN_KEYS
    )
    reconciliation = constraints.audit_reconciliation(
        "orders and rejected rows add up to the input",
        flat_orders,
        [tables.orders, filter_rejected(screened)],
    )
    reports = {
        "rejected_orders": filter_rejected(screened),
        "entity_findings": find_all_entity_violations(tables),
        "audit": key_audit.union(reconciliation),
    }
    constraints.require_no_violations(store_all(reports, folder)["audit"])
    return tables
