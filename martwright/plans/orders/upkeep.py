"""Maintain the stored order database. Each fact is updated or deleted in exactly one place."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import delete_where, upsert_patches
from martwright.operators.constraints import audit_keys, require_no_violations
from martwright.operators.entities import Entity, last_non_null
from martwright.operators.joins import semi_join_batch, skew_join
from martwright.operators.screening import REASON, filter_accepted, screen
from martwright.plans.orders.model import (
    CUSTOMER,
    ENTITIES,
    FOREIGN_KEYS,
    PRODUCT,
    SALES_REP,
    OrderTables,
)
from martwright.plans.orders.normalize import (
    select_order_columns,
    row_rejection_rules,
    split_categories,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.stored import (
    StoredTable,
    collect_source_files,
    store,
    store_all,
)


def _collapse_entries(entries: DataFrame, entity: Entity) -> DataFrame:
    latest_values = (
        last_non_null(name, "entry_no").alias(name) for name in entity.attributes
    )
    return (
        entries.filter(F.col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(*latest_values)
    )


def _detect_changes(
    entity: Entity, existing: DataFrame, patches: DataFrame
) -> DataFrame:
    old_values = existing.select(
        entity.key, F.struct(*entity.attributes).alias("before")
    )
    action = F.when(F.col("before").isNull(), "insert").otherwise("update")
    change_structs = [
        entity.identify(
            F.lit(name).alias("attribute"),
            action.alias("action"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in entity.attributes
    ]
    compared = patches.join(old_values, entity.key, "left").select(
        F.inline(F.array(*change_structs))
    )
    new_value = F.col("new_value")
    return compared.filter(
        new_value.isNotNull() & ~new_value.eqNullSafe(F.col("old_value"))
    )


def apply_entries(entries: DataFrame, folder: str) -> DataFrame:
    """Upsert customers, products and sales reps without modifying orders.

    Entries are applied in ``entry_no`` order and nulls leave existing values unchanged, so the
    operation is idempotent. Returns one row per changed attribute.
    """
    tables = OrderTables.open(entries.sparkSession, folder)
    products = (
        tables.catalogue()
        .withColumnRenamed("category_name", "category")
        .drop("category_id")
    )
    existing = {
        CUSTOMER: tables.customers,
        PRODUCT: products,
        SALES_REP: tables.sales_reps,
    }
    patches = {entity: _collapse_entries(entries, entity) for entity in existing}
    upserted = {
        entity: upsert_patches(existing[entity], patches[entity], entity.key)
        for entity in existing
    }

    categories, products = split_categories(upserted[PRODUCT], known=tables.categories)
    # Write categories first so a failure between writes leaves no dangling category references.
    store(categories, f"{folder}/categories")
    store_all(
        {
            "products": products,
            "customers": upserted[CUSTOMER],
            "sales_reps": upserted[SALES_REP],
        },
        folder,
    )
    changes = (
        _detect_changes(entity, existing[entity], patches[entity])
        for entity in existing
    )
    return reduce(DataFrame.union, changes)


def insert_orders(flat_orders: DataFrame, folder: str) -> DataFrame:
    """Append the flat rows that satisfy all constraints on the orders table.

    Returns every input row with its rejection ``reason``, or null if it was inserted. The
    operation is idempotent: resubmitting the same rows inserts nothing.
    """
    tables = OrderTables.open(flat_orders.sparkSession, folder)
    tables_by_key = {
        "order_id": tables.orders,
        "customer_id": tables.customers,
        "product_id": tables.products,
        "sales_rep_id": tables.sales_reps,
    }
    incoming = flagged = flat_orders.select(
        "line_no", *tables_by_key, "quantity", "unit_price", "order_date"
    )
    for key, table in tables_by_key.items():
        matched = semi_join_batch(table, incoming.select(key).distinct(), [key])
        matched = matched.select(key, F.lit(True).alias(f"has_{key}"))
        flagged = skew_join(flagged, matched, [key], "left", counted_on=incoming)
    rejection_rules = {
        **row_rejection_rules(),
        **{
            f"unknown_{entity.name}": F.col(f"has_{entity.key}").isNull()
            for entity in ENTITIES
        },
        "already_stored": F.col("has_order_id"),
    }
    screened = screen(flagged, rejection_rules, "order_id", "line_no")
    screened = materialize(screened.select(*incoming.columns, REASON))
    StoredTable(flat_orders.sparkSession, f"{folder}/orders").append(
        select_order_columns(filter_accepted(screened))
    )
    return screened


def list_superseded_files(table: StoredTable) -> DataFrame:
    """Return the ``path`` and ``length`` of each data file the table no longer references."""

    def list_files(*paths: str) -> DataFrame:
        reader = table.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(list(paths)).select("path", "length")

    current_files = list_files(*(f"{table.data}/{part}" for part in table.parts))
    return list_files(f"{table.data}/*").join(current_files, "path", "anti")


def purge_orders(spark: SparkSession, folder: str, keep_from: date) -> DataFrame:
    """Delete orders dated before ``keep_from``, leaving the other tables unchanged.

    Deleted rows remain on disk in files the table no longer references. These are recorded in
    ``superseded_files`` so they can be vacuumed once no reader needs them.

    Returns the deleted and retained order counts for every customer.
    """
    orders = StoredTable(spark, f"{folder}/orders")
    is_expired = F.col("order_date") < keep_from
    affected_files = collect_source_files(orders.read_with_files().filter(is_expired))
    affected_rows = orders.read_files(affected_files)
    orders.replace_files(affected_files, delete_where(affected_rows, is_expired))
    updated_tables = OrderTables.open(spark, folder)
    run_concurrently(
        spark,
        lambda: store(list_superseded_files(orders), f"{folder}/superseded_files"),
        lambda: require_no_violations(
            audit_keys(updated_tables._asdict(), FOREIGN_KEYS)
        ),
    )

    def select_counters(df: DataFrame, deleted: int, retained: int) -> DataFrame:
        return df.select(
            "customer_id", F.lit(deleted).alias("gone"), F.lit(retained).alias("kept")
        )

    return (
        select_counters(updated_tables.customers, 0, 0)
        .union(select_counters(affected_rows.filter(is_expired), 1, 0))
        .union(select_counters(updated_tables.orders, 0, 1))
        .groupBy("customer_id")
        .agg(F.sum("gone").alias("orders_deleted"), F.sum("kept").alias("orders_kept"))
    )
