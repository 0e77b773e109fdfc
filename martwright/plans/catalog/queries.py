"""Catalog jobs. Each reads ``catalog_feed`` from an input folder."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.catalog import evolve, finds, layout, load, model, profile, update
from martwright.sources.readers import read_table, get_table_path
from martwright.sources.scratch import new_scratch_path
from martwright.sources.sizes import repartition_small_input
from martwright.sources.stored import StoredTable

# Default product and promotion for the catalog jobs.
PROMOTED_SKU = "CLTH-JKT-00389"
END_OF_SEASON = update.Promotion(
    discount_percent=55,
    label="End of Season Sale",
    valid_from=datetime(2025, 3, 1, tzinfo=UTC),
    valid_until=datetime(2025, 3, 15, 23, 59, 59, tzinfo=UTC),
    promo_code="EOS55",
)


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(read_table(spark, folder, "catalog_feed"), "seq")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return model.extract_documents(_read_feed(spark, folder)).drop("batch_id")


def _read_products(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    return model.keep_first_versions(
        model.as_products(_read_documents(spark, folder), fields)
    )


def _new_collection(spark: SparkSession) -> StoredTable:
    return layout.open_collection(spark, new_scratch_path(spark, "products"))


def catalog_load_and_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catalog load, searches and promotion; return the final collection's main fields."""
    feed_path = get_table_path(folder, "catalog_feed")
    output_dir = new_scratch_path(spark, "catalog")
    return load.load_catalog(
        spark, feed_path, output_dir, PROMOTED_SKU, END_OF_SEASON
    ).select(
        "doc_id",
        "seq",
        "sku",
        "category",
        "price.amount",
        "price.discount_percent",
        F.col("promotional_discount.discount_percent").alias("promo_percent"),
        "promotional_discount.promo_code",
    )


def catalog_insert_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the batches in order, each up to its first duplicate; return every batch's outcome."""
    table = StoredTable(spark, new_scratch_path(spark, "documents"))
    return load.append_documents(_read_feed(spark, folder), table)


def catalog_above_price(
    spark: SparkSession, folder: str, category: str = "Electronics", amount: int = 20000
) -> DataFrame:
    """Return summaries of a category's products with a list price above ``amount``."""
    return finds.find_above_price(
        _read_products(spark, folder, finds.ABOVE_PRICE_FIELDS), category, amount
    )


def catalog_expiring_before(
    spark: SparkSession,
    folder: str,
    category: str = "Groceries",
    day: str = "2025-01-01",
) -> DataFrame:
    """Return summaries of a category's products whose batch expires before ``day``."""
    products = _read_products(spark, folder, finds.EXPIRING_BEFORE_FIELDS)
    return finds.expiring_before(products, category, day)


def catalog_set_promotion(
    spark: SparkSession,
    folder: str,
    sku: str = PROMOTED_SKU,
    promotion: update.Promotion = END_OF_SEASON,
    now: datetime | None = None,
) -> DataFrame:
    """Write the collection and set one product's promotion; return the counts and stored values."""
    output_fields = ["promotional_discount", "price.discount_percent", "updated_at"]
    products = _read_products(spark, folder, [*layout.LOOKUP_FIELDS, *output_fields])
    collection = _new_collection(spark).write(layout.by_category(products))
    result = update.set_promotion(collection, sku, promotion, now)
    # A global aggregate returns one row even if nothing matched.
    return (
        collection.read()
        .filter(F.col("doc_id") == F.lit(result.doc_id))
        .agg(
            F.lit(result.matched_count).cast("bigint").alias("matched_count"),
            F.lit(result.modified_count).cast("bigint").alias("modified_count"),
            F.first("doc_id").alias("doc_id"),
            F.first("promotional_discount").alias("promotional_discount"),
            F.first("price.discount_percent").alias("price_discount_percent"),
            F.first("updated_at").alias("updated_at"),
        )
    )


def catalog_layout_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection partitioned by category and summarize each category."""
    partitioned = layout.by_category(
        _read_products(spark, folder, layout.LOOKUP_FIELDS)
    )
    return layout.summarize_categories(_new_collection(spark).write(partitioned).read())


def catalog_layout_by_category_price(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection partitioned by category and price; rank by price within each category."""
    partitioned = layout.partition_by_category_and_price(
        _read_products(spark, folder, layout.LOOKUP_FIELDS)
    )
    return layout.build_price_listing(_new_collection(spark).write(partitioned).read())


def catalog_price_range(
    spark: SparkSession,
    folder: str,
    category: str = "Electronics",
    lowest: int = 5000,
    highest: int = 20000,
) -> DataFrame:
    """Write the collection partitioned by category and price; query one category's price range."""
    partitioned = layout.partition_by_category_and_price(
        _read_products(spark, folder, layout.LOOKUP_FIELDS)
    )
    matches = layout.look_up(
        _new_collection(spark).write(partitioned).read(), category, lowest, highest
    )
    listing = matches.select("doc_id", "sku", "price.amount", "stock.available")
    return listing.orderBy(F.desc("amount"), "doc_id")


def catalog_effective_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products whose stored discounted price is missing or stale."""
    return finds.find_stale_prices(
        _read_products(spark, folder, finds.STALE_PRICES_FIELDS)
    )


def catalog_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write old and new documents in the current schema; return the fields the migration affects."""
    table = StoredTable(spark, new_scratch_path(spark, "evolved"))
    return evolve.append_evolved(
        table, model.keep_first_versions(_read_documents(spark, folder))
    ).select(
        "doc_id",
        "brand",
        F.col("stock.quantity").alias("stock_quantity"),
        "price.currency",
        "price.discount_percent",
        "migrated",
    )


def catalog_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by category, field path and JSON type."""
    return profile.profile_fields(
        model.keep_first_versions(_read_documents(spark, folder))
    )


def catalog_certifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return all certifications, normalized to a single schema."""
    with_certifications = finds.with_certification_list(_read_documents(spark, folder))
    return finds.explode_certifications(model.keep_first_versions(with_certifications))


def catalog_variant_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock by color and size, reconciled against each product's reported stock."""
    products = model.as_products(
        _read_documents(spark, folder), schema=finds.VARIANT_STOCK_SCHEMA
    )
    return finds.explode_variant_stock(model.keep_first_versions(products))
