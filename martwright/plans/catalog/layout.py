"""Product storage layout: partition pruning and data skipping take the place of an index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.numbering import running_total
from martwright.sources.stored import StoredTable, laid_out

PARTITION_COLUMN = "shelf"

# The typed columns that lookups and listing pages use.
LOOKUP_FIELDS = ("sku", "category", "price.amount", "stock.available")


def category_partition_value(category: Column) -> Column:
    """Return a filesystem-safe partition value for a category.

    The raw category is unsafe: Spark writes empty strings to the null partition, and file systems
    restrict the length, the characters and sometimes the case of directory names.
    """
    prefix = F.regexp_extract(category, "[A-Za-z0-9]{1,24}", 0)
    return F.coalesce(F.concat(prefix, F.lit("_"), F.md5(category)), F.lit("none"))


def open_collection(spark: SparkSession, path: str) -> StoredTable:
    """Open a product table partitioned by category."""
    return StoredTable(spark, path, PARTITION_COLUMN)


def _with_partition_column(products: DataFrame) -> DataFrame:
    return products.withColumn(
        PARTITION_COLUMN, category_partition_value(F.col("category"))
    )


def by_category(products: DataFrame) -> DataFrame:
    """Prepare products for a write partitioned by category."""
    return laid_out(_with_partition_column(products), PARTITION_COLUMN)


def _price_order() -> list[Column]:
    return [F.desc_nulls_last("price.amount"), F.col("doc_id")]


def sort_partitions_by_price_desc(products: DataFrame) -> DataFrame:
    """Add the partition column and sort by it and by descending price, without a shuffle."""
    return _with_partition_column(products).sortWithinPartitions(
        PARTITION_COLUMN, *_price_order()
    )


def partition_by_category_and_price(products: DataFrame) -> DataFrame:
    """Like ``by_category``, but each file covers its own price range, in descending order."""
    return sort_partitions_by_price_desc(
        products.repartitionByRange("category", *_price_order())
    )


def look_up(
    collection: DataFrame,
    category: str | None,
    min_price: int | None = None,
    max_price: int | None = None,
) -> DataFrame:
    """Return a category's products, optionally within an inclusive range of list prices."""
    matches = collection.filter(
        F.col(PARTITION_COLUMN)
        == category_partition_value(F.lit(category).cast("string"))
    )
    if min_price is not None:
        matches = matches.filter(F.col("price.amount") >= min_price)
    if max_price is not None:
        matches = matches.filter(F.col("price.amount") <= max_price)
    return matches


def summarize_categories(collection: DataFrame) -> DataFrame:
    """Return the total and available product counts and the id range of each category."""
    return collection.groupBy("category").agg(
        F.count("*").alias("documents"),
        F.count_if("stock.available").alias("available_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def build_price_listing(collection: DataFrame) -> DataFrame:
    """Rank products by descending price within each category, as ``list_position``."""
    products = collection.select("doc_id", "category", "sku", "price.amount")
    order = [F.desc_nulls_last("amount"), "doc_id"]
    return running_total(products, ["category"], order, F.lit(1), "list_position")
