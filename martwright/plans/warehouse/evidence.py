"""Support tables stored alongside the star schema so that merges avoid a full history scan.

- ``store_cities``: every city seen in each store's raw rows.
- ``latest_sales``: each product's latest sale, which determines its category and price.
- ``sale_months``: the month partitions each transaction has been written to, sorted by ID.

Each tolerates replaying a load, so an interrupted merge can be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, month_key
from martwright.operators.joins import semi_join_batch, skew_join
from martwright.plans.warehouse.dimensions import latest_sale
from martwright.plans.warehouse.star import MONTH_KEY, StarSchema
from martwright.sources.scratch import materialize
from martwright.sources.stored import StoredTable

_SALE_COLUMNS = (
    "product_name",
    "sale_date",
    "transaction_id",
    "category",
    "unit_price",
)


def build_store_cities(raw: DataFrame) -> DataFrame:
    """Return the distinct store and city pairs for ``store_cities``."""
    return raw.select("store_name", "store_city").distinct()


def build_latest_sales(sales: DataFrame) -> DataFrame:
    """Return each product's latest sale for ``latest_sales``."""
    latest = sales.groupBy("product_name").agg(
        latest_sale("category", "unit_price").alias("sale")
    )
    return latest.select("product_name", "sale.*")


def build_sale_months(sales: DataFrame) -> DataFrame:
    """Return each sale's transaction ID and month key for ``sale_months``."""
    month = month_key(date_key(F.col("sale_date"))).alias(MONTH_KEY)
    return sales.select("transaction_id", month).sortWithinPartitions("transaction_id")


class SupportTables:
    """The three support tables of the warehouse at ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.store_cities = StoredTable(spark, f"{folder}/store_cities")
        self.latest_sales = StoredTable(spark, f"{folder}/latest_sales")
        self.sale_months = StoredTable(spark, f"{folder}/sale_months")

    def months_holding(self, sales: DataFrame) -> list[int]:
        """Return the month partitions that may contain earlier versions of these sales."""
        if not self.sale_months.exists():
            return []
        matched = semi_join_batch(self.sale_months.read(), sales, ["transaction_id"])
        return [month for (month,) in matched.select(MONTH_KEY).distinct().collect()]

    def add_cities(self, raw: DataFrame) -> DataFrame:
        """Merge the store and city pairs from ``raw`` into ``store_cities`` and return all rows."""
        incoming = build_store_cities(raw)
        existing = self.store_cities.read(if_missing=incoming.schema)
        return self.store_cities.write(
            build_store_cities(existing.union(raw.select(incoming.columns)))
        ).read()

    def add_sales(self, sales: DataFrame) -> DataFrame:
        """Merge new or corrected sales into ``latest_sales`` and return all rows.

        The fact table is scanned only for products whose latest sale was moved to an earlier date
        or to another product by a correction.
        """
        sales = sales.select(*_SALE_COLUMNS)
        if not self.latest_sales.exists():
            return self.latest_sales.write(build_latest_sales(sales)).read()
        existing = self.latest_sales.read()
        unchanged = existing.join(sales, "transaction_id", "anti")
        updated = materialize(build_latest_sales(unchanged.unionByName(sales)))
        sort_key = F.struct("sale_date", "transaction_id")
        invalidated = (
            existing.select("product_name", sort_key.alias("was"))
            .join(
                updated.select("product_name", sort_key.alias("now")),
                "product_name",
                "left",
            )
            .filter(F.col("now").isNull() | (F.col("now") < F.col("was")))
        )
        if not invalidated.isEmpty():
            history = self._stored_sales(invalidated).join(
                sales, "transaction_id", "anti"
            )
            updated = build_latest_sales(updated.unionByName(history))
        return self.latest_sales.write(updated).read()

    def _stored_sales(self, products: DataFrame) -> DataFrame:
        schema = StarSchema.open(self.spark, self.folder)
        matched_products = schema.dim_product.join(products, "product_name", "semi")
        lookup = materialize(matched_products.select("product_key", "product_name"))
        dates = schema.dim_date.select(
            "date_key", F.col("full_date").alias("sale_date")
        )
        facts = skew_join(schema.fact_sales, lookup, ["product_key"]).join(
            dates, "date_key"
        )
        renames = {"category_as_given": "category", "unit_price_at_sale": "unit_price"}
        return facts.withColumnsRenamed(renames).select(*_SALE_COLUMNS)
