"""Schema and constraints for the five normalised order tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import ForeignKey, UniqueKey
from martwright.operators.entities import Entity
from martwright.operators.joins import skew_join
from martwright.sources.stored import StoredTable, store_all

CUSTOMER = Entity(
    "customer", "customer_id", ("customer_name", "customer_email", "customer_city")
)
PRODUCT = Entity("product", "product_id", ("product_name", "category", "unit_price"))
SALES_REP = Entity(
    "sales_rep", "sales_rep_id", ("sales_rep_name", "sales_rep_email", "office_address")
)
ENTITIES = (CUSTOMER, PRODUCT, SALES_REP)

FLAT_COLUMNS = (
    "order_id",
    *(column for entity in ENTITIES for column in (entity.key, *entity.attributes)),
    "quantity",
    "order_date",
)

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "customer_name": 150,
    "customer_email": 255,
    "customer_city": 100,
    "product_name": 150,
    "category": 100,
    "sales_rep_name": 150,
    "sales_rep_email": 255,
    "office_address": 255,
}

# Email columns that must be unique within their entity table.
EMAIL_COLUMNS = {CUSTOMER: "customer_email", SALES_REP: "sales_rep_email"}

UNIQUE_KEYS = (
    UniqueKey("categories", "category_id"),
    UniqueKey("categories", "category_name"),
    UniqueKey("products", "product_id"),
    UniqueKey("customers", "customer_id"),
    UniqueKey("sales_reps", "sales_rep_id"),
    UniqueKey("orders", "order_id"),
)

FOREIGN_KEYS = (
    ForeignKey("products", "category_id", "categories"),
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("orders", "product_id", "products"),
    ForeignKey("orders", "sales_rep_id", "sales_reps"),
)


class OrderTables(NamedTuple):
    """The order database. Each order references one product and records the price paid."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    sales_reps: DataFrame
    orders: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> OrderTables:
        """Read the tables stored in ``folder``."""
        return cls(
            *(StoredTable(spark, f"{folder}/{name}").read() for name in cls._fields)
        )

    def store(self, folder: str) -> OrderTables:
        """Write all five tables and read them back."""
        return OrderTables(**store_all(self._asdict(), folder))

    def catalogue(self) -> DataFrame:
        """Return products with their ``category_name``, which is null if uncategorised."""
        return skew_join(self.products, self.categories, ["category_id"], "left")
