"""The date, store, product and customer dimensions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, month_name
from martwright.operators.changes import update_where
from martwright.operators.joins import prepare_hot_key_input, find_new_rows, skew_join
from martwright.operators.numbering import number_rows
from martwright.plans.warehouse.cleaning import clean_category, store_cities
from martwright.sources.scratch import materialize
from martwright.sources.stored import StoredTable


class Dimension(NamedTuple):
    """A dimension table that maps each member's ``natural_key`` to a surrogate ``key``.

    If ``code`` is set, members also get a formatted ID such as ``STR007``. Key lookups of up to
    ``sent_bytes`` are broadcast to avoid shuffling the sales.
    """

    table: str
    key: str
    natural_key: str
    code: str | None = None
    code_format: str | None = None
    sent_bytes: int = 0

    def number(self, members: DataFrame, start: int = 1) -> DataFrame:
        """Assign consecutive surrogate keys to distinct members, ordered by natural key."""
        numbered = number_rows(members, [self.natural_key], self.key, start)
        codes = (
            [F.format_string(self.code_format, self.key).alias(self.code)]
            if self.code
            else []
        )
        return numbered.select(self.key, *codes, *members.columns)

    def stored_at(self, spark: SparkSession, folder: str) -> StoredTable:
        """Return this dimension's table under ``folder``. Its metadata tracks ``last_key``."""
        return StoredTable(spark, f"{folder}/{self.table}")

    def write(self, members: DataFrame, folder: str) -> DataFrame:
        """Overwrite the dimension with ``members``, assigning keys from 1, and return it."""
        table = self.stored_at(members.sparkSession, folder)
        numbered = self.number(members)
        return table.write(numbered, last_key=numbered.count()).read()

    def _newcomers(
        self, members: DataFrame, table: StoredTable
    ) -> tuple[DataFrame | None, int]:
        """Return the new members with keys assigned (or None) and the updated highest key."""
        last_key = table.notes["last_key"]
        new_members = materialize(
            find_new_rows(members, table.read(), self.natural_key)
        )
        count = new_members.count()
        return (
            self.number(new_members, last_key + 1) if count else None
        ), last_key + count

    def extend(self, members: DataFrame, folder: str) -> DataFrame:
        """Append new members and return the full dimension.

        Existing keys never change, and rerunning with the same members writes nothing.
        """
        table = self.stored_at(members.sparkSession, folder)
        if not table.exists():
            return self.write(members, folder)
        inserts, last_key = self._newcomers(members, table)
        return (
            table if inserts is None else table.append(inserts, last_key=last_key)
        ).read()

    def refresh(self, members: DataFrame, folder: str) -> DataFrame:
        """Upsert members, preserving existing keys (SCD Type 1), and return the full dimension."""
        table = self.stored_at(members.sparkSession, folder)
        if not table.exists():
            return self.write(members, folder)
        existing = table.read()
        members = materialize(members)
        attributes = members.drop(self.natural_key).columns
        incoming = members.select(
            self.natural_key, F.struct(*attributes).alias("offered")
        )
        updated = update_where(
            existing.join(incoming, self.natural_key, "left"),
            F.col("offered").isNotNull(),
            {name: F.col("offered")[name] for name in attributes},
        ).select(existing.columns)
        inserts, last_key = self._newcomers(members, table)
        return table.write(
            updated if inserts is None else updated.unionByName(inserts),
            last_key=last_key,
        ).read()


STORE = Dimension("dim_store", "store_key", "store_name", "store_id", "STR%03d")
PRODUCT = Dimension(
    "dim_product", "product_key", "product_name", "product_id", "PRD%03d", 24 << 20
)
CUSTOMER = Dimension("dim_customer", "customer_key", "customer_id")


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per sale date. Weeks are ISO weeks."""
    day = F.col("sale_date")
    return (
        sales.select(day)
        .distinct()
        .select(
            date_key(day).alias("date_key"),
            day.alias("full_date"),
            F.dayofmonth(day).cast("smallint").alias("day_of_month"),
            F.month(day).cast("smallint").alias("month_number"),
            month_name(day).alias("month_name"),
            F.year(day).cast("smallint").alias("year"),
            F.weekofyear(day).cast("smallint").alias("week_of_year"),
            F.quarter(day).cast("smallint").alias("quarter"),
            F.date_format(day, "EEEE").alias("day_name"),
            (F.weekday(day) >= 5).alias("is_weekend"),
        )
    )


def with_store_location(
    stores: DataFrame, raw: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add ``city``, ``state`` and ``region`` to distinct stores; null if unknown or ambiguous."""
    cities = store_cities(raw).select("store_name", F.col("store_city").alias("city"))
    locations = skew_join(
        cities, regions.select("city", "state", "region"), ["city"], "left"
    )
    return stores.join(locations, "store_name", "left")


def build_store_members(
    sales: DataFrame, raw: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the stores with sales, inferring each city from all raw rows, valid or not."""
    return with_store_location(sales.select("store_name").distinct(), raw, regions)


def find_unlocated_stores(dim_store: DataFrame) -> DataFrame:
    """Return stores without a region for manual review, with the reason in ``problem``."""
    problem = F.when(F.col("city").isNull(), "no_single_city").otherwise(
        "city_not_listed"
    )
    unlocated = dim_store.filter(F.col("region").isNull())
    return unlocated.select("store_id", "store_name", "city", problem.alias("problem"))


def latest_sale(*columns: str) -> Column:
    """Aggregate to a struct with the latest sale's ``columns``. Structs sort by date, then ID."""
    return F.max(F.struct("sale_date", "transaction_id", *columns))


def build_product_members(sales: DataFrame) -> DataFrame:
    """Return one row per product sold, with the category and price from its latest sale."""
    latest = sales.groupBy("product_name").agg(
        latest_sale("category", "unit_price").alias("sale")
    )
    return latest.select(
        "product_name",
        clean_category(F.col("sale.category")).alias("category"),
        F.col("sale.unit_price").alias("catalogue_price"),
    )


def build_customer_members(sales: DataFrame) -> DataFrame:
    """Return the distinct customers in ``sales``."""
    return sales.select("customer_id").distinct()


def resolve_keys(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add ``date_key`` and each dimension's surrogate key, which is null for unknown members."""
    keyed = sales.withColumn("date_key", date_key(F.col("sale_date")))
    natural_keys = [dimension.natural_key for dimension in dimensions]
    hot_key_input = (
        prepare_hot_key_input(sales.select(natural_keys))
        if len(natural_keys) > 1
        else sales
    )
    for dimension, members in dimensions.items():
        lookup = members.select(dimension.natural_key, dimension.key)
        join_keys = [dimension.natural_key]
        broadcast_bytes = dimension.sent_bytes
        keyed = skew_join(
            keyed,
            lookup,
            join_keys,
            "left",
            counted_on=hot_key_input,
            sent_bytes=broadcast_bytes,
        )
    return keyed


def unresolved_keys(dimensions: Mapping[Dimension, DataFrame]) -> Column:
    """Return an array naming the natural keys that ``resolve_keys`` could not match for a sale."""
    unmatched = (F.when(F.col(dim.key).isNull(), dim.natural_key) for dim in dimensions)
    return F.array_compact(F.array(*unmatched))
