"""Gross sales aggregated by month, category and store, used as the input to every report.

Each rollup has the measures ``revenue``, ``units`` and ``transactions``. Rollups can be computed
from a stored star schema or directly from the raw exports, with identical results.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import money_sum
from martwright.plans.warehouse.cleaning import clean_category, extract_sales
from martwright.plans.warehouse.dimensions import latest_sale, with_store_location
from martwright.plans.warehouse.star import MONTH_KEY, StarSchema

_MEASURES = ("revenue", "units", "transactions")


def _sales_aggregates() -> list[Column]:
    return [
        money_sum("total_sale_amount").alias("revenue"),
        F.sum("units_sold").alias("units"),
        F.count("*").alias("transactions"),
    ]


def _subtotal_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


class Rollups(Protocol):
    """Interface for the sales aggregates that reports are built on."""

    def by_month(self) -> DataFrame:
        """Aggregate sales by ``month``, represented as the first day of the month."""

    def by_category(self, *, monthly: bool) -> DataFrame:
        """Aggregate sales by product ``category``, and also by ``month`` if ``monthly`` is set."""

    def by_store(self) -> DataFrame:
        """Aggregate sales by ``store_name``, including each store's ``city`` and ``region``."""

    def table_sizes(self) -> DataFrame:
        """Return the row count (``rows``) of each star schema table (``tbl``)."""


@dataclass(frozen=True)
class StarRollups(Rollups):
    """Rollups of a stored star schema. Facts are pre-aggregated by key before dimension joins."""

    schema: StarSchema

    def _facts(self) -> DataFrame:
        first_day = F.make_date(
            F.floor(F.col(MONTH_KEY) / 100), F.col(MONTH_KEY) % 100, F.lit(1)
        )
        return self.schema.fact_sales.withColumn("month", first_day)

    def by_month(self) -> DataFrame:
        return self._facts().groupBy("month").agg(*_sales_aggregates())

    def by_category(self, *, monthly: bool) -> DataFrame:
        period_cols = ["month"] if monthly else []
        totals_df = (
            self._facts().groupBy("product_key", *period_cols).agg(*_sales_aggregates())
        )
        categorised_df = totals_df.join(self.schema.dim_product, "product_key")
        return categorised_df.groupBy(*period_cols, "category").agg(
            *_subtotal_aggregates()
        )

    def by_store(self) -> DataFrame:
        totals_df = self.schema.fact_sales.groupBy("store_key").agg(
            *_sales_aggregates()
        )
        return totals_df.join(self.schema.dim_store, "store_key")

    def table_sizes(self) -> DataFrame:
        count_dfs = (
            df.agg(F.lit(name).alias("tbl"), F.count("*").alias("rows"))
            for name, df in self.schema._asdict().items()
        )
        return reduce(DataFrame.union, count_dfs)


@dataclass(frozen=True)
class ExportRollups(Rollups):
    """Rollups computed directly from raw exports, in a single pass over their sales."""

    raw: DataFrame
    regions: DataFrame | None = None

    def _sales(self) -> DataFrame:
        return extract_sales(self.raw).withColumn(
            "month", F.trunc("sale_date", "month")
        )

    def by_month(self) -> DataFrame:
        return self._sales().groupBy("month").agg(*_sales_aggregates())

    def by_category(self, *, monthly: bool) -> DataFrame:
        period_cols = ["month"] if monthly else []
        by_product = self._sales().groupBy("product_name", *period_cols)
        totals_df = by_product.agg(
            *_sales_aggregates(), latest_sale("category").alias("latest")
        )
        # Window partitions stay small: each product has at most one row per month here.
        latest = F.max("latest").over(Window.partitionBy("product_name"))
        categorised_df = totals_df.withColumn("latest", latest).withColumn(
            "category", clean_category(F.col("latest.category"))
        )
        return categorised_df.groupBy(*period_cols, "category").agg(
            *_subtotal_aggregates()
        )

    def by_store(self) -> DataFrame:
        if self.regions is None:
            raise ValueError("reports by store need the table of city regions")
        return with_store_location(
            self._sales().groupBy("store_name").agg(*_sales_aggregates()),
            self.raw,
            self.regions,
        )

    def table_sizes(self) -> DataFrame:
        counts_df = self._sales().agg(
            F.count_distinct("sale_date").alias("dim_date"),
            F.count_distinct("store_name").alias("dim_store"),
            F.count_distinct("product_name").alias("dim_product"),
            F.count_distinct("customer_id").alias("dim_customer"),
            F.count("*").alias("fact_sales"),
        )
        return counts_df.unpivot([], None, "tbl", "rows")
