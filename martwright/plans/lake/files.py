"""Read the lake's CSV, JSON and Parquet source files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.session import run_concurrently
from martwright.sources.readers import read_csv, read_json, read_parquet
from martwright.sources.schemas import SCHEMAS


class Lake(NamedTuple):
    """DataFrames over the raw files. Key uniqueness and referential integrity are not guaranteed."""

    customers: DataFrame
    orders: DataFrame
    line_items: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        customers_csv: str,
        orders_json: str,
        line_items_parquet: str,
    ) -> Lake:
        """Read the files in place, without staging. Filters are pushed down to each scan."""
        customers_schema, orders_schema, line_items_schema = (
            SCHEMAS[f"lake_{name}"] for name in cls._fields
        )
        # The CSV and JSON readers each run a job to detect the file layout, so run them concurrently.
        text_dfs = run_concurrently(
            spark,
            lambda: read_csv(
                spark, customers_csv, customers_schema, keep_quoted_empty=True
            ),
            lambda: read_json(spark, orders_json, orders_schema),
        )
        return cls(
            *text_dfs, read_parquet(spark, line_items_parquet, line_items_schema)
        )
