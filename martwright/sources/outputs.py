"""Write-once outputs, stored as plain Parquet that any tool can read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from martwright.session import run_concurrently


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a directory that must not exist yet, and read them back."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write ``tables`` to ``output_dir`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_once, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
