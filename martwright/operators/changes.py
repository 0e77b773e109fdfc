"""INSERT, UPDATE and DELETE semantics as transformations that return a new DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.literals import as_struct


def conform_to_schema(
    df: DataFrame,
    schema: StructType | str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select and cast columns to match ``schema``.

    A missing column takes its default, or null. A default never replaces an explicit null, and a
    value that cannot be cast becomes null.
    """
    source_columns = {**(defaults or {}), **{name: F.col(name) for name in df.columns}}
    return df.select(
        *(
            source_columns.get(field.name, F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in as_struct(schema)
        )
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns on the rows where ``condition`` is true. All expressions use pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~condition | condition.isNull())


def upsert_patches(target: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Upsert one patch per key. New keys are inserted, and nulls keep the existing value."""
    patch_columns = [name for name in patches.columns if name != key]
    renamed = patches.withColumnsRenamed(
        {name: f"_new_{name}" for name in patch_columns}
    )
    merged = target.join(renamed, key, "full").withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in patch_columns}
    )
    return merged.select(target.columns)
