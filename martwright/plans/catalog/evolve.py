"""Migrate documents from older schemas to the current one."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.documents import (
    get_path,
    extract_strict,
    type_at,
    with_value,
    without_value,
)
from martwright.operators.changes import update_where
from martwright.operators.joins import find_new_rows
from martwright.plans.catalog.model import (
    COMMON_SCHEMA,
    DOCUMENT_COLUMNS,
    as_products,
    parse_documents,
)
from martwright.sources.literals import as_struct
from martwright.sources.stored import StoredTable

# Legacy field paths mapped to their current paths.
RENAMES = {"manufacturer": "brand", "stock.qty": "stock.quantity"}

# Paths missing from legacy documents, mapped to their implied default values.
BACKFILLS = {"price.currency": "INR", "price.discount_percent": 0}


def evolve_schema(
    documents: DataFrame,
    renames: Mapping[str, str] = RENAMES,
    backfills: Mapping[str, Any] = BACKFILLS,
    schema: StructType | str = COMMON_SCHEMA,
) -> DataFrame:
    """Return product rows conforming to ``schema``, with ``migrated`` set on those that changed.

    A rename or backfill applies only where the new path has no value of its declared type, so the
    migration is idempotent. All other fields are preserved, whether declared or not.
    """
    schema, document = as_struct(schema), F.col("document")

    def is_missing(path: str, schema_path: str) -> Column:
        return extract_strict("document", path, type_at(schema, schema_path)).isNull()

    migrations = [
        (
            is_missing(new, new) & ~is_missing(old, new),
            with_value(without_value(document, old), new, get_path(document, old)),
        )
        for old, new in renames.items()
    ]
    migrations += [
        (
            is_missing(path, path),
            with_value(document, path, F.parse_json(F.lit(json.dumps(value)))),
        )
        for path, value in backfills.items()
    ]
    df = parse_documents(documents).select(
        *DOCUMENT_COLUMNS, F.lit(False).alias("migrated"), document
    )
    for condition, updated_document in migrations:
        df = update_where(
            df, condition, {"document": updated_document, "migrated": F.lit(True)}
        )
    df = update_where(df, F.col("migrated"), {"doc": F.to_json(document)})
    return as_products(df, schema=schema)


def append_evolved(
    table: StoredTable,
    documents: DataFrame,
    renames: Mapping[str, str] = RENAMES,
    backfills: Mapping[str, Any] = BACKFILLS,
    schema: StructType | str = COMMON_SCHEMA,
) -> DataFrame:
    """Migrate and append the documents not yet in ``table``, then return the full table.

    A later batch may use a wider ``schema``; its new fields are null in existing rows.
    """
    if table.exists():
        documents = find_new_rows(documents, table.read(), "doc_id")
    return table.append(evolve_schema(documents, renames, backfills, schema)).read()
