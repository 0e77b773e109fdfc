"""Update one document of a stored collection."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.dates import instant_text
from martwright.functions.documents import with_value
from martwright.plans.catalog.layout import (
    PARTITION_COLUMN,
    sort_partitions_by_price_desc,
)
from martwright.plans.catalog.model import (
    DOCUMENT_COLUMNS,
    as_products,
    parse_documents,
)
from martwright.sources.stored import FILE_COLUMN, StoredTable


class Promotion(NamedTuple):
    """A time-limited discount, stored separately from the regular ``price.discount_percent``."""

    discount_percent: int
    label: str
    valid_from: datetime
    valid_until: datetime
    promo_code: str


class UpdateResult(NamedTuple):
    """The matched and modified counts of an update, and the id of the updated document."""

    matched_count: int
    modified_count: int
    doc_id: str | None


def update_one(
    collection: StoredTable,
    condition: Column,
    updates: Mapping[str, Any],
    now: datetime | None = None,
) -> UpdateResult:
    """Apply ``updates`` by dotted path to the matching product with the lowest id; never upsert.

    ``updated_at`` is set to ``now``, so a match always counts as modified. Only the file that
    contains the product is rewritten.
    """
    if "_id" in updates:
        raise ValueError("a document's _id cannot be changed")
    matches = collection.read_with_files().filter(condition)
    target = matches.select("doc_id", FILE_COLUMN).orderBy("doc_id").first()
    if target is None:
        return UpdateResult(0, 0, None)

    files = [target[FILE_COLUMN]]
    is_target = F.col("doc_id") == target.doc_id
    file_rows = collection.read_files(files).drop(PARTITION_COLUMN)
    updated = parse_documents(file_rows.filter(is_target).select(*DOCUMENT_COLUMNS))
    for path, value in {**updates, "updated_at": now or datetime.now(UTC)}.items():
        literal = F.parse_json(F.lit(json.dumps(value, default=instant_text)))
        updated = updated.withColumn(
            "document", with_value(F.col("document"), path, literal)
        )
    product_schema = file_rows.drop(*DOCUMENT_COLUMNS).schema
    updated = as_products(
        updated.withColumn("doc", F.to_json("document")), schema=product_schema
    )
    rewritten = file_rows.filter(~is_target).unionByName(updated)
    collection.replace_files(files, sort_partitions_by_price_desc(rewritten))
    return UpdateResult(1, 1, target.doc_id)


def set_promotion(
    collection: StoredTable, sku: str, promotion: Promotion, now: datetime | None = None
) -> UpdateResult:
    """Replace the whole ``promotional_discount`` of one product with this ``sku``."""
    updates = {"promotional_discount": promotion._asdict()}
    return update_one(collection, F.col("sku") == sku, updates, now)
