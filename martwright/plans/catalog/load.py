"""Load the document feed into a stored collection."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import (
    UniqueKey,
    audit_keys,
    require_no_violations,
)
from martwright.operators.screening import filter_accepted, filter_rejected
from martwright.plans.catalog import finds, layout
from martwright.plans.catalog.insert import summarize_batch_outcomes, insert_in_order
from martwright.plans.catalog.model import DOCUMENT_COLUMNS, as_products
from martwright.plans.catalog.update import Promotion, set_promotion
from martwright.session import run_concurrently
from martwright.sources.literals import create_df
from martwright.sources.readers import read_parquet
from martwright.sources.schemas import SCHEMAS
from martwright.sources.scratch import discarding_steps
from martwright.sources.sizes import repartition_small_input
from martwright.sources.stored import StoredTable, store, store_all


class SavedSearches(NamedTuple):
    """Parameters of the two searches whose results are saved with every load."""

    premium_category: str = "Electronics"
    premium_above: int = 20000
    perishable_category: str = "Groceries"
    expiring_before: str = "2025-01-01"


def _require_unique_ids(collection: DataFrame) -> None:
    require_no_violations(
        audit_keys({"collection": collection}, [UniqueKey("collection", "doc_id")])
    )


def append_documents(feed: DataFrame, table: StoredTable) -> DataFrame:
    """Insert the feed's batches into a table of raw documents; return each batch's outcome."""
    insert_results = insert_in_order(feed, table.read() if table.exists() else None)
    _require_unique_ids(
        table.append(filter_accepted(insert_results).select(*DOCUMENT_COLUMNS)).read()
    )
    return summarize_batch_outcomes(insert_results)


@discarding_steps()
def load_catalog(
    spark: SparkSession,
    feed_path: str,
    folder: str,
    sku: str,
    promotion: Promotion,
    watch: SavedSearches = SavedSearches(),
    now: datetime | None = None,
) -> DataFrame:
    """Insert the feed in order, run both saved searches, then apply a promotion to one product.

    Writes ``products`` (partitioned by category and price, and also returned),
    ``rejected_documents``, ``premium_products``, ``expiring_products`` and ``load_summary`` to
    ``folder``. Every run rebuilds the collection, so reruns do not create duplicates.
    """
    feed = repartition_small_input(
        read_parquet(spark, feed_path, SCHEMAS["catalog_feed"]), "seq"
    )
    insert_results = insert_in_order(feed, fields=["category", "price.amount"])
    collection = layout.open_collection(spark, f"{folder}/products")
    # Apply the full schema after the shuffle, so that documents are shuffled only as JSON text.
    accepted = filter_accepted(insert_results).select(
        *DOCUMENT_COLUMNS, "category", "price"
    )
    products = collection.write(
        as_products(layout.partition_by_category_and_price(accepted))
    ).read()

    premium = watch.premium_category
    perishable = watch.perishable_category
    reports = {
        "rejected_documents": filter_rejected(insert_results).drop("category", "price"),
        "premium_products": finds.find_above_price(
            layout.look_up(products, premium), premium, watch.premium_above
        ),
        "expiring_products": finds.expiring_before(
            layout.look_up(products, perishable), perishable, watch.expiring_before
        ),
    }
    # ``products`` is a pre-update snapshot, so the update can run concurrently with its readers.
    inserted_count, update_result, *_ = run_concurrently(
        spark,
        products.count,
        lambda: set_promotion(collection, sku, promotion, now),
        lambda: _require_unique_ids(products),
        lambda: store_all(reports, folder),
    )
    summary = create_df(
        spark,
        [(inserted_count, update_result.matched_count, update_result.modified_count)],
        "inserted_count bigint, matched_count bigint, modified_count bigint",
    )
    store(summary, f"{folder}/load_summary")
    return collection.read()
