"""Incrementally update the product catalog from the document feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.screening import (
    filter_accepted,
    filter_rejected,
    with_rejection_reason,
)
from martwright.plans.catalog.model import as_products, with_doc_id
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.streaming.job import StreamJob
from martwright.streaming.sinks import KeyedTable, append_once

_TYPED_FIELDS = ("sku", "category", "stock.quantity", "updated_at")


class LiveCatalog(StreamJob):
    """Upserts the latest full version of each document into ``products``.

    Versions are ordered by ``updated_at``, then ``seq``, regardless of arrival order. Rows that are
    not valid documents are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        version_cols = ["updated_at", "seq"]
        self.products = KeyedTable.of_newest(
            self.table("products"), ["doc_id"], version_cols
        )
        self.quarantine = self.table("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = as_products(with_doc_id(batch_df), _TYPED_FIELDS)
        validated_df = materialize(
            with_rejection_reason(
                parsed_df, {"not_a_document": F.col("doc_id").isNull()}
            )
        )
        latest_records = self.products.merge(
            filter_accepted(validated_df).drop("batch_id")
        )
        rejected_df = filter_rejected(validated_df).select(*batch_df.columns, "reason")
        run_concurrently(
            self.spark,
            lambda: self.products.update(latest_records, batch_id),
            lambda: append_once(self.quarantine, rejected_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return each product's current stock and the document version it comes from."""
        stock = F.col("stock.quantity").alias("stock_quantity")
        return self.products.read().select(
            "doc_id", "seq", "sku", "category", stock, "updated_at"
        )
