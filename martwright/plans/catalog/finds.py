"""Catalog search and audit queries.

Each query runs on product rows, and the constant above it lists the fields that it reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions.documents import (
    get_path,
    json_type,
    nested_projection,
    extract_strict,
)
from martwright.functions.numbers import effective_price
from martwright.plans.catalog.model import parse_documents

_PRICE_PROJECTION = (
    "sku",
    "name",
    "brand",
    "price.amount",
    "price.discount_percent",
    "price.effective_price",
    "stock.available",
    "ratings.average",
)
ABOVE_PRICE_FIELDS = ("category", *_PRICE_PROJECTION)


def find_above_price(products: DataFrame, category: str, amount: int) -> DataFrame:
    """Return a nested projection of ``category`` products priced over ``amount`` before discount."""
    matches = products.filter(
        (F.col("category") == category) & (F.col("price.amount") > amount)
    )
    return matches.select(nested_projection(_PRICE_PROJECTION))


_EXPIRY_DATE_PATH = "specifications.batch_info.expiry_date"
_EXPIRY_PROJECTION = (
    "sku",
    "name",
    "brand",
    "stock.quantity",
    "specifications.batch_info.batch_number",
    _EXPIRY_DATE_PATH,
)
EXPIRING_BEFORE_FIELDS = ("category", *_EXPIRY_PROJECTION)


def expiring_before(products: DataFrame, category: str, cutoff: str) -> DataFrame:
    """Return a nested projection of ``category`` products that expire before ``cutoff``.

    Dates are compared lexicographically as strings.
    """
    matches = products.filter(
        (F.col("category") == category) & (F.col(_EXPIRY_DATE_PATH) < cutoff)
    )
    return matches.select(nested_projection(_EXPIRY_PROJECTION))


STALE_PRICES_FIELDS = (
    "sku",
    "price.amount",
    "price.discount_percent",
    "price.effective_price",
)


def find_stale_prices(products: DataFrame) -> DataFrame:
    """Return products whose stored effective price is null or differs from the recomputed one."""
    prices = products.select(
        "doc_id",
        "sku",
        "price.amount",
        F.coalesce("price.discount_percent", F.lit(0)).alias("discount_percent"),
        F.col("price.effective_price").alias("stored_price"),
    )
    amount = F.col("amount")
    discount = F.col("discount_percent")
    expected = F.when(
        (amount >= 0) & discount.between(0, 100), effective_price(amount, discount)
    )
    return prices.withColumn("effective_price", expected).filter(
        F.col("effective_price").isNotNull()
        & ~F.col("stored_price").eqNullSafe(F.col("effective_price"))
    )


def with_certification_list(documents: DataFrame) -> DataFrame:
    """Extract each document's ``certifications`` into an ``array<variant>`` column of that name."""
    certifications = get_path(F.col("document"), "certifications").try_cast(
        "array<variant>"
    )
    return parse_documents(documents).withColumn("certifications", certifications)


def explode_certifications(documents: DataFrame) -> DataFrame:
    """Return one row per certification, whether it is stored as a string or as an object."""
    items = documents.select(
        "doc_id", F.posexplode("certifications").alias("index", "item")
    )
    item_type = json_type(F.col("item"))
    body, licence_number, standard = (
        extract_strict("item", name, StringType())
        for name in ("body", "licence_number", "standard")
    )
    return items.filter(item_type.isin("string", "object")).select(
        "doc_id",
        (F.col("index") + 1).alias("item_no"),
        F.when(item_type == "string", F.col("item").cast("string"))
        .otherwise(body)
        .alias("body"),
        licence_number.alias("licence_number"),
        standard.alias("standard"),
    )


VARIANT_STOCK_SCHEMA = """
    stock struct<quantity: bigint, qty: bigint>,
    variants array<struct<
        color: string, sizes_available: array<struct<size: string, quantity: bigint>>>>,
    size_guide struct<
        chart: array<struct<size: string, chest: double, waist: double, length: double>>>"""


def explode_variant_stock(products: DataFrame) -> DataFrame:
    """Return one row per colour and size, with measurements from the product's size chart.

    ``stock_difference`` is the product's reported stock minus the total quantity across its sizes.
    The total is aggregated within each document, so no shuffle is needed.
    """
    size_entries = F.flatten(F.array_compact(F.col("variants")["sizes_available"]))
    zero = F.lit(0).cast("decimal(38,0)")
    total = F.aggregate(
        F.array_compact(size_entries["quantity"]), zero, lambda acc, x: acc + x
    )
    difference = (F.coalesce("stock.quantity", "stock.qty") - total).try_cast("bigint")
    sizes = (
        products.select(
            "doc_id", "size_guide.chart", "variants", difference.alias("difference")
        )
        .select(
            "doc_id",
            "chart",
            "difference",
            F.posexplode("variants").alias("variant_no", "v"),
        )
        .select("*", F.posexplode("v.sizes_available").alias("size_no", "offer"))
        .filter(F.col("offer").isNotNull())
    )
    measurements = F.get(
        F.filter("chart", lambda row: row["size"] == F.col("offer.size")), 0
    )
    return sizes.select(
        "doc_id",
        "variant_no",
        "size_no",
        "v.color",
        "offer.*",
        *(measurements[name].alias(name) for name in ("chest", "waist", "length")),
        F.col("difference").alias("stock_difference"),
    )
