"""Product documents and their declared schema.

A *document* row has ``doc_id``, ``seq`` and the JSON text ``doc``. A *product* row also has typed,
nested columns. The JSON text remains the source of truth, so fields that are missing from the
schema or have an unexpected type are never lost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martwright.functions.documents import (
    allow_duplicate_json_keys,
    parse_document,
    prune_schema,
    extract_strict,
)
from martwright.functions.planning import evaluate_once
from martwright.operators.ranking import first_per_key
from martwright.sources.literals import as_struct

_DIMENSIONS_TYPE = "struct<width: double, height: double, depth: double>"

# Fields shared by all product categories.
COMMON_SCHEMA = """
    sku string, category string, name string, brand string, description string,
    price struct<
        amount: bigint, currency: string, discount_percent: bigint, effective_price: bigint>,
    stock struct<available: boolean, quantity: bigint, warehouse_location: string>,
    ratings struct<average: double, count: bigint>,
    promotional_discount struct<
        discount_percent: bigint, label: string, valid_from: timestamp, valid_until: timestamp,
        promo_code: string>,
    images array<string>, tags array<string>, created_at timestamp, updated_at timestamp"""

_SPECIFICATIONS = f"""
    specifications struct<
        display: struct<
            panel_type: string, resolution: string, refresh_rate_hz: bigint,
            hdr_support: array<string>>,
        audio: struct<output_watts: bigint, channels: string, technologies: array<string>>,
        connectivity: struct<
            hdmi_ports: bigint, usb_ports: bigint, wifi: string, bluetooth: string,
            has_ethernet: boolean>,
        power: struct<
            voltage_volts: bigint, frequency_hz: bigint, max_consumption_watts: bigint,
            standby_consumption_watts: double>,
        dimensions: struct<without_stand_cm: {_DIMENSIONS_TYPE}, with_stand_cm: {_DIMENSIONS_TYPE}, weight_kg: double>,
        gender: string, fit_type: string, country_of_origin: string, occasion: array<string>,
        features: array<string>, care_instructions: array<string>,
        fabric: struct<outer_shell: string, lining: string, fill: string>,
        weight: struct<net_weight_g: bigint, gross_weight_g: bigint>,
        packaging: string, storage_instructions: string,
        shelf_life: struct<from_manufacture_months: bigint, best_before_example: string>,
        batch_info: struct<batch_number: string, manufactured_date: string, expiry_date: string>>"""

_ELECTRONICS = """
    model string, in_box array<string>,
    warranty struct<
        duration_years: bigint, type: string, covers: array<string>, excludes: array<string>,
        support_contact: string>"""

_CLOTHING = """
    variants array<struct<
        color: string, color_hex: string,
        sizes_available: array<struct<size: string, quantity: bigint>>>>,
    size_guide struct<
        unit: string,
        chart: array<struct<size: string, chest: bigint, waist: bigint, length: bigint>>>"""

_GROCERIES = """
    nutritional_info struct<
        serving_size_g: bigint, servings_per_pack: bigint,
        per_serving: struct<
            energy_kcal: double, protein_g: double, carbohydrates_g: double,
            of_which_sugars_g: double, dietary_fibre_g: double, total_fat_g: double,
            of_which_saturated_fat_g: double, sodium_mg: double, iron_mg: double>,
        allergens: array<string>, free_from: array<string>>,
    dietary_flags struct<
        is_vegan: boolean, is_vegetarian: boolean, is_gluten_free: boolean, is_organic: boolean,
        is_non_gmo: boolean>"""

# ``certifications`` is omitted because it has two schemas; ``finds.explode_certifications``
# normalizes them.
PRODUCT_SCHEMA = ",".join(
    [COMMON_SCHEMA, _SPECIFICATIONS, _ELECTRONICS, _CLOTHING, _GROCERIES]
)

DOCUMENT_COLUMNS = ("doc_id", "seq", "doc")


def parse_documents(df: DataFrame) -> DataFrame:
    """Add the variant column ``document`` if missing. Duplicate JSON keys keep the last value."""
    if "document" in df.columns:
        return df
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn("document", evaluate_once(parse_document(F.col("doc"))))


def with_doc_id(feed: DataFrame) -> DataFrame:
    """Parse the feed and add ``doc_id``, null unless the row is an object with a string ``_id``."""
    return parse_documents(feed).withColumn(
        "doc_id", extract_strict("document", "_id", StringType())
    )


def extract_documents(feed: DataFrame) -> DataFrame:
    """Parse the feed and keep the rows with a non-null ``doc_id``."""
    return with_doc_id(feed).filter(F.col("doc_id").isNotNull())


def keep_first_versions(df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the lowest ``seq``. Prune columns first to shuffle less."""
    return first_per_key(df, ["doc_id"], ["seq"])


def as_products(
    documents: DataFrame,
    paths: Sequence[str] | None = None,
    schema: StructType | str = PRODUCT_SCHEMA,
) -> DataFrame:
    """Add the declared fields as typed columns, or only those at the dotted ``paths``."""
    target_schema = (
        as_struct(schema) if paths is None else prune_schema(as_struct(schema), paths)
    )
    columns = {
        field.name: extract_strict("document", field.name, field.dataType)
        for field in target_schema
    }
    return parse_documents(documents).withColumns(columns).drop("document")
