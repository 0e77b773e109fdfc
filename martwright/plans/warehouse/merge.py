"""Incremental load: merge a staged export into the existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.changes import update_where
from martwright.operators.joins import semi_join_batch, skew_join
from martwright.operators.numbering import number_rows
from martwright.operators.screening import filter_rejected
from martwright.operators.sieve import Sieve
from martwright.plans.warehouse import cleaning, dimensions, star
from martwright.plans.warehouse.dimensions import CUSTOMER, PRODUCT, STORE
from martwright.plans.warehouse.evidence import SupportTables, build_sale_months
from martwright.session import run_concurrently
from martwright.sources.scratch import discarding_steps, materialize
from martwright.sources.stored import StoredTable, collect_source_files

_COLUMNS = [*star.FACT_COLUMNS, *star.LINEAGE_COLUMNS]
_LOAD_COLUMNS = ("first_load", "last_load")

# Columns needed to derive a fact row from a sale with resolved keys.
_SOURCE_COLUMNS = (
    "transaction_id",
    "date_key",
    "store_key",
    "product_key",
    "customer_key",
    "unit_price",
    "units_sold",
    "category",
    *cleaning.VERSION_COLUMNS,
)

# Line numbers restart in every file, so the later load takes precedence for same-day exports.
_VERSION_COLUMNS = ("export_date", "last_load", "line_no")


def _extend_date_dimension(sales: DataFrame, folder: str) -> None:
    table = StoredTable(sales.sparkSession, f"{folder}/dim_date")
    dates = dimensions.build_date_dimension(sales)
    table.append(dates.join(table.read(if_missing=dates.schema), "date_key", "anti"))


def _refresh_stores(
    sales: DataFrame, cities: DataFrame, regions: DataFrame, folder: str
) -> DataFrame:
    existing = STORE.stored_at(sales.sparkSession, folder).read(
        if_missing="store_name string"
    )
    store_names = existing.select("store_name").union(sales.select("store_name"))
    return STORE.refresh(
        dimensions.build_store_members(store_names, cities, regions), folder
    )


def _refresh_products(
    sales: DataFrame, support_tables: SupportTables, folder: str
) -> DataFrame:
    return PRODUCT.refresh(
        dimensions.build_product_members(support_tables.add_sales(sales)), folder
    )


def find_matching_fact_files(
    sales: DataFrame, facts: StoredTable, months: list[int]
) -> list[str]:
    """Return the fact files containing earlier versions of ``sales``, scanning only ``months``."""
    if not months:
        return []
    candidates = facts.read_with_files().filter(F.col(star.MONTH_KEY).isin(months))
    return collect_source_files(semi_join_batch(candidates, sales, ["transaction_id"]))


def _classify_changes(
    sales: DataFrame, facts: StoredTable, files: list[str]
) -> tuple[DataFrame, DataFrame, Sieve | None]:
    """Return inserts, matched sales (``counts`` flags newer versions) and a matched-ID filter."""
    if not files:
        return sales, sales.limit(0).withColumn("counts", F.lit(True)), None
    key = "transaction_id"
    existing = facts.read_files(files)
    id_filter = Sieve(semi_join_batch(existing.select(key), sales, [key]), [key])
    versions = id_filter.possible(existing).select(
        key, F.struct(*_VERSION_COLUMNS).alias("stored")
    )
    joined = materialize(id_filter.possible(sales).join(versions, key, "left"))
    is_unmatched = F.col("stored").isNull()
    is_newer = F.struct(*_VERSION_COLUMNS) > F.col("stored")
    inserts = id_filter.ruled_out(sales).unionByName(
        joined.filter(is_unmatched).drop("stored")
    )
    return (
        inserts,
        joined.filter(~is_unmatched).withColumn("counts", is_newer).drop("stored"),
        id_filter,
    )


def _apply_updates(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the existing facts, updated wherever the staged version is newer."""
    incoming = staged.select(
        "transaction_id", F.struct(*staged.columns).alias("staged")
    )
    excluded = ("sale_id", *_LOAD_COLUMNS)
    assignments = {
        name: F.col(f"staged.{name}") for name in _COLUMNS if name not in excluded
    }
    joined = existing.join(incoming, "transaction_id", "left")
    return update_where(joined, F.col("staged.counts"), assignments).withColumns(
        {
            "first_load": F.least("first_load", "staged.first_load"),
            "last_load": F.greatest("last_load", "staged.last_load"),
        }
    )


@discarding_steps()
def merge_export(raw: DataFrame, regions: DataFrame, folder: str, load: int) -> None:
    """Upsert the raw rows of load number ``load`` into the warehouse at ``folder``.

    New and late-arriving sales are inserted, and corrections replace older versions under the same
    ``sale_id``. Invalid rows replace nothing and go to ``rejected_by_load``. Dimensions are updated
    first: new members are added, and store cities and product categories and prices are refreshed
    without changing keys. Only files containing an older version are then rewritten, in the same
    commit as the inserts, so a merge can be interrupted at any point and rerun.
    """
    spark = raw.sparkSession
    support_tables = SupportTables(spark, folder)
    facts = star.fact_table(spark, folder)
    deduplicated = cleaning.extract_corrected_sales(raw).drop("date_text", "store_city")
    rejected = (
        filter_rejected(cleaning.validate_rows(raw))
        .drop("sale_date")
        .withColumn("load", F.lit(load))
    )
    load_columns = dict.fromkeys(_LOAD_COLUMNS, F.lit(load))
    sales, cities, _ = run_concurrently(
        spark,
        lambda: materialize(deduplicated.withColumns(load_columns)),
        lambda: support_tables.add_cities(raw),
        lambda: StoredTable(spark, f"{folder}/rejected_by_load", "load").replace(
            [load], rejected
        ),
    )
    last_key = facts.notes.get("last_key", 0)

    def stage_changes() -> list:
        files = find_matching_fact_files(
            sales, facts, support_tables.months_holding(sales)
        )
        inserts, matched, id_filter = _classify_changes(sales, facts, files)
        upserts = inserts.unionByName(matched.filter("counts").drop("counts"))
        products, _ = run_concurrently(
            spark,
            lambda: _refresh_products(upserts, support_tables, folder),
            lambda: support_tables.sale_months.append(build_sale_months(upserts)),
        )
        return [files, inserts, matched, id_filter, products]

    (files, inserts, matched, id_filter, products), stores, customers, _ = (
        run_concurrently(
            spark,
            stage_changes,
            lambda: _refresh_stores(sales, cities, regions, folder),
            lambda: CUSTOMER.extend(dimensions.build_customer_members(sales), folder),
            lambda: _extend_date_dimension(sales, folder),
        )
    )

    def with_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
        discount_columns = {"discount_amount"}.intersection(df.columns)
        members = {STORE: stores, PRODUCT: products, CUSTOMER: customers}
        return dimensions.resolve_keys(df, members).select(
            *_SOURCE_COLUMNS, *extra_columns, *discount_columns
        )

    def build_facts(df: DataFrame) -> DataFrame:
        fact_rows = star.with_measures(cleaning.with_sale_amount(df)).withColumns(
            load_columns
        )
        return fact_rows.withColumnRenamed("category", "category_as_given")

    # Resolve keys before numbering and derive amounts afterwards to reduce the shuffle size.
    numbered = number_rows(
        with_keys(inserts), ["line_no", "transaction_id"], "sale_id", last_key + 1
    )
    merged = build_facts(numbered).select(_COLUMNS)
    if files:
        existing = facts.read_files(files).select(_COLUMNS)
        updated = _apply_updates(
            id_filter.possible(existing), build_facts(with_keys(matched, "counts"))
        )
        merged = merged.union(id_filter.ruled_out(existing)).union(
            updated.select(_COLUMNS)
        )
    facts.replace_files(
        files,
        star.partition_by_month_without_shuffle(merged),
        last_key=last_key + numbered.count(),
    )


def denormalize_sales(schema: star.StarSchema) -> DataFrame:
    """Return the facts with dates and natural keys instead of dimension keys, plus load lineage."""
    denormalized = schema.fact_sales
    # Large dimensions require a shuffle, so join them first, while the rows are still narrow.
    for dimension, key, natural_key in (
        (schema.dim_customer, "customer_key", "customer_id"),
        (schema.dim_product, "product_key", "product_name"),
        (
            schema.dim_date.withColumnRenamed("full_date", "sale_date"),
            "date_key",
            "sale_date",
        ),
        (schema.dim_store, "store_key", "store_name"),
    ):
        lookup = dimension.select(key, natural_key)
        broadcast_bytes = PRODUCT.sent_bytes if key == PRODUCT.key else 0
        denormalized = skew_join(
            denormalized,
            lookup,
            [key],
            "left",
            counted_on=schema.fact_sales,
            sent_bytes=broadcast_bytes,
        )
    return denormalized.select(
        "transaction_id",
        "sale_id",
        "sale_date",
        "store_name",
        "product_name",
        "customer_id",
        "units_sold",
        "unit_price_at_sale",
        "total_sale_amount",
        "first_load",
        "last_load",
    )
