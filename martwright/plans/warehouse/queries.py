"""Warehouse jobs that read ``retail_transactions`` and ``city_regions`` from an input folder."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.dependencies import one_to_one_conflicts
from martwright.plans.warehouse import cleaning, dimensions, load, merge, reports, star
from martwright.plans.warehouse.dimensions import CUSTOMER, PRODUCT, STORE
from martwright.plans.warehouse.rollups import ExportRollups
from martwright.session import run_concurrently
from martwright.sources.outputs import write_once
from martwright.sources.readers import read_table, get_table_path
from martwright.sources.scratch import materialize, new_scratch_path

# First export dates of the second and third incremental loads.
LOAD_START_DATES = (date(2024, 1, 1), date(2024, 4, 1))


def _read_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_transactions")


def _read_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_regions")


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.extract_sales(_read_raw_transactions(spark, folder))


def _build_export_rollups(spark: SparkSession, folder: str) -> ExportRollups:
    return ExportRollups(
        _read_raw_transactions(spark, folder), _read_regions(spark, folder)
    )


def _load_filters(start_dates: Sequence[date]) -> dict[int, Column]:
    """Map each load number, starting at 1, to the predicate that selects its rows."""
    export_date = F.col("export_date")
    lower_bounds = [F.lit(True), *(export_date >= day for day in start_dates)]
    upper_bounds = [*(export_date < day for day in start_dates), F.lit(True)]
    return {
        load_no: a & b
        for load_no, (a, b) in enumerate(
            zip(lower_bounds, upper_bounds, strict=True), 1
        )
    }


def profile_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Profile date formats, category spellings and blank cities in the raw exports."""
    return cleaning.profile(_read_raw_transactions(spark, folder))


def store_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store and city pairs that violate a one-to-one mapping."""
    conflicts = one_to_one_conflicts(
        _read_raw_transactions(spark, folder), "store_name", "store_city"
    )
    return conflicts.withColumnsRenamed(
        {"left_partners": "cities_of_store", "right_partners": "stores_in_city"}
    )


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exports with parsed dates, canonical categories and imputed cities."""
    return cleaning.clean(
        _read_raw_transactions(spark, folder), new_scratch_path(spark, "cleaning")
    )


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted and rejected rows separately; return the rejected rows with their reasons."""
    rejected = cleaning.quarantine(
        _read_raw_transactions(spark, folder), new_scratch_path(spark, "screened")
    )
    return rejected.select("line_no", "transaction_id", "date_text", "reason")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension."""
    return dimensions.build_date_dimension(_sales(spark, folder))


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension and write a report of stores with no unique city or no region."""
    raw = _read_raw_transactions(spark, folder)
    regions = _read_regions(spark, folder)
    stores = STORE.number(
        dimensions.build_store_members(cleaning.extract_sales(raw), raw, regions)
    )
    write_once(
        dimensions.find_unlocated_stores(stores),
        new_scratch_path(spark, "unplaced_stores"),
    )
    return stores


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension."""
    return PRODUCT.number(dimensions.build_product_members(_sales(spark, folder)))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension."""
    return CUSTOMER.number(dimensions.build_customer_members(_sales(spark, folder)))


def extend_customer_keys(
    spark: SparkSession, folder: str, load_starts: Sequence[date] = LOAD_START_DATES
) -> DataFrame:
    """Load the customer dimension incrementally, recording the load that added each customer."""
    warehouse = new_scratch_path(spark, "warehouse")
    sales = materialize(_sales(spark, folder).select("customer_id", "export_date"))
    for load_no, in_load in _load_filters(load_starts).items():
        members = dimensions.build_customer_members(sales.filter(in_load))
        customers = CUSTOMER.extend(
            members.withColumn("first_load", F.lit(load_no)), warehouse
        )
    return customers.select("customer_id", "customer_key", "first_load")


def lookup_surrogate_keys(
    spark: SparkSession, folder: str, staged_from: date = LOAD_START_DATES[0]
) -> DataFrame:
    """Look up staged sales in dimensions built from earlier sales; quarantine unmatched rows."""
    dims = (STORE, PRODUCT, CUSTOMER)
    natural_keys = [dimension.natural_key for dimension in dims]
    sales = _sales(spark, folder).select(
        "transaction_id", "sale_date", "export_date", *natural_keys
    )
    sales = materialize(sales)
    history, staged = (
        sales.filter(in_load) for in_load in _load_filters([staged_from]).values()
    )
    numbering_tasks = [
        partial(d.number, history.select(d.natural_key).distinct()) for d in dims
    ]
    existing = dict(zip(dims, run_concurrently(spark, *numbering_tasks), strict=True))

    keyed = dimensions.resolve_keys(staged, existing)
    keyed = keyed.withColumn("unresolved", dimensions.unresolved_keys(existing))
    keyed = keyed.withColumn("rejected", F.size("unresolved") > 0)
    write_once(keyed.filter("rejected"), new_scratch_path(spark, "unresolved_sales"))
    return keyed.select(
        "transaction_id", "date_key", *(d.key for d in dims), "rejected"
    )


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and audit the star schema; return its facts."""
    input_paths = get_table_path(folder, "retail_transactions"), get_table_path(
        folder, "city_regions"
    )
    schema = load.load_warehouse(
        spark, *input_paths, new_scratch_path(spark, "warehouse")
    )
    return schema.fact_sales.select(*star.FACT_COLUMNS)


def warehouse_merge_upsert(
    spark: SparkSession, folder: str, load_starts: Sequence[date] = LOAD_START_DATES
) -> DataFrame:
    """Merge the exports into a warehouse incrementally; return the final sales."""
    warehouse = new_scratch_path(spark, "warehouse")
    raw = _read_raw_transactions(spark, folder)
    regions = _read_regions(spark, folder)
    for load_no, in_load in _load_filters(load_starts).items():
        merge.merge_export(raw.filter(in_load), regions, warehouse, load_no)
    return merge.denormalize_sales(star.StarSchema.open(spark, warehouse))


def sales_in_date_key_range(
    spark: SparkSession,
    folder: str,
    first_key: int = 20230101,
    last_key: int = 20230331,
) -> DataFrame:
    """Write all sales partitioned by month, then read a date key range with partition pruning."""
    facts = star.with_measures(
        dimensions.resolve_keys(_sales(spark, folder), {})
    ).select(
        "transaction_id",
        "date_key",
        "units_sold",
        "unit_price_at_sale",
        "total_sale_amount",
    )
    table = star.fact_table(spark, new_scratch_path(spark, "warehouse")).write(
        star.by_month(facts)
    )
    return star.filter_facts_by_date_range(table.read(), first_key, last_key).drop(
        star.MONTH_KEY
    )


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, units and average sale amount by month and category."""
    return reports.monthly_category_revenue(
        ExportRollups(_read_raw_transactions(spark, folder))
    )


def top_stores(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Return the top ``k`` stores by revenue."""
    return reports.top_stores(_build_export_rollups(spark, folder), k)


def top_stores_with_ties(
    spark: SparkSession, folder: str, places: int = 2
) -> DataFrame:
    """Return the stores with a revenue rank of at most ``places``, including ties."""
    return reports.top_stores_with_ties(_build_export_rollups(spark, folder), places)


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month revenue change across all months."""
    return reports.month_over_month(
        ExportRollups(_read_raw_transactions(spark, folder))
    )


def month_over_month_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month revenue change within each year."""
    return reports.month_over_month(
        ExportRollups(_read_raw_transactions(spark, folder)), restart_each_year=True
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected row count of each star-schema table after a load."""
    return ExportRollups(_read_raw_transactions(spark, folder)).table_sizes()


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and units by category."""
    return reports.category_revenue(
        ExportRollups(_read_raw_transactions(spark, folder))
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by month."""
    return reports.monthly_revenue(ExportRollups(_read_raw_transactions(spark, folder)))


def region_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by store, ordered by region."""
    return reports.region_store_revenue(_build_export_rollups(spark, folder))
