"""Full load: build an audited star schema from raw point-of-sale exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import constraints
from martwright.operators.constraints import (
    audit_reconciliation,
    audit_keys,
    count_violations,
)
from martwright.operators.numbering import number_rows
from martwright.operators.screening import filter_accepted, filter_rejected
from martwright.plans.warehouse import cleaning, dimensions, star
from martwright.plans.warehouse.dimensions import CUSTOMER, PRODUCT, STORE
from martwright.plans.warehouse.evidence import (
    SupportTables,
    build_store_cities,
    build_latest_sales,
    build_sale_months,
)
from martwright.plans.warehouse.star import StarSchema
from martwright.session import run_concurrently
from martwright.sources.exports import read_export
from martwright.sources.scratch import discarding_steps, materialize
from martwright.sources.stored import store, store_all

# Load number for facts written by a full load. Incremental loads are numbered from 1.
FULL_LOAD = 0


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or CSV exports. For CSV, a missing ``export_date`` column defaults to today."""
    return read_export(
        spark, path, "retail_transactions", {"export_date": F.current_date()}
    )


def audit_load(
    schema: StarSchema, raw: DataFrame, sales: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Audit the keys, measures, row counts and revenue of the newly written tables."""
    facts = schema.fact_sales
    rules = [
        *map(constraints.not_null, star.FACT_COLUMNS),
        constraints.positive("units_sold"),
        constraints.positive("unit_price_at_sale"),
        constraints.non_negative("discount_amount"),
    ]
    audits = [
        audit_keys(schema._asdict(), star.UNIQUE_KEYS),
        count_violations(
            "facts keep the row rules",
            constraints.find_rule_violations(facts, rules, []),
        ),
        audit_reconciliation(
            "facts and rejected rows add up to the input", raw, [facts, rejected]
        ),
        audit_reconciliation(
            "facts hold the revenue of all sales", sales, [facts], "total_sale_amount"
        ),
    ]
    return reduce(DataFrame.union, audits)


@discarding_steps()
def load_warehouse(
    spark: SparkSession, transactions_path: str, regions_path: str, folder: str
) -> StarSchema:
    """Build the warehouse at ``folder`` from the full export history.

    Alongside the star schema, write ``rejected_transactions`` (raw values and rejection reason),
    ``unplaced_stores``, the ``SupportTables`` for later merges and the ``audit``, which must pass.
    """
    raw = read_transactions(spark, transactions_path)
    regions = read_export(spark, regions_path, "city_regions")
    validated = materialize(cleaning.validate_and_flag_duplicates(raw))
    sales = cleaning.with_sale_amount(filter_accepted(validated))
    support_tables = SupportTables(spark, folder)

    def write_stores() -> DataFrame:
        cities = support_tables.store_cities.write(build_store_cities(raw)).read()
        return STORE.write(
            dimensions.build_store_members(sales, cities, regions), folder
        )

    def write_products() -> DataFrame:
        latest = support_tables.latest_sales.write(build_latest_sales(sales)).read()
        return PRODUCT.write(dimensions.build_product_members(latest), folder)

    projected_sales = sales.drop("date_text", "store_city")
    projected_sales = projected_sales.withColumnRenamed("category", "category_as_given")
    numbered, rejected, _, dim_date, *dim_tables = run_concurrently(
        spark,
        lambda: number_rows(projected_sales, ["line_no"], "sale_id"),
        lambda: store(
            filter_rejected(validated).drop("sale_date"),
            f"{folder}/rejected_transactions",
        ),
        lambda: support_tables.sale_months.write(build_sale_months(sales)),
        lambda: store(dimensions.build_date_dimension(sales), f"{folder}/dim_date"),
        write_stores,
        write_products,
        lambda: CUSTOMER.write(dimensions.build_customer_members(sales), folder),
    )
    keyed = dimensions.resolve_keys(
        numbered, dict(zip((STORE, PRODUCT, CUSTOMER), dim_tables))
    )
    facts = (
        star.with_measures(keyed)
        .withColumns({"first_load": F.lit(FULL_LOAD), "last_load": F.lit(FULL_LOAD)})
        .select(*star.FACT_COLUMNS, *star.LINEAGE_COLUMNS)
    )
    table = star.fact_table(spark, folder).write(
        star.by_month(facts), last_key=numbered.count()
    )

    schema = StarSchema(dim_date, *dim_tables, table.read())
    reports = {
        "unplaced_stores": dimensions.find_unlocated_stores(schema.dim_store),
        "audit": audit_load(schema, raw, sales, rejected),
    }
    constraints.require_no_violations(store_all(reports, folder)["audit"])
    return schema
