from datetime import date
from decimal import Decimal

import pytest

from martwright.plans.warehouse import cleaning, dimensions, load, merge, reports, star
from martwright.plans.warehouse.evidence import SupportTables
from martwright.plans.warehouse.rollups import ExportRollups, StarRollups
from martwright.plans.warehouse.star import StarSchema
from martwright.sources.literals import create_df
from martwright.sources.readers import read_table
from martwright.sources.stored import StoredTable
from tests.samples import REGIONS, make_sales, add_row_numbers, make_sale
from tests.support import (
    bag,
    get_physical_plan,
    make_raw_table,
    measure_shuffle_writes,
    collect_tuples,
    write_tables,
)

EXPORTS = [
    make_sale("T1", "2022-12-31", "100", category="GROCERY", product_name="Tea"),
    make_sale("T2", "1/1/2023", "0.01", store_city="  "),
    make_sale("T3", "02-01-2023", "149.98", customer_id="C10"),
    make_sale(
        "T4",
        "2023-3-5",
        "249.99",
        store_name="Mall",
        store_city="Southbay",
        customer_id="C2",
    ),
    make_sale(
        "T5",
        "2023-03-06",
        "5",
        store_name="Kiosk",
        product_name="Tea",
        category="grocery",
    ),
    make_sale("T6", "31/02/2023", store_name="Kiosk", store_city="Southbay"),
    make_sale("T7", customer_id=" "),
    make_sale("T8", units_sold=0),
    make_sale("T9", price="1000000", units_sold=1_000_000),
    make_sale("T1", "2023-02-01", "999"),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    tables = {"retail_transactions": add_row_numbers(EXPORTS), "city_regions": REGIONS}
    return write_tables(spark, tmp_path_factory.mktemp("exports"), **tables)


def load_test_warehouse(spark, inputs, output_dir) -> StarSchema:
    input_paths = (
        f"{inputs}/retail_transactions.parquet",
        f"{inputs}/city_regions.parquet",
    )
    return load.load_warehouse(spark, *input_paths, str(output_dir))


@pytest.fixture(scope="module")
def warehouse(spark, inputs) -> StarSchema:
    return load_test_warehouse(spark, inputs, f"{inputs}/warehouse")


def test_every_row_is_loaded_or_rejected_with_a_reason(spark, inputs, warehouse):
    facts = collect_tuples(warehouse.fact_sales, "sale_id", "transaction_id")
    assert sorted(facts) == [(n, f"T{n}") for n in range(1, 6)]
    rejected_df = StoredTable(spark, f"{inputs}/warehouse/rejected_transactions").read()
    expected_reasons = [
        "bad_date",
        "missing_value",
        "not_positive",
        "overflow",
        "duplicate",
    ]
    assert sorted(collect_tuples(rejected_df, "line_no", "reason")) == list(
        enumerate(expected_reasons, 6)
    )


def test_load_builds_dimensions(spark, inputs, warehouse):
    new_year_row = (
        20230101,
        date(2023, 1, 1),
        1,
        1,
        "January",
        2023,
        52,
        1,
        "Sunday",
        True,
    )
    assert new_year_row in collect_tuples(warehouse.dim_date)
    assert sorted(collect_tuples(warehouse.dim_store))[:2] == [
        (1, "STR001", "Harbour", "Northport", "Upland", "North"),
        (2, "STR002", "Kiosk", None, None, None),
    ]
    assert (2, "PRD002", "Tea", "Groceries", 5) in collect_tuples(warehouse.dim_product)
    assert sorted(collect_tuples(warehouse.dim_customer)) == [
        (1, "C1"),
        (2, "C10"),
        (3, "C2"),
    ]
    unlocated_stores_df = StoredTable(
        spark, f"{inputs}/warehouse/unplaced_stores"
    ).read()
    assert collect_tuples(unlocated_stores_df, "store_name", "problem") == [
        ("Kiosk", "no_single_city")
    ]


def test_formatted_keys_are_not_truncated(spark):
    stores_df = dimensions.STORE.number(
        create_df(spark, [("A",)], "store_name string"), start=12345
    )
    assert collect_tuples(stores_df) == [(12345, "STR12345", "A")]


def test_discount_reduces_only_net_amount(spark):
    schema = "unit_price int, total_sale_amount int, discount_amount int"
    facts_df = star.with_measures(create_df(spark, [(5, 10, 3)], schema))
    assert collect_tuples(facts_df, "total_sale_amount", "net_sale_amount") == [(10, 7)]


def test_cleaning_imputes_only_unambiguous_cities_and_quarantines_invalid_dates(
    spark, inputs, tmp_path
):
    cleaned_df = cleaning.clean(
        read_table(spark, inputs, "retail_transactions"), str(tmp_path)
    )
    assert collect_tuples(
        cleaned_df.filter("city_imputed"), "line_no", "store_city"
    ) == [(2, "Northport")]
    unparsed_df = StoredTable(spark, f"{tmp_path}/unparsed_dates").read()
    assert (cleaned_df.count(), collect_tuples(unparsed_df, "date_text")) == (
        9,
        [("31/02/2023",)],
    )
    ambiguous_stores_df = StoredTable(
        spark, f"{tmp_path}/stores_without_one_city"
    ).read()
    assert collect_tuples(ambiguous_stores_df) == [("Kiosk", None, 2)]


@pytest.fixture(params=["star schema", "raw exports"])
def sales(request, spark, inputs, warehouse):
    if request.param == "star schema":
        return StarRollups(warehouse)
    tables = (
        read_table(spark, inputs, name)
        for name in ("retail_transactions", "city_regions")
    )
    return ExportRollups(*tables)


def test_category_reports(sales):
    assert collect_tuples(reports.monthly_category_revenue(sales)) == [
        (2022, "December", "Groceries", 100, 1, 100),
        (2023, "January", "Electronics", Decimal("149.99"), 2, 75),
        (2023, "March", "Electronics", Decimal("249.99"), 1, Decimal("249.99")),
        (2023, "March", "Groceries", 5, 1, 5),
    ]
    expected_by_category = [
        ("Electronics", Decimal("399.98"), 3),
        ("Groceries", 105, 2),
    ]
    assert collect_tuples(reports.category_revenue(sales)) == expected_by_category


def test_month_over_month_skips_empty_months_and_can_restart_each_year(sales):
    trend_cols = ["month_name", "prev_month_revenue", "mom_change_pct"]
    march_row = ("March", Decimal("149.99"), Decimal("70.00"))
    expected = [("December", None, None), ("January", 100, Decimal("49.99")), march_row]
    assert collect_tuples(reports.month_over_month(sales), *trend_cols) == expected
    per_year_df = reports.month_over_month(sales, restart_each_year=True)
    assert collect_tuples(per_year_df, *trend_cols)[1:] == [
        ("January", None, None),
        march_row,
    ]
    assert collect_tuples(reports.monthly_revenue(sales), "month_number") == [
        (12,),
        (1,),
        (3,),
    ]


def test_store_reports_handle_ties(sales):
    assert collect_tuples(reports.top_stores(sales, 1)) == [
        ("Harbour", "Northport", "North", Decimal("249.99"), 3, Decimal("83.33"), 3)
    ]
    tied_stores_df = reports.top_stores_with_ties(sales, 1)
    assert sorted(collect_tuples(tied_stores_df, "store_name")) == [
        ("Harbour",),
        ("Mall",),
    ]
    regions = collect_tuples(reports.region_store_revenue(sales), "region")
    assert regions == [("North",), ("South",), (None,)]


def test_table_sizes(sales):
    assert dict(collect_tuples(sales.table_sizes())) == dict(
        zip(StarSchema._fields, [5, 3, 2, 3, 5])
    )


def test_date_range_filter_prunes_month_partitions(warehouse):
    filtered_df = star.filter_facts_by_date_range(
        warehouse.fact_sales, 20230102, 20230305
    )
    assert sorted(collect_tuples(filtered_df, "transaction_id")) == [("T3",), ("T4",)]
    partition_filters = (
        get_physical_plan(filtered_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )
    assert ">= 202301" in partition_filters and "<= 202303" in partition_filters


def test_merge_upserts_sales_preserves_keys_and_recovers_from_interruption(
    spark, inputs, tmp_path, stop_before_publishing
):
    before = load_test_warehouse(spark, inputs, tmp_path)
    later = {"export_date": date(2024, 2, 1)}
    earlier = {"export_date": date(2020, 1, 1)}
    export_rows = [
        make_sale("T5", "2023-03-06", "6"),
        make_sale("T1", "2023-03-09", "7", **later),
        make_sale("T2", price="0", **later),
        make_sale("T3", price="1", **earlier),
        make_sale("N1", "2021-01-01", store_name="Airport", **later),
    ]
    raw_df = make_raw_table(spark, "retail_transactions", add_row_numbers(export_rows))

    def run_merge() -> StarSchema:
        merge.merge_export(
            raw_df, read_table(spark, inputs, "city_regions"), str(tmp_path), 1
        )
        return StarSchema.open(spark, str(tmp_path))

    stop_before_publishing("fact_sales")
    with pytest.raises(InterruptedError):
        run_merge()
    assert bag(StarSchema.open(spark, str(tmp_path)).fact_sales) == bag(
        before.fact_sales
    )

    after = run_merge()
    sale_cols = ["sale_id", "transaction_id", "sale_date", "total_sale_amount"]
    assert sorted(
        collect_tuples(
            merge.denormalize_sales(after), *sale_cols, "first_load", "last_load"
        )
    ) == [
        (1, "T1", date(2023, 3, 9), 7, 0, 1),
        (2, "T2", date(2023, 1, 1), Decimal("0.01"), 0, 0),
        (3, "T3", date(2023, 1, 2), Decimal("149.98"), 0, 1),
        (4, "T4", date(2023, 3, 5), Decimal("249.99"), 0, 0),
        (5, "T5", date(2023, 3, 6), 6, 0, 1),
        (6, "N1", date(2021, 1, 1), 10, 1, 1),
    ]
    new_store = (4, "STR004", "Airport", "Northport", "Upland", "North")
    assert sorted(collect_tuples(after.dim_store)) == [
        *sorted(collect_tuples(before.dim_store)),
        new_store,
    ]
    assert list(map(bag, run_merge())) == list(map(bag, after))


def test_incremental_loads_update_dimensions_and_preserve_surrogate_keys(
    spark, inputs, tmp_path
):
    def run_merge(load_number, *sales) -> StarSchema:
        raw_df = make_raw_table(spark, "retail_transactions", add_row_numbers(sales))
        merge.merge_export(
            raw_df,
            read_table(spark, inputs, "city_regions"),
            str(tmp_path),
            load_number,
        )
        return StarSchema.open(spark, str(tmp_path))

    first = run_merge(
        1, make_sale("T1", "2023-01-10", "5", category="toys", store_city=None)
    )
    assert collect_tuples(first.dim_store) == [
        (1, "STR001", "Harbour", None, None, None)
    ]

    second = run_merge(
        2, make_sale("T2", "2023-06-01", "8"), make_sale("T3", "2022-01-01", "3")
    )
    assert collect_tuples(second.dim_store) == [
        (1, "STR001", "Harbour", "Northport", "Upland", "North")
    ]
    assert collect_tuples(second.dim_product) == [
        (1, "PRD001", "Kettle", "Electronics", 8)
    ]
    assert collect_tuples(reports.category_revenue(StarRollups(second))) == [
        ("Electronics", 16, 3)
    ]

    # Reassign the latest sale to another product, and add an invalid row with a conflicting city.
    corrected_sale = make_sale("T2", "2023-06-01", "8", product_name="Iron")
    third = run_merge(3, corrected_sale, make_sale(None, store_city="Southbay"))
    assert sorted(collect_tuples(third.dim_product)) == [
        (1, "PRD001", "Kettle", "Toys", 5),
        (2, "PRD002", "Iron", "Electronics", 8),
    ]
    assert collect_tuples(third.dim_store, "store_key", "region") == [(1, None)]


def test_late_correction_reads_only_the_affected_month_partition(
    spark, inputs, warehouse
):
    warehouse_dir = f"{inputs}/warehouse"
    staged_df = create_df(spark, [("T1",), ("T99",)], "transaction_id string")
    month_keys = SupportTables(spark, warehouse_dir).months_holding(staged_df)
    (fact_file,) = merge.find_matching_fact_files(
        staged_df, star.fact_table(spark, warehouse_dir), month_keys
    )
    assert month_keys == [202212] and "month_key=202212" in fact_file


def test_corrections_do_not_shuffle_unchanged_facts_in_rewritten_files(
    spark, inputs, tmp_path
):
    def run_merge(sales, load_number):
        raw_df = make_raw_table(spark, "retail_transactions", sales)
        merge.merge_export(
            raw_df,
            read_table(spark, inputs, "city_regions"),
            str(tmp_path),
            load_number,
        )

    sales = make_sales(20_000)
    run_merge(sales, 1)
    corrections = [{**sale, "units_sold": 2} for sale in sales[::200]]
    shuffled_rows, _ = measure_shuffle_writes(spark, lambda: run_merge(corrections, 2))
    assert shuffled_rows < len(sales) / 4
    facts_df = StarSchema.open(spark, str(tmp_path)).fact_sales
    assert sorted(
        collect_tuples(facts_df, "sale_id", "transaction_id", "total_sale_amount")
    ) == [(n + 1, f"T{n}", 10 if n % 200 else 20) for n in range(len(sales))]
