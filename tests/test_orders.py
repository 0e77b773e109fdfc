import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from martwright.plans.orders import normalize, queries, reports, upkeep
from martwright.plans.orders.model import OrderTables
from martwright.sources.readers import read_table
from martwright.sources.stored import StoredTable
from tests.samples import add_row_numbers, make_order
from tests.support import bag, make_raw_table, collect_tuples, write_tables

FLAT_ORDERS = [
    make_order("O1", quantity=0),
    make_order("O1", price="6000", quantity=2, order_date=date(2022, 5, 1)),
    make_order("O1", quantity=9),
    make_order(
        "O2", "C2", "P2", price="5000", quantity=2, office_address="1 Harbour St"
    ),
    make_order("O3", "C2", "P2", "R2", price="10000.01", customer_city="Southbay"),
    make_order(
        None, "C3", "P3", price="-1", category=None, customer_email="C1@shop.example"
    ),
    make_order("O4", None, "P1"),
]

MASTER_ENTRIES = [
    {"sales_rep_id": "R9", "sales_rep_name": "Newcomer"},
    {"customer_id": "C1", "customer_name": "First correction"},
    {"customer_id": "C1", "customer_name": "Renamed"},
    {"customer_id": "C1", "customer_city": "Northport"},
    {"product_id": "P2", "category": "Appliances"},
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    tables = {
        "orders_flat": add_row_numbers(FLAT_ORDERS),
        "master_entries": add_row_numbers(MASTER_ENTRIES, "entry_no"),
    }
    return write_tables(spark, tmp_path_factory.mktemp("orders"), **tables)


def load(spark, inputs, output_dir, flat_path=None) -> OrderTables:
    flat_path = flat_path or f"{inputs}/orders_flat.parquet"
    return normalize.normalize_orders(
        spark, flat_path, f"{inputs}/master_entries.parquet", str(output_dir)
    )


@pytest.fixture(scope="module")
def database(spark, inputs) -> OrderTables:
    return load(spark, inputs, f"{inputs}/database")


@pytest.fixture
def copy(database, tmp_path) -> str:
    database.store(str(tmp_path))
    return str(tmp_path)


def test_keeps_first_valid_row_per_order_and_quarantines_the_rest(
    spark, inputs, database
):
    assert dict(collect_tuples(database.orders, "order_id", "quantity")) == {
        "O1": 2,
        "O2": 2,
        "O3": 1,
    }
    rejected_df = StoredTable(spark, f"{inputs}/database/rejected_orders").read()
    expected_reasons = {
        1: "not_positive",
        3: "duplicate",
        6: "missing_value",
        7: "missing_value",
    }
    assert dict(collect_tuples(rejected_df, "line_no", "reason")) == expected_reasons


def test_master_entries_override_majority_and_ties_use_lowest_value(database):
    customers = set(
        collect_tuples(
            database.customers, "customer_id", "customer_name", "customer_city"
        )
    )
    assert {
        ("C1", "Renamed", "Northport"),
        ("C2", "Customer C2", "Northport"),
    } < customers
    assert sorted(
        collect_tuples(database.catalogue(), "product_id", "category_id", "unit_price")
    ) == [
        ("P1", 2, 100),
        ("P2", 1, 5000),
        ("P3", None, -1),
    ]


def test_reports_entity_constraint_violations(spark, inputs, database):
    violations_df = StoredTable(spark, f"{inputs}/database/entity_findings").read()
    assert set(collect_tuples(violations_df, "entity_id", "attribute", "rule")) == {
        ("C1", "customer_email", "unique"),
        ("C3", "customer_email", "unique"),
        ("P3", "category", "not_null"),
        ("P3", "unit_price", "positive"),
        ("R9", "sales_rep_email", "not_null"),
        ("R9", "office_address", "not_null"),
    }


def test_retrying_interrupted_csv_load_produces_same_tables(
    spark, inputs, database, tmp_path, stop_before_publishing
):
    with open(tmp_path / "flat.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, FLAT_ORDERS[0])
        writer.writeheader()
        writer.writerows(FLAT_ORDERS)
    stop_before_publishing("customers")
    with pytest.raises(InterruptedError):
        load(spark, inputs, tmp_path / "database", file.name)
    reloaded = load(spark, inputs, tmp_path / "database", file.name)
    assert list(map(bag, reloaded)) == list(map(bag, database))


def test_reports_on_stored_tables_return_sorted_rows(database, at_scale):
    _, products_df, customers_df, reps_df, orders_df = database
    totals_df = reports.city_customer_totals(customers_df, orders_df, "Northport")
    expected_totals = [("C2", Decimal("20000.01")), ("C1", 12000), ("C3", 0)]
    assert (
        collect_tuples(totals_df, "customer_id", "total_order_value") == expected_totals
    )
    assert collect_tuples(
        reports.top_products_by_quantity(products_df, orders_df, 3)
    ) == [
        ("P2", "Product P2", 3),
        ("P1", "Product P1", 2),
    ]
    customer_counts_df = reports.rep_unique_customers(reps_df, orders_df)
    expected_counts = [("R1", 2), ("R2", 1), ("R9", 0)]
    assert (
        collect_tuples(customer_counts_df, "sales_rep_id", "unique_customers_handled")
        == expected_counts
    )
    high_value_df = reports.high_value_orders(
        orders_df, customers_df, products_df, 10000
    )
    assert collect_tuples(high_value_df, "order_id", "customer_name") == [
        ("O1", "Renamed"),
        ("O3", "Customer C2"),
    ]
    never_ordered_df = reports.never_ordered_products(database.catalogue(), orders_df)
    assert collect_tuples(never_ordered_df) == [("P3", "Product P3", None, -1)]


def test_apply_entries_is_idempotent_and_preserves_category_ids(spark, database, copy):
    new_entries = [{"product_id": "P1", "category": "Aids", "unit_price": Decimal(100)}]
    new_entries.append({"customer_id": "C7"})
    entries_df = make_raw_table(
        spark, "master_entries", add_row_numbers(new_entries, "entry_no")
    )
    changes_df = upkeep.apply_entries(entries_df, copy)
    assert collect_tuples(changes_df) == [
        ("product", "P1", "category", "update", "Tools", "Aids")
    ]
    first_run_tables = OrderTables.open(spark, copy)
    assert sorted(collect_tuples(first_run_tables.categories)) == [
        (1, "Appliances"),
        (2, "Tools"),
        (3, "Aids"),
    ]
    assert (bag(first_run_tables.orders), first_run_tables.customers.count()) == (
        bag(database.orders),
        4,
    )
    assert upkeep.apply_entries(entries_df, copy).isEmpty()
    assert list(map(bag, OrderTables.open(spark, copy))) == list(
        map(bag, first_run_tables)
    )


def test_insert_orders_enforces_constraints(spark, copy, at_scale):
    incoming_orders = [
        make_order("O1"),
        make_order("O8", "C8"),
        make_order("O8"),
        make_order("O8"),
        make_order("O9", quantity=-1),
    ]
    flat_df = make_raw_table(spark, "orders_flat", add_row_numbers(incoming_orders))
    expected_reasons = [
        "already_stored",
        "unknown_customer",
        None,
        "duplicate",
        "not_positive",
    ]
    validated_df = upkeep.insert_orders(flat_df, copy)
    assert sorted(collect_tuples(validated_df, "line_no", "reason")) == list(
        enumerate(expected_reasons, 1)
    )
    upkeep.insert_orders(flat_df, copy)
    assert OrderTables.open(spark, copy).orders.count() == 4


def test_purge_recovers_from_interruption_and_retains_customers(
    spark, copy, stop_before_publishing
):
    def purge():
        return sorted(
            collect_tuples(upkeep.purge_orders(spark, copy, date(2023, 1, 1)))
        )

    stop_before_publishing("orders")
    with pytest.raises(InterruptedError):
        purge()
    assert purge() == [("C1", 1, 0), ("C2", 0, 2), ("C3", 0, 0)]
    assert purge() == [("C1", 0, 0), ("C2", 0, 2), ("C3", 0, 0)]


def test_purge_hides_rows_from_direct_reads_and_lists_superseded_files(spark, copy):
    upkeep.purge_orders(spark, copy, date(2023, 1, 1))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{copy}/orders")
    superseded_paths = [
        path
        for path, _ in collect_tuples(
            StoredTable(spark, f"{copy}/superseded_files").read()
        )
    ]
    superseded_df = spark.read.parquet(*superseded_paths)
    current_df = OrderTables.open(spark, copy).orders
    assert ("O1",) in collect_tuples(superseded_df, "order_id")
    assert not set(superseded_df.inputFiles()) & set(current_df.inputFiles())


def test_customer_estimates_are_exact_at_low_cardinality(spark, tables):
    orders_df = normalize.extract_orders(read_table(spark, tables, "orders_flat"))
    exact_df = (
        orders_df.select("sales_rep_id", "customer_id")
        .distinct()
        .groupBy("sales_rep_id")
        .count()
    )
    estimates_df = queries.approx_rep_customers(spark, tables)
    assert bag(estimates_df, "sales_rep_id", "approx_customers") == bag(exact_df)
    order_counts_df = orders_df.groupBy("sales_rep_id").count()
    assert bag(estimates_df, "sales_rep_id", "order_count") == bag(order_counts_df)


def test_customer_estimates_are_accurate_and_deterministic_at_high_cardinality(spark):
    orders_df = spark.range(300_000).selectExpr(
        "'R1' AS sales_rep_id",
        "string(id % 100003) AS customer_id",
        "date_add(DATE '2023-01-01', int(id % 365)) AS order_date",
    )
    (first,), (second,) = (
        collect_tuples(
            reports.estimate_rep_customers(reports.monthly_customer_sketches(df))
        )
        for df in (orders_df, orders_df.repartition(3))
    )
    assert first == second == ("R1", 300_000, pytest.approx(100_003, rel=0.04))
