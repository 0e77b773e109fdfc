import csv
import json
from datetime import date
from decimal import Decimal

import pytest

from martwright.plans.lake import reports
from martwright.plans.lake.files import Lake
from tests.support import get_physical_plan, make_raw_table, collect_tuples

# Synthetic name covering CSV parsing edge cases: quotes, a comma and an embedded line break.
SPECIAL_CHARS_NAME = 'Ann "A", Jr.\r\n(accounts)'

CUSTOMERS = [
    ("C1", SPECIAL_CHARS_NAME, "Northport"),
    ("C2", "Bo", "Southbay"),
    ("C2", "Bo", "Southbay"),
    ("C3", "Bo", "Northport"),
    (None, None, "Northport"),
]

ORDERS = [
    ("O1", "C1", "2023-02-01", "cancelled", 10, 1),
    ("O2", "C1", "2023-2-1", "shipped", 21, 2),
    ("O3", "C2", "2023-01-01", "shipped", 30, 1),
    ("O4", "C9", "2023-01-01", "shipped", None, None),
    (None, None, None, None, 5, 1),
]

ITEMS = [
    ("L1", "O1", "10.50"),
    ("L2", "O2", "10.50"),
    ("L3", "O3", "29.49"),
    ("L4", "O7", "1"),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    data_dir = tmp_path_factory.mktemp("lake")
    with open(data_dir / "customers.csv", "w", newline="") as csv_file:
        header = ("customer_id", "name", "city", "signup_date", "email")
        csv.writer(csv_file).writerows(
            [header, *((*row, "2020-01-01", None) for row in CUSTOMERS)]
        )
    fields = (
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "num_items",
    )
    orders = [dict(zip(fields, row)) for row in ORDERS]
    (data_dir / "orders.json").write_text(json.dumps(orders, indent=2))
    items = [
        {"line_item_id": line_item_id, "order_id": order_id, "product_name": "Lamp"}
        | dict.fromkeys(("unit_price", "total_price"), Decimal(price))
        for line_item_id, order_id, price in ITEMS
    ]
    make_raw_table(spark, "lake_line_items", items).write.parquet(f"{data_dir}/items")
    return Lake.open(
        spark, csv_file.name, f"{data_dir}/orders.json", f"{data_dir}/items"
    )


def test_order_lines_join_three_formats_and_sort_by_date(lake, at_scale):
    assert collect_tuples(reports.order_lines(lake), "customer_name", "order_date") == [
        ("Bo", date(2023, 1, 1)),
        ("Bo", date(2023, 1, 1)),
        (SPECIAL_CHARS_NAME, date(2023, 2, 1)),
        (SPECIAL_CHARS_NAME, None),
    ]


def test_duplicate_customers_fan_out_and_customers_without_orders_count_zero(lake):
    counts = collect_tuples(
        reports.customer_order_counts(lake), "customer_id", "total_orders"
    )
    assert counts == [("C1", 2), ("C2", 2), ("C3", 0), (None, 0)]
    assert collect_tuples(reports.top_customers(lake, 3)) == [
        ("C2", "Bo", "Southbay", 2, 60, 30),
        ("C1", SPECIAL_CHARS_NAME, "Northport", 2, 31, Decimal("15.50")),
    ]


def test_city_filter_is_pushed_down_to_csv_scan(lake):
    result = reports.city_products(lake, "Northport")
    assert collect_tuples(result) == [
        (SPECIAL_CHARS_NAME, "Northport", None, "Lamp", None, Decimal("10.50"))
    ]
    assert "EqualTo(city,Northport)" in get_physical_plan(result)


def test_order_reconciliation_allows_half_unit_tolerance(lake):
    flags = collect_tuples(
        reports.unreconciled_orders(lake), "order_id", "amount_ok", "count_ok"
    )
    assert sorted(flags) == [
        ("O2", False, False),
        ("O3", False, True),
        ("O4", False, False),
    ]


def test_orphan_check_ignores_null_foreign_keys(lake):
    expected = [("lake_line_items", "O7", 1), ("lake_orders", "C9", 1)]
    assert sorted(collect_tuples(reports.orphans(lake))) == expected
