"""Check that every query runs on empty tables and plans no cross join or row-wise Python UDF."""

import pytest

from martwright.cli import QUERIES
from tests.support import get_physical_plan

EMPTY_INPUT_ROW_COUNTS = {
    "discover_dependencies": 210,
    "table_row_counts": 5,
    "catalog_set_promotion": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_tables, name):
    result = QUERIES[name](spark, empty_tables)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
