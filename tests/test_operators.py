import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.operators import (
    changes,
    constraints,
    dependencies,
    drift,
    joins,
    numbering,
    ranking,
)
from martwright.operators.constraints import ForeignKey, UniqueKey
from martwright.sources.literals import create_df
from tests.support import (
    bag,
    brute_force_psi,
    get_physical_plan,
    measure_shuffle_writes,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: one third hot key, one third null keys, the rest evenly distributed."""
    rows = [(n, ("hot", None, f"k{n % 50}")[n % 3]) for n in range(1200)]
    return create_df(spark, rows, "n bigint, key string")


def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed, at_scale):
    numbered_df = numbering.number_rows(
        skewed.repartition(5), [F.desc("n")], "place", start=10
    )
    assert dict(collect_tuples(numbered_df, "n", "place")) == {
        n: 1209 - n for n in range(1200)
    }
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_totals_span_range_partitions_for_hot_and_null_keys(skewed, at_scale):
    totals_by_key, expected = Counter(), {}
    for n, key in collect_tuples(skewed):
        totals_by_key[key] += n
        expected[n] = totals_by_key[key]
    result = numbering.running_total(skewed, ["key"], ["n"], F.col("n"), "total")
    assert dict(collect_tuples(result, "n", "total")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, at_scale, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, lookup_rows, "key string, value int")
    salted_df = joins.skew_join(skewed, lookup_df, ["key"], how)
    assert "_piece" in get_physical_plan(salted_df)
    assert bag(salted_df) == bag(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, at_scale
):
    lookup_df = create_df(spark, [("hot", 1)], "key string, value int")
    joined_df = joins.skew_join(skewed, lookup_df, ["key"], "left")
    assert max(bag(joined_df.select(F.spark_partition_id())).values()) < 1200 / 4


def test_detects_hot_key_in_large_input(spark):
    df = spark.range(40_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert collect_tuples(joins.find_hot_keys(df, ["key"])) == [({"key": -1}, 22)]


def test_semi_join_with_small_batch_filters_large_table_without_shuffle(spark):
    batch = create_df(spark, [(5,), (-1,)], "id bigint")
    table = spark.range(50_000_000)
    plan = get_physical_plan(joins.semi_join_batch(table, batch, ["id"]))
    assert "<= 5" in plan and "Exchange hashpartitioning" not in plan
    assert collect_tuples(joins.find_new_rows(batch, table, "id")) == [(-1,)]


def test_key_range_predicate_excludes_gap_between_outlier_and_new_keys(spark):
    def format_ids(df):
        return df.selectExpr("format_string('TXN%09d', id) AS id")

    batch = format_ids(spark.range(90_000, 100_000).union(spark.range(17, 18)))
    assert (
        format_ids(spark.range(100_000))
        .filter(joins._key_range_predicate(batch, "id"))
        .count()
        == 10_001
    )


def test_first_per_key_limits_rows_before_shuffle(skewed):
    result = ranking.first_per_key(skewed, ["key"], ["n"])
    assert {("hot", 0), (None, 1), ("k2", 2)} <= set(collect_tuples(result, "key", "n"))
    assert "row_number(), 1, Partial" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("places", "dense", "winners"),
    [(2, False, "ab"), (3, False, "abcd"), (2, True, "abcd"), (3, True, "abcde")],
)
def test_top_with_ties(spark, places, dense, winners):
    df = create_df(spark, zip("abcde", [9, 9, 7, 7, None]), "name string, total int")
    result = ranking.top_with_ties(df, "total", places, dense=dense)
    assert sorted(collect_tuples(result, "name")) == list(zip(winners))


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = create_df(spark, [("7", None), ("x", 2)], "a string, b int")
    conformed_df = changes.conform_to_schema(
        df, "c int, a int, b int, d int", {"b": F.lit(0), "c": F.lit(0)}
    )
    assert collect_tuples(conformed_df) == [(0, 7, None, None), (0, None, 2, None)]


def test_null_condition_neither_updates_nor_deletes(spark):
    df = create_df(spark, [(1, 10), (2, 20), (None, 30)], "a int, b int")
    updated_df = changes.update_where(
        df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_tuples(updated_df) == [(10, 1), (2, 20), (None, 30)]
    assert collect_tuples(changes.delete_where(df, F.col("a") == 1)) == [
        (2, 20),
        (None, 30),
    ]


def test_key_audit_detects_duplicate_null_and_orphaned_keys(spark):
    tables = {
        "parents": create_df(spark, [(1,), (1,), (2,), (None,)], "parent_id int"),
        "children": create_df(
            spark, [(1, 1), (2, 9), (3, 9), (4, None)], "id int, parent_id int"
        ),
    }
    keys = [
        UniqueKey("parents", "parent_id"),
        UniqueKey("children", "id"),
        ForeignKey("children", "parent_id", "parents"),
    ]
    audit = constraints.audit_keys(tables, keys)
    assert collect_tuples(audit, "violations") == [(2,), (0,), (1,)]
    with pytest.raises(
        constraints.IntegrityError, match="children.parent_id is in parents: 1"
    ):
        constraints.require_no_violations(audit)


def test_reconciliation_compares_row_counts_and_amounts(spark):
    source_df = spark.range(4)
    assert collect_tuples(
        constraints.audit_reconciliation("rows", source_df, [spark.range(1, 4)])
    ) == [("rows", 1)]
    assert collect_tuples(
        constraints.audit_reconciliation("id", source_df, [spark.range(1, 4)], "id")
    ) == [("id", 0)]


def test_functional_dependencies_are_measured_in_both_directions(spark):
    rows = zip(["a", "a", "a", "b", None], "xxXyy", [None] * 5)
    df = create_df(spark, rows, "id string, name string, unused int")
    result = dependencies.measure_dependencies(df, df.columns)
    stats = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(stats) == 6
    assert stats["id", "name"] == (4, 2, 1, 1, False)
    assert stats["name", "id"] == (4, 3, 0, 0, True)
    assert stats["id", "unused"] == (0, 0, 0, 0, True)


def test_dependency_shuffle_rows_scale_linearly_with_column_count(spark):
    columns = [(F.xxhash64("id", F.lit(n)) % 50).alias(f"c{n}") for n in range(15)]
    df = spark.range(0, 2000, 1, 2).select(columns)
    shuffle_row_count, _ = measure_shuffle_writes(
        spark, lambda: bag(dependencies.measure_dependencies(df, df.columns))
    )
    assert shuffle_row_count < 2000 * 15 * 2


def test_skew_handling_does_not_change_dependency_counts(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "least(id, 200) a", "nullif(id % 3, 1) b", "id % 50 c"
    )
    expected = bag(dependencies.measure_dependencies(df, df.columns))
    assert ("a", "c", 600, 201, 1, 392, False) in expected
    monkeypatch.setattr(dependencies, "_PAIRS_PER_TASK", 300)
    assert bag(dependencies.measure_dependencies(df, df.columns)) == expected


@pytest.mark.parametrize("size", [1, 7, 333])
def test_psi_matches_brute_force(spark, at_scale, size):
    rng = random.Random(size)
    schema = "week int, smooth double, lumpy double"

    def generate_rows(count, shift):
        discrete_values = [0.0, 0.0, shift, 5.0]
        return [
            (1, rng.gauss(shift, 1), rng.choice(discrete_values)) for _ in range(count)
        ]

    baseline_rows = generate_rows(size, 0.0)
    live_rows = generate_rows(90, 1.0)
    invalid_rows = [(1, None, math.nan), (1, math.inf, -math.inf)]
    features = ["smooth", "lumpy"]
    baseline = drift.decile_baseline(
        create_df(spark, baseline_rows + invalid_rows, schema), features
    )
    live_df = create_df(spark, live_rows + invalid_rows, schema)
    report = drift.population_stability(live_df, features, "week", baseline, 0.2)
    expected = {
        name: brute_force_psi(
            [row[index] for row in baseline_rows], [row[index] for row in live_rows]
        )
        for index, name in enumerate(features, 1)
    }
    assert dict(collect_tuples(report, "feature", "psi")) == pytest.approx(expected)
    assert set(collect_tuples(report, "live_count", "baseline_count")) == {(90, size)}
