"""Measure functional dependencies, list their violations and use them to fill missing values."""

import math
from collections.abc import Sequence
from itertools import count, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import is_blank
from martwright.operators.joins import skew_join
from martwright.sources.literals import create_df
from martwright.sources.scratch import materialize

_MEASURES = ["rows_checked", "determinant_values", "violating_values", "violating_rows"]

# Counting this many value pairs takes about 100 MB of memory.
_PAIRS_PER_TASK = 1_500_000
_MAX_HOT_VALUES = 1000


def _encode_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode the values of ``columns`` as integers, in columns named ``c0``, ``c1`` and so on.

    Each code is a hash with the column index in its low bits. If two values in a column collide,
    all values are rehashed with a new seed.
    """
    index_bits = len(columns).bit_length()
    string_cols = [F.col(name).cast("string") for name in columns]
    for seed in count():
        codes = [
            F.when(
                col.isNotNull(),
                F.shiftleft(F.xxhash64(F.lit(seed), col), index_bits) + index,
            )
            for index, col in enumerate(string_cols)
        ]
        cells = (
            F.struct(c.alias("code"), s.alias("text"))
            for c, s in zip(codes, string_cols)
        )
        distinct_values = df.select(F.inline(F.array(*cells))).distinct()
        if distinct_values.groupBy("code").count().filter("count > 1").isEmpty():
            return df.select(codes).toDF(
                *(f"c{index}" for index in range(len(columns)))
            )


def _column_index(code_col: str, columns: Sequence[str]) -> Column:
    return F.pmod(code_col, F.lit(1 << len(columns).bit_length())).cast("int")


def _count_values(encoded: DataFrame) -> DataFrame:
    """Count the non-null cells per column (``seen``) among the rows containing each ``value``.

    ``left`` is the index of the column that the value belongs to.
    """
    cells = encoded.select("*", F.explode(F.array(*encoded.columns)).alias("value"))
    non_null_counts = F.array(*map(F.count, encoded.columns)).alias("seen")
    value_counts = cells.dropna(subset="value").groupBy("value").agg(non_null_counts)
    return value_counts.withColumn("left", _column_index("value", encoded.columns))


def _count_value_pairs(encoded: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Count ``(value, partner)`` co-occurrences for each column pair, in one direction only.

    Each cell is shuffled once, along with the row's cells from lower-cardinality columns, to the
    task that counts its value's pairs. Hot values that would overload that task are partitioned
    by pair instead.
    """
    frequencies = value_counts.select(
        "left", "value", F.get("seen", F.col("left")).alias("rows")
    )
    column_stats = (
        frequencies.groupBy("left").agg(F.count("*"), F.sum("rows")).collect()
    )
    cardinality = {
        encoded.columns[left]: num_distinct for left, num_distinct, _ in column_stats
    }
    columns = sorted(encoded.columns, key=lambda name: -cardinality.get(name, 0))
    num_rows = max((row_count for _, _, row_count in column_stats), default=0)
    threshold = max(_PAIRS_PER_TASK // len(columns), num_rows // _MAX_HOT_VALUES)
    hot_values = [
        value
        for (value,) in frequencies.filter(F.col("rows") > threshold)
        .select("value")
        .collect()
    ]

    def build_cell(index: int) -> Column:
        paired_values = F.array(*columns[index + 1 :]).cast("array<bigint>")
        return F.struct(
            F.col(columns[index]).alias("value"), paired_values.alias("partners")
        )

    def count_pairs(cells: DataFrame) -> DataFrame:
        pairs = cells.select("value", F.explode("partners").alias("partner")).dropna()
        return pairs.groupBy("value", "partner").count()

    cells = encoded.select(
        F.inline(F.array(*map(build_cell, range(max(len(columns) - 1, 1)))))
    )
    cells, is_hot = cells.dropna(subset="value"), F.col("value").isin(hot_values)
    parallelism = encoded.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_rows * math.comb(len(columns), 2) // _PAIRS_PER_TASK, parallelism
    )
    pair_counts = count_pairs(
        cells.filter(~is_hot).repartition(num_partitions, "value")
    )
    return (
        pair_counts.union(count_pairs(cells.filter(is_hot)))
        if hot_values
        else pair_counts
    )


def _modal_pair_counts(pair_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the highest co-occurrence count per column for each ``value``, where it exceeds 1.

    Most value pairs occur only once, so they are filtered out before the next shuffle.
    """

    def build_pair(value_col: str, other_col: str) -> Column:
        return F.struct(
            F.col(value_col).alias("value"),
            _column_index(other_col, columns).alias("right"),
        )

    symmetric_pairs = F.inline(
        F.array(build_pair("value", "partner"), build_pair("partner", "value"))
    )
    repeated_pairs = pair_counts.filter(F.col("count") > 1).select(
        symmetric_pairs, "count"
    )
    max_counts = (
        F.max(F.when(F.col("right") == i, F.col("count"))) for i in range(len(columns))
    )
    # Shuffle each value once with the counts for all dependents, rather than once per dependent.
    return repeated_pairs.groupBy("value").agg(F.array(*max_counts).alias("most"))


def measure_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how well the first column determines the second, for each ordered column pair.

    Only rows where both columns are non-null are checked. ``violating_values`` counts determinant
    values that map to multiple dependent values. ``violating_rows`` is the minimum number of rows
    that would have to change for the dependency to hold.
    """
    encoded = materialize(_encode_values(df, columns))
    value_counts = materialize(_count_values(encoded))
    metrics = (
        value_counts.join(
            _modal_pair_counts(_count_value_pairs(encoded, value_counts), columns),
            "value",
            "left",
        )
        .select("left", "most", F.posexplode("seen").alias("right", "seen"))
        .filter(F.col("seen") > 0)
        .withColumn("agreeing", F.coalesce(F.get("most", F.col("right")), F.lit(1)))
        .groupBy("left", "right")
        .agg(
            F.sum("seen").alias("rows_checked"),
            F.count("*").alias("determinant_values"),
            F.count_if(F.col("seen") > F.col("agreeing")).alias("violating_values"),
            F.sum(F.col("seen") - F.col("agreeing")).alias("violating_rows"),
        )
    )
    column_pairs = create_df(
        df.sparkSession,
        [(i, j, a, b) for (i, a), (j, b) in permutations(enumerate(columns), 2)],
        "left int, right int, determinant string, dependent string",
    )
    return (
        column_pairs.join(metrics, ["left", "right"], "left")
        .fillna(0, _MEASURES)
        .select("determinant", "dependent", *_MEASURES)
        .withColumn("holds", F.col("violating_rows") == 0)
    )


def one_to_one_conflicts(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return the non-blank value pairs that violate a one-to-one mapping between two columns.

    ``row_count`` is the number of rows with the pair. ``left_partners`` and ``right_partners``
    count the distinct values paired with its left and right value, respectively.
    """
    non_blank_df = df.filter(~is_blank(F.col(left)) & ~is_blank(F.col(right)))
    pairs = materialize(
        non_blank_df.groupBy(left, right).agg(F.count("*").alias("row_count"))
    )
    pair_stats = pairs
    for column, count_col in ((left, "left_partners"), (right, "right_partners")):
        partner_counts = pairs.groupBy(column).agg(F.count("*").alias(count_col))
        pair_stats = skew_join(pair_stats, partner_counts, [column], counted_on=pairs)
    conflicts = pair_stats.filter(F.greatest("left_partners", "right_partners") > 1)
    return conflicts.select(left, right, "row_count", "left_partners", "right_partners")


def build_unambiguous_lookup(df: DataFrame, key: str, target: str) -> DataFrame:
    """Build a lookup from each non-blank key to its only non-blank ``target`` value.

    ``candidates`` counts the distinct non-blank values. ``target`` is null unless that count is 1.
    """
    value = F.when(~is_blank(F.col(target)), F.col(target))
    distinct_pairs = (
        df.filter(~is_blank(F.col(key))).select(key, value.alias(target)).distinct()
    )
    return distinct_pairs.groupBy(key).agg(
        F.when(F.count(target) == 1, F.min(target)).alias(target),
        F.count(target).alias("candidates"),
    )


def fill_blanks(
    df: DataFrame, lookup: DataFrame, key: str, target: str, flag_col: str
) -> DataFrame:
    """Fill blank ``target`` values from ``lookup`` and mark the filled rows in ``flag_col``.

    The lookup must have one row per key. Blanks it cannot fill become null. No rows are dropped.
    """
    fill_values = lookup.select(key, F.col(target).alias("_known"))
    is_missing = is_blank(F.col(target))
    filled_df = skew_join(df, fill_values, [key], "left").withColumns(
        {
            target: F.when(is_missing, F.col("_known")).otherwise(F.col(target)),
            flag_col: is_missing & F.col("_known").isNotNull(),
        }
    )
    return filled_df.select(*df.columns, flag_col)
