"""Table constraint checks that return violations, since Parquet does not enforce constraints."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """Raised when written tables fail a check that a correct load always passes."""


class Rule(NamedTuple):
    """A check constraint on one column. As in SQL, a row passes if the condition is null."""

    column: str
    name: str
    holds: Column


class UniqueKey(NamedTuple):
    """A column whose values must be non-null and unique."""

    table: str
    column: str


class ForeignKey(NamedTuple):
    """A column whose values must exist in the column of the same name in ``parent``."""

    table: str
    column: str
    parent: str


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", F.col(column).isNotNull())


def positive(column: str) -> Rule:
    return Rule(column, "positive", F.col(column) > 0)


def non_negative(column: str) -> Rule:
    return Rule(column, "non_negative", F.col(column) >= 0)


def max_length(column: str, max_chars: int) -> Rule:
    return Rule(column, "max_length", F.length(column) <= max_chars)


def find_rule_violations(
    df: DataFrame, rules: Iterable[Rule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``rule`` for each violation, in a single pass."""
    rules = list(rules)
    violations = [
        F.when(
            ~rule.holds,
            F.struct(
                F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")
            ),
        )
        for rule in rules
    ]
    invalid_df = df.filter(
        reduce(lambda acc, rule: acc | ~rule.holds, rules, F.lit(False))
    )
    return invalid_df.select(*keep_cols, F.inline(F.array(*violations))).filter(
        F.col("rule").isNotNull()
    )


def find_duplicate_values(
    df: DataFrame,
    column: str,
    *,
    holder: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their count in ``holders``.

    Counts rows by default, or the distinct values of the ``holder`` column if given. If
    ``position`` is given, its minimum over each value's rows is added as ``first_<position>``.
    """
    aggs = [(F.count_distinct(holder) if holder else F.count("*")).alias("holders")]
    if position:
        aggs.append(F.min(position).alias(f"first_{position}"))
    value_counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(*aggs)
    return value_counts.filter(F.col("holders") > 1)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return non-null child keys missing from the parent, with their count in ``child_rows``."""
    # Aggregate first so the join sees one row per key, however many child rows share it.
    grouped = child_df.filter(F.col(column).isNotNull()).groupBy(column)
    key_counts = grouped.agg(F.count("*").alias("child_rows"))
    return key_counts.join(parent_df.select(column).distinct(), column, "anti")


def count_violations(check_name: str, violations: DataFrame) -> DataFrame:
    """Return one audit row with the check name and its number of ``violations``."""
    return violations.agg(
        F.lit(check_name).alias("check"), F.count("*").alias("violations")
    )


def audit_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey | ForeignKey]
) -> DataFrame:
    """Return one audit row per key constraint, counting the distinct values that violate it.

    Each table is scanned once, and all constraints share a single shuffle of the distinct values.
    """
    columns_by_table: dict[str, set[str]] = defaultdict(set)
    for key in keys:
        columns_by_table[key.table].add(key.column)
        if isinstance(key, ForeignKey):
            columns_by_table[key.parent].add(key.column)

    def unpivot_keys(table: str) -> DataFrame:
        string_cols = [
            F.col(column).cast("string") for column in sorted(columns_by_table[table])
        ]
        unpivoted = (
            tables[table].select(string_cols).unpivot([], None, "column", "value")
        )
        return unpivoted.withColumn("table", F.lit(table))

    def build_check(key: UniqueKey | ForeignKey) -> Column:
        value = F.col("value")
        row_count = F.col(key.table)
        if isinstance(key, ForeignKey):
            description = f"is in {key.parent}"
            is_invalid = value.isNotNull() & (F.col(key.parent) == 0)
        else:
            description = "is unique"
            is_invalid = value.isNull() | (row_count > 1)
        return F.struct(
            F.lit(f"{key.table}.{key.column} {description}").alias("check"),
            F.count_if(
                (F.col("column") == key.column) & (row_count > 0) & is_invalid
            ).alias("violations"),
        )

    return (
        reduce(DataFrame.union, map(unpivot_keys, columns_by_table))
        .groupBy("column", "value")
        .agg(
            *(
                F.count_if(F.col("table") == table).alias(table)
                for table in columns_by_table
            )
        )
        .agg(F.array(*map(build_check, keys)).alias("checks"))
        .select(F.inline("checks"))
    )


def audit_reconciliation(
    check_name: str,
    source_df: DataFrame,
    parts: Sequence[DataFrame],
    amount_col: str | None = None,
) -> DataFrame:
    """Return one audit row checking that ``parts`` add up to ``source_df``.

    Compares the sums of ``amount_col`` if given, otherwise the row counts.
    """
    amount = F.col(amount_col) if amount_col else F.lit(1)
    entries = [source_df.select(-amount), *(part.select(amount) for part in parts)]
    balance = (
        reduce(DataFrame.union, entries)
        .toDF("entry")
        .agg(F.sum("entry").alias("balance"))
    )
    return count_violations(check_name, balance.filter(F.col("balance") != 0))


def require_no_violations(audit_df: DataFrame) -> None:
    """Raise ``IntegrityError`` if the audit (one row per check) reports any violations."""
    if failed := audit_df.filter(F.col("violations") > 0).collect():
        raise IntegrityError(
            "; ".join(f"{row.check}: {row.violations} found" for row in failed)
        )
