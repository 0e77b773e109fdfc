"""Helpers to build small tables and to compare results with DuckDB."""

import math
from bisect import bisect_left
from collections import Counter
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa

from martwright.sources.literals import as_struct, create_df
from martwright.sources.schemas import SCHEMAS


def make_raw_table(spark, name, records):
    """Build the raw table ``name`` from dicts, filling missing columns with nulls."""
    columns = as_struct(SCHEMAS[name]).names
    assert all(set(record) <= set(columns) for record in records)
    return create_df(
        spark, [[record.get(c) for c in columns] for record in records], SCHEMAS[name]
    )


def write_tables(spark, output_dir, **tables) -> str:
    """Write each raw table, given as a list of dicts, to Parquet and return the directory path."""
    for name, records in tables.items():
        make_raw_table(spark, name, records).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def collect_tuples(frame, *columns) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timestamps are returned as timezone-aware datetimes."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def bag(frame, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(frame, *columns))


def get_physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_writes(spark, action) -> tuple[int, int]:
    """Run ``action`` and return the number of shuffle records and bytes written by its jobs."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def brute_force_psi(baseline, current) -> float:
    sorted_baseline = sorted(baseline)
    bin_edges = sorted(
        {sorted_baseline[-(-k * len(sorted_baseline) // 10) - 1] for k in range(1, 10)}
    )

    def get_bin_proportions(values):
        bin_counts = Counter(bisect_left(bin_edges, value) for value in values)
        return [
            max(bin_counts[n] / len(values), 1e-6) for n in range(len(bin_edges) + 1)
        ]

    return sum(
        (a - e) * math.log(a / e)
        for a, e in zip(get_bin_proportions(current), get_bin_proportions(baseline))
    )


def _sort_key(value):
    if isinstance(value, dict):
        return (1, [_sort_key(item) for item in value.values()])
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None or value != value else (1, value)


def _values_match(actual, expected, tolerance) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (
            (
                field.name,
                "instant" if pa.types.is_timestamp(field.type) else str(field.type.id),
            )
            if pa.types.is_timestamp(field.type) or pa.types.is_nested(field.type)
            else (field.name, str(field.type))
        )
        for field in schema
    ]


def assert_matches_sql(
    frame, sql: str, data_dir: str, *, tolerance=1e-9, may_be_empty=False
):
    """Assert that the DataFrame's schema and rows match DuckDB's result for ``sql`` on the raw tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = frame.toArrow()
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    assert may_be_empty or actual.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda r: [_sort_key(r[f.name]) for f in sort_fields]
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)
