"""Test streaming jobs on hand-written micro-batches, including recovery from mid-batch failures."""

import os
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.fraud.rings import find_ring_members, find_shared_identifiers
from martwright.plans.fraud.scoring import FraudModel
from martwright.plans.hospital import vitals
from martwright.plans.warehouse.cleaning import extract_corrected_sales
from martwright.sources import folding
from martwright.sources.literals import create_df
from martwright.sources.stored import StoredTable
from martwright.streaming import sinks
from martwright.streaming.catalog import LiveCatalog
from martwright.streaming.fraud import FraudScores
from martwright.streaming.job import read_file_stream
from martwright.streaming.notes import NoteIndex
from martwright.streaming.patients import LiveRisk, PatientState
from martwright.streaming.revenue import StoreRevenue
from martwright.streaming.vitals import LiveStatistics, ReadingStore
from tests.samples import (
    NOON,
    make_cohort,
    make_sales,
    add_row_numbers,
    reading,
    make_sale,
    make_stay,
    submission,
)
from tests.support import bag, make_raw_table, measure_shuffle_writes, collect_tuples


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes each list of rows to a file and streams all files, one per batch."""
    mtimes = count(1)

    def write_batches(table, *batches, folder="arrivals"):
        (tmp_path / folder).mkdir(exist_ok=True)
        for rows, mtime in zip(batches, mtimes):
            staging_file = tmp_path / folder / ".arriving"
            pq.write_table(make_raw_table(spark, table, rows).toArrow(), staging_file)
            os.utime(staging_file, (mtime, mtime))
            staging_file.rename(staging_file.with_name(f"{mtime}.parquet"))
        return read_file_stream(spark, str(tmp_path / folder), table, files_per_batch=1)

    return write_batches


@pytest.fixture
def run_with_a_stop(stop_before_publishing):
    """Return a helper that fails a job's second batch just before a table commit, then restarts it."""

    def run(job, stream, table):
        stop_before_publishing(table, after_writes=1)
        with pytest.raises(StreamingQueryException, match="stopped before publishing"):
            job.run(stream)
        return job.run(stream)

    return run


def test_keyed_table_updates_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folding, "MOST_PARTS", 2)
    totals = sinks.KeyedTable.of_sums(StoredTable(spark, str(tmp_path)), ["key"])
    for batch_id in "aabcd":
        totals.update(create_df(spark, [("k", 1)], "key string, n bigint"), batch_id)
    assert collect_tuples(totals.read()) == [("k", 4)] and len(totals.table.parts) <= 2


def test_compaction_skips_large_parts_and_inactive_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folding, "MOST_PARTS", 3)
    table = StoredTable(spark, str(tmp_path), "day")
    initial_parts = set(
        table.write(spark.range(50_000).selectExpr("id", "id % 2 AS day")).parts
    )
    for batch_id in "abcde":
        sinks.append_once(
            table, create_df(spark, [(-1, 1)], "id bigint, day bigint"), batch_id
        )
    assert initial_parts < set(table.parts) and len(table.parts) <= 4
    assert table.read().count() == 50_005


def test_running_job_processes_new_files(spark, tmp_path, arrive):
    job = ReadingStore(spark, str(tmp_path))
    query = job.start(arrive("icu_vitals", [reading(1)]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        arrive("icu_vitals", [reading(1), reading(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2


@pytest.mark.parametrize("table", ["readings", "quarantine"])
def test_readings_are_stored_exactly_once(
    spark, tmp_path, arrive, run_with_a_stop, table
):
    invalid_reading = reading(9, metric=None)
    old_reading = reading(3, None, minute=-900_000)
    stream = arrive(
        "icu_vitals",
        [reading(1), reading(1), invalid_reading],
        [reading(1), invalid_reading, old_reading],
    )
    job = run_with_a_stop(ReadingStore(spark, str(tmp_path)), stream, table)
    job.run(arrive("icu_vitals", [reading(2, minute=720), old_reading]))
    expected_dates = {1: date(2024, 10, 7), 2: date(2024, 10, 8), 3: date(2023, 1, 21)}
    assert sorted(collect_tuples(job.result(), "reading_id", "measured_date")) == list(
        expected_dates.items()
    )
    assert collect_tuples(job.quarantine.read(), "reading_id", "reason") == [
        (9, "missing_metric")
    ]


@pytest.mark.parametrize("table", ["buckets", "counted"])
def test_time_buckets_exclude_duplicate_and_late_readings(
    spark, tmp_path, arrive, run_with_a_stop, table
):
    first_batch = [reading(1, 60), reading(2, 70, 1)]
    second_batch = [
        reading(2, 70, 1),
        reading(3, 110, 2, delay=10),
        reading(4, 0, 3, delay=11),
    ]
    stream = arrive(
        "icu_vitals", first_batch, second_batch, [reading(5, 50, 60, delay=-5)]
    )
    job = run_with_a_stop(LiveStatistics(spark, str(tmp_path)), stream, table)
    assert sorted(collect_tuples(job.result())) == [
        (1, "heart_rate", NOON, 3, 60, 110, 80),
        (1, "heart_rate", NOON + timedelta(hours=1), 1, 50, 50, 50),
    ]
    assert collect_tuples(job.late_readings.read(), "reading_id") == [(4,)]


def test_on_time_reading_in_late_arriving_file_is_counted_once(spark, tmp_path, arrive):
    on_time_reading = reading(3, 70, minute=1)
    batches = [reading(1, 60)], [reading(2, minute=20_000)], [reading(4, minute=20_001)]
    job = LiveStatistics(spark, str(tmp_path))
    job.run(
        arrive(
            "icu_vitals", *batches, [on_time_reading, on_time_reading, reading(1, 60)]
        )
    )
    assert min(collect_tuples(job.result())) == (1, "heart_rate", NOON, 2, 60, 70, 65)


def test_older_reading_does_not_overwrite_newer_state(
    spark, tmp_path, arrive, run_with_a_stop
):
    first_batch = [
        reading(5, 90, 10),
        reading(6, 97, 1, metric="spo2"),
        reading(7, admission_id=404),
    ]
    second_batch = [
        reading(8, 60, 5),
        reading(4, 70, 10),
        reading(9, 1, 99, metric="weight"),
    ]
    job = PatientState(
        make_raw_table(spark, "admissions", [make_stay(1, age=70), make_stay(2)]),
        str(tmp_path),
    )
    run_with_a_stop(job, arrive("icu_vitals", first_batch, second_batch), "state")
    state = collect_tuples(
        job.result(), "admission_id", "last_measured_at", "heart_rate", "spo2", "age"
    )
    assert sorted(state) == [
        (1, first_batch[0]["measured_at"], 90, 97, 70),
        (404, NOON, 80, None, None),
    ]


def test_streaming_risk_scores_match_batch_scoring(
    spark, tmp_path, arrive, run_with_a_stop
):
    stays = make_cohort(200, date(2024, 1, 1), 200)
    admissions_df = make_raw_table(spark, "admissions", stays)
    heart_rates = [
        70 + 20 * stay["readmitted_30d"] + n % 30 for n, stay in enumerate(stays)
    ]
    first_batch = [
        reading(n, heart_rate, admission_id=n)
        for n, heart_rate in enumerate(heart_rates)
    ]
    second_batch = [
        reading(500, 150, 5, admission_id=199),
        reading(501, admission_id=404),
    ]
    readings_df = make_raw_table(spark, "icu_vitals", first_batch + second_batch)
    job = LiveRisk(admissions_df, str(tmp_path), date(2024, 7, 1)).train(readings_df)
    run_with_a_stop(job, arrive("icu_vitals", first_batch, second_batch), "scores")
    since_july_df = admissions_df.filter("admission_id >= 182")
    features_df = vitals.get_latest_vitals(readings_df).join(
        since_july_df, "admission_id"
    )
    expected_df = job.model.scored(features_df)
    assert bag(job.result()) == bag(
        expected_df, "admission_id", "last_measured_at", "risk"
    )
    assert {term.column: term.weight for term in job.model.regression.terms}[
        "heart_rate"
    ] > 0


def test_finalised_notes_are_indexed_exactly_once(
    spark, tmp_path, arrive, run_with_a_stop
):
    long_note = make_stay(1, note="word " * 251, note_finalised_at=NOON)
    first_batch = [
        long_note,
        make_stay(2, note="draft"),
        make_stay(3, note=" ", note_finalised_at=NOON),
    ]
    second_batch = [
        long_note,
        *[make_stay(2, note="now final", note_finalised_at=NOON)] * 2,
    ]
    stream = arrive("admissions", first_batch, second_batch)
    job = run_with_a_stop(NoteIndex(spark, str(tmp_path)), stream, "vectors")
    assert sorted(collect_tuples(job.result())) == [(1, NOON, 2, 301), (2, NOON, 1, 2)]
    questions_df = create_df(spark, [(1, "final")], "question_id bigint, text string")
    assert collect_tuples(job.index.retrieve(questions_df, 1), "passage") == [
        ("now final",)
    ]


def test_catalog_keeps_latest_document_regardless_of_arrival_order(
    spark, tmp_path, arrive, run_with_a_stop
):
    latest_a, undated_a, older_a, first_b, second_b, malformed = add_row_numbers(
        [
            submission("a", sku="new", updated_at="2024-02-01T00:00:00Z"),
            submission("a", sku="undated", updated_at="yesterday"),
            submission(
                "a", sku="old", category="TV", updated_at="2024-01-01T00:00:00Z"
            ),
            submission("b", sku="first"),
            submission("b", sku="second"),
            {"batch_id": 1, "doc": "[]"},
        ],
        "seq",
    )
    stream = arrive(
        "catalog_feed", [latest_a, second_b], [undated_a, older_a, first_b, malformed]
    )
    job = run_with_a_stop(LiveCatalog(spark, str(tmp_path)), stream, "products")
    products = sorted(collect_tuples(job.result(), "doc_id", "sku", "category"))
    assert products == [("a", "new", None), ("b", "second", None)]
    assert collect_tuples(job.quarantine.read(), "seq") == [(6,)]


@pytest.mark.parametrize("table", ["totals", "sales"])
def test_correction_reassigns_revenue_to_new_store_and_month(
    spark, tmp_path, arrive, run_with_a_stop, table
):
    later_export = {"export_date": date(2024, 1, 5)}
    earlier_export = {"export_date": date(2023, 1, 1)}
    rows = add_row_numbers(
        [
            make_sale("T1", "2023-01-15", "10"),
            make_sale("T2", "2023-02-15", "20"),
            make_sale("T1", "2023-02-01", "11", store_name="Mall", **later_export),
            make_sale("T2", "2023-02-15", "99", **earlier_export),
            make_sale("T2", "2023-02-15", "0", **later_export),
        ]
    )
    stream = arrive("retail_transactions", rows[:2], rows[2:], rows[:1])
    job = run_with_a_stop(StoreRevenue(spark, str(tmp_path)), stream, table)
    assert sorted(collect_tuples(job.result())) == [
        ("Harbour", 2023, 2, 20, 1),
        ("Mall", 2023, 2, 11, 1),
    ]
    assert collect_tuples(job.quarantine.read(), "line_no", "reason") == [
        (5, "not_positive")
    ]


def test_fraud_scores_are_unaffected_by_duplicates_and_batch_boundaries(
    spark, tmp_path, arrive, run_with_a_stop
):
    def make_customer_sale(
        transaction_id, customer_id, month_day, price="1000", **overrides
    ):
        return make_sale(
            transaction_id,
            f"2024-{month_day}",
            price,
            customer_id=customer_id,
            **overrides,
        )

    backlog = [
        make_customer_sale(f"backlog {month}", "A", f"{month}-15")
        for month in range(1, 5)
    ]
    duplicates = [{**backlog[0], "export_date": date(2024, 6, 1)}] * 3
    burst_sales = [make_customer_sale(f"spree {n}", "B", "01-31") for n in range(3)]
    original_sale = make_customer_sale("moved", "B", "01-30")
    corrected_sale = make_customer_sale("moved", "C", "05-01")
    other_sales = [
        make_customer_sale("days later", "B", "02-06"),
        make_customer_sale("in a ring", "R0", "03-03", "90000"),
    ]
    rows = add_row_numbers(
        [
            *other_sales,
            original_sale,
            *backlog,
            *burst_sales,
            *duplicates,
            corrected_sale,
        ]
    )
    identifiers = [
        {"customer_id": f"R{n + m}", "identifier_id": n}
        for n in range(9)
        for m in (0, 1)
    ]
    ring_members_df = find_ring_members(
        find_shared_identifiers(
            make_raw_table(spark, "customer_identifiers", identifiers)
        )
    )
    model = FraudModel.untrained(spark, ring_members_df)

    stream = arrive("retail_transactions", rows[:8], rows[9:], rows[8:9])
    job = run_with_a_stop(FraudScores(spark, str(tmp_path), model), stream, "sales")
    assert dict(
        collect_tuples(
            job.result().filter("signals != ''"), "transaction_id", "signals"
        )
    ) == {
        **{f"spree {n}": "burst,busy_week" for n in range(3)},
        "days later": "busy_week",
        "in a ring": "large_amount,ring",
    }
    assert collect_tuples(job.result().filter("flagged"), "transaction_id") == [
        ("in a ring",)
    ]
    corrected_df = extract_corrected_sales(
        make_raw_table(spark, "retail_transactions", rows)
    )
    assert bag(job.result()) == bag(model.scored(corrected_df, corrected_df))


def test_batch_of_newer_sales_does_not_shuffle_stored_sales(spark, tmp_path, at_scale):
    sales = make_sales(6000)
    job = FraudScores(spark, str(tmp_path))
    job.apply(make_raw_table(spark, "retail_transactions", sales[:3000]), "first")
    newer_sales_df = make_raw_table(spark, "retail_transactions", sales[3000:])
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: job.apply(newer_sales_df, "second")
    )
    assert shuffled_rows < 12 * 3000
    corrected_df = extract_corrected_sales(
        make_raw_table(spark, "retail_transactions", sales)
    )
    assert bag(job.result()) == bag(job.model.scored(corrected_df, corrected_df))
