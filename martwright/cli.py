"""Run jobs from a shell or a scheduler. See ``martwright COMMAND --help`` for usage."""

import inspect
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.commands import CommandLineApp
from martwright.plans.catalog import load as catalog_load
from martwright.plans.catalog import queries as catalog_queries
from martwright.plans.fraud import queries as fraud_queries
from martwright.plans.fraud import rings
from martwright.plans.fraud.scoring import FraudModel
from martwright.plans.hospital import monitoring, summaries
from martwright.plans.hospital import queries as hospital_queries
from martwright.plans.lake import queries as lake_queries
from martwright.plans.lake import reports as lake_reports
from martwright.plans.lake.files import Lake
from martwright.plans.orders import normalize, upkeep
from martwright.plans.orders import queries as order_queries
from martwright.plans.search import answers, passages, word_vectors
from martwright.plans.search import queries as search_queries
from martwright.plans.search.encoders import HASHING_ENCODER, TextEncoder, onnx_encoder
from martwright.plans.warehouse import load as warehouse_load
from martwright.plans.warehouse import merge
from martwright.plans.warehouse import queries as warehouse_queries
from martwright.plans.warehouse import reports as sales_reports
from martwright.plans.warehouse.cleaning import extract_corrected_sales
from martwright.plans.warehouse.rollups import StarRollups
from martwright.plans.warehouse.star import StarSchema
from martwright.sources.exports import read_export
from martwright.sources.literals import create_df
from martwright.sources.locations import Location
from martwright.streaming.catalog import LiveCatalog
from martwright.streaming.fraud import FraudScores
from martwright.streaming.job import StreamJob, read_file_stream
from martwright.streaming.notes import NoteIndex
from martwright.streaming.patients import LiveRisk, PatientState
from martwright.streaming.revenue import StoreRevenue
from martwright.streaming.vitals import LiveStatistics, ReadingStore

QUERIES = {
    name: query
    for module in (
        order_queries,
        warehouse_queries,
        catalog_queries,
        lake_queries,
        search_queries,
        hospital_queries,
        fraud_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

SALES_REPORTS = {
    "monthly-category-revenue": sales_reports.monthly_category_revenue,
    "top-stores": partial(sales_reports.top_stores, k=2),
    "month-over-month": sales_reports.month_over_month,
    "category-revenue": sales_reports.category_revenue,
    "monthly-revenue": sales_reports.monthly_revenue,
    "region-store-revenue": sales_reports.region_store_revenue,
    "row-counts": StarRollups.table_sizes,
}

LAKE_REPORTS = {
    "order-lines": lake_reports.order_lines,
    "order-counts": lake_reports.customer_order_counts,
    "top-customers": partial(lake_reports.top_customers, k=3),
    "unreconciled-orders": lake_reports.unreconciled_orders,
    "orphans": lake_reports.orphans,
}

# Streaming jobs whose only required input is their stream, as (job class, raw source table).
STREAMS = {
    "readings": (ReadingStore, "icu_vitals"),
    "hourly-vitals": (LiveStatistics, "icu_vitals"),
    "note-index": (NoteIndex, "admissions"),
    "catalog": (LiveCatalog, "catalog_feed"),
    "store-revenue": (StoreRevenue, "retail_transactions"),
    "fraud-scores": (FraudScores, "retail_transactions"),
}

_CLI = CommandLineApp("martwright", __doc__)
command, main = _CLI.command, _CLI.main

_DATE_ARG = {"type": date.fromisoformat, "help": "a day as YYYY-MM-DD"}
_ENCODER_ARG = {
    "help": "the folder of a learned encoder, or of an ONNX model of 384 dimensions"
}
_TRIGGER_INTERVAL_ARG = {
    "help": "keep running with this trigger interval, such as '1 minute'"
}


@command(name={"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"})
def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query on a folder of raw Parquet tables."""
    return QUERIES[name](spark, tables)


@command()
def normalize_orders(
    spark: SparkSession, flat_orders: str, database: str, entries: str | None = None
) -> DataFrame:
    """Normalize a flat order file into the five tables of the order database."""
    return normalize.normalize_orders(spark, flat_orders, entries, database).orders


@command()
def apply_entries(spark: SparkSession, entries: str, database: str) -> DataFrame:
    """Insert and update customer, product and representative master data."""
    return upkeep.apply_entries(read_export(spark, entries, "master_entries"), database)


@command()
def insert_orders(spark: SparkSession, flat_orders: str, database: str) -> DataFrame:
    """Insert the orders that satisfy all constraints."""
    return upkeep.insert_orders(
        read_export(spark, flat_orders, "orders_flat"), database
    )


@command(keep_from=_DATE_ARG)
def purge_orders(spark: SparkSession, database: str, keep_from: date) -> DataFrame:
    """Purge orders dated before the cutoff from the order database."""
    return upkeep.purge_orders(spark, database, keep_from)


@command()
def load_warehouse(
    spark: SparkSession, exports: str, regions: str, warehouse: str
) -> DataFrame:
    """Build the star schema from all point-of-sale exports."""
    schema = warehouse_load.load_warehouse(spark, exports, regions, warehouse)
    return StarRollups(schema).table_sizes()


@command(load={"type": int, "help": "the number of this load, from 1"})
def merge_export(
    spark: SparkSession, export: str, regions: str, warehouse: str, load: int
) -> DataFrame:
    """Incrementally merge a point-of-sale export into the star schema."""
    raw_df = warehouse_load.read_transactions(spark, export)
    merge.merge_export(
        raw_df, read_export(spark, regions, "city_regions"), warehouse, load
    )
    return sales_report(spark, "row-counts", warehouse)


@command(name={"choices": SALES_REPORTS})
def sales_report(spark: SparkSession, name: str, warehouse: str) -> DataFrame:
    """Run a sales report on the stored star schema."""
    return SALES_REPORTS[name](StarRollups(StarSchema.open(spark, warehouse)))


@command()
def load_catalog(
    spark: SparkSession,
    feed: str,
    catalog: str,
    promote: str = catalog_queries.PROMOTED_SKU,
) -> DataFrame:
    """Load the document feed into the catalog and apply the end-of-season promotion to one SKU."""
    return catalog_load.load_catalog(
        spark, feed, catalog, promote, catalog_queries.END_OF_SEASON
    )


@command(name={"choices": LAKE_REPORTS})
def lake_report(
    spark: SparkSession,
    name: str,
    customers_csv: str,
    orders_json: str,
    items_parquet: str,
) -> DataFrame:
    """Run a report directly on the data lake's CSV, JSON and Parquet files."""
    return LAKE_REPORTS[name](
        Lake.open(spark, customers_csv, orders_json, items_parquet)
    )


def _open_passage_index(
    spark: SparkSession, folder: str, encoder: str | None
) -> passages.PassageIndex:
    return passages.PassageIndex(spark, folder, _encoder(spark, encoder))


def _encoder(spark: SparkSession, folder: str | None) -> TextEncoder:
    if folder and Location(spark, f"{folder}/identity").exists():
        return word_vectors.WordVectors.load(spark, folder)
    return onnx_encoder(folder) if folder else HASHING_ENCODER


@command()
def learn_encoder(spark: SparkSession, admissions: str, encoder: str) -> DataFrame:
    """Train word embeddings on the finalised notes and save them to a new folder."""
    notes = passages.get_finalised_notes(read_export(spark, admissions, "admissions"))
    return word_vectors.train_word_vectors(
        notes.withColumnRenamed("note", "text"), encoder
    ).words


@command(encoder=_ENCODER_ARG)
def index_notes(
    spark: SparkSession, admissions: str, index: str, encoder: str | None = None
) -> DataFrame:
    """Add passages from the finalised notes to a search index."""
    notes = passages.get_finalised_notes(read_export(spark, admissions, "admissions"))
    return _open_passage_index(spark, index, encoder).add(notes).passages()


@command(encoder=_ENCODER_ARG)
def ask(
    spark: SparkSession, index: str, question: str, encoder: str | None = None
) -> DataFrame:
    """Answer a question from the indexed passages, with citations."""
    question_df = create_df(spark, [(1, question)], "question_id bigint, text string")
    return answers.generate_answers(
        _open_passage_index(spark, index, encoder).retrieve(question_df, 20),
        question_df,
    )


@command()
def train_fraud_model(
    spark: SparkSession, exports: str, identifiers: str, reviews: str, model: str
) -> DataFrame:
    """Detect customer fraud rings, fit signal weights from review labels, and save both."""
    shared_ids = rings.find_shared_identifiers(
        read_export(spark, identifiers, "customer_identifiers")
    )
    sales = extract_corrected_sales(warehouse_load.read_transactions(spark, exports))
    labels = read_export(spark, reviews, "fraud_reviews")
    return (
        FraudModel.train(sales, labels, rings.find_ring_members(shared_ids))
        .save(model)
        .rings
    )


@command(first_day=_DATE_ARG, last_day=_DATE_ARG)
def extract_summary(
    spark: SparkSession,
    admissions: str,
    summary: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the daily discharge summary for a single day, a date range or the full history."""
    admissions_df = read_export(spark, admissions, "admissions")
    return summaries.extract_summary(admissions_df, summary, first_day, last_day)


@command(live_from=_DATE_ARG, week=_DATE_ARG)
def monitor_drift(
    spark: SparkSession,
    admissions: str,
    folder: str,
    live_from: date,
    week: date | None = None,
) -> DataFrame:
    """Measure feature drift for one or all weeks against admissions before the go-live date."""
    admissions_df = read_export(spark, admissions, "admissions")
    return monitoring.monitor_features(admissions_df, live_from, folder, week)


@command(live_from=_DATE_ARG)
def retrain(
    spark: SparkSession, admissions: str, registry: str, live_from: date
) -> DataFrame:
    """Retrain the readmission model if the last full week shows drift, and score this week."""
    admissions_df = read_export(spark, admissions, "admissions")
    return monitoring.retrain_on_drift(admissions_df, live_from, registry)


def _run_stream(
    job: StreamJob, arrivals: str, table: str, every: str | None
) -> DataFrame:
    stream_df = read_file_stream(job.spark, arrivals, table)
    if every:
        job.start(stream_df, every).awaitTermination()
    else:
        job.run(stream_df)
    return job.result()


@command(
    name={"choices": STREAMS},
    every=_TRIGGER_INTERVAL_ARG,
    model={
        "help": "the saved encoder for note-index, or the saved model for fraud-scores"
    },
)
def stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    folder: str,
    every: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files in a landing folder."""
    job_cls, table = STREAMS[name]
    loaders = {NoteIndex: _encoder, FraudScores: FraudModel.load}
    if model and job_cls not in loaders:
        raise ValueError(f"{name} takes no model")
    models = [loaders[job_cls](spark, model)] if model else []
    return _run_stream(job_cls(spark, folder, *models), arrivals, table, every)


@command(score_from=_DATE_ARG, every=_TRIGGER_INTERVAL_ARG)
def follow_patients(
    spark: SparkSession,
    arrivals: str,
    admissions: str,
    folder: str,
    score_from: date | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track per-admission state from streaming vitals, or score risk from a given date onward."""
    admissions_df = read_export(spark, admissions, "admissions")
    if not score_from:
        return _run_stream(
            PatientState(admissions_df, folder), arrivals, "icu_vitals", every
        )
    job = LiveRisk(admissions_df, folder, score_from)
    if not job.is_trained():
        job.train(read_export(spark, arrivals, "icu_vitals"))
    return _run_stream(job, arrivals, "icu_vitals", every)
