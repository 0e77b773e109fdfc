"""Fraud jobs. Each reads point-of-sale exports, identifiers and reviews from an input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.logistic import evaluate_ranking
from martwright.plans.fraud import rings
from martwright.plans.fraud.scoring import SALE_COLUMNS, FraudModel
from martwright.plans.warehouse.cleaning import extract_corrected_sales
from martwright.sources.outputs import write_once
from martwright.sources.readers import read_table
from martwright.sources.scratch import materialize, new_scratch_path

# Training cutoff: the model is trained on reviews before this date.
REVIEWED_BEFORE = date(2024, 1, 1)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return extract_corrected_sales(
        read_table(spark, folder, "retail_transactions")
    ).select(*SALE_COLUMNS)


def _read_shared_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return rings.find_shared_identifiers(
        read_table(spark, folder, "customer_identifiers")
    )


def find_fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers who share identifiers into rings, with their distance to confirmed fraud."""
    shared_ids = _read_shared_identifiers(spark, folder)
    reviews = read_table(spark, folder, "fraud_reviews")
    members = write_once(
        rings.find_ring_members(shared_ids), new_scratch_path(spark, "ring_members")
    )
    return rings.build_ring_report(members, shared_ids, _sales(spark, folder), reviews)


def score_sales_for_fraud(
    spark: SparkSession, folder: str, reviewed_before: date = REVIEWED_BEFORE
) -> DataFrame:
    """Train on reviews before the cutoff, score all sales and write metrics for the holdout set."""
    output_dir = new_scratch_path(spark, "fraud")
    sales = materialize(_sales(spark, folder))
    reviews = read_table(spark, folder, "fraud_reviews")
    training_reviews = reviews.filter(F.col("reviewed_on") < reviewed_before)
    members = materialize(
        rings.find_ring_members(_read_shared_identifiers(spark, folder))
    )
    model = FraudModel.train(sales, training_reviews, members)
    scores = write_once(
        model.save(f"{output_dir}/model").scored(sales, sales), f"{output_dir}/scores"
    )
    holdout_labels = rings.get_fraud_labels(reviews).join(
        training_reviews, "transaction_id", "anti"
    )
    metrics = evaluate_ranking(
        scores.join(holdout_labels, "transaction_id"), "fraud_score", "is_fraud"
    )
    write_once(metrics, f"{output_dir}/quality")
    return scores
