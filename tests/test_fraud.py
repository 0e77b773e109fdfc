"""Fraud detection tests. All customers, identifiers and fraud labels are synthetic."""

from pyspark.sql import functions as F

from martwright.operators.logistic import evaluate_ranking
from martwright.plans.fraud import expected_sql, queries, rings
from martwright.sources.readers import read_table
from tests.samples import add_row_numbers, make_sale
from tests.support import assert_matches_sql, collect_tuples, write_tables


def test_fraud_ring_counts_latest_version_of_each_confirmed_sale_once(spark, tmp_path):
    identifiers = [
        ("B", 1),
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("C", 2),
        (" ", 2),
        ("X", 3),
        ("Y", 3),
    ]
    identifiers += [("alone", 4), ("alone", None), ("X", None), (None, 3)]
    sales = [
        make_sale("T1", price="10", customer_id="C"),
        make_sale("T1", price="25", customer_id="C"),
    ]
    sales += [make_sale("T2", customer_id="X"), make_sale("T3", customer_id="alone")]
    reviews = [
        ("T1", True),
        ("T1", True),
        ("T1", False),
        ("T2", None),
        ("T3", True),
        (None, True),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        customer_identifiers=[
            {"customer_id": customer, "identifier_id": identifier}
            for customer, identifier in identifiers
        ],
        fraud_reviews=[
            {"transaction_id": txn_id, "is_fraud": is_fraud}
            for txn_id, is_fraud in reviews
        ],
        retail_transactions=add_row_numbers(sales),
    )
    assert sorted(collect_tuples(queries.find_fraud_rings(spark, data_dir))) == [
        ("B", "B", 3, 0, 25, 2),
        ("C", "B", 3, 1, 25, 0),
        ("X", "X", 2, 0, 0, None),
        ("Y", "X", 2, 0, 0, None),
        ("a", "B", 3, 0, 25, 1),
    ]


def test_features_match_sql_and_holdout_auc_exceeds_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.score_sales_for_fraud(spark, data_dir)
    features = scores.drop("signals", "fraud_score", "flagged")
    assert_matches_sql(features, expected_sql.SALE_FEATURES, data_dir)
    reviews = read_table(spark, data_dir, "fraud_reviews")
    training_reviews = reviews.filter(F.col("reviewed_on") < queries.REVIEWED_BEFORE)
    holdout_labels = rings.get_fraud_labels(reviews).join(
        training_reviews, "transaction_id", "anti"
    )
    metrics = evaluate_ranking(
        scores.join(holdout_labels, "transaction_id"), "fraud_score", "is_fraud"
    )
    assert metrics.first().area_under_roc > 0.7
