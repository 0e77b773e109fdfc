"""Rings: connected components of customers linked by a shared card, device or phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import money_or_zero, money_sum
from martwright.functions.text import is_blank
from martwright.operators.components import connected_components
from martwright.operators.distances import hops_from
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

RING_MEMBER_SCHEMA = "customer_id string, ring_id string, ring_size bigint"


def find_shared_identifiers(identifiers: DataFrame) -> DataFrame:
    """Return each shared identifier's customers, with the lowest customer id as ``first_holder``."""
    is_valid = F.col("identifier_id").isNotNull() & ~is_blank(F.col("customer_id"))
    pairs = identifiers.filter(is_valid).select("customer_id", "identifier_id")
    min_customer = F.min("customer_id").alias("first_holder")
    max_customer = F.max("customer_id").alias("last")
    customer_bounds = pairs.groupBy("identifier_id").agg(min_customer, max_customer)
    shared_ids = materialize(
        customer_bounds.filter(F.col("first_holder") != F.col("last")).drop("last")
    )
    return materialize(
        skew_join(pairs.distinct(), shared_ids, ["identifier_id"], counted_on=pairs)
    )


def find_ring_members(shared_ids: DataFrame) -> DataFrame:
    """Return every ring member with ``ring_id`` (the ring's lowest customer id) and ``ring_size``.

    Customers are linked only to an identifier's ``first_holder``, so the edge count for a public
    device is linear in its users rather than quadratic.
    """
    non_roots = connected_components(shared_ids.select("customer_id", "first_holder"))
    non_roots = non_roots.toDF("customer_id", "ring_id")
    ring_sizes = materialize(
        non_roots.groupBy("ring_id").agg((F.count("*") + 1).alias("ring_size"))
    )
    roots = ring_sizes.select(F.col("ring_id").alias("customer_id"), "*")
    return roots.unionByName(skew_join(non_roots, ring_sizes, ["ring_id"]))


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return ``is_fraud`` per transaction: true if any review confirms it, null if all are null."""
    return reviews.groupBy("transaction_id").agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )


def build_ring_report(
    members: DataFrame, shared_ids: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Report each member's confirmed fraud count, ring fraud amount and hops to the nearest fraud."""
    fraud_sales = sales.join(
        get_fraud_labels(reviews).filter("is_fraud"), "transaction_id", "semi"
    )
    fraud_by_customer = fraud_sales.groupBy("customer_id").agg(
        F.count("*").alias("fraud_sales"),
        money_sum("total_sale_amount").alias("amount"),
    )
    fraud_members = materialize(fraud_by_customer.join(members, "customer_id"))
    fraud_by_ring = fraud_members.groupBy("ring_id").agg(
        money_sum("amount").alias("ring_amount")
    )
    enriched_members = materialize(
        skew_join(members, materialize(fraud_by_ring), ["ring_id"], "left")
    )

    suspects = enriched_members.filter(F.col("ring_amount").isNotNull()).select(
        "customer_id", "ring_id"
    )
    edges = skew_join(shared_ids, suspects, ["customer_id"])
    hops = hops_from(
        fraud_members.select("customer_id"),
        edges.select("customer_id", "identifier_id", "ring_id"),
    )
    return (
        enriched_members.join(
            fraud_members.select("customer_id", "fraud_sales"), "customer_id", "left"
        )
        .join(hops.toDF("customer_id", "hops_to_fraud"), "customer_id", "left")
        .select(
            "customer_id",
            "ring_id",
            "ring_size",
            F.coalesce("fraud_sales", F.lit(0)).alias("fraud_sales"),
            money_or_zero("ring_amount").alias("ring_fraud_amount"),
            "hops_to_fraud",
        )
    )
