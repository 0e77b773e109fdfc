"""Factories for valid raw table rows that tests can customize. All people, notes and readings are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np

NOON = datetime(2024, 10, 7, 12, tzinfo=UTC)

REGIONS = [
    {"city": "Northport", "state": "Upland", "region": "North"},
    {"city": "Southbay", "state": "Lowland", "region": "South"},
]


def add_row_numbers(records, column="line_no") -> list[dict]:
    return [
        {column: row_number, **record} for row_number, record in enumerate(records, 1)
    ]


def make_order(
    order_id, customer="C1", product="P1", rep="R1", price="100", **overrides
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "customer_name": f"Customer {customer}",
        "customer_email": f"{customer}@shop.example",
        "customer_city": "Northport",
        "product_id": product,
        "product_name": f"Product {product}",
        "category": "Tools",
        "unit_price": price and Decimal(price),
        "quantity": 1,
        "order_date": date(2023, 6, 1),
        "sales_rep_id": rep,
        "sales_rep_name": f"Rep {rep}",
        "sales_rep_email": f"{rep}@shop.example",
        "office_address": "1 Harbour Street",
        **overrides,
    }


def make_sale(transaction_id, day="2023-01-15", price="10", **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "date_text": day,
        "store_name": "Harbour",
        "store_city": "Northport",
        "product_name": "Kettle",
        "category": "Electronics",
        "units_sold": 1,
        "unit_price": price and Decimal(price),
        "customer_id": "C1",
        "export_date": date(2023, 12, 31),
        **overrides,
    }


def make_sales(count: int) -> list[dict]:
    """Generate synthetic sales across 97 customers, 20 sales per day."""
    days = (date(2023, 1, 1) + timedelta(days=n // 20) for n in range(count))
    return add_row_numbers(
        make_sale(f"T{n}", str(day), customer_id=f"C{n % 97}")
        for n, day in enumerate(days)
    )


def submission(doc_id, batch=1, **fields) -> dict:
    return {"batch_id": batch, "doc": json.dumps({"_id": doc_id, **fields})}


def reading(reading_id, value=80.0, minute=0, delay=0, **overrides) -> dict:
    measured_at = NOON + timedelta(minutes=minute)
    return {
        "reading_id": reading_id,
        "admission_id": 1,
        "metric": "heart_rate",
        "reading": value,
        "measured_at": measured_at,
        "received_at": measured_at + timedelta(minutes=delay),
        **overrides,
    }


def make_stay(admission_id, admitted_at=NOON, **overrides) -> dict:
    return {
        "admission_id": admission_id,
        "patient_id": 1,
        "admitted_at": admitted_at,
        **overrides,
    }


def make_cohort(count, start, days, first_id=0, extra_drugs=0) -> list[dict]:
    """Generate hospital stays whose readmission probability depends on age and medication count."""
    rng, stays = np.random.default_rng(first_id), []
    for i in range(count):
        age = int(rng.integers(20, 95))
        medication_count = int(rng.poisson(6)) + extra_drugs
        readmission_prob = 1 / (1 + np.exp(6 - 0.06 * age - 0.25 * medication_count))
        midnight = datetime(start.year, start.month, start.day, tzinfo=UTC)
        stays.append(
            make_stay(
                first_id + i,
                midnight + timedelta(days=days * i / count),
                diagnosis_group=str(rng.choice(["cardiac", "renal"])),
                age=age,
                prior_admissions=int(rng.poisson(1)),
                medication_count=medication_count,
                creatinine=float(rng.lognormal(0, 0.3)),
                readmitted_30d=bool(rng.random() < readmission_prob),
            )
        )
    return stays


def make_clustered_vectors(count, topics=4, dimensions=24, seed=0) -> np.ndarray:
    """Generate vectors with varying norms, clustered around one coordinate axis per topic."""
    rng = np.random.default_rng(seed)
    centroids = np.eye(dimensions)[rng.integers(topics, size=count)]
    noise = rng.normal(scale=0.7 / dimensions**0.5, size=(count, dimensions))
    return ((centroids + noise) * rng.uniform(0.5, 3, size=(count, 1))).astype(
        np.float32
    )


def brute_force_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all pairwise cosine similarities, rounded to six decimals. Zero vectors score 0."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.round(left @ right.T / np.where(norm_products > 0, norm_products, 1), 6)
