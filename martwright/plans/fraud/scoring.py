"""Score sales for fraud using sale attributes, the customer's purchase velocity and ring size.

Scores use only the latest version of each transaction, dated by its day of sale. They are therefore
unaffected by duplicate, late-arriving or out-of-order records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join
from martwright.operators.logistic import LogisticModel, Term
from martwright.operators.sieve import Sieve
from martwright.plans.fraud.rings import RING_MEMBER_SCHEMA, get_fraud_labels
from martwright.sources.literals import create_empty_df
from martwright.sources.scratch import materialize
from martwright.sources.stored import StoredTable

SALE_COLUMNS = (
    "transaction_id",
    "sale_date",
    "customer_id",
    "store_name",
    "units_sold",
    "total_sale_amount",
)

# The rolling weekly window covers the sale date and this many preceding days.
LOOKBACK_DAYS = 6

FLAG_THRESHOLD = 0.3

# A signal is reported when it adds at least this much to the log-odds relative to an average sale.
_SIGNAL_THRESHOLD = 0.5

# Fraud signals, with default weights for when there are no reviews. High-volume ids, such as the
# walk-in customer, and rings formed by a public device say nothing about an individual, so counts
# outside these ranges are imputed with the average.
_SIGNALS = {
    "large_amount": Term("total_sale_amount", 0.01, 1e12, True, fill=7.0, weight=0.3),
    "bulk_quantity": Term("units_sold", 1, 2**31, True, fill=1.0, weight=0.3),
    "burst": Term("day_sales", 1, 10, True, weight=0.6),
    "busy_week": Term("week_sales", 1, 15, True, weight=0.6),
    "ring": Term("ring_size", 1, 64, True, weight=0.7),
}
_DEFAULT_MODEL = LogisticModel(tuple(_SIGNALS.values()), intercept=-5.5)


def filter_history_window(
    history: DataFrame, sales: DataFrame, days_after: int = 0
) -> DataFrame:
    """Prefilter ``history`` to each sale's customer and date window; extra rows may remain.

    The window runs from ``LOOKBACK_DAYS`` before the sale to ``days_after`` days after it.
    """
    # Dates at most a week apart cover every weekly bucket in the range between them.
    dates = F.array(
        *(F.date_add("sale_date", offset) for offset in {-LOOKBACK_DAYS, 0, days_after})
    )
    customer_dates = sales.select("customer_id", F.explode(dates).alias("sale_date"))
    week_bucket = F.floor(F.unix_date("sale_date") / (LOOKBACK_DAYS + 1))
    return Sieve(customer_dates, ["customer_id", week_bucket]).possible(history)


def with_features(sales: DataFrame, history: DataFrame, rings: DataFrame) -> DataFrame:
    """Add the customer's ``day_sales`` and ``week_sales`` from ``history``, and ``ring_size``."""
    daily = history.groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("day_sales")
    )
    # There is one row per customer per day, so high-volume customers do not skew the window.
    week_window = Window.partitionBy("customer_id").orderBy(F.unix_date("sale_date"))
    week_window = week_window.rangeBetween(-LOOKBACK_DAYS, 0)
    daily = daily.withColumn("week_sales", F.sum("day_sales").over(week_window))
    daily = daily.join(rings.select("customer_id", "ring_size"), "customer_id", "left")
    daily = materialize(daily.fillna(1, ["ring_size"]))
    joined = skew_join(sales, daily, ["customer_id", "sale_date"])
    return joined.select(*sales.columns, "day_sales", "week_sales", "ring_size")


class FraudModel(NamedTuple):
    """A logistic regression over the fraud signals, and the ring members it was trained with."""

    regression: LogisticModel
    rings: DataFrame

    @classmethod
    def untrained(
        cls, spark: SparkSession, rings: DataFrame | None = None
    ) -> FraudModel:
        """Return a model with default weights, for use when there are no reviews yet."""
        return cls(
            _DEFAULT_MODEL,
            create_empty_df(spark, RING_MEMBER_SCHEMA) if rings is None else rings,
        )

    @classmethod
    def train(
        cls, sales: DataFrame, reviews: DataFrame, rings: DataFrame
    ) -> FraudModel:
        """Fit the weights on the deduplicated sales that have a fraud label."""
        candidates = Sieve(reviews, ["transaction_id"]).possible(
            sales.select(*SALE_COLUMNS)
        )
        labeled = materialize(
            candidates.join(get_fraud_labels(reviews), "transaction_id")
        )
        training_data = materialize(
            with_features(labeled, filter_history_window(sales, labeled), rings)
        )
        return cls(
            LogisticModel.fit(training_data, "is_fraud", _DEFAULT_MODEL.terms), rings
        )

    def save(self, path: str) -> FraudModel:
        """Write the rings as a table with the weights in its metadata; return the reloaded model."""
        spark = self.rings.sparkSession
        StoredTable(spark, path).write(self.rings, regression=self.regression)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load the model that ``save`` wrote to ``path``."""
        table = StoredTable(spark, path)
        rings = table.read()
        return cls(LogisticModel.from_json(table.notes["regression"]), rings)

    def scored(self, sales: DataFrame, history: DataFrame) -> DataFrame:
        """Return the sales with features, triggered ``signals``, ``fraud_score`` and ``flagged``.

        ``history`` must cover each customer's lookback window, including the sales being scored.
        """
        signal_names = {term.column: name for name, term in _SIGNALS.items()}
        triggered = (
            F.when(
                (term.value() - term.fill) * term.weight >= _SIGNAL_THRESHOLD,
                signal_names[term.column],
            )
            for term in self.regression.terms
        )
        signals = F.concat_ws(",", *triggered)
        score = self.regression.probability()
        return with_features(
            sales.select(*SALE_COLUMNS), history, self.rings
        ).withColumns(
            {
                "signals": signals,
                "fraud_score": score,
                "flagged": score >= FLAG_THRESHOLD,
            }
        )
