"""Logistic regression stored as plain coefficients and scored with a column expression.

MLlib fits the weights. Scoring stays in the JVM, so one model serves batch and streaming jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.numbering import running_total

_PENALTY = 2.0
_DECIMAL_PLACES = 6


class Term(NamedTuple):
    """A numeric feature with its preprocessing settings and weight, log-transformed if ``log``.

    Values that are missing or outside ``[low, high]`` (for example, in the wrong unit) are imputed
    with ``fill``, the training mean.
    """

    column: str
    low: float
    high: float
    log: bool = False
    fill: float = 0.0
    weight: float = 0.0

    def observed(self) -> Column:
        """Return the transformed value, or null if it is missing or out of range."""
        raw = F.col(self.column).cast("double")
        return F.when(raw.between(self.low, self.high), F.log(raw) if self.log else raw)

    def value(self) -> Column:
        """Return the transformed value, imputing nulls with ``fill``."""
        return F.coalesce(self.observed(), F.lit(self.fill))


class LogisticModel(NamedTuple):
    """A fitted model, including its feature preprocessing."""

    terms: tuple[Term, ...]
    intercept: float
    training_rows: int = 0

    @classmethod
    def fit(cls, df: DataFrame, label: str, terms: Sequence[Term]) -> LogisticModel:
        """Fit on rows with a non-null boolean ``label``. Single-class data gives a constant model.

        Parameters are rounded to six decimal places to hide floating-point differences caused by
        the order in which task results are summed.
        """
        df = df.filter(F.col(label).isNotNull())
        summary = df.agg(
            F.count("*"), F.count_if(label), *(F.avg(t.observed()) for t in terms)
        )
        num_rows, positives, *means = summary.first()
        if positives in (0, num_rows):
            return cls(
                (), math.log((positives + 0.5) / (num_rows - positives + 0.5)), num_rows
            )
        terms = [
            t._replace(fill=round(mean or 0.0, _DECIMAL_PLACES))
            for t, mean in zip(terms, means)
        ]
        training_df = df.select(
            array_to_vector(F.array(*(term.value() for term in terms))).alias(
                "features"
            ),
            F.col(label).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_PENALTY / num_rows).fit(training_df)
        weights = (
            round(float(weight), _DECIMAL_PLACES)
            for weight in model.coefficients.toArray()
        )
        fitted_terms = (
            term._replace(weight=weight) for term, weight in zip(terms, weights)
        )
        return cls(
            tuple(fitted_terms), round(model.intercept, _DECIMAL_PLACES), num_rows
        )

    @classmethod
    def from_json(cls, data: Sequence) -> LogisticModel:
        """Deserialize a model from the nested lists of its JSON representation."""
        terms, *other_fields = data
        return cls(tuple(Term(*term) for term in terms), *other_fields)

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, which is never null."""
        logit = reduce(
            add, (t.value() * t.weight for t in self.terms), F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-logit))


def evaluate_ranking(predictions: DataFrame, score: str, label: str) -> DataFrame:
    """Return one row of binary classification metrics.

    The columns are ``labelled_rows``, exact ``area_under_roc``, ``mean_score`` and ``true_rate``.
    """
    by_score = predictions.filter(F.col(label).isNotNull()).groupBy(score)
    counts = by_score.agg(
        F.count_if(label).alias("yes"), F.count_if(~F.col(label)).alias("no")
    )
    negatives_below = F.col("no_so_far") - F.col("no") / 2
    num_pos = F.sum("yes").cast("double")
    num_neg = F.sum("no").cast("double")
    return running_total(counts, [], [score], F.col("no"), "no_so_far").agg(
        F.coalesce(F.sum("yes") + F.sum("no"), F.lit(0)).alias("labelled_rows"),
        F.try_divide(F.sum(F.col("yes") * negatives_below), num_pos * num_neg).alias(
            "area_under_roc"
        ),
        (
            F.sum(F.col(score) * (F.col("yes") + F.col("no"))) / (num_pos + num_neg)
        ).alias("mean_score"),
        (num_pos / (num_pos + num_neg)).alias("true_rate"),
    )
