"""Logistic regression model for 30-day readmission.

Diagnosis groups are target-encoded. The encodings are stored in a lookup table that is joined to
the stays, so there is no limit on group cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import skew_join
from martwright.operators.logistic import LogisticModel, Term, evaluate_ranking
from martwright.sources.scratch import materialize
from martwright.sources.stored import StoredTable

LABEL_COLUMN = "readmitted_30d"
GROUP_COLUMN = "diagnosis_group"

# Pseudo-count of stays used to shrink each group's rate toward the overall rate.
_SMOOTHING_WEIGHT = 20

_GROUP_TERM = Term("group_effect", -50.0, 50.0)

RECORD_TERMS = (
    Term("age", 0.0, 120.0),
    Term("prior_admissions", 0.0, 100.0),
    Term("medication_count", 0.0, 100.0),
    Term("creatinine", 0.1, 20.0, log=True),
)

VITAL_TERMS = (
    Term("heart_rate", 20.0, 250.0),
    Term("spo2", 50.0, 100.0),
    Term("resp_rate", 3.0, 70.0),
    Term("systolic_bp", 40.0, 280.0),
    Term("temperature", 28.0, 44.0),
)

RECORD_FEATURES = tuple(term.column for term in RECORD_TERMS)


class RiskModel(NamedTuple):
    """A fitted regression and each group's offset from the overall log-odds of readmission."""

    regression: LogisticModel
    groups: DataFrame

    def scored(self, stays: DataFrame) -> DataFrame:
        """Add a non-null ``risk`` column. Unseen diagnosis groups get the average effect."""
        joined = skew_join(stays, self.groups, [GROUP_COLUMN], "left")
        return joined.select(
            *stays.columns, self.regression.probability().alias("risk")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the group effects as a table, with the regression in the table metadata."""
        StoredTable(spark, path).write(self.groups, regression=self.regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written to ``path`` by ``save``."""
        table = StoredTable(spark, path)
        group_effects = table.read()
        return cls(LogisticModel.from_json(table.notes["regression"]), group_effects)


def filter_labelled(stays: DataFrame) -> DataFrame:
    """Filter to stays with a non-null readmission label."""
    return stays.filter(F.col(LABEL_COLUMN).isNotNull())


def _compute_group_effects(stays: DataFrame) -> DataFrame:
    positives, negatives = F.col("yes"), F.col("no")
    counts = stays.groupBy(GROUP_COLUMN).agg(
        F.count_if(LABEL_COLUMN).alias("yes"),
        F.count_if(~F.col(LABEL_COLUMN)).alias("no"),
    )
    base_rate = counts.agg(
        (F.sum(positives) + 0.5) / (F.sum(positives + negatives) + 1)
    ).scalar()
    effect = F.log(
        (positives / base_rate + _SMOOTHING_WEIGHT)
        / (negatives / (1 - base_rate) + _SMOOTHING_WEIGHT)
    )
    return counts.filter(F.col(GROUP_COLUMN).isNotNull()).select(
        GROUP_COLUMN, effect.alias(_GROUP_TERM.column)
    )


def train(stays: DataFrame, numeric_terms: Sequence[Term] = RECORD_TERMS) -> RiskModel:
    """Fit a model on labelled stays, using ``numeric_terms`` and diagnosis group as features."""
    stays = filter_labelled(stays).select(
        "admission_id", GROUP_COLUMN, LABEL_COLUMN, *(t.column for t in numeric_terms)
    )
    group_effects = materialize(_compute_group_effects(stays))
    training_data = skew_join(stays, group_effects, [GROUP_COLUMN], "left")
    return RiskModel(
        LogisticModel.fit(training_data, LABEL_COLUMN, [*numeric_terms, _GROUP_TERM]),
        group_effects,
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean risk and observed readmission rate of labelled stays."""
    column_renames = {"mean_score": "mean_risk", "true_rate": "readmission_rate"}
    return evaluate_ranking(predictions, "risk", LABEL_COLUMN).withColumnsRenamed(
        column_renames
    )
