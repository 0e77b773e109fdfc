"""Train the readmission model, monitor weekly feature and score drift, and retrain on drift."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import utc_week_start
from martwright.operators.drift import decile_baseline, population_stability
from martwright.plans.hospital import risk
from martwright.plans.hospital.risk import LABEL_COLUMN, RECORD_FEATURES, RiskModel
from martwright.session import run_concurrently
from martwright.sources.literals import create_df
from martwright.sources.stored import StoredTable, store

DRIFT_THRESHOLD = 0.2

_WEEK = timedelta(weeks=1)

_DECISION_SCHEMA = """
    run_day date, checked_week date, max_psi double, drifted_features array<string>,
    retrained boolean, model_version int"""


def filter_admitted_between(
    stays: DataFrame, start: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter to stays whose UTC admission date is in ``[start, before)``. Both bounds are optional."""
    if start:
        stays = stays.filter(
            F.col("admitted_at") >= datetime.combine(start, time(), UTC)
        )
    if before:
        stays = stays.filter(
            F.col("admitted_at") < datetime.combine(before, time(), UTC)
        )
    return stays


def _compute_weekly_drift(
    stays: DataFrame, features: Sequence[str], baseline: DataFrame
) -> DataFrame:
    stays_with_week = stays.withColumn(
        "week_start", utc_week_start(F.col("admitted_at"))
    )
    return population_stability(
        stays_with_week, features, "week_start", baseline, DRIFT_THRESHOLD
    )


def _publish(report: DataFrame, path: str, week: date | None = None) -> DataFrame:
    spark = report.sparkSession
    table = StoredTable(spark, path, "week_start")
    report = report.repartition(spark.sparkContext.defaultParallelism, "week_start")
    return (table.replace([week], report) if week else table.write(report)).read()


def _write_baseline(table: StoredTable, admissions: DataFrame, before: date) -> None:
    baseline_stays = filter_admitted_between(admissions, before=before)
    table.write(
        decile_baseline(baseline_stays, RECORD_FEATURES), before=before.isoformat()
    )


def _train_and_reload(stays: DataFrame, path: str) -> RiskModel:
    risk.train(stays).save(stays.sparkSession, path)
    return RiskModel.load(stays.sparkSession, path)


def train_and_score(
    admissions: DataFrame, live_from: date, output_dir: str
) -> DataFrame:
    """Train on stays before ``live_from``, score later ones, and write ``model`` and ``quality``."""
    model = _train_and_reload(
        filter_admitted_between(admissions, before=live_from), f"{output_dir}/model"
    )
    predictions = model.scored(filter_admitted_between(admissions, live_from)).select(
        "admission_id", "risk", LABEL_COLUMN
    )
    store(risk.evaluate_predictions(predictions), f"{output_dir}/quality")
    return predictions.drop(LABEL_COLUMN)


def monitor_features(
    admissions: DataFrame, live_from: date, output_dir: str, week: date | None = None
) -> DataFrame:
    """Compute feature drift for the week containing ``week``, or for all live weeks if omitted.

    The first run writes ``feature_baseline`` from the stays before ``live_from``, and later runs
    reuse it. Rerunning a week overwrites its ``feature_drift`` partition. Returns the full report.
    """
    baseline = StoredTable(admissions.sparkSession, f"{output_dir}/feature_baseline")
    if baseline.notes.get("before") != live_from.isoformat():
        _write_baseline(baseline, admissions, live_from)
    live_stays = filter_admitted_between(admissions, live_from)
    if week:
        week -= timedelta(days=week.weekday())
        live_stays = filter_admitted_between(live_stays, week, week + _WEEK)
    report = _compute_weekly_drift(live_stays, RECORD_FEATURES, baseline.read()).drop(
        "live_mean"
    )
    return _publish(report, f"{output_dir}/feature_drift", week)


def monitor_scores(
    admissions: DataFrame, live_from: date, output_dir: str
) -> DataFrame:
    """Train a model and compute each live week's score drift against the training scores.

    Writes ``model``, ``scores``, ``score_baseline`` and ``score_drift`` under ``output_dir``.
    """
    model = _train_and_reload(
        filter_admitted_between(admissions, before=live_from), f"{output_dir}/model"
    )
    scores = model.scored(admissions).select(
        "admission_id", "admitted_at", LABEL_COLUMN, "risk"
    )
    scores = store(scores, f"{output_dir}/scores")
    training_scores = risk.filter_labelled(
        filter_admitted_between(scores, before=live_from)
    )
    baseline = store(
        decile_baseline(training_scores, ["risk"]), f"{output_dir}/score_baseline"
    )
    report = _compute_weekly_drift(
        filter_admitted_between(scores, live_from), ["risk"], baseline
    ).select(
        "week_start",
        "live_count",
        F.col("live_mean").alias("mean_risk"),
        "psi",
        "drifted",
    )
    return _publish(report, f"{output_dir}/score_drift")


class ModelRegistry:
    """Registry of model versions, their drift baselines and the weekly retraining decisions.

    A new version becomes active only once its decision is committed, so an interrupted retraining
    leaves the previous version active.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._decisions = StoredTable(spark, f"{folder}/decisions")

    @property
    def version_in_force(self) -> int:
        return self._decisions.notes.get("model_version", 1)

    def decisions(self) -> DataFrame:
        """Return one row per checked week, with its drifted features and resulting model version."""
        return self._decisions.read(if_missing=_DECISION_SCHEMA)

    def model(self, version: int) -> RiskModel:
        """Load a saved model version, whether or not it is active."""
        return RiskModel.load(self.spark, self._part(version, "model").path)

    def start(self, admissions: DataFrame, before: date) -> None:
        """Train version 1 on stays admitted before the given date, unless it already exists."""
        if not all(
            self._part(1, artifact).exists() for artifact in ("model", "baseline")
        ):
            self._train(1, admissions, before)

    def check_week(self, admissions: DataFrame, run_day: date) -> DataFrame:
        """Check the week before ``run_day`` (a Monday), retrain on drift and return the decision.

        Idempotent: if the week already has a decision, it is returned without rechecking.
        """
        existing_decision = self.decisions().filter(F.col("run_day") == run_day)
        if not existing_decision.isEmpty():
            return existing_decision
        version = self.version_in_force
        week_start = run_day - _WEEK
        baseline = self._part(version, "baseline")
        live_from = date.fromisoformat(baseline.notes["before"])
        live_stays = filter_admitted_between(
            admissions, max(week_start, live_from), run_day
        )
        # Safe to collect: one row per feature.
        drift_rows = _compute_weekly_drift(
            live_stays, RECORD_FEATURES, baseline.read()
        ).collect()
        drifted_features = sorted(row.feature for row in drift_rows if row.drifted)
        if drifted_features:
            version += 1
            self._train(version, admissions, run_day)
        max_psi = max((row.psi for row in drift_rows), default=None)
        decision_row = (
            run_day,
            week_start,
            max_psi,
            drifted_features,
            bool(drifted_features),
            version,
        )
        decision = create_df(self.spark, [decision_row], _DECISION_SCHEMA)
        self._decisions.append(decision, model_version=version)
        return decision

    def _part(self, version: int, artifact: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/version_{version}/{artifact}")

    def _train(self, version: int, admissions: DataFrame, before: date) -> None:
        training_stays = filter_admitted_between(admissions, before=before)
        run_concurrently(
            self.spark,
            lambda: risk.train(training_stays).save(
                self.spark, self._part(version, "model").path
            ),
            lambda: _write_baseline(
                self._part(version, "baseline"), admissions, before
            ),
        )


def retrain_on_drift(
    admissions: DataFrame, live_from: date, registry_dir: str
) -> DataFrame:
    """Retrain if the latest full week drifted, then score the current week with the active model."""
    latest_week_start = admissions.agg(utc_week_start(F.max("admitted_at"))).first()[0]
    run_day = latest_week_start or live_from
    registry = ModelRegistry(admissions.sparkSession, registry_dir)
    registry.start(admissions, live_from)
    decision = registry.check_week(admissions, run_day).first()
    model = registry.model(decision.model_version)
    return model.scored(filter_admitted_between(admissions, run_day)).select(
        "admission_id",
        F.lit(decision.max_psi).cast("double").alias("max_psi"),
        F.lit(decision.model_version).alias("model_version"),
        F.lit(model.regression.training_rows).cast("bigint").alias("training_rows"),
        "risk",
    )
