"""Maintain each hospital stay's current state and risk score from live vitals and admission records."""

from abc import abstractmethod
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import semi_join_batch
from martwright.plans.hospital import risk, vitals
from martwright.plans.hospital.monitoring import filter_admitted_between
from martwright.plans.hospital.risk import GROUP_COLUMN, RECORD_FEATURES, RiskModel
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.streaming.job import StreamJob
from martwright.streaming.sinks import KeyedTable


class _StayJob(StreamJob):
    """Maintains ``latest_readings`` per stay and recomputes the output for the stays in each batch.

    Late readings are never dropped. The readings table is sorted by stay, so historical stays add
    no memory or processing cost to a batch.
    """

    def __init__(self, spark: SparkSession, base_path: str, table_name: str):
        super().__init__(spark, base_path)
        key_columns = ["admission_id", "metric"]
        version_columns = ["measured_at", "reading_id"]
        self.latest = KeyedTable.of_newest(
            self.table("latest_readings"), key_columns, version_columns
        )
        self.stays = KeyedTable.of_newest(
            self.table(table_name), ["admission_id"], ["revision"]
        )

    @abstractmethod
    def describe(self, stays: DataFrame) -> DataFrame:
        """Build the output rows from the result of ``get_latest_vitals``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return vitals.filter_valid_readings(stream)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        incoming = materialize(self.latest.merge(batch_df))
        stored = self.latest.table.read(if_missing=incoming.schema)
        combined = incoming.unionByName(
            semi_join_batch(stored, incoming, ["admission_id"])
        )
        stays = self.describe(materialize(vitals.get_latest_vitals(combined)))
        revision = F.lit(self.stays.table.version).cast("bigint")
        run_concurrently(
            self.spark,
            lambda: self.stays.update(stays.withColumn("revision", revision), batch_id),
            lambda: self.latest.update(incoming, batch_id),
        )

    def result(self) -> DataFrame:
        return self.stays.read().drop("revision")


class PatientState(_StayJob):
    """Maintains ``state``: the five vital signs plus admission features, null if no record matches."""

    def __init__(self, admissions: DataFrame, base_path: str):
        super().__init__(admissions.sparkSession, base_path, "state")
        self.records = admissions.select("admission_id", GROUP_COLUMN, *RECORD_FEATURES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(F.col("metric").isin(*vitals.METRICS)))

    def describe(self, stays: DataFrame) -> DataFrame:
        return stays.join(
            semi_join_batch(self.records, stays, ["admission_id"]),
            "admission_id",
            "left",
        )


class LiveRisk(_StayJob):
    """Maintains ``scores``: the readmission risk of stays that began on or after ``live_from``."""

    def __init__(self, admissions: DataFrame, base_path: str, live_from: date):
        super().__init__(admissions.sparkSession, base_path, "scores")
        self.admissions = admissions
        self.live_from = live_from
        self.model_path = f"{base_path}/model"

    def is_trained(self) -> bool:
        return self.table("model").exists()

    def train(self, past_readings: DataFrame) -> Self:
        """Train and save a model on earlier monitored stays. It must exist before the stream starts."""
        past_admissions = filter_admitted_between(
            self.admissions, before=self.live_from
        )
        records = past_admissions.select(
            "admission_id", GROUP_COLUMN, *RECORD_FEATURES, risk.LABEL_COLUMN
        )
        training_df = materialize(
            records.join(vitals.get_latest_vitals(past_readings), "admission_id")
        )
        risk.train(training_df, risk.RECORD_TERMS + risk.VITAL_TERMS).save(
            self.spark, self.model_path
        )
        return self

    @cached_property
    def model(self) -> RiskModel:
        """The saved model, loaded once and cached for the whole run."""
        return RiskModel.load(self.spark, self.model_path)

    def describe(self, stays: DataFrame) -> DataFrame:
        records = semi_join_batch(
            filter_admitted_between(self.admissions, self.live_from),
            stays,
            ["admission_id"],
        )
        scored = self.model.scored(stays.join(records, "admission_id"))
        return scored.select("admission_id", "last_measured_at", "risk")
