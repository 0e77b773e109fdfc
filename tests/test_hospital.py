import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.plans.hospital import monitoring, queries, risk, summaries, vitals
from martwright.sources.literals import create_df
from martwright.sources.readers import read_table
from martwright.sources.stored import StoredTable
from tests.samples import NOON, make_cohort, reading, make_stay
from tests.support import bag, brute_force_psi, make_raw_table, collect_tuples

LIVE_FROM = date(2024, 1, 1)
HISTORY = make_cohort(1500, date(2023, 1, 1), 365)


def test_adjacent_time_ranges_do_not_overlap_and_prune_date_partitions(spark, tmp_path):
    rows = [reading(1), reading(1), reading(2, None, 720), reading(3, minute=5000)]
    readings = make_raw_table(spark, "icu_vitals", [*rows, reading(4, metric=None)])
    series = vitals.write_series(
        readings, vitals.open_series_table(spark, str(tmp_path))
    )
    midnight = NOON + timedelta(hours=12)
    first_range_df = vitals.read_time_range(series, NOON, midnight)
    assert (
        collect_tuples(first_range_df, "reading_id") == [(1,)]
        and len(first_range_df.inputFiles()) == 1
    )
    assert collect_tuples(
        vitals.read_time_range(series, midnight, NOON + timedelta(1)), "reading_id"
    ) == [(2,)]


def test_downsample_counts_each_finite_reading_once(spark):
    rows = [reading(1, 60), reading(1, 60), reading(2, 90, 14), reading(3, 70, 15)]
    readings = make_raw_table(
        spark, "icu_vitals", [*rows, reading(4, math.nan), reading(5, None)]
    )
    interval = timedelta(minutes=15)
    assert sorted(collect_tuples(vitals.downsample(readings, interval))) == [
        (1, "heart_rate", NOON, 2, 60, 90, 75),
        (1, "heart_rate", NOON + interval, 1, 70, 70, 70),
    ]


def test_approximate_deciles_are_within_rank_error_tolerance(spark):
    readings = spark.range(400_000).selectExpr(
        "id % 200000 AS reading_id",
        "'spo2' AS metric",
        "double(id * 7919 % 200000) AS reading",
        "timestamp_seconds(0) AS measured_at",
    )
    deciles = sorted(collect_tuples(vitals.estimate_deciles(readings, NOON)))
    assert deciles == [
        ("spo2", n, pytest.approx(n * 20_000, abs=200), 200_000) for n in range(1, 10)
    ]


def test_nightly_rerun_overwrites_only_target_date(spark, tmp_path):
    def make_discharges_df(*day_offsets):
        stays = [
            make_stay(n, discharged_at=NOON + timedelta(offset))
            for n, offset in enumerate(day_offsets)
        ]
        return make_raw_table(
            spark, "admissions", [{**stay, "patient_name": "Pat"} for stay in stays]
        )

    day1, day2, day3 = (NOON.date() + timedelta(offset) for offset in (1, 2, 3))
    summaries.extract_summary(make_discharges_df(-1, 1, 2, 3), str(tmp_path))
    summary = summaries.extract_summary(
        make_discharges_df(1, 1, 2, 2), str(tmp_path), day2, day3
    )
    assert sorted(collect_tuples(summary)) == [
        (day1, None, None, 1, 1, None, 24),
        (day2, None, None, 2, 1, None, 96),
    ]
    assert not {"patient_id", "patient_name", "admission_id", "note"} & set(
        summary.columns
    )


def test_model_trains_and_scores_edge_cases_without_label_leakage(spark, tmp_path):
    unseen_group_stay = make_stay(9002, diagnosis_group="new", creatinine=math.nan)
    edge_cases = [make_stay(9001), unseen_group_stay, make_stay(9003, creatinine=88.0)]
    holdout = make_cohort(1500, LIVE_FROM, 100, first_id=2000)
    stays = make_raw_table(spark, "admissions", HISTORY + holdout + edge_cases)
    scores = dict(
        collect_tuples(monitoring.train_and_score(stays, LIVE_FROM, str(tmp_path)))
    )
    assert len(scores) == 1503 and 0 < scores[9001] == scores[9002] == scores[9003] < 1
    ((row_count, auc, mean_risk, readmission_rate),) = collect_tuples(
        StoredTable(spark, f"{tmp_path}/quality").read()
    )
    assert (
        row_count == 1500
        and auc > 0.78
        and mean_risk == pytest.approx(readmission_rate, abs=0.04)
    )

    relabelled = [{**stay, "readmitted_30d": True} for stay in holdout]
    relabelled_df = make_raw_table(
        spark, "admissions", edge_cases + relabelled + HISTORY
    )
    assert (
        dict(
            collect_tuples(
                monitoring.train_and_score(relabelled_df, LIVE_FROM, str(tmp_path))
            )
        )
        == scores
    )


def test_single_class_labels_produce_constant_risk(spark):
    stays = make_raw_table(
        spark, "admissions", [make_stay(1, readmitted_30d=False), make_stay(2)]
    )
    assert bag(risk.train(stays).scored(stays), F.round("risk", 6)) == {(0.25,): 2}


def test_every_diagnosis_group_affects_risk_at_high_cardinality(spark):
    rows = [
        make_stay(n, diagnosis_group=f"g{n % 200}", readmitted_30d=n % 2 == 0)
        for n in range(2000)
    ]
    stays = make_raw_table(spark, "admissions", rows)
    scored_df = risk.train(stays).scored(stays)
    assert bag(scored_df, "readmitted_30d", F.round("risk", 1)) == {
        (True, 1): 1000,
        (False, 0): 1000,
    }


def test_auc_counts_ties_as_half(spark):
    predictions = [
        (0.1, False),
        (0.4, False),
        (0.4, True),
        (0.7, False),
        (0.9, True),
        (0.5, None),
    ]
    predictions += [(0.20000001, False), (0.20000002, True)]
    positives, negatives = (
        [score for score, label in predictions if label is target]
        for target in (True, False)
    )
    expected = np.mean(
        [(a > b) + (a == b) / 2 for a, b in product(positives, negatives)]
    )
    metrics = risk.evaluate_predictions(
        create_df(spark, predictions, "risk double, readmitted_30d boolean")
    )
    assert collect_tuples(metrics, "labelled_rows", "area_under_roc") == [
        (7, pytest.approx(expected))
    ]


def test_holdout_metrics_on_shared_tables(spark, tables):
    scored_df = queries.readmission_model(spark, tables)
    labelled_df = scored_df.join(
        read_table(spark, tables, "admissions"), "admission_id"
    )
    ((_, auc, mean_risk, readmission_rate),) = collect_tuples(
        risk.evaluate_predictions(labelled_df)
    )
    assert auc >= 0.65 and abs(mean_risk - readmission_rate) < 0.1


def test_score_drift_report_matches_stored_scores(spark, tmp_path):
    stable_week = make_cohort(400, LIVE_FROM, 7, 2000)
    shifted_week = make_cohort(400, date(2024, 1, 8), 7, 3000, 9)
    stays = make_raw_table(spark, "admissions", HISTORY + stable_week + shifted_week)
    report = sorted(
        collect_tuples(monitoring.monitor_scores(stays, LIVE_FROM, str(tmp_path)))
    )
    scores = dict(
        collect_tuples(
            StoredTable(spark, f"{tmp_path}/scores").read(), "admission_id", "risk"
        )
    )
    cohorts = (HISTORY, stable_week, shifted_week)
    baseline_scores, *weekly_scores = (
        [scores[stay["admission_id"]] for stay in cohort] for cohort in cohorts
    )
    assert [row[1:] for row in report] == [
        (
            400,
            pytest.approx(np.mean(live_scores)),
            pytest.approx(brute_force_psi(baseline_scores, live_scores)),
            drifted,
        )
        for live_scores, drifted in zip(weekly_scores, (False, True))
    ]


def test_weekly_rerun_reuses_stored_baseline_and_overwrites_target_week(
    spark, tmp_path
):
    initial_df = make_raw_table(
        spark, "admissions", HISTORY + make_cohort(200, LIVE_FROM, 14, 2000)
    )
    monitoring.monitor_features(initial_df, LIVE_FROM, str(tmp_path))
    rerun_df = make_raw_table(spark, "admissions", make_cohort(60, LIVE_FROM, 14, 3000))
    report = monitoring.monitor_features(
        rerun_df, LIVE_FROM, str(tmp_path), week=date(2024, 1, 10)
    )
    counts = bag(report, "week_start", "live_count", "baseline_count")
    assert counts == {(LIVE_FROM, 100, 1500): 4, (date(2024, 1, 8), 30, 1500): 4}


def retrain(spark, output_dir, extra_drugs):
    monitored_week = make_cohort(500, LIVE_FROM, 7, 2000, extra_drugs)
    current_week = make_cohort(5, date(2024, 1, 8), 2, 3000)
    stays = make_raw_table(spark, "admissions", HISTORY + monitored_week + current_week)
    scored_df = monitoring.retrain_on_drift(stays, LIVE_FROM, str(output_dir))
    return bag(scored_df, F.col("max_psi") > 0.2, "model_version", "training_rows")


def test_model_is_not_retrained_without_drift(spark, tmp_path):
    assert retrain(spark, tmp_path, extra_drugs=0) == {(False, 1, 1500): 5}


def test_retraining_on_drift_is_idempotent_after_interruption(
    spark, tmp_path, stop_before_publishing
):
    registry = monitoring.ModelRegistry(spark, str(tmp_path))
    stop_before_publishing("decisions")
    with pytest.raises(InterruptedError):
        retrain(spark, tmp_path, extra_drugs=5)
    assert registry.version_in_force == 1
    for _ in range(2):
        assert retrain(spark, tmp_path, extra_drugs=5) == {(True, 2, 2000): 5}
    assert collect_tuples(registry.decisions(), "drifted_features") == [
        (["medication_count"],)
    ]
    assert registry.version_in_force == 2
