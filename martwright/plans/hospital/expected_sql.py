"""Independent DuckDB reference SQL for the hospital queries with exact results. Assumes a UTC session."""

READINGS_IN_RANGE = """
SELECT DISTINCT reading_id, admission_id, metric, reading, measured_at FROM icu_vitals
WHERE admission_id IS NOT NULL AND metric IS NOT NULL
  AND measured_at >= TIMESTAMPTZ '2024-10-07 06:00:00+00'
  AND measured_at < TIMESTAMPTZ '2024-10-14 06:00:00+00'"""


def hourly_statistics_sql(condition: str) -> str:
    """Build SQL for hourly statistics over the valid readings that satisfy ``condition``."""
    return f"""
SELECT admission_id, metric, to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS bucket_start,
       count(*) AS reading_count, min(reading) AS min_reading, max(reading) AS max_reading,
       avg(reading) AS mean_reading
FROM (SELECT DISTINCT * FROM icu_vitals)
WHERE admission_id IS NOT NULL AND metric IS NOT NULL AND measured_at IS NOT NULL
  AND isfinite(reading) AND {condition}
GROUP BY ALL"""


HOURLY_VITALS = hourly_statistics_sql("true")

_COMPLETED_STAYS = """(SELECT *, (discharged_at AT TIME ZONE 'UTC')::DATE AS discharge_date,
    (epoch_us(discharged_at) - epoch_us(admitted_at)) / 3.6e9 AS hours
    FROM admissions WHERE discharged_at >= admitted_at)"""

DAILY_SUMMARY = f"""
SELECT discharge_date, ward, diagnosis_group, count(*) AS discharges,
       count(DISTINCT patient_id) AS patients, sum(total_cost) AS total_cost,
       sum(hours) AS stay_hours
FROM {_COMPLETED_STAYS} GROUP BY ALL"""

MONTHLY_WARD_REPORT = f"""
SELECT year(discharge_date)::SMALLINT AS year, month(discharge_date)::SMALLINT AS month_number,
       ward, count(*) AS discharges, count(DISTINCT patient_id) AS patients,
       sum(total_cost) AS total_cost, avg(hours / 24) AS avg_stay_days,
       avg(readmitted_30d::INT) AS readmission_rate
FROM {_COMPLETED_STAYS} GROUP BY ALL"""

WEEKLY_FEATURE_DRIFT = """
WITH observed AS (
    SELECT * FROM (
        UNPIVOT (SELECT admitted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS past,
                        date_trunc('week', admitted_at AT TIME ZONE 'UTC')::DATE AS week_start,
                        age::DOUBLE AS age, prior_admissions::DOUBLE AS prior_admissions,
                        medication_count::DOUBLE AS medication_count, creatinine FROM admissions)
        ON age, prior_admissions, medication_count, creatinine INTO NAME feature VALUE x)
    WHERE isfinite(x)
), edges AS (
    SELECT feature, list(DISTINCT x) AS cuts
    FROM (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
                 count(*) OVER (PARTITION BY feature) AS n FROM observed WHERE past),
         range(1, 10) r(k)
    WHERE place = (k * n + 9) // 10 GROUP BY feature
), binned AS (
    SELECT feature, if(past, NULL, week_start) AS week_start, count(*) AS n, len(cuts) + 1 AS bins,
           list(len(list_filter(cuts, lambda cut: cut < x))) AS placed
    FROM observed JOIN edges USING (feature) GROUP BY 1, 2, 4
), shares AS (
    SELECT feature, week_start, n, bin,
           greatest(len(list_filter(placed, lambda p: p = bin)) / n, 0.000001) AS share
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned))
SELECT a.week_start, feature, a.n AS live_count, e.n AS baseline_count,
       sum((a.share - e.share) * ln(a.share / e.share)) AS psi, psi > 0.2 AS drifted
FROM shares a JOIN shares e USING (feature, bin)
WHERE a.week_start IS NOT NULL AND e.week_start IS NULL GROUP BY 1, 2, 3, 4"""
