"""Fleet jobs: the clean reading table, gap-free series, load profiles and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import fleet
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL, UTC_DATE
from meterflow.session import configure, work_dir
from meterflow.sources.store import write_table
from meterflow.sources.tables import READING_COLUMNS, readings, registry


def clean_readings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the clean table and, beside it, a quarantine of the invalid deliveries; return the clean table."""
    configure(spark)
    folder = out or work_dir(spark, "clean")
    valid, invalid = fleet.split_readings(readings(spark, tables))
    write_table(invalid, f"{folder}/quarantine")
    write_table(fleet.clean_readings(valid), f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings").select(*READING_COLUMNS)


CLEAN_READINGS_SQL = f"""
WITH trimmed AS (SELECT * REPLACE (nullif(trim(mpan_id, ' '), '') AS mpan_id) FROM meter_readings),
meter_readings AS (SELECT * FROM trimmed
  WHERE mpan_id IS NOT NULL AND kwh >= 0 AND NOT isnan(kwh) AND epoch_us(interval_start_ts) % 1800000000 = 0
    AND {UTC_DATE} <> DATE '1970-01-01')
{LATEST_READINGS_SQL}
"""


def complete_half_hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every slot of each meter between its first and last clean reading, missing ones estimated and marked."""
    return fleet.complete_series(clean_readings(spark, tables))


COMPLETE_HALF_HOURLY_SERIES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
spans AS (SELECT mpan_id, min(interval_start_ts) AS t0, max(interval_start_ts) AS t1, avg(kwh) AS mean
          FROM clean GROUP BY 1),
slots AS (SELECT mpan_id, mean, unnest(generate_series(t0, t1, INTERVAL 30 MINUTE)) AS interval_start_ts FROM spans),
usual AS (SELECT mpan_id, epoch_us(interval_start_ts) % 86400000000 AS slot, avg(kwh) AS mean FROM clean GROUP BY 1, 2)
SELECT s.mpan_id, s.interval_start_ts, CASE WHEN c.mpan_id IS NOT NULL THEN c.kwh ELSE coalesce(u.mean, s.mean) END
         AS kwh,
       CASE WHEN c.mpan_id IS NOT NULL THEN c.is_actual ELSE false END AS is_actual, c.mpan_id IS NULL AS filled
FROM slots s LEFT JOIN clean c USING (mpan_id, interval_start_ts)
LEFT JOIN usual u ON u.mpan_id = s.mpan_id AND u.slot = epoch_us(s.interval_start_ts) % 86400000000
"""


def cluster_load_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The normal daily load profile of each feeder cluster."""
    return fleet.cluster_load_profile(latest_readings(spark, tables), registry(spark, tables))


CLUSTER_LOAD_PROFILE_SQL = f"""
WITH loads AS (SELECT r.cluster, l.interval_start_ts, sum(l.kwh::DECIMAL(18,4)) AS load, count(*) AS n
               FROM ({LATEST_READINGS_SQL}) l JOIN meter_registry r ON l.mpan_id = r.mpan_id
               WHERE r.cluster IS NOT NULL AND l.kwh IS NOT NULL AND NOT isnan(l.kwh)
                 AND epoch_us(l.interval_start_ts) % 1800000000 = 0 AND {UTC_DATE} <> DATE '1970-01-01'
               GROUP BY 1, 2)
SELECT cluster, (epoch_us(interval_start_ts) % 86400000000 // 1800000000)::INT AS slot_of_day, count(*) AS days,
       sum(load)::DOUBLE / count(*) AS mean_kwh, max(load)::DOUBLE AS peak_kwh,
       sum(load)::DOUBLE / sum(n) AS mean_meter_kwh
FROM loads GROUP BY 1, 2
"""


def meter_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Fleet size per day and the meters that start or stop reporting."""
    configure(spark)
    return fleet.meter_churn(readings(spark, tables), registry(spark, tables))


METER_CHURN_SQL = f"""
WITH r AS (SELECT nullif(trim(mpan_id, ' '), '') AS mpan_id, interval_start_ts, {UTC_DATE} AS day FROM meter_readings),
u AS (SELECT * FROM r WHERE mpan_id IS NOT NULL AND day <> DATE '1970-01-01'),
m AS (SELECT mpan_id, min(day) AS d0, max(day) AS d1,
             EXISTS (SELECT 1 FROM meter_registry g WHERE g.mpan_id = u.mpan_id
                     AND g.registered_at <= min(u.interval_start_ts)) AS known
      FROM u GROUP BY mpan_id),
d AS (SELECT DISTINCT day, day = max(day) OVER () AS is_last FROM u)
SELECT day, (SELECT count(*) FROM m WHERE d0 <= day AND d1 >= day) AS fleet,
       (SELECT count(*) FROM m WHERE d0 = day) AS started,
       CASE WHEN is_last THEN 0 ELSE (SELECT count(*) FROM m WHERE d1 = day) END AS stopped,
       (SELECT count(*) FROM m WHERE d0 = day AND known) AS started_registered,
       (SELECT count(*) FROM m WHERE d0 = day AND NOT known) AS started_unregistered,
       (SELECT count(*) FROM meter_registry
        WHERE CAST(registered_at AT TIME ZONE 'UTC' AS DATE) <= day) AS registered
FROM d
"""


def registry_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Meters left out of settlement, or credited wrongly, because readings and registry disagree."""
    return fleet.registry_reconciliation(latest_readings(spark, tables), registry(spark, tables))


REGISTRY_RECONCILIATION_SQL = f"""
WITH l AS (SELECT trim(mpan_id, ' ') AS m, mpan_id, household_id, kwh FROM ({LATEST_READINGS_SQL}) WHERE trim(mpan_id, ' ') <> ''),
j AS (SELECT l.*, r.mpan_id AS id, r.household_id AS household, coalesce(trim(r.supplier, ' '), '') = '' AS unsupplied
      FROM l LEFT JOIN meter_registry r ON l.m = r.mpan_id),
i AS (SELECT *, 'unregistered' AS issue FROM j WHERE id IS NULL
      UNION ALL SELECT *, 'padded_id' FROM j WHERE id IS NOT NULL AND m <> mpan_id
      UNION ALL SELECT *, 'other_household' FROM j WHERE household_id <> household
      UNION ALL SELECT *, 'no_supplier' FROM j WHERE id IS NOT NULL AND unsupplied)
SELECT m AS mpan_id, issue, count(*) AS readings,
       coalesce(sum(kwh::DECIMAL(18,4)) FILTER (NOT isnan(kwh)), 0)::DOUBLE AS kwh FROM i GROUP BY 1, 2
UNION ALL SELECT mpan_id, 'silent', 0, 0 FROM meter_registry WHERE mpan_id NOT IN (SELECT m FROM l)
"""


def settlement_run(spark: SparkSession, tables: str) -> DataFrame:
    """Each supplier's energy in every half hour, missing slots covered by estimates."""
    return fleet.settlement_run(complete_half_hourly_series(spark, tables), registry(spark, tables))


SETTLEMENT_RUN_SQL = f"""
SELECT *, CASE WHEN total_kwh <> 0 THEN actual_kwh / total_kwh END AS accuracy FROM (
  SELECT *, actual_kwh + estimated_kwh + filled_kwh AS total_kwh FROM (
    SELECT supplier, interval_start_ts, count(*) AS meters,
           sum(CASE WHEN NOT filled AND is_actual THEN kwh::DECIMAL(18,4) ELSE 0 END)::DOUBLE AS actual_kwh,
           sum(CASE WHEN NOT filled AND is_actual IS NOT TRUE THEN kwh::DECIMAL(18,4) ELSE 0 END)::DOUBLE AS estimated_kwh,
           sum(CASE WHEN filled THEN kwh ELSE 0 END) AS filled_kwh
    FROM ({COMPLETE_HALF_HOURLY_SERIES_SQL}) s LEFT JOIN meter_registry r ON s.mpan_id = r.mpan_id GROUP BY 1, 2))
"""
