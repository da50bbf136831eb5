"""Settlement jobs: why accuracy falls, what corrections change, and where settled energy came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import settlement
from meterflow.plans.patterns import READING_GAPS_SQL, SETTLED_SQL, SETTLEMENT_ACCURACY_SQL, STUCK_METERS_SQL
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL, UTC_DATE
from meterflow.session import configure
from meterflow.sources.tables import readings, registry

# When the earlier of the two compared settlement runs was made, unless the caller names another time.
EARLIER_RUN = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)


def accuracy_breach_causes(spark: SparkSession, tables: str, target: float = 0.99) -> DataFrame:
    """Each supplier-day under target with every meter that lowered it and the signs of a cause."""
    return settlement.accuracy_breach_causes(latest_readings(spark, tables), registry(spark, tables), target)


ACCURACY_BREACH_CAUSES_SQL = f"""
WITH breach AS (SELECT * FROM ({SETTLEMENT_ACCURACY_SQL}) WHERE accuracy < 0.99),
meter AS (SELECT supplier, day, mpan_id, count(*) AS estimated_slots, sum(kwh)::DOUBLE AS estimated_kwh
          FROM ({SETTLED_SQL}) WHERE NOT actual GROUP BY 1, 2, 3),
late AS (SELECT mpan_id, {UTC_DATE} AS day, count(*) AS n FROM ({LATEST_READINGS_SQL})
         WHERE ingested_at > interval_start_ts + INTERVAL 48 HOUR GROUP BY 1, 2),
missing AS (SELECT mpan_id, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
            FROM (SELECT mpan_id, unnest(generate_series(gap_start, gap_end, INTERVAL 30 MINUTE)) AS t
                  FROM ({READING_GAPS_SQL})) GROUP BY 1, 2),
stuck AS (SELECT mpan_id, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
          FROM (SELECT mpan_id, unnest(generate_series(run_start, run_end, INTERVAL 30 MINUTE)) AS t
                FROM ({STUCK_METERS_SQL})) GROUP BY 1, 2)
SELECT m.supplier, m.day, m.mpan_id, m.estimated_slots, m.estimated_kwh, m.estimated_kwh / b.total_kwh AS accuracy_loss,
       coalesce(g.n, 0) AS missing_slots, coalesce(l.n, 0) AS late_slots, coalesce(s.n, 0) AS stuck_slots
FROM meter m JOIN breach b ON m.supplier IS NOT DISTINCT FROM b.supplier AND m.day = b.day
LEFT JOIN missing g ON g.mpan_id = m.mpan_id AND g.day = m.day
LEFT JOIN late l ON l.mpan_id = m.mpan_id AND l.day = m.day
LEFT JOIN stuck s ON s.mpan_id = m.mpan_id AND s.day = m.day
"""


def settlement_corrections(spark: SparkSession, tables: str, run_at: dt.datetime = EARLIER_RUN) -> DataFrame:
    """What deliveries since ``run_at`` changed in each supplier-day's energy and accuracy."""
    configure(spark)
    return settlement.settlement_corrections(readings(spark, tables), registry(spark, tables), F.lit(run_at))


SETTLEMENT_CORRECTIONS_SQL = f"""
WITH runs AS (
  SELECT 'after' AS run, l.* FROM ({LATEST_READINGS_SQL}) l
  UNION ALL
  SELECT 'before', b.* FROM (
    WITH known AS (SELECT * FROM meter_readings
                   WHERE ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2024-01-20 00:00:00+00')
    {LATEST_READINGS_SQL.replace('meter_readings', 'known')}) b),
usable AS (SELECT mpan_id, interval_start_ts, {UTC_DATE} AS day, max(kwh) FILTER (WHERE run = 'before') AS b,
                  max(kwh) FILTER (WHERE run = 'after') AS a,
                  coalesce(bool_or(is_actual) FILTER (WHERE run = 'before'), false) AS b_actual,
                  coalesce(bool_or(is_actual) FILTER (WHERE run = 'after'), false) AS a_actual
           FROM runs WHERE interval_start_ts IS NOT NULL AND kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY 1, 2, 3),
s AS (SELECT supplier, day, count(*) FILTER (WHERE b IS NULL) AS added, count(*) FILTER (WHERE a IS NULL) AS removed,
             count(*) FILTER (WHERE a <> b) AS changed, coalesce(sum(b::DECIMAL(18,4)), 0) AS kb,
             coalesce(sum(a::DECIMAL(18,4)), 0) AS ka, coalesce(sum(b::DECIMAL(18,4)) FILTER (WHERE b_actual), 0) AS kba,
             coalesce(sum(a::DECIMAL(18,4)) FILTER (WHERE a_actual), 0) AS kaa
      FROM usable u JOIN meter_registry r ON u.mpan_id = r.mpan_id GROUP BY 1, 2)
SELECT supplier, day, added, removed, changed, kb::DOUBLE AS kwh_before, ka::DOUBLE AS kwh_after,
       (ka - kb)::DOUBLE AS kwh_diff, CASE WHEN kb <> 0 THEN kba::DOUBLE / kb::DOUBLE END AS accuracy_before,
       CASE WHEN ka <> 0 THEN kaa::DOUBLE / ka::DOUBLE END AS accuracy_after
FROM s
"""


def settlement_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each supplier-day's energy and accuracy as known at the end of every delivery date."""
    configure(spark)
    return settlement.settlement_history(readings(spark, tables), registry(spark, tables))


SETTLEMENT_HISTORY_SQL = f"""
WITH j AS (SELECT m.*, r.supplier, r.household_id AS owner, {UTC_DATE} AS day,
                  CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrived
           FROM meter_readings m JOIN meter_registry r ON m.mpan_id = r.mpan_id WHERE interval_start_ts IS NOT NULL),
d AS (SELECT DISTINCT supplier, day, arrived AS delivered_on FROM j WHERE arrived IS NOT NULL),
w AS (SELECT d.*, CASE WHEN kwh IS NULL OR isnan(kwh) THEN 0 ELSE kwh END::DECIMAL(18,4) AS kwh, is_actual
      FROM d JOIN j ON d.supplier IS NOT DISTINCT FROM j.supplier AND d.day = j.day
        AND (arrived IS NULL OR arrived <= delivered_on)
      QUALIFY row_number() OVER (PARTITION BY d.supplier, d.day, delivered_on, owner, mpan_id, interval_start_ts
        ORDER BY ingested_at DESC NULLS LAST, j.kwh DESC NULLS LAST, source_file DESC NULLS LAST,
                 household_id DESC NULLS LAST, is_actual DESC NULLS LAST) = 1),
s AS (SELECT supplier, day, delivered_on, sum(kwh) AS total, coalesce(sum(kwh) FILTER (WHERE is_actual), 0) AS actual
      FROM w GROUP BY 1, 2, 3)
SELECT supplier, day, delivered_on, total::DOUBLE AS total_kwh,
       (total - coalesce(lag(total) OVER (PARTITION BY supplier, day ORDER BY delivered_on), 0))::DOUBLE AS kwh_change,
       CASE WHEN total <> 0 THEN actual::DOUBLE / total::DOUBLE END AS accuracy
FROM s
"""


def settlement_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """The delivery files behind each settled supplier-day total."""
    latest = latest_readings(spark, tables)
    return settlement.settlement_lineage(readings(spark, tables), latest, registry(spark, tables))


SETTLEMENT_LINEAGE_SQL = f"""
WITH a AS (SELECT supplier, {UTC_DATE} AS day, source_file, count(*) AS delivered
           FROM meter_readings m JOIN meter_registry r ON m.mpan_id = r.mpan_id
           WHERE interval_start_ts IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT supplier, {UTC_DATE} AS day, source_file, count(*) AS settled, sum(kwh::DECIMAL(18,4))::DOUBLE AS settled_kwh
      FROM ({LATEST_READINGS_SQL}) l JOIN meter_registry r ON l.mpan_id = r.mpan_id
      WHERE interval_start_ts IS NOT NULL AND kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY 1, 2, 3)
SELECT a.supplier, a.day, a.source_file, delivered, coalesce(settled, 0) AS settled, coalesce(settled_kwh, 0)
         AS settled_kwh
FROM a LEFT JOIN s ON a.supplier IS NOT DISTINCT FROM s.supplier AND a.day = s.day
  AND a.source_file IS NOT DISTINCT FROM s.source_file
"""
