"""Pattern detector and settlement jobs over the latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import detectors, settlement
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL
from meterflow.session import configure
from meterflow.sources.tables import read_table, readings, registry

# Latest readings the detectors use: a meter id and a slot on the half-hour grid.
GRID_SQL = f"""
SELECT * FROM ({LATEST_READINGS_SQL}) WHERE mpan_id IS NOT NULL AND interval_start_ts IS NOT NULL
  AND epoch_us(interval_start_ts) % 1800000000 = 0
"""


def stuck_meters(spark: SparkSession, tables: str, min_slots: int = 6) -> DataFrame:
    """Runs of identical kWh in consecutive slots of one meter."""
    return detectors.stuck_meters(latest_readings(spark, tables), min_slots)


STUCK_METERS_SQL = f"""
WITH g AS ({GRID_SQL}),
s AS (SELECT *, CASE WHEN kwh IS NOT NULL AND NOT isnan(kwh)
                      AND lag(kwh) OVER w = kwh
                      AND epoch_us(interval_start_ts) - epoch_us(lag(interval_start_ts) OVER w) = 1800000000
                     THEN 0 ELSE 1 END AS st
      FROM g WINDOW w AS (PARTITION BY mpan_id ORDER BY interval_start_ts)),
r AS (SELECT *, sum(st) OVER (PARTITION BY mpan_id ORDER BY interval_start_ts) AS run FROM s)
SELECT mpan_id, min(interval_start_ts) AS run_start, max(interval_start_ts) AS run_end, count(*)::INT AS slots,
       any_value(kwh) AS kwh
FROM r WHERE kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY mpan_id, run HAVING count(*) >= 6
"""

DAY_MEANS_SQL = f"""
SELECT mpan_id, CAST(interval_start_ts AT TIME ZONE 'UTC' AS DATE) AS day, avg(kwh) AS day_mean
FROM ({GRID_SQL}) WHERE kwh IS NOT NULL AND NOT isnan(kwh) GROUP BY 1, 2
"""


def sudden_drops(spark: SparkSession, tables: str) -> DataFrame:
    """Meter-days far below the meter's prior-week mean."""
    return detectors.sudden_drops(latest_readings(spark, tables))


SUDDEN_DROPS_SQL = f"""
WITH d AS ({DAY_MEANS_SQL}),
b AS (SELECT d.mpan_id, d.day, d.day_mean, avg(p.day_mean) AS baseline_mean, count(p.day_mean)::INT AS prior_days
      FROM d JOIN d p ON p.mpan_id = d.mpan_id AND p.day BETWEEN d.day - 7 AND d.day - 1
      GROUP BY 1, 2, 3)
SELECT * FROM b WHERE prior_days >= 3 AND baseline_mean > 0 AND day_mean < 0.3 * baseline_mean
"""


def cluster_events(spark: SparkSession, tables: str) -> DataFrame:
    """Slots where many meters of one feeder cluster spike or drop together."""
    return detectors.cluster_events(latest_readings(spark, tables), registry(spark, tables))


CLUSTER_EVENTS_SQL = f"""
WITH g AS (SELECT * FROM ({GRID_SQL}) WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
m AS (SELECT mpan_id, median(kwh) AS med FROM g GROUP BY 1),
j AS (SELECT r.cluster, g.interval_start_ts AS slot_ts, g.kwh > 2 * m.med AS hi,
             m.med > 0 AND g.kwh < m.med / 2 AS lo
      FROM g JOIN m USING (mpan_id) JOIN meter_registry r ON r.mpan_id = g.mpan_id WHERE r.cluster IS NOT NULL),
c AS (SELECT cluster, slot_ts, count(*) AS reporting, count(*) FILTER (WHERE hi) AS high,
             count(*) FILTER (WHERE lo) AS low FROM j GROUP BY 1, 2)
SELECT cluster, slot_ts, 'spike' AS direction, reporting, high AS affected FROM c
WHERE high >= 3 AND high >= 0.5 * reporting
UNION ALL
SELECT cluster, slot_ts, 'drop', reporting, low FROM c WHERE low >= 3 AND low >= 0.5 * reporting
"""


def meter_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Meters whose daily mean trends steadily relative to their own mean."""
    return detectors.meter_drift(latest_readings(spark, tables))


METER_DRIFT_SQL = f"""
WITH d AS (SELECT *, (day - DATE '1970-01-01')::DOUBLE AS x FROM ({DAY_MEANS_SQL})),
f AS (SELECT mpan_id, count(*)::INT AS days, regr_slope(day_mean, x) AS slope, regr_r2(day_mean, x) AS r2,
             avg(day_mean) AS mean FROM d GROUP BY 1)
SELECT mpan_id, days, slope / mean AS rel_slope, r2 FROM f
WHERE days >= 7 AND mean > 0 AND abs(slope / mean) >= 0.02 AND r2 >= 0.9
"""


def profile_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Readings far from the meter's usual value for that time of day."""
    return detectors.profile_outliers(latest_readings(spark, tables))


PROFILE_OUTLIERS_SQL = f"""
WITH g AS (SELECT *, (hour(interval_start_ts AT TIME ZONE 'UTC') * 2
                      + minute(interval_start_ts AT TIME ZONE 'UTC') // 30) AS slot
           FROM ({GRID_SQL}) WHERE kwh IS NOT NULL AND NOT isnan(kwh)),
s AS (SELECT *, avg(kwh) OVER (PARTITION BY mpan_id, slot) AS slot_mean,
             stddev_pop(kwh) OVER (PARTITION BY mpan_id, slot) AS slot_std FROM g),
o AS (SELECT * FROM s WHERE slot_std > 0 AND abs(kwh - slot_mean) > 3 * slot_std)
SELECT mpan_id, interval_start_ts, kwh, slot_mean, slot_std, count(*) OVER (PARTITION BY mpan_id) AS meter_outliers,
       count(*) OVER (PARTITION BY mpan_id) >= 3 AS repeat
FROM o
"""


def reading_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Missing half-hour ranges between a meter's consecutive readings."""
    configure(spark)
    return detectors.reading_gaps(readings(spark, tables))


READING_GAPS_SQL = f"""
WITH n AS (SELECT mpan_id, interval_start_ts AS t,
                  lead(interval_start_ts) OVER (PARTITION BY mpan_id ORDER BY interval_start_ts) AS nx
           FROM ({GRID_SQL}))
SELECT mpan_id, t + INTERVAL 30 MINUTE AS gap_start, nx - INTERVAL 30 MINUTE AS gap_end,
       ((epoch_us(nx) - epoch_us(t)) // 1800000000 - 1)::BIGINT AS missing_slots
FROM n WHERE epoch_us(nx) - epoch_us(t) > 1800000000
"""


def meter_pattern_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Typed alerts from every pattern detector."""
    return detectors.meter_pattern_alerts(latest_readings(spark, tables), registry(spark, tables),
                                          read_table(spark, tables, "anomaly_taxonomy"))


def meter_fault_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per registered meter, finding counts from each detector."""
    return detectors.meter_fault_summary(latest_readings(spark, tables), registry(spark, tables))


def settlement_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of energy settled on actual reads per supplier and day."""
    return settlement.settlement_accuracy(latest_readings(spark, tables), registry(spark, tables))


SETTLED_SQL = f"""
SELECT l.mpan_id, r.supplier, CAST(l.interval_start_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       l.kwh::DECIMAL(18,4) AS kwh, coalesce(l.is_actual, false) AS actual
FROM ({LATEST_READINGS_SQL}) l JOIN meter_registry r ON l.mpan_id = r.mpan_id
WHERE l.interval_start_ts IS NOT NULL AND l.kwh IS NOT NULL AND NOT isnan(l.kwh)
"""

SETTLEMENT_ACCURACY_SQL = f"""
SELECT supplier, day, sum(kwh)::DOUBLE AS total_kwh, sum(CASE WHEN actual THEN kwh ELSE 0 END)::DOUBLE AS actual_kwh,
       CASE WHEN sum(kwh) <> 0 THEN sum(CASE WHEN actual THEN kwh ELSE 0 END)::DOUBLE / sum(kwh)::DOUBLE END
         AS accuracy
FROM ({SETTLED_SQL}) GROUP BY 1, 2
"""


def accuracy_breaches(spark: SparkSession, tables: str, target: float = 0.99, k: int = 5) -> DataFrame:
    """Supplier-days under target with the meters holding the most estimated energy."""
    return settlement.accuracy_breaches(latest_readings(spark, tables), registry(spark, tables), target, k)


ACCURACY_BREACHES_SQL = f"""
WITH a AS ({SETTLEMENT_ACCURACY_SQL}),
m AS (SELECT supplier, day, mpan_id, sum(CASE WHEN NOT actual THEN kwh ELSE 0 END)::DOUBLE AS estimated_kwh
      FROM ({SETTLED_SQL}) GROUP BY 1, 2, 3),
r AS (SELECT a.supplier, a.day, a.accuracy, m.mpan_id, m.estimated_kwh,
             row_number() OVER (PARTITION BY a.supplier, a.day ORDER BY m.estimated_kwh DESC, m.mpan_id) AS rank
      FROM a JOIN m ON a.supplier IS NOT DISTINCT FROM m.supplier AND a.day = m.day
      WHERE a.accuracy < 0.99 AND m.estimated_kwh > 0)
SELECT supplier, day, accuracy, rank::INT AS rank, mpan_id, estimated_kwh FROM r WHERE rank <= 5
"""


def supplier_estimation_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly share of each supplier's energy settled on estimated reads, and its change on the week before."""
    return settlement.supplier_estimation_trend(latest_readings(spark, tables), registry(spark, tables))


SUPPLIER_ESTIMATION_TREND_SQL = f"""
WITH w AS (SELECT supplier, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(kwh)::DOUBLE AS total_kwh,
                  sum(CASE WHEN NOT actual THEN kwh ELSE 0 END)::DOUBLE AS estimated_kwh
           FROM ({SETTLED_SQL}) GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN total_kwh <> 0 THEN estimated_kwh / total_kwh END AS estimated_share FROM w)
SELECT supplier, week_start, total_kwh, estimated_kwh, estimated_share,
       estimated_share - lag(estimated_share) OVER (PARTITION BY supplier ORDER BY week_start) AS share_change
FROM s
"""
