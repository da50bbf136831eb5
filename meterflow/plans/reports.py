"""Fleet reports over the latest readings: summaries, trends, series and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import metrics, refine
from meterflow.plans.common import report_as_of
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import EXACT_KWH_SUM, LATEST_READINGS_SQL, UTC_DATE
from meterflow.session import configure
from meterflow.sources.tables import readings, registry

# Report date used by the expected-result statements: midnight after the latest slot.
AS_OF_SQL = "(SELECT date_trunc('day', max(interval_start_ts) AT TIME ZONE 'UTC') + INTERVAL 1 DAY FROM meter_readings)"
# The slot as a UTC wall-clock timestamp, comparable with AS_OF_SQL.
TS = "(interval_start_ts AT TIME ZONE 'UTC')"


def consumption_summary(spark: SparkSession, tables: str, as_of=None, days: int = 7) -> DataFrame:
    """Meters, energy, readings and latest slot over the last ``days`` before ``as_of``."""
    latest = latest_readings(spark, tables)
    return metrics.consumption_summary(latest, report_as_of(spark, tables, as_of), days)


CONSUMPTION_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT count(DISTINCT mpan_id) AS total_mpans, {EXACT_KWH_SUM} AS total_kwh, count(*) AS total_readings,
       max(interval_start_ts) AS latest_reading_ts
FROM latest WHERE {TS} >= {AS_OF_SQL} - INTERVAL 7 DAY
"""


def distinct_meters(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Exact distinct meters over the raw deliveries: last 7 days and all time."""
    configure(spark)
    return metrics.distinct_meters(readings(spark, tables), report_as_of(spark, tables, as_of), (7, None))


DISTINCT_METERS_SQL = f"""
SELECT 7::INT AS days, count(DISTINCT mpan_id) AS meters FROM meter_readings
WHERE {TS} >= {AS_OF_SQL} - INTERVAL 7 DAY
UNION ALL
SELECT NULL::INT, count(DISTINCT mpan_id) FROM meter_readings
"""


def total_kwh(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Fleet energy over the last day and the last week."""
    latest = latest_readings(spark, tables)
    return metrics.total_kwh(latest, report_as_of(spark, tables, as_of), (1, 7))


TOTAL_KWH_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT d.days::INT AS days,
       (SELECT {EXACT_KWH_SUM} FROM latest WHERE {TS} >= {AS_OF_SQL} - d.days * INTERVAL 1 DAY) AS total_kwh
FROM (VALUES (1), (7)) d(days)
"""


def daily_trend(spark: SparkSession, tables: str, as_of=None, days: int = 14) -> DataFrame:
    """Fleet energy, readings and meters per UTC date over the ``days`` before ``as_of``."""
    latest = latest_readings(spark, tables)
    return metrics.daily_trend(latest, report_as_of(spark, tables, as_of), days)


DAILY_TREND_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT {UTC_DATE} AS day, {EXACT_KWH_SUM} AS total_kwh, count(*) AS readings, count(DISTINCT mpan_id) AS meters
FROM latest WHERE {TS} >= {AS_OF_SQL} - INTERVAL 14 DAY AND {TS} < {AS_OF_SQL}
GROUP BY ALL
"""


def kpi_change(spark: SparkSession, tables: str, as_of=None, days: int = 7) -> DataFrame:
    """Percent change of meters, energy and readings: last week against the week before."""
    latest = latest_readings(spark, tables)
    return metrics.kpi_change(latest, report_as_of(spark, tables, as_of), days)


KPI_CHANGE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
p AS (SELECT *, CASE WHEN {TS} >= {AS_OF_SQL} - INTERVAL 7 DAY THEN 'c' ELSE 'p' END AS period
      FROM latest WHERE {TS} >= {AS_OF_SQL} - INTERVAL 14 DAY AND {TS} < {AS_OF_SQL}),
m AS (
  SELECT 'meters' AS measure, count(DISTINCT mpan_id) FILTER (WHERE period = 'c')::DOUBLE AS current,
         count(DISTINCT mpan_id) FILTER (WHERE period = 'p')::DOUBLE AS previous, 1 AS o FROM p
  UNION ALL
  SELECT 'kwh',
         CASE WHEN bool_or(isnan(kwh)) FILTER (WHERE period = 'c') THEN 'NaN'::DOUBLE
              ELSE sum(CASE WHEN NOT isnan(kwh) THEN kwh::DECIMAL(18,4) END) FILTER (WHERE period = 'c')::DOUBLE END,
         CASE WHEN bool_or(isnan(kwh)) FILTER (WHERE period = 'p') THEN 'NaN'::DOUBLE
              ELSE sum(CASE WHEN NOT isnan(kwh) THEN kwh::DECIMAL(18,4) END) FILTER (WHERE period = 'p')::DOUBLE END,
         2 FROM p
  UNION ALL
  SELECT 'readings', count(*) FILTER (WHERE period = 'c')::DOUBLE, count(*) FILTER (WHERE period = 'p')::DOUBLE, 3
  FROM p)
SELECT measure, current, previous,
       CASE WHEN previous <> 0 THEN (current - previous) / previous * 100 END AS change_pct
FROM m
"""


def half_hourly_series(spark: SparkSession, tables: str, as_of=None, hours: int = 24) -> DataFrame:
    """Fleet total and mean per slot over the 24 hours ending at ``as_of`` (49 points)."""
    latest = latest_readings(spark, tables)
    return metrics.half_hourly_series(latest, report_as_of(spark, tables, as_of), hours)


HALF_HOURLY_SERIES_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
slots AS (SELECT ({AS_OF_SQL} - INTERVAL 24 HOUR + i * INTERVAL 30 MINUTE) AS slot_ts FROM range(49) t(i)),
agg AS (SELECT {TS} AS ts, {EXACT_KWH_SUM} AS total_kwh, count(kwh) AS n, count(*) AS readings
        FROM latest GROUP BY ALL)
SELECT s.slot_ts AT TIME ZONE 'UTC' AS slot_ts, a.total_kwh,
       CASE WHEN a.n > 0 THEN a.total_kwh / a.n END AS mean_kwh, coalesce(a.readings, 0) AS readings
FROM slots s LEFT JOIN agg a ON a.ts = s.slot_ts
"""


def sparklines(spark: SparkSession, tables: str, n: int = 12) -> DataFrame:
    """Sparkline arrays over the fleet daily trend."""
    return metrics.sparklines(metrics.daily_fleet_series(latest_readings(spark, tables)), n)


SPARKLINES_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
d AS (SELECT {UTC_DATE} AS day, {EXACT_KWH_SUM} AS v FROM latest WHERE interval_start_ts IS NOT NULL GROUP BY 1),
p AS (SELECT v, row_number() OVER (ORDER BY day) - 1 AS pos, count(*) OVER () AS n FROM d),
e AS (SELECT v, pos, row_number() OVER (ORDER BY pos DESC) AS back FROM p WHERE pos % 2 = 0),
o AS (SELECT v, pos, row_number() OVER (ORDER BY pos DESC) AS back FROM p WHERE pos % 2 = 1)
SELECT coalesce((SELECT list(v ORDER BY pos) FROM p WHERE pos >= n - 12), []::DOUBLE[]) AS last_n,
       coalesce((SELECT list(v ORDER BY pos) FROM e WHERE back <= 12), []::DOUBLE[]) AS even_n,
       coalesce((SELECT list(v ORDER BY pos) FROM o WHERE back <= 12), []::DOUBLE[]) AS odd_n,
       (SELECT v FROM p ORDER BY pos DESC LIMIT 1) AS latest
"""


def market_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Energy by region and day with region subtotals and a grand total, no meter ids."""
    daily = refine.daily_consumption(latest_readings(spark, tables))
    return metrics.market_aggregates(daily, registry(spark, tables))


MARKET_AGGREGATES_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
j AS (SELECT l.*, r.region FROM latest l JOIN meter_registry r ON l.mpan_id = r.mpan_id)
SELECT (CASE grouping(region, {UTC_DATE}) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       region, {UTC_DATE} AS day, {EXACT_KWH_SUM} AS total_kwh, count(DISTINCT mpan_id) AS meters
FROM j GROUP BY ROLLUP (region, {UTC_DATE})
"""


def research_aggregates(spark: SparkSession, tables: str, min_meters: int = 5) -> DataFrame:
    """Region-week aggregates for research, suppressing small groups."""
    return metrics.research_aggregates(latest_readings(spark, tables), registry(spark, tables), min_meters)


RESEARCH_AGGREGATES_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT r.region, CAST(date_trunc('week', {TS}) AS DATE) AS week_start, count(DISTINCT l.mpan_id) AS meters,
       count(*) AS readings, {EXACT_KWH_SUM} AS total_kwh,
       CASE WHEN count(kwh) > 0 THEN ({EXACT_KWH_SUM}) / count(kwh) END AS mean_kwh
FROM latest l JOIN meter_registry r ON l.mpan_id = r.mpan_id
WHERE l.interval_start_ts IS NOT NULL AND r.region IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT l.mpan_id) >= 5
"""


def approx_daily_meters(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct reporting meters per day over the raw deliveries (HyperLogLog++)."""
    configure(spark)
    return metrics.approx_daily_meters(readings(spark, tables))


def approx_consumption_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, p90 and p99 of meter-day energy per region (quantile sketch)."""
    daily = refine.daily_consumption(latest_readings(spark, tables))
    return metrics.approx_consumption_quantiles(daily, registry(spark, tables))
