"""Reading-history jobs: latest readings, daily energy, horizon anchor, quality tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import activity, quality, refine
from meterflow.plans.sql import EXACT_KWH_SUM, LATEST_READINGS_SQL, UTC_DAY
from meterflow.session import configure
from meterflow.sources.tables import readings


def latest_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The latest readings: one row per meter and slot, latest delivery winning (the input of most reports)."""
    configure(spark)
    return refine.dedupe_latest(readings(spark, tables))


def dedupe_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One row per meter and slot over the whole history, latest delivery winning."""
    return latest_readings(spark, tables)


DEDUPE_READINGS_SQL = LATEST_READINGS_SQL


def daily_consumption(spark: SparkSession, tables: str) -> DataFrame:
    """Energy and reading count per meter and UTC day over the latest readings."""
    return refine.daily_consumption(latest_readings(spark, tables))


DAILY_CONSUMPTION_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT mpan_id, {UTC_DAY} AS day, {EXACT_KWH_SUM} AS total_kwh, count(*) AS readings
FROM latest GROUP BY ALL
"""


def latest_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """The latest slot present in the readings, the anchor of the silver horizon."""
    configure(spark)
    return refine.latest_event_time(readings(spark, tables))


LATEST_EVENT_TIME_SQL = "SELECT max(interval_start_ts) AS max_ts FROM meter_readings"


def reading_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the day's 48 slots received, per meter and UTC date."""
    return quality.reading_completeness(latest_readings(spark, tables))


READING_COMPLETENESS_SQL = f"""
SELECT mpan_id, CAST(interval_start_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS slots,
       count(*) / 48.0 AS completeness
FROM ({LATEST_READINGS_SQL})
WHERE mpan_id IS NOT NULL AND interval_start_ts IS NOT NULL AND epoch_us(interval_start_ts) % 1800000000 = 0
GROUP BY 1, 2
"""


def delivery_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries per collector and UTC delivery date by delay band."""
    configure(spark)
    return quality.delivery_latency(readings(spark, tables))


DELIVERY_LATENCY_SQL = """
WITH t AS (SELECT nullif(regexp_extract(source_file, '^(dc[0-9]+)/', 1), '') AS collector,
                  CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(ingested_at) - epoch_us(interval_start_ts)) / 3600000000.0 AS d
           FROM meter_readings WHERE ingested_at IS NOT NULL AND interval_start_ts IS NOT NULL)
SELECT collector, day, count(*) AS deliveries, count(*) FILTER (WHERE d < 1) AS under_1h,
       count(*) FILTER (WHERE d >= 1 AND d < 8) AS h1_to_8, count(*) FILTER (WHERE d >= 8 AND d < 48) AS h8_to_48,
       count(*) FILTER (WHERE d >= 48) AS over_48h
FROM t GROUP BY 1, 2
"""


def active_meters(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct meters that reported on each UTC date, and in the week ending with it."""
    configure(spark)
    rows = readings(spark, tables)
    return activity.active_meters(activity.daily_bitmaps(rows, activity.number_meters(rows)), days=7)


ACTIVE_METERS_SQL = """
WITH d AS (SELECT DISTINCT mpan_id, CAST(interval_start_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM meter_readings
           WHERE mpan_id IS NOT NULL AND interval_start_ts IS NOT NULL)
SELECT t.day, count(DISTINCT t.mpan_id) AS meters,
       (SELECT count(DISTINCT w.mpan_id) FROM d w WHERE w.day BETWEEN t.day - 6 AND t.day) AS recent_meters
FROM d t GROUP BY t.day
"""
