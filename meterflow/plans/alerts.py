"""Jobs over stored detections: alert feed, counters, top lists, overlays and links to cases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import anomalies as ops
from meterflow.operators import metrics
from meterflow.plans.common import REPORT_DATE
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import EXACT_KWH_SUM, LATEST_READINGS_SQL
from meterflow.session import configure, work_dir
from meterflow.sources.store import replace_table
from meterflow.sources.tables import anomalies, cases, read_table

AS_OF_SQL = f"TIMESTAMP '{REPORT_DATE:%Y-%m-%d}'"
# Token of a stored meter id unless already masked (DuckDB's || keeps NULL).
MASKED_SQL = "CASE WHEN mpan_id LIKE '***%' THEN mpan_id ELSE '***' || substr(sha256(mpan_id), 1, 4) END"
TYPE_BANDS_SQL = """CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN 'maintenance'
  WHEN anomaly_score > 0.9 THEN 'theft' WHEN anomaly_score > 0.8 THEN 'meter_malfunction'
  WHEN anomaly_score > 0.6 THEN 'network_anomaly' ELSE 'maintenance' END"""
SEVERITY_BANDS_SQL = """CASE WHEN anomaly_score IS NULL OR isnan(anomaly_score) THEN 'low'
  WHEN anomaly_score > 0.85 THEN 'high' WHEN anomaly_score > 0.7 THEN 'medium' ELSE 'low' END"""


def _anomalies(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return anomalies(spark, tables)


def label_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Alert feed: detections with taxonomy label, description and default severity."""
    return ops.label_anomalies(_anomalies(spark, tables), read_table(spark, tables, "anomaly_taxonomy"))


LABEL_ANOMALIES_SQL = """
SELECT a.*, coalesce(t.label, a.anomaly_type) AS label, t.description AS type_description,
       t.severity AS default_severity
FROM anomalies a LEFT JOIN anomaly_taxonomy t ON a.anomaly_type = t.id
"""


def anomaly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Detections, high-severity detections and mean score as a whole percent."""
    return metrics.anomaly_stats(_anomalies(spark, tables))


ANOMALY_STATS_SQL = """
SELECT count(*) AS anomalies, count(*) FILTER (WHERE severity = 'high') AS high,
       coalesce(round(sum(anomaly_score::DECIMAL(12,6)) * 100 / count(anomaly_score), 0), 0)::INT AS avg_score_pct
FROM anomalies
"""


def anomaly_type_counts(spark: SparkSession, tables: str, as_of=REPORT_DATE) -> DataFrame:
    """Commonest types among detections created in the calendar month of ``as_of``."""
    return metrics.anomaly_type_counts(_anomalies(spark, tables), as_of)


ANOMALY_TYPE_COUNTS_SQL = f"""
SELECT anomaly_type, count(*) AS anomalies,
       (row_number() OVER (ORDER BY count(*) DESC, anomaly_type ASC NULLS FIRST))::INT AS rank
FROM anomalies
WHERE date_trunc('month', created_at AT TIME ZONE 'UTC') = date_trunc('month', {AS_OF_SQL})
GROUP BY anomaly_type
"""


def anomalies_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Detections and high-severity detections per UTC creation date."""
    return metrics.anomalies_per_day(_anomalies(spark, tables))


ANOMALIES_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS anomalies,
       count(*) FILTER (WHERE severity = 'high') AS high
FROM anomalies GROUP BY 1
"""


def recent_anomalies(spark: SparkSession, tables: str, limit: int = 100) -> DataFrame:
    """The newest detections by creation time, ranked."""
    return metrics.recent_anomalies(_anomalies(spark, tables), limit)


RECENT_ANOMALIES_SQL = """
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, anomaly_id ASC NULLS FIRST, mpan_id ASC NULLS FIRST,
        interval_start_ts ASC NULLS FIRST, anomaly_score DESC NULLS LAST))::INT AS rank, *
FROM anomalies
ORDER BY rank LIMIT 100
"""


def top_anomalies(spark: SparkSession, tables: str, as_of=REPORT_DATE, days: int = 7, k: int = 10) -> DataFrame:
    """Highest-scoring detections created in the week before ``as_of``, with display tokens."""
    return metrics.top_anomalies(_anomalies(spark, tables), as_of, days, k)


TOP_ANOMALIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY anomaly_score DESC NULLS LAST, created_at DESC NULLS LAST,
        anomaly_id ASC NULLS FIRST, mpan_id ASC NULLS FIRST, interval_start_ts ASC NULLS FIRST))::INT AS rank,
       anomaly_id, {MASKED_SQL} AS tokenized_mpan, interval_start_ts, kwh, anomaly_score, anomaly_type, severity,
       created_at
FROM anomalies WHERE created_at AT TIME ZONE 'UTC' >= {AS_OF_SQL} - INTERVAL 7 DAY
ORDER BY rank LIMIT 10
"""


def report_units(spark: SparkSession, tables: str) -> DataFrame:
    """Display units for the alert feed."""
    return metrics.report_units(_anomalies(spark, tables))


REPORT_UNITS_SQL = """
SELECT anomaly_id, round(anomaly_score::DECIMAL(12,6) * 100, 0)::INT AS score_pct,
       CASE WHEN isnan(kwh) THEN kwh ELSE round(kwh::DECIMAL(18,4), 2)::DOUBLE END AS kwh_2dp,
       CASE WHEN isnan(kwh) THEN kwh ELSE round((kwh::DECIMAL(18,4) / 1000000)::DECIMAL(18,10), 1)::DOUBLE END
         AS kwh_million,
       strftime(interval_start_ts AT TIME ZONE 'UTC', '%H:%M') AS slot_label
FROM anomalies
"""


def anomaly_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Fleet energy per slot with the count of stored detections at that slot."""
    return metrics.anomaly_overlay(latest_readings(spark, tables), anomalies(spark, tables))


ANOMALY_OVERLAY_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
e AS (SELECT interval_start_ts AS ts, {EXACT_KWH_SUM} AS kwh FROM latest WHERE interval_start_ts IS NOT NULL
      GROUP BY 1),
m AS (SELECT interval_start_ts AS ts, count(*) AS n FROM anomalies GROUP BY 1)
SELECT e.ts, e.kwh, coalesce(m.n, 0) AS anomalies FROM e LEFT JOIN m ON e.ts = m.ts
"""


def shared_anomalies(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The eight anomaly columns with meter ids masked; overwrites the shared snapshot and reads it back."""
    path = out or os.path.join(work_dir(spark, "shared"), "gold_anomalies")
    return replace_table(spark, ops.shared_anomalies(_anomalies(spark, tables)), path)


SHARED_ANOMALIES_SQL = f"""
SELECT anomaly_id, {MASKED_SQL} AS mpan_id, interval_start_ts, kwh, anomaly_score, anomaly_type, severity,
       created_at
FROM anomalies
"""


def reclassify_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Recomputed type and severity of stored detections, flagging disagreements."""
    return ops.reclassify_anomalies(_anomalies(spark, tables))


RECLASSIFY_ANOMALIES_SQL = f"""
SELECT anomaly_id, mpan_id, interval_start_ts, anomaly_score, created_at, {TYPE_BANDS_SQL} AS anomaly_type,
       {SEVERITY_BANDS_SQL} AS severity,
       (anomaly_type IS DISTINCT FROM {TYPE_BANDS_SQL} OR severity IS DISTINCT FROM {SEVERITY_BANDS_SQL})
         AS label_changed
FROM anomalies
"""


def number_anomalies(spark: SparkSession, tables: str, start: int = 0) -> DataFrame:
    """All stored detections renumbered as one batch: gap-free ids in slot, then meter order."""
    return ops.number_anomalies(_anomalies(spark, tables), start)


NUMBER_ANOMALIES_SQL = """
SELECT 'an_' || (row_number() OVER (ORDER BY interval_start_ts ASC NULLS FIRST, mpan_id ASC NULLS FIRST,
       created_at ASC NULLS FIRST, anomaly_score ASC NULLS FIRST, kwh ASC NULLS FIRST,
       anomaly_id ASC NULLS FIRST) - 1) AS anomaly_id,
       mpan_id, interval_start_ts, kwh, anomaly_score, anomaly_type, severity, created_at
FROM anomalies
"""


def cases_with_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    """Cases with the stored detections their linked id names."""
    return ops.cases_with_anomaly(cases(spark, tables), _anomalies(spark, tables))


CASES_WITH_ANOMALY_SQL = """
SELECT c.report_id, c.status, c.linked_anomaly, a.mpan_id AS anomaly_mpan_id,
       a.interval_start_ts AS anomaly_interval_start_ts, a.anomaly_score, a.anomaly_type,
       a.created_at AS anomaly_created_at
FROM case_reports c LEFT JOIN anomalies a ON c.linked_anomaly = a.anomaly_id
"""


def anomaly_case_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per type: detections, linked cases and resolved cases."""
    return ops.anomaly_case_funnel(_anomalies(spark, tables), cases(spark, tables))


ANOMALY_CASE_FUNNEL_SQL = """
WITH d AS (SELECT anomaly_type, count(*) AS detections FROM anomalies GROUP BY 1),
ti AS (SELECT DISTINCT anomaly_type, anomaly_id FROM anomalies),
l AS (SELECT ti.anomaly_type, count(*) AS linked_cases, count(*) FILTER (WHERE c.status = 'resolved') AS resolved_cases
      FROM case_reports c JOIN ti ON c.linked_anomaly = ti.anomaly_id GROUP BY 1)
SELECT d.anomaly_type, d.detections, coalesce(l.linked_cases, 0) AS linked_cases,
       coalesce(l.resolved_cases, 0) AS resolved_cases,
       CASE WHEN coalesce(l.linked_cases, 0) > 0 THEN l.resolved_cases / l.linked_cases END AS resolved_share
FROM d LEFT JOIN l ON d.anomaly_type IS NOT DISTINCT FROM l.anomaly_type
"""


def anomaly_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored detections merged into one incident per meter and event."""
    return ops.anomaly_incidents(_anomalies(spark, tables))


ANOMALY_INCIDENTS_SQL = """
WITH d AS (SELECT * REPLACE (trim(mpan_id, ' ') AS mpan_id) FROM anomalies WHERE trim(mpan_id, ' ') <> ''),
b AS (SELECT *, CASE WHEN interval_start_ts - lag(interval_start_ts) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
      FROM d WINDOW w AS (PARTITION BY mpan_id ORDER BY interval_start_ts)),
c AS (SELECT *, sum(begins) OVER (PARTITION BY mpan_id ORDER BY interval_start_ts) AS chain FROM b)
SELECT mpan_id, min(interval_start_ts) AS first_ts, max(interval_start_ts) AS last_ts,
       count(DISTINCT interval_start_ts) AS slots, count(*) AS detections,
       list_sort(list(DISTINCT anomaly_type)) AS anomaly_types,
       CASE WHEN bool_or(severity = 'high') THEN 'high' WHEN bool_or(severity = 'medium') THEN 'medium'
            WHEN bool_or(severity = 'low') THEN 'low' END AS severity,
       max(anomaly_score) FILTER (NOT isnan(anomaly_score)) AS peak_score, min(created_at) AS raised_at
FROM c GROUP BY mpan_id, chain
"""
