"""Governance jobs: access annotation and audits, row policies, meter tokens and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.columns import TOKEN_SQL_FUNCTION, register_sql_functions
from meterflow.operators import governance as ops
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL
from meterflow.session import configure
from meterflow.sources.tables import read_table, registry

# Entitlements of the row policy: regions per role; None means every region.
DEFAULT_ENTITLEMENTS = {
    "MARKET_MONITOR": ["Northmoor", "Eastvale", "Southmere"],
    "SETTLEMENT_ANALYST": None,
}


def _log(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "access_log")


def annotate_access(spark: SparkSession, tables: str) -> DataFrame:
    """Each access event with its role's purposes and their descriptions."""
    return ops.annotate_access(_log(spark, tables), read_table(spark, tables, "role_purposes"))


ANNOTATE_ACCESS_SQL = """
WITH r AS (SELECT role, list(purpose ORDER BY position) AS purposes,
                  string_agg(coalesce(description, purpose), '; ' ORDER BY position) AS d
           FROM role_purposes GROUP BY role)
SELECT l.event_time, l.user_identity, l.role, l.request_params['full_name_arg'] AS object,
       coalesce(r.purposes, []::VARCHAR[]) AS purposes, coalesce(r.d, '') AS purpose_descriptions
FROM access_log l LEFT JOIN r ON l.role = r.role
"""


def access_for_purpose(spark: SparkSession, tables: str, purpose: str = "settlement") -> DataFrame:
    """Access events whose role holds ``purpose``."""
    return ops.access_for_purpose(_log(spark, tables), read_table(spark, tables, "role_purposes"), purpose)


ACCESS_FOR_PURPOSE_SQL = """
SELECT event_time, user_identity, role, request_params['full_name_arg'] AS object FROM access_log
WHERE role IN (SELECT role FROM role_purposes WHERE purpose = 'settlement')
"""


def ungranted_access(spark: SparkSession, tables: str) -> DataFrame:
    """Access events with no grant matching role and object."""
    return ops.ungranted_access(_log(spark, tables), read_table(spark, tables, "access_grants"))


UNGRANTED_ACCESS_SQL = """
SELECT event_time, user_identity, role, request_params['full_name_arg'] AS object FROM access_log l
WHERE NOT EXISTS (SELECT 1 FROM access_grants g
                  WHERE g.role = l.role AND g.object = l.request_params['full_name_arg'])
"""


def audit_search(spark: SparkSession, tables: str, text: str = "anomalies", limit: int = 100) -> DataFrame:
    """The newest access events whose object name contains ``text``."""
    return ops.audit_search(_log(spark, tables), text, limit)


AUDIT_SEARCH_SQL = """
WITH h AS (SELECT event_time, user_identity, role, request_params['full_name_arg'] AS object FROM access_log
           WHERE contains(request_params['full_name_arg'], 'anomalies'))
SELECT (row_number() OVER (ORDER BY event_time DESC NULLS LAST, user_identity ASC NULLS FIRST, role ASC NULLS FIRST,
        object ASC NULLS FIRST))::INT AS rank, * FROM h ORDER BY rank LIMIT 100
"""


def apply_row_policy(spark: SparkSession, tables: str, role: str = "MARKET_MONITOR",
                     entitlements: dict | None = None) -> DataFrame:
    """Readings in the role's regions, ids masked for every role but settlement."""
    return ops.apply_row_policy(latest_readings(spark, tables), registry(spark, tables), role,
                                DEFAULT_ENTITLEMENTS if entitlements is None else entitlements)


APPLY_ROW_POLICY_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT '***' || substr(sha256(l.mpan_id), 1, 4) AS mpan_id, r.region, l.interval_start_ts, l.kwh
FROM latest l JOIN meter_registry r ON l.mpan_id = r.mpan_id
WHERE r.region IN ('Northmoor', 'Eastvale', 'Southmere')
"""


def tokenize_meters(spark: SparkSession, tables: str) -> DataFrame:
    """Display token of each registered meter, computed by the registered SQL function."""
    configure(spark)
    register_sql_functions(spark)
    reg = registry(spark, tables)
    return reg.selectExpr("mpan_id", f"{TOKEN_SQL_FUNCTION}(mpan_id) AS tokenized_mpan")


TOKENIZE_METERS_SQL = "SELECT mpan_id, '***' || substr(sha256(mpan_id), 1, 4) AS tokenized_mpan FROM meter_registry"


def derive_meter_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Derived 13-digit ids checked against the registry."""
    configure(spark)
    return ops.derive_meter_ids(registry(spark, tables))


DERIVE_METER_IDS_SQL = """
SELECT household_id, mpan_id,
       lpad((2000000000000 + ((household_id % 10000000000) + 10000000000) % 10000000000)::VARCHAR, 13, '0')
         AS derived_mpan,
       lpad((2000000000000 + ((household_id % 10000000000) + 10000000000) % 10000000000)::VARCHAR, 13, '0')
         = mpan_id AS matches
FROM meter_registry
"""
