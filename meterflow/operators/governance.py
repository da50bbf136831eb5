"""Audience shapes, row policies and access audits.

These functions shape data for an audience; they are not a security boundary.
The lookups (role purposes, grants) are fixed-size tables, broadcast after a
size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import meter_id, meter_token
from meterflow.operators.metrics import ranked_top

ROLES = ("SETTLEMENT_ANALYST", "MARKET_MONITOR", "RESEARCH_ANALYST", "SHARE_RECIPIENT")


def access_object(log: DataFrame) -> DataFrame:
    """Access events with ``object`` = request_params['full_name_arg'] (NULL when absent)."""
    return log.withColumn("object", F.try_element_at(F.col("request_params"), F.lit("full_name_arg")))


def role_purpose_lists(role_purposes: DataFrame) -> DataFrame:
    """Per role: purposes ordered by position and their descriptions joined by '; '."""
    entries = F.array_sort(F.collect_list(F.struct("position", "purpose",
                                                   F.coalesce("description", "purpose").alias("text"))))
    per_role = role_purposes.groupBy("role").agg(entries.alias("_e"))
    return per_role.select(F.col("role").alias("_role"),
                           F.transform("_e", lambda e: e["purpose"]).alias("purposes"),
                           F.array_join(F.transform("_e", lambda e: e["text"]), "; ").alias("purpose_descriptions"))


def annotate_access(log: DataFrame, role_purposes: DataFrame) -> DataFrame:
    """Each access event with its role's purposes; unknown or NULL roles get [] and ''."""
    lists = role_purpose_lists(role_purposes)
    joined = access_object(log).join(lists, F.col("role") == F.col("_role"), "left")
    return joined.select("event_time", "user_identity", "role", "object",
                         F.coalesce("purposes", F.array().cast("array<string>")).alias("purposes"),
                         F.coalesce("purpose_descriptions", F.lit("")).alias("purpose_descriptions"))


def access_for_purpose(log: DataFrame, role_purposes: DataFrame, purpose: str) -> DataFrame:
    """Access events whose role holds ``purpose`` (each event once)."""
    holders = role_purposes.filter(F.col("purpose") == purpose).select(F.col("role").alias("_role")).distinct()
    kept = access_object(log).join(holders, F.col("role") == F.col("_role"), "left_semi")
    return kept.select("event_time", "user_identity", "role", "object")


def ungranted_access(log: DataFrame, grants: DataFrame) -> DataFrame:
    """Audit: events with no grant matching both role and object exactly (NULLs never match)."""
    g = grants.select(F.col("role").alias("_gr"), F.col("object").alias("_go")).distinct()
    events = access_object(log)
    cond = (F.col("role") == F.col("_gr")) & (F.col("object") == F.col("_go"))
    return events.join(g, cond, "left_anti").select("event_time", "user_identity", "role", "object")


def audit_order() -> list:
    return [F.desc_nulls_last("event_time"), F.asc_nulls_first("user_identity"), F.asc_nulls_first("role"),
               F.asc_nulls_first("object")]


def audit_search(log: DataFrame, text: str, limit: int = 100) -> DataFrame:
    """Newest access events whose object name contains ``text`` (case-sensitive)."""
    hits = access_object(log).filter(F.col("object").contains(text))
    return ranked_top(hits, audit_order(), limit, ["event_time", "user_identity", "role", "object"])


def _name_parts(name) -> Column:
    """Every three letters in a row of a name; a shorter name is its own only part."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(3))))


def index_access_log(log: DataFrame, folder: str) -> None:
    """Write the log to ``folder`` for searches by object name: events by object, and an index of the names.

    Events without an object are in no search result and are left out. Files hold neighbouring names, so
    the statistics in their footers tell which of them a search needs.
    """
    events = access_object(log).filter(F.col("object").isNotNull()).select("event_time", "user_identity", "role", "object")
    events.repartitionByRange("object", "event_time").sortWithinPartitions("object").write.parquet(f"{folder}/events")
    names = log.sparkSession.read.parquet(f"{folder}/events").select("object").distinct()
    parts = names.select(F.explode(_name_parts(F.col("object"))).alias("part"), "object")
    parts.repartitionByRange("part", "object").sortWithinPartitions("part").write.parquet(f"{folder}/names")


def search_access_index(spark: SparkSession, folder: str, text: str, limit: int = 100) -> DataFrame:
    """What ``audit_search`` finds in the log that ``index_access_log`` wrote to ``folder``.

    Names with all three-letter parts of ``text`` are candidates, and the exact test follows. A text of
    fewer letters is tested on all names. Only events from the first to the last name found are read.
    """
    names = spark.read.parquet(f"{folder}/names")
    if len(text) >= 3:
        parts = sorted({text[i:i + 3] for i in range(len(text) - 2)})
        names = (names.filter(F.col("part").isin(parts)).groupBy("object").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") == len(parts)))
    found = names.filter(F.col("object").contains(text)).select("object").distinct()
    first, last = found.agg(F.min("object"), F.max("object")).first()
    hits = (spark.read.parquet(f"{folder}/events").filter(F.col("object").between(F.lit(first), F.lit(last)))
            .join(found, "object", "left_semi"))
    return ranked_top(hits, audit_order(), limit, ["event_time", "user_identity", "role", "object"])


def shape_for_role(role: str | None, dataset: str) -> str:
    """Which shape of a dataset a role may read; anything else raises ``PermissionError``.

    readings: settlement analysts get the settlement view, market monitors and
    research analysts the research view. anomalies: settlement analysts and
    market monitors. share: share recipients get the published manifest.
    """
    policy = {
        ("SETTLEMENT_ANALYST", "readings"): "settlement",
        ("MARKET_MONITOR", "readings"): "research",
        ("RESEARCH_ANALYST", "readings"): "research",
        ("SETTLEMENT_ANALYST", "anomalies"): "anomalies",
        ("MARKET_MONITOR", "anomalies"): "anomalies",
        ("SHARE_RECIPIENT", "share"): "share",
    }
    if (role, dataset) not in policy:
        raise PermissionError(f"role {role!r} may not read {dataset!r}")
    return policy[(role, dataset)]


def apply_row_policy(latest: DataFrame, registry: DataFrame, role: str,
                     entitlements: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Readings in the regions a role is entitled to; ids masked for every role but settlement.

    ``entitlements`` maps a role to its regions, or to None for every region.
    Unregistered meters and NULL regions are dropped; an unknown role gets no rows.
    """
    reg = registry.filter(F.col("region").isNotNull()).select(F.col("mpan_id").alias("_rm"), "region")
    joined = latest.join(reg, F.col("mpan_id") == F.col("_rm"), "inner")
    if role not in entitlements:
        joined = joined.filter(F.lit(False))
    elif entitlements[role] is not None:
        joined = joined.filter(F.col("region").isin(list(entitlements[role])))
    mpan = F.col("mpan_id") if role == "SETTLEMENT_ANALYST" else meter_token("mpan_id")
    return joined.select(mpan.alias("mpan_id"), "region", "interval_start_ts", "kwh")


def derive_meter_ids(registry: DataFrame) -> DataFrame:
    """Derived 13-digit id of each household and whether it matches the registered id."""
    derived = meter_id("household_id")
    return registry.select("household_id", "mpan_id", derived.alias("derived_mpan"),
                           (derived == F.col("mpan_id")).alias("matches"))
