"""Stored detections: labels, masking, re-banding, numbering and links to cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import anomaly_type, masked_meter, severity
from meterflow.operators.joins import gap_free_numbers

ANOMALY_COLUMNS = ["anomaly_id", "mpan_id", "interval_start_ts", "kwh", "anomaly_score", "anomaly_type",
                   "severity", "created_at"]
# Order that numbers a batch: slot, then meter, then the remaining columns.
NUMBER_ORDER = ["interval_start_ts", "mpan_id", "created_at", "anomaly_score", "kwh", "anomaly_id"]


def label_anomalies(anomalies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Alert feed: each detection with its taxonomy label, description and default severity.

    An unknown type keeps its own text as label. The taxonomy is a fixed lookup,
    broadcast after a size check.
    """
    tax = taxonomy.select(F.col("id").alias("_tid"), F.col("label").alias("_label"),
                          F.col("description").alias("type_description"),
                          F.col("severity").alias("default_severity"))
    joined = anomalies.join(tax, F.col("anomaly_type") == F.col("_tid"), "left")
    return joined.select(*ANOMALY_COLUMNS, F.coalesce("_label", "anomaly_type").alias("label"),
                         "type_description", "default_severity")


def shared_anomalies(anomalies: DataFrame) -> DataFrame:
    """The eight columns for sharing with meter ids masked (already-masked ids kept)."""
    return anomalies.select(*[masked_meter("mpan_id").alias("mpan_id") if c == "mpan_id" else c
                              for c in ANOMALY_COLUMNS])


def reclassify_anomalies(anomalies: DataFrame) -> DataFrame:
    """Recompute type and severity from the score and flag stored labels that disagree."""
    t, s = anomaly_type("anomaly_score"), severity("anomaly_score")
    changed = ~(F.col("anomaly_type").eqNullSafe(t) & F.col("severity").eqNullSafe(s))
    return anomalies.select("anomaly_id", "mpan_id", "interval_start_ts", "anomaly_score", "created_at",
                            t.alias("anomaly_type"), s.alias("severity"), changed.alias("label_changed"))


def number_anomalies(batch: DataFrame, start: int = 0) -> DataFrame:
    """Gap-free ids ``an_<start + p>`` in slot, then meter order (NULLs first)."""
    order = [F.asc_nulls_first(c) for c in NUMBER_ORDER]
    numbered = gap_free_numbers(batch, order, start)
    return numbered.select(F.concat(F.lit("an_"), F.col("_number").cast("string")).alias("anomaly_id"),
                           *[c for c in ANOMALY_COLUMNS if c != "anomaly_id"])


def highest_anomaly_number(anomalies: DataFrame) -> DataFrame:
    """One row, ``top``: greatest n over ids of the form an_<digits>; NULL when none."""
    digits = F.regexp_extract("anomaly_id", "^an_([0-9]+)$", 1)
    return anomalies.agg(F.max(F.when(digits != "", digits).try_cast("bigint")).alias("top"))


def cases_with_anomaly(cases: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Each case with every stored detection its ``linked_anomaly`` names (ids repeat across runs)."""
    a = anomalies.select(F.col("anomaly_id").alias("_aid"), F.col("mpan_id").alias("anomaly_mpan_id"),
                         F.col("interval_start_ts").alias("anomaly_interval_start_ts"), "anomaly_score",
                         "anomaly_type", F.col("created_at").alias("anomaly_created_at"))
    joined = cases.join(a, F.col("linked_anomaly") == F.col("_aid"), "left")
    return joined.select("report_id", "status", "linked_anomaly", "anomaly_mpan_id", "anomaly_interval_start_ts",
                         "anomaly_score", "anomaly_type", "anomaly_created_at")


def anomaly_case_funnel(anomalies: DataFrame, cases: DataFrame) -> DataFrame:
    """Per type: detections, cases linked to an id of that type, and how many of those are resolved."""
    detections = anomalies.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("detections"))
    type_ids = anomalies.select(F.col("anomaly_type").alias("_t"), F.col("anomaly_id").alias("_id")).distinct()
    links = cases.select("linked_anomaly", "status").filter(F.col("linked_anomaly").isNotNull())
    linked = (links.join(type_ids, F.col("linked_anomaly") == F.col("_id"), "inner")
              .groupBy("_t").agg(F.count(F.lit(1)).alias("linked_cases"),
                                 F.count_if(F.col("status") == "resolved").alias("resolved_cases")))
    out = detections.join(linked, F.col("anomaly_type").eqNullSafe(F.col("_t")), "left")
    lc = F.coalesce("linked_cases", F.lit(0))
    rc = F.coalesce("resolved_cases", F.lit(0))
    return out.select("anomaly_type", "detections", lc.alias("linked_cases"), rc.alias("resolved_cases"),
                      F.when(lc > 0, rc / lc).alias("resolved_share"))


SEVERITIES = ["low", "medium", "high"]


def anomaly_incidents(anomalies: DataFrame, hours: float = 24) -> DataFrame:
    """Chains of one meter's detections that each follow the one before within ``hours``.

    Detections are first merged per meter and slot, so a meter that was scored again and again, or a
    masked id that many meters share, is ordered by its slots only.
    """
    score = F.col("anomaly_score")
    rank = sum((F.when(F.col("severity") == name, i + 1).otherwise(0) for i, name in enumerate(SEVERITIES)), F.lit(0))
    slots = (anomalies.withColumn("mpan_id", F.trim("mpan_id")).filter("mpan_id <> '' AND interval_start_ts IS NOT NULL")
             .groupBy("mpan_id", "interval_start_ts")
             .agg(F.count("*").alias("n"), F.collect_set("anomaly_type").alias("types"), F.max(rank).alias("rank"),
                  F.max(F.when(~F.isnan(score), score)).alias("peak"), F.min("created_at").alias("created")))
    order = Window.partitionBy("mpan_id").orderBy("interval_start_ts")
    since = F.unix_micros("interval_start_ts") - F.unix_micros(F.lag("interval_start_ts").over(order))
    begins = slots.withColumn("_begins", F.when(since <= int(hours * 3_600_000_000), 0).otherwise(1))
    chains = begins.withColumn("_chain", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    severity = F.get(F.array(*map(F.lit, SEVERITIES)), F.max("rank") - 1)
    return chains.groupBy("mpan_id", "_chain").agg(
        F.min("interval_start_ts").alias("first_ts"), F.max("interval_start_ts").alias("last_ts"),
        F.count("*").alias("slots"), F.sum("n").alias("detections"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("anomaly_types"),
        severity.alias("severity"), F.max("peak").alias("peak_score"), F.min("created").alias("raised_at")).drop("_chain")
