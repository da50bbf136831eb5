"""Scoring runs: flag, label, number and stamp new detections; repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import anomaly_type, severity
from meterflow.operators.anomalies import ANOMALY_COLUMNS, highest_anomaly_number, number_anomalies
from meterflow.operators.forest import KEY, Forest, eligible, score_frame
from meterflow.operators.metrics import ts_literal
from meterflow.session import shared_root


def score_readings(features: DataFrame, forest: Forest, threshold: float | None = None) -> DataFrame:
    """Score every eligible feature row; with a threshold, add ``flagged`` (score strictly above it)."""
    scored = score_frame(eligible(features), forest, KEY + ["kwh"])
    if threshold is not None:
        scored = scored.withColumn("flagged", F.col("anomaly_score") > F.lit(threshold))
    return scored


def detect_anomalies(features: DataFrame, forest: Forest, threshold: float, stored: DataFrame, at) -> DataFrame:
    """New detections in the anomalies schema.

    Rows scoring strictly above ``threshold`` whose (meter, slot) is not
    already stored (null-safe), banded into type and severity, numbered
    gap-free after the highest stored ``an_<n>`` and stamped ``at``.
    """
    flagged = score_readings(features, forest, threshold).filter("flagged").drop("flagged")
    seen = stored.select(F.col("mpan_id").alias("_sm"), F.col("interval_start_ts").alias("_st")).distinct()
    fresh = flagged.join(seen, F.col("mpan_id").eqNullSafe(F.col("_sm"))
                         & F.col("interval_start_ts").eqNullSafe(F.col("_st")), "left_anti")
    top = highest_anomaly_number(stored).first()["top"]
    start = 0 if top is None else int(top) + 1
    batch = fresh.select(F.lit(None).cast("string").alias("anomaly_id"), "mpan_id", "interval_start_ts", "kwh",
                         "anomaly_score", anomaly_type("anomaly_score").alias("anomaly_type"),
                         severity("anomaly_score").alias("severity"), ts_literal(at).alias("created_at"))
    # Numbering sorts, and a sort reads its input twice: write the few flagged rows first, so that scoring runs once.
    shared_root(features.sparkSession)
    return number_anomalies(batch.checkpoint(), start).select(*ANOMALY_COLUMNS)


def sample_rows(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the ``n`` smallest hashes of (seed, key).

    Every row has the same chance; the same seed gives the same rows on any
    partitioning. Spark plans this as a per-task top-n and a merge of ``n``
    rows per task, so ``n`` must be a modest number.
    """
    h = F.xxhash64(F.lit(seed), *key)
    return df.orderBy(h, *key).limit(n)
