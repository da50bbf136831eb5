"""Publishing datasets to outside recipients: an allow-listed export plus a manifest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The only datasets and columns a share may carry; nothing holds a raw meter id.
SHARE_ALLOW_LIST = {
    "gold_consumption_curated": ["mpan_display", "interval_start_ts", "kwh", "ingested_at"],
    "gold_anomalies": ["anomaly_id", "mpan_id", "interval_start_ts", "kwh", "anomaly_score", "anomaly_type",
                       "severity", "created_at"],
}
RAW_METER_ID = r"^\s*[0-9]{13}\s*$"


def publish_share(spark: SparkSession, datasets: dict[str, DataFrame], path: str) -> DataFrame:
    """Export allow-listed datasets and write a manifest (table, columns, rows written).

    Refuses an unknown dataset, a column outside the allow-list, or a share
    whose meter columns hold a raw 13-digit id.
    """
    rows = []
    for name, df in datasets.items():
        allowed = SHARE_ALLOW_LIST.get(name)
        if allowed is None:
            raise PermissionError(f"dataset {name!r} is not shareable")
        extra = [c for c in df.columns if c not in allowed]
        if extra:
            raise PermissionError(f"columns {extra} of {name!r} are outside the allow-list")
        target = os.path.join(path, name)
        df.select(*allowed).write.mode("errorifexists").parquet(target)
        written = spark.read.parquet(target)
        meter_cols = [c for c in ("mpan_id", "mpan_display") if c in allowed]
        check = written.agg(F.count(F.lit(1)).alias("n"),
                            *[F.count_if(F.col(c).rlike(RAW_METER_ID)).alias(c) for c in meter_cols]).first()
        if any(check[c] for c in meter_cols):
            raise PermissionError(f"dataset {name!r} holds raw meter ids")
        rows.append((name, allowed, int(check["n"])))
    manifest = spark.createDataFrame(rows, "table_name STRING, columns ARRAY<STRING>, row_count BIGINT")
    manifest.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "_manifest"))
    return spark.read.parquet(os.path.join(path, "_manifest"))


def read_share(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """A recipient's read: the named dataset, or the manifest listing when no name is given."""
    manifest = spark.read.parquet(os.path.join(path, "_manifest"))
    if table is None:
        return manifest
    if not manifest.filter(F.col("table_name") == table).limit(1).count():
        raise KeyError(f"share has no dataset {table!r}")
    return spark.read.parquet(os.path.join(path, table))
