"""The bronze, silver, gold and shared layers as Parquet tables registered in the session catalog.

Each layer is a database (``<prefix>_bronze``, ...) whose tables live under
one root folder, so SQL users can query them by name and views can be
defined over them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.store import append_rows, declare_table, switch_table

TABLES = {
    ("bronze", "consumption_raw"): "household_id BIGINT, mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                                   "source_file STRING, ingested_at TIMESTAMP",
    ("silver", "consumption_cleaned"): "mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, source_file STRING, "
                                       "ingested_at TIMESTAMP, _dedupe_key STRING",
    ("gold", "consumption_half_hourly"): "mpan_id STRING, tokenized_mpan STRING, interval_start_ts TIMESTAMP, "
                                         "kwh DOUBLE, source_file STRING, ingested_at TIMESTAMP",
    ("gold", "consumption_daily_agg"): "mpan_id STRING, day TIMESTAMP, total_kwh DOUBLE, readings BIGINT",
    ("gold", "anomalies"): "anomaly_id STRING, mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                           "anomaly_score DOUBLE, anomaly_type STRING, severity STRING, created_at TIMESTAMP",
    ("gold", "gold_consumption_curated"): "mpan_display STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                                          "ingested_at TIMESTAMP",
    ("shared", "gold_anomalies"): "anomaly_id STRING, mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                                  "anomaly_score DOUBLE, anomaly_type STRING, severity STRING, "
                                  "created_at TIMESTAMP",
}


@dataclass
class Layers:
    spark: SparkSession
    prefix: str
    root: str

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def create(self) -> Layers:
        """Create the layer databases and tables, or point existing names at this root.

        Rows already under the root stay; no files are removed from a folder that a name pointed to before.
        """
        for layer in sorted({layer for layer, _ in TABLES}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{os.path.join(self.root, layer)}'")
        for (layer, table), ddl in TABLES.items():
            declare_table(self.spark, self.name(layer, table), ddl, os.path.join(self.root, layer, table))
        return self

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append rows with no duplicate check."""
        return append_rows(self.spark, df, self.name(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace a table's rows at once; queries see the old ones until the new ones are complete."""
        return switch_table(self.spark, df, self.name(layer, table))

    def overwrite_evolving(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace rows keeping the declared columns first and adding any new ones (schema merge)."""
        declared = self.spark.createDataFrame([], TABLES[(layer, table)])
        merged = declared.unionByName(df, allowMissingColumns=True)
        return self.overwrite(merged, layer, table)

    def snapshot_query(self, sql: str, layer: str, table: str) -> DataFrame:
        """Materialise a query, replacing the target table."""
        return self.overwrite(self.spark.sql(sql), layer, table)


def run_sql(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with ``:name`` parameters bound as literals (None binds NULL)."""
    args = {k: (F.lit(None) if v is None else v) for k, v in (params or {}).items()}
    return spark.sql(sql, args=args)
