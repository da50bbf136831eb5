"""Scans of the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_COLUMNS = ["household_id", "mpan_id", "interval_start_ts", "kwh", "source_file", "ingested_at", "is_actual"]
ANOMALY_COLUMNS = ["anomaly_id", "mpan_id", "interval_start_ts", "kwh", "anomaly_score", "anomaly_type",
                   "severity", "created_at"]
CASE_COLUMNS = ["report_id", "title", "category", "linked_anomaly", "mpan_id", "priority", "status", "assignee",
                "description", "actions", "created_at", "updated_at"]

READINGS_DDL = ("household_id BIGINT, mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                "source_file STRING, ingested_at TIMESTAMP, is_actual BOOLEAN")
ANOMALIES_DDL = ("anomaly_id STRING, mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, "
                 "anomaly_score DOUBLE, anomaly_type STRING, severity STRING, created_at TIMESTAMP")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; Spark prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session can run at once.

    A Parquet file with one large row group is read by one task, which would
    then also run the whole map-side aggregation. Such input is dealt out
    round-robin to every core first (not by key, so a hot key is still
    combined map-side). Large inputs already arrive in many splits and are
    returned unchanged. Filters and column pruning still reach the scan.

    Shuffles start with at least as many partitions as the scan has splits, so
    a task's share doesn't grow with the input; small ones are joined again.
    """
    spark = df.sparkSession
    target, splits = spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if splits > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", splits)
    if splits < target:
        return df.repartition(target)
    return df


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The delivered readings, the one input that grows with the fleet and its history."""
    return spread(read_table(spark, root, "meter_readings"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_registry")


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "anomalies")


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports")
