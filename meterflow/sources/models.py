"""A versioned store of fitted forests: node tables partitioned by version plus a version table.

Each version keeps its nodes, threshold, contamination and sample size; an
alias (for instance 'production') points at one version. Moving the alias
rewrites only the small version table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.forest import NODE_SCHEMA, FitResult, Forest
from meterflow.sources.store import exists, replace_partitions, replace_table

VERSIONS_DDL = ("version INT, trees INT, sample_size INT, contamination DOUBLE, training_rows BIGINT, "
                "threshold DOUBLE, alias STRING, max_depth INT")


def versions(spark: SparkSession, store: str) -> DataFrame:
    path = os.path.join(store, "versions")
    if not exists(spark, path):
        return spark.createDataFrame([], VERSIONS_DDL)
    return spark.read.parquet(path)


def save_version(spark: SparkSession, store: str, fit: FitResult, trees: int, contamination: float,
                 alias: str | None = "production") -> DataFrame:
    """Save a fitted forest as version max + 1 and move ``alias`` onto it; returns the version table."""
    old = versions(spark, store)
    latest = old.agg(F.max("version")).first()[0]
    version = 1 if latest is None else int(latest) + 1
    # Replaces nodes that a run left behind if it stopped before its version was listed.
    nodes = spark.createDataFrame(fit.nodes, NODE_SCHEMA).withColumn("version", F.lit(version)).coalesce(1)
    replace_partitions(spark, nodes, os.path.join(store, "nodes"), ["version"])
    row = spark.createDataFrame(
        [(version, trees, fit.sample_size, contamination, fit.training_rows, fit.threshold, alias,
          fit.forest.max_depth)], VERSIONS_DDL)
    moved = old.withColumn("alias", F.when(F.col("alias") == F.lit(alias), F.lit(None)).otherwise(F.col("alias")))
    return replace_table(spark, moved.unionByName(row), os.path.join(store, "versions"))


def load_version(spark: SparkSession, store: str, alias: str = "production") -> tuple[dict, Forest]:
    """The version an alias points to and its forest; an unknown alias raises ``KeyError``."""
    hit = versions(spark, store).filter(F.col("alias") == alias).collect()
    if not hit:
        raise KeyError(f"no model version has alias {alias!r}")
    meta = hit[0].asDict()
    nodes = (spark.read.parquet(os.path.join(store, "nodes")).filter(F.col("version") == meta["version"])
             .drop("version").toPandas())
    return meta, Forest.from_nodes(nodes, meta["sample_size"], meta["max_depth"])
