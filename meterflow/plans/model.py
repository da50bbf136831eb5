"""Anomaly model jobs: features, training into a version store, scoring and sampling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import anomalies as anomaly_ops
from meterflow.operators import forest, scoring
from meterflow.plans.common import run_stamp
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL
from meterflow.session import configure, work_dir
from meterflow.sources import models
from meterflow.sources.store import append_table, write_table, written
from meterflow.sources.tables import anomalies

TREES = 100
SAMPLE_SIZE = 256
CONTAMINATION = 0.01
SEED = 42


def model_features(spark: SparkSession, tables: str) -> DataFrame:
    """The model's three unscaled features for every latest reading."""
    return forest.model_features(latest_readings(spark, tables))


MODEL_FEATURES_SQL = f"""
SELECT mpan_id, interval_start_ts, kwh, hour(interval_start_ts AT TIME ZONE 'UTC')::INT AS hour,
       (dayofweek(interval_start_ts AT TIME ZONE 'UTC') + 1)::INT AS day_of_week
FROM ({LATEST_READINGS_SQL})
"""


def train(spark: SparkSession, features: DataFrame, store: str, trees: int = TREES, sample_size: int = SAMPLE_SIZE,
          contamination: float = CONTAMINATION, seed: int = SEED, alias: str = "production") -> DataFrame:
    """Fit a forest on every eligible row, save it as a new version and move ``alias`` onto it."""
    fit = forest.fit_forest(features, trees, sample_size, seed, contamination)
    return models.save_version(spark, store, fit, trees, contamination, alias)


def train_anomaly_model(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Fit the fleet-wide forest on the whole history, save and promote it; returns the version table."""
    folder = work_dir(spark, "models")
    features = written(model_features(spark, tables), os.path.join(folder, "features"))
    versions = train(spark, features, store or os.path.join(folder, "store"))
    return versions.select("version", "trees", "sample_size", "contamination", "training_rows", "threshold",
                           "alias")


def score_with_version(spark: SparkSession, features: DataFrame, store: str,
                       alias: str = "production") -> DataFrame:
    """Score every eligible row with the version ``alias`` points to; unknown aliases raise."""
    meta, model = models.load_version(spark, store, alias)
    scored = scoring.score_readings(features, model, meta["threshold"])
    return scored.select(*forest.KEY, "kwh", "anomaly_score", F.lit(meta["version"]).cast("int").alias("version"),
                         "flagged")


def new_detections(spark: SparkSession, features: DataFrame, store: str, stored: DataFrame, at,
                   alias: str = "production") -> DataFrame:
    """Detections of the aliased model that aren't in ``stored`` yet, written so that they can be appended to it."""
    meta, model = models.load_version(spark, store, alias)
    new = scoring.detect_anomalies(features, model, meta["threshold"], stored, at)
    return written(new, os.path.join(work_dir(spark, "detections"), "new"))


def score_anomalies(spark: SparkSession, tables: str, at=None) -> DataFrame:
    """Train and promote a model, then score every latest reading and append the new detections.

    The stored detections are first copied into a fresh anomalies table of
    this run, which the new detections are appended to.
    """
    configure(spark)
    folder = work_dir(spark, "scoring")
    store = os.path.join(folder, "models")
    # Training and scoring read the same features: find the latest readings once.
    features = written(model_features(spark, tables), os.path.join(folder, "features"))
    train(spark, features, store)
    path = os.path.join(folder, "anomalies")
    stored = written(anomalies(spark, tables), path)
    new = new_detections(spark, features, store, stored, run_stamp(spark, tables, at))
    write_table(anomaly_ops.shared_anomalies(append_table(spark, new, path)), os.path.join(folder, "shared_anomalies"))
    return new


def sample_readings(spark: SparkSession, tables: str, n: int = 10_000, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of ``n`` latest readings."""
    return scoring.sample_rows(latest_readings(spark, tables), n, seed, forest.KEY)
