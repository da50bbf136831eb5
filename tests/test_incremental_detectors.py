"""Differences between saved runs, and profiles kept up to date from them."""

import glob

from pyspark.sql import functions as F

from meterflow.operators import detectors, refine
from meterflow.sources.tables import read_table
from tests.support import rows_of_spark

SPLIT = "ingested_at IS NULL OR ingested_at < '2024-01-20'"


def runs(spark, tables):
    raw = read_table(spark, tables, "meter_readings")
    return refine.dedupe_latest(raw.filter(SPLIT)), refine.dedupe_latest(raw)


def test_updated_profiles_equal_new_ones(spark, small, odd):
    for tables in (small, odd):
        before, after = runs(spark, tables)
        updated = detectors.update_profiles(detectors.slot_profiles(before), refine.reconcile_runs(before, after))
        assert sorted(rows_of_spark(updated)) == sorted(rows_of_spark(detectors.slot_profiles(after)))
        got = detectors.outliers_by_profile(after, updated)
        want = detectors.profile_outliers(after).select(got.columns)
        assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))


def test_a_huge_reading_leaves_the_profile_when_corrected(spark):
    rows = spark.createDataFrame([("m", 0, 1.0), ("m", 1, 2.0), ("m", 2, float("inf"))], "mpan_id string, d int, kwh double")
    readings = rows.select("mpan_id", F.timestamp_seconds(F.col("d") * 86_400).alias("interval_start_ts"), "kwh")
    profiles = detectors.slot_profiles(readings)
    assert [(r.n, r.huge) for r in profiles.collect()] == [(2, 1)]
    fixed = readings.withColumn("kwh", F.when(F.col("kwh") > 5, 3.0).otherwise(F.col("kwh")))
    updated = detectors.update_profiles(profiles, refine.reconcile_runs(readings, fixed))
    assert [(r.n, int(r.total), r.huge) for r in updated.collect()] == [(3, 60_000, 0)]
