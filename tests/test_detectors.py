"""Pattern detectors on a dense half-hourly grid with planted faults.

The grid follows a smooth daily profile for 50 meters over 14 days; each
fault below is planted on one meter (or one cluster), and the test asserts
that the fault is found and that untouched meters are never flagged.
"""

import pytest
from pyspark.sql import functions as F

from meterflow.operators import detectors

PROFILE = "0.3 + 0.4 * (1 + pow(s / 48.0 - 0.5, 2)) * (0.8 + 0.04 * (m % 10))"


@pytest.fixture(scope="module")
def grid(spark):
    base = (spark.range(50 * 14 * 48)
            .select((F.col("id") / (14 * 48)).cast("int").alias("m"),
                    ((F.col("id") / 48).cast("int") % 14).alias("d"), (F.col("id") % 48).alias("s")))
    kwh = F.expr(PROFILE)
    kwh = (F.when((F.col("m") == 1) & (F.col("d") == 3) & F.col("s").between(10, 21), F.lit(0.0))
           .when((F.col("m") == 2) & F.col("d").between(10, 13), kwh * 0.1)
           .when(F.col("m").between(20, 29) & (F.col("d") == 5) & (F.col("s") == 36), kwh * 5)
           .when(F.col("m") == 3, kwh * (1 + 0.05 * F.col("d")))
           .when((F.col("m") == 4) & (((F.col("d") == 2) & (F.col("s") == 5)) | ((F.col("d") == 6) & (F.col("s") == 15))
                                      | ((F.col("d") == 9) & (F.col("s") == 25))), F.lit(12.8))
           .otherwise(kwh))
    rows = base.select(F.format_string("20000000000%02d", "m").alias("mpan_id"),
                       F.timestamp_seconds(F.lit(1704067200) + F.col("d") * 86400 + F.col("s") * 1800)
                       .alias("interval_start_ts"),
                       F.round(kwh, 4).alias("kwh"), "m", "d", "s")
    rows = rows.filter(~((F.col("m") == 5) & (F.col("d") == 7) & (F.col("s") < 8)))
    return rows.drop("m", "d", "s").cache()


@pytest.fixture(scope="module")
def registry(spark):
    return spark.range(50).select(F.format_string("20000000000%02d", "id").alias("mpan_id"),
                                  (F.col("id") / 10).cast("int").cast("string").alias("cluster"))


TOUCHED = {f"20000000000{m:02d}" for m in [1, 2, 3, 4, 5] + list(range(20, 30))}


def meters(df):
    found = {r.mpan_id for r in df.select("mpan_id").distinct().collect()}
    assert found <= TOUCHED, found - TOUCHED
    return found


def test_stuck(grid):
    runs = detectors.stuck_meters(grid).collect()
    assert [(r.mpan_id, r.slots, r.kwh) for r in runs] == [("2000000000001", 12, 0.0)]


def test_drops(grid):
    assert "2000000000002" in meters(detectors.sudden_drops(grid))


def test_cluster_spike(spark, grid, registry):
    events = detectors.cluster_events(grid, registry).collect()
    assert [(r.cluster, r.direction, r.affected) for r in events] == [("2", "spike", 10)]


def test_drift(grid):
    assert "2000000000003" in meters(detectors.meter_drift(grid))


def test_repeat_outliers(grid):
    out = detectors.profile_outliers(grid).filter("repeat")
    assert "2000000000004" in meters(out)
    assert out.filter(F.col("mpan_id") == "2000000000004").count() == 3


def test_gap(grid):
    gaps = detectors.reading_gaps(grid).collect()
    assert [(r.mpan_id, r.missing_slots) for r in gaps] == [("2000000000005", 8)]


def test_runs_and_gaps_over_midnight(spark):
    slots = [*range(40, 150), *range(200, 203), 204, 500]
    rows = spark.createDataFrame([("m", s, 1.0 if s < 150 else float(s)) for s in slots] * 2, "mpan_id string, s int, kwh double")
    readings = rows.select("mpan_id", F.timestamp_seconds(F.col("s") * 1800 - 86_400 * 3).alias("interval_start_ts"), "kwh")
    assert [(r.slots, r.kwh) for r in detectors.stuck_meters(readings.distinct()).collect()] == [(110, 1.0)]
    assert sorted(r.missing_slots for r in detectors.reading_gaps(readings).collect()) == [1, 50, 295]


def test_detector_input_has_more_partitions_where_there_are_more_readings(spark):
    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS mpan_id", "TIMESTAMP '2024-01-01 00:00:00' AS interval_start_ts",
                                        "1.0D AS kwh")
    pieces = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.set(pieces, 37)
    try:
        assert detectors.detector_input(rows).rdd.getNumPartitions() == 37
    finally:
        spark.conf.unset(pieces)
