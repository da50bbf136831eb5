"""File round trips, layout rewrites and the share's allow-list."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators import fleet, refine
from meterflow.plans import pipeline
from meterflow.sources import layout, share

UTC = dt.timezone.utc


def test_compaction_bounds_rows_per_file(spark, small, tmp_path):
    df = spark.read.parquet(f"{small}/meter_readings.parquet")
    out = layout.compact_table(spark, df, str(tmp_path / "c"), rows_per_file=300)
    per_file = out.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 300
    assert sorted(map(str, out.collect())) == sorted(map(str, df.collect()))


def test_clustering_skips_files(spark, medium, tmp_path):
    latest = refine.dedupe_latest(spark.read.parquet(f"{medium}/meter_readings.parquet"))
    out = layout.cluster_readings(spark, latest, str(tmp_path / "clustered"), min_files=64)
    assert sorted(map(str, out.collect())) == sorted(map(str, latest.collect()))
    spans = (out.groupBy(F.input_file_name()).agg(
        F.min("mpan_id").alias("m0"), F.max("mpan_id").alias("m1"), F.min(F.to_date("interval_start_ts")).alias("d0"),
        F.max(F.to_date("interval_start_ts")).alias("d1"))).collect()
    assert len(spans) > 32
    meters = [r.mpan_id for r in latest.groupBy("mpan_id").count().orderBy("mpan_id").collect() if r.mpan_id]
    for meter in meters[::7]:
        assert sum(r.m0 is not None and r.m0 <= meter <= r.m1 for r in spans) < len(spans) / 4
    for day in (dt.date(2024, 1, 5), dt.date(2024, 1, 17), dt.date(2024, 1, 27)):
        assert 0 < sum(r.d0 is not None and r.d0 <= day <= r.d1 for r in spans) < len(spans) / 4


def test_validation_passes_valid_rows_on(spark, odd, tmp_path):
    tagged = pipeline.validate_readings(spark, odd, out=str(tmp_path / "quality"))
    valid = spark.read.parquet(str(tmp_path / "quality/valid"))
    quarantine = spark.read.parquet(str(tmp_path / "quality/quarantine"))
    assert valid.filter("NOT is_valid").count() == 0 < valid.count()
    assert quarantine.filter("is_valid OR size(reasons) = 0").count() == 0 < quarantine.count()
    assert valid.count() + quarantine.count() == tagged.count()
    assert tagged.count() == spark.read.parquet(f"{odd}/meter_readings.parquet").count()


def test_clean_table_and_quarantine_hold_every_delivery(spark, odd, tmp_path):
    delivered = spark.read.parquet(f"{odd}/meter_readings.parquet")
    valid, invalid = fleet.split_readings(delivered)
    assert valid.count() + invalid.count() == delivered.count()
    clean = fleet.clean_readings(valid)
    again, bad = fleet.split_readings(clean)
    assert bad.count() == 0
    assert sorted(map(str, fleet.clean_readings(again).collect())) == sorted(map(str, clean.collect()))


def test_share_refuses_raw_ids_and_unknown_columns(spark, tmp_path):
    ok = spark.createDataFrame([("***abcd", dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0, None)],
                               "mpan_display string, interval_start_ts timestamp, kwh double, ingested_at timestamp")
    manifest = share.publish_share(spark, {"gold_consumption_curated": ok}, str(tmp_path / "s1"))
    assert manifest.first().row_count == 1
    assert share.read_share(spark, str(tmp_path / "s1"), "gold_consumption_curated").count() == 1
    raw = ok.withColumn("mpan_display", F.lit("2000000000001"))
    with pytest.raises(PermissionError):
        share.publish_share(spark, {"gold_consumption_curated": raw}, str(tmp_path / "s2"))
    with pytest.raises(PermissionError):
        share.publish_share(spark, {"gold_consumption_curated": ok.withColumn("x", F.lit(1))}, str(tmp_path / "s3"))
    with pytest.raises(KeyError):
        share.read_share(spark, str(tmp_path / "s1"), "other")


def test_run_sql_binds_parameters_and_null(spark):
    from meterflow.sources.layers import run_sql
    r = run_sql(spark, "SELECT :n + 1 AS a, :s AS b, :missing IS NULL AS c", {"n": 4, "s": "x", "missing": None}).first()
    assert (r.a, r.b, r.c) == (5, "x", True)


def test_layers_are_idempotent_and_evolve(spark, tmp_path):
    from meterflow.sources.layers import Layers
    layers = Layers(spark, "layers_test", str(tmp_path)).create()
    layers.create()
    silver = spark.createDataFrame([("m", None, 1.0, "f", None, "k", 7)],
                                   "mpan_id string, interval_start_ts timestamp, kwh double, source_file string, "
                                   "ingested_at timestamp, _dedupe_key string, household_id bigint")
    out = layers.overwrite_evolving(silver, "silver", "consumption_cleaned")
    assert out.columns[-1] == "household_id" and out.columns[0] == "mpan_id" and out.count() == 1
    assert spark.table("layers_test_gold.anomalies").count() == 0
    # A query can replace the table that it reads.
    name = layers.name("silver", "consumption_cleaned")
    layers.snapshot_query(f"SELECT * EXCEPT (kwh), kwh + 1 AS kwh FROM {name} UNION ALL SELECT * EXCEPT (kwh), kwh FROM {name}",
                          "silver", "consumption_cleaned")
    assert sorted(r.kwh for r in spark.table(name).collect()) == [1.0, 2.0]
