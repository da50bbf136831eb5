"""Layout, incidents, settlement laws and readings of impossible size."""

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from meterflow.operators.anomalies import anomaly_incidents
from meterflow.operators.refine import daily_consumption
from meterflow.operators.settlement import settlement_accuracy
from meterflow.plans import fleet, pipeline
from meterflow.sources import layout
from meterflow.sources.tables import READINGS_DDL


def test_detections_of_a_day_lie_in_neighbouring_files(spark, odd):
    report = pipeline.optimize_gold(spark, odd).filter("table_name = 'anomalies'").collect()
    assert sum(r.row_count for r in report) == spark.read.parquet(f"{odd}/anomalies.parquet").count()
    assert sum(r.files for r in report) <= report[0].table_files + len(report) - 1
    assert report[0].table_files > 5


def test_one_instant_fills_several_files(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.lit("2024-01-05 06:00:00").cast("timestamp").alias("created_at"))
    laid = layout.cluster_by_time(spark, rows, str(tmp_path / "t"), "created_at", min_files=8)
    assert len(laid.inputFiles()) >= 7 and laid.exceptAll(rows).isEmpty() and laid.count() == 20_000


def test_meter_ids_have_bloom_filters(spark, tmp_path):
    """Parquet writes them where a file has too many ids for a dictionary, which serves lookups as well."""
    rows = spark.range(150_000).select(F.format_string("%013d", F.col("id") * 7919).alias("mpan_id"),
                                       F.timestamp_seconds(F.col("id") % 48 * 1800).alias("interval_start_ts"))
    assert layout.cluster_readings(spark, rows, str(tmp_path / "t"), min_files=1).count() == 150_000
    columns = duckdb.sql(f"""SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/t/*.parquet')
                             WHERE bloom_filter_offset IS NOT NULL""").fetchall()
    assert columns == [("mpan_id",)]


def test_incidents_are_chains_of_at_most_a_day(spark):
    def t(hour, minute=0):
        return dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour, minutes=minute)

    rows = [("m", t(0), 0.7, "theft", "low"), (" m ", t(24), float("nan"), "maintenance", "high"), ("m", t(24), 0.9, "theft", None),
            ("m", t(48, 30), None, "theft", "other"), (None, t(0), 0.7, "theft", "low"), (" ", t(0), 0.7, "theft", "low")]
    found = anomaly_incidents(spark.createDataFrame(rows, "mpan_id string, interval_start_ts timestamp, anomaly_score double, "
                                                          "anomaly_type string, severity string")
                              .withColumn("created_at", F.col("interval_start_ts"))).orderBy("first_ts").collect()
    assert [(r.mpan_id, r.slots, r.detections, r.anomaly_types, r.severity, r.peak_score) for r in found] == [
        ("m", 2, 3, ["maintenance", "theft"], "high", 0.9), ("m", 1, 1, ["theft"], None, None)]


def test_settlement_run_covers_all_energy(spark, small):
    run, series = fleet.settlement_run(spark, small), fleet.complete_half_hourly_series(spark, small)
    settled = run.agg(F.sum("meters"), F.sum("total_kwh"), F.min("filled_kwh")).first()
    assert settled[0] == series.count() and settled[2] >= 0
    assert math.isclose(settled[1], series.agg(F.sum("kwh")).first()[0], rel_tol=1e-12)


def test_impossible_energy_has_a_result(spark):
    slot = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, meter, slot + dt.timedelta(minutes=30 * i), kwh, "f", slot, True)
                                  for meter, values in {"a": [1.5, math.inf], "b": [2.25, 1e15], "c": [0.1, 0.2]}.items()
                                  for i, kwh in enumerate(values)], READINGS_DDL)
    assert {r.mpan_id: r.total_kwh for r in daily_consumption(rows).collect()} == {"a": math.inf, "b": 1e15 + 2.25, "c": 0.3}
    registry = spark.createDataFrame([(m, "S") for m in "abc"], "mpan_id string, supplier string")
    assert settlement_accuracy(rows, registry).count() == 1
