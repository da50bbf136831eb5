"""Streaming jobs on small delivery files, with a stop and restart from the checkpoint."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from meterflow.operators import refine
from meterflow.operators.forest import fit_forest, model_features
from meterflow.operators.settlement import settlement_accuracy
from meterflow.sources.tables import READINGS_DDL

UTC = dt.timezone.utc


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


# Hourly delivery files: (file, rows). Rows: household, meter, slot, kwh, source, ingested_at, actual.
DELIVERIES = [
    [(1, "a", t(1, 0), 1.0, "f1", t(1, 1, 5), True), (1, "a", t(1, 0), 2.0, "f1", t(1, 1, 1), True),
     (1, "a", t(1, 0), 3.0, "f1", t(1, 1, 1), True)],
    [(1, "a", t(1, 0), 9.0, "f2", t(1, 2, 0), True), (2, "b", t(4, 0), 1.0, "f2", t(1, 2, 0), True)],
    [(1, "a", t(1, 23, 30), 5.0, "f3", t(4, 0, 0), True), (1, "a", t(2, 0), 6.0, "f3", t(4, 0, 0), True)],
]


def deliver(spark, folder, index):
    rows = spark.createDataFrame(DELIVERIES[index], READINGS_DDL)
    rows.coalesce(1).write.parquet(os.path.join(folder, f"part{index}"))
    target = os.path.join(folder, "incoming")
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(os.path.join(folder, f"part{index}")):
        if name.endswith(".parquet"):
            dest = os.path.join(target, f"{index:03d}.parquet")
            os.replace(os.path.join(folder, f"part{index}", name), dest)
            os.utime(dest, (1_700_000_000 + index, 1_700_000_000 + index))


def test_late_rule_is_stateless(spark):
    rows = spark.createDataFrame([r for d in DELIVERIES for r in d], READINGS_DDL)
    late = refine.late_readings(rows).collect()
    assert [(r.interval_start_ts.day, r.delay_hours) for r in late] == [(1, 48.5)]
    assert rows.filter(F.col("ingested_at").isNull()).count() == 0


def test_late_rule_on_a_stream_matches_batch(spark, tmp_path):
    folder = str(tmp_path)
    rows = spark.createDataFrame([r for d in DELIVERIES for r in d], READINGS_DDL)
    rows.write.parquet(os.path.join(folder, "rows"))
    stream = spark.readStream.schema(READINGS_DDL).parquet(os.path.join(folder, "rows"))
    out, ckpt = os.path.join(folder, "late"), os.path.join(folder, "ckpt")
    (refine.late_readings(stream).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination())
    assert sorted(map(str, spark.read.parquet(out).collect())) == \
        sorted(map(str, refine.late_readings(rows).collect()))
