"""Table replacement and incremental maintenance: what is rewritten, and what a failure leaves."""

import contextlib
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from meterflow.operators.detectors import detector_input, stuck_meters
from meterflow.sources.store import declare_table, replace_table, switch_partitions, switch_table
from meterflow.sources.tables import READINGS_DDL


def readings(spark, days, meters, kwh=1.0, delivered=5):
    return spark.createDataFrame(
        [(m, f"m{m}", dt.datetime(2024, 1, d, h), kwh, "f", dt.datetime(2024, 2, delivered), True)
         for d in days for m in meters for h in range(3)], READINGS_DDL)


def test_replace_reads_its_own_table_and_survives_a_failure(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark, spark.range(5), path)
    doubled = replace_table(spark, spark.read.parquet(path).select((F.col("id") * 2).alias("id")), path)
    assert sorted(r.id for r in doubled.collect()) == [0, 2, 4, 6, 8]
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error("made up for the test")).otherwise(F.col("id"))
                                   .cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(spark, broken, path)
    assert spark.read.parquet(path).count() == 5


def test_a_stopped_replacement_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    """Stops each replacement before each of its catalog commands."""
    name, kept = f"switched_{uuid.uuid4().hex[:8]}", f"kept_{uuid.uuid4().hex[:8]}"
    declare_table(spark, name, "id BIGINT, part STRING", f"{tmp_path}/parts", ["part"])
    declare_table(spark, kept, "id BIGINT", f"{tmp_path}/kept")
    parts = ["a b", "é=/1", None]

    def rows(shift):
        return spark.createDataFrame([(n + shift, part) for n, part in enumerate(parts)], "id BIGINT, part STRING")

    switch_partitions(spark, rows(0), name)
    switch_table(spark, spark.range(3), kept)
    run, left = type(spark).sql, []

    def stopping(session, query, *args, **kwargs):
        if query.startswith("ALTER"):
            left[0] -= 1
            if left[0] < 0:
                raise InterruptedError
        return run(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    for steps in range(4):
        left[:] = [steps]
        with contextlib.suppress(InterruptedError):
            switch_partitions(spark, rows(10), name)
        found = {r.part: r.id for r in spark.table(name).collect()}
        assert found.keys() == set(parts) and sum(v >= 10 for v in found.values()) == steps
        left[:] = [99]
        switch_partitions(spark, rows(0), name)
    left[:] = [0]
    with pytest.raises(InterruptedError):
        switch_table(spark, spark.table(kept).select((F.col("id") + 5).alias("id")), kept)
    assert sorted(r.id for r in spark.table(kept).collect()) == [0, 1, 2]


def test_a_new_session_finds_the_newest_version(spark, tmp_path):
    name = f"found_{uuid.uuid4().hex[:8]}"
    declare_table(spark, name, "id BIGINT", f"{tmp_path}/t")
    for n in (3, 5):
        switch_table(spark, spark.range(n), name)
    spark.sql(f"DROP TABLE {name}")
    declare_table(spark, name, "id BIGINT", f"{tmp_path}/t")
    assert spark.table(name).count() == 5


def test_detectors_share_one_partitioning(spark):
    rows = detector_input(readings(spark, range(1, 5), range(10)))
    plan = stuck_meters(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
