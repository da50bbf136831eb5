"""Horizon, latest-wins dedupe and daily totals on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import refine

UTC = dt.timezone.utc
DDL = ("household_id bigint, mpan_id string, interval_start_ts timestamp, kwh double, source_file string, "
       "ingested_at timestamp, is_actual boolean")


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_horizon_inclusive_and_null(spark):
    df = spark.createDataFrame([(ts(2024, 1, 10),), (ts(2024, 1, 8),), (ts(2024, 1, 7, 23, 30),), (None,)],
                               "interval_start_ts timestamp")
    kept = sorted(r[0] for r in refine.trailing_horizon(df, 48).collect())
    assert kept == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 10)]


def test_horizon_all_null_keeps_all(spark):
    df = spark.createDataFrame([(None,), (None,)], "interval_start_ts timestamp")
    assert refine.trailing_horizon(df, 48).count() == 2


def test_dedupe_latest_wins_and_ties(spark):
    rows = [
        (1, "m", ts(2024, 1, 1), 2.0, "f", ts(2024, 1, 1, 1), True),
        (1, "m", ts(2024, 1, 1), 1.0, "f", ts(2024, 1, 1, 2), True),
        (1, "n", ts(2024, 1, 1), 1.0, "f", ts(2024, 1, 1, 1), True),
        (1, "n", ts(2024, 1, 1), 2.0, "f", ts(2024, 1, 1, 1), True),
        (1, "n", ts(2024, 1, 1), 2.0, "f", ts(2024, 1, 1, 1), True),
        (1, None, None, 5.0, "f", None, None),
        (2, None, None, float("nan"), "f", None, None),
    ]
    df = spark.createDataFrame(rows, DDL)
    out = {(r.mpan_id, r.interval_start_ts): r for r in refine.dedupe_latest(df).collect()}
    assert len(out) == 3
    assert out[("m", dt.datetime(2024, 1, 1))].kwh == 1.0
    assert out[("n", dt.datetime(2024, 1, 1))].kwh == 2.0
    assert out[(None, None)].household_id == 2


def test_dedupe_idempotent_and_partition_independent(spark, small):
    raw = spark.read.parquet(f"{small}/meter_readings.parquet")
    once = refine.dedupe_latest(raw)
    twice = refine.dedupe_latest(once)
    shuffled = refine.dedupe_latest(raw.repartition(7, "kwh"))
    a = sorted(map(str, once.collect()))
    assert a == sorted(map(str, twice.collect())) == sorted(map(str, shuffled.collect()))


def test_daily_counts_null_kwh(spark):
    df = spark.createDataFrame([(1, "m", ts(2024, 1, 1, 0), 1.0, "f", ts(2024, 1, 2), True),
                                (1, "m", ts(2024, 1, 1, 1), None, "f", ts(2024, 1, 2), True)], DDL)
    r = refine.daily_consumption(df).first()
    assert (r.total_kwh, r.readings) == (1.0, 2)


def test_daily_conserves_energy(spark, small):
    latest = refine.dedupe_latest(spark.read.parquet(f"{small}/meter_readings.parquet"))
    from pyspark.sql import functions as F
    from meterflow.functions.columns import exact_kwh_sum
    daily = refine.daily_consumption(latest)
    assert daily.agg(F.sum("readings")).first()[0] == latest.count()
    clean = latest.filter(~F.isnan("kwh"))
    assert refine.daily_consumption(clean).agg(exact_kwh_sum("total_kwh")).first()[0] == \
        clean.agg(exact_kwh_sum("kwh")).first()[0]


def test_validate_reasons_order(spark):
    rows = [(1, None, None, None, "f", None, None), (1, "m", ts(2024, 1, 1, 0, 10), -1.0, "f", None, None),
            (1, "m", ts(2024, 1, 1), float("nan"), "f", None, None), (1, "m", ts(2024, 1, 1), 1.0, "f", None, None)]
    out = refine.validate_readings(spark.createDataFrame(rows, DDL)).collect()
    assert out[0].reasons == ["null_mpan_id", "null_interval", "null_kwh"]
    assert out[1].reasons == ["negative_kwh", "off_grid"]
    assert out[2].reasons == ["nan_kwh"]
    assert out[3].reasons == [] and out[3].is_valid


def test_reconcile_runs(spark):
    before = spark.createDataFrame([("a", ts(2024, 1, 1), 1.0), ("b", ts(2024, 1, 1), None),
                                    ("c", ts(2024, 1, 1), float("nan")), ("d", ts(2024, 1, 1), 1.0)],
                                   "mpan_id string, interval_start_ts timestamp, kwh double")
    after = spark.createDataFrame([("a", ts(2024, 1, 1), 1.5), ("b", ts(2024, 1, 1), None),
                                   ("c", ts(2024, 1, 1), float("nan")), ("e", ts(2024, 1, 1), 2.0)],
                                  "mpan_id string, interval_start_ts timestamp, kwh double")
    out = {r.mpan_id: r for r in refine.reconcile_runs(before, after).collect()}
    assert set(out) == {"a", "d", "e"}
    assert out["a"].change == "changed" and out["a"].kwh_diff == 0.5
    assert out["d"].change == "removed" and out["e"].change == "added"


def test_sort_number_rises_with_the_slot_and_tells_meters_apart(spark):
    rows = spark.sql("""SELECT cast(1200000000000 + m AS STRING) AS mpan_id,
                               timestamp_seconds(1800 * (s - 5)) AS interval_start_ts
                        FROM range(100) AS a(m), range(20) AS b(s)""")
    got = [r[0] for r in rows.orderBy("interval_start_ts").select("interval_start_ts", refine.sort_number().alias("n"))
           .groupBy("interval_start_ts").agg(F.struct(F.min("n"), F.max("n"), F.countDistinct("n")).alias("n"))
           .orderBy("interval_start_ts").select("n").collect()]
    assert all(low[1] < high[0] for low, high in zip(got, got[1:]))
    assert all(distinct > 95 for _, _, distinct in got)
    plan = refine.dedupe_latest(rows.selectExpr("*", "1.0D AS kwh", "'f' AS source_file", "1L AS household_id",
                                                "interval_start_ts AS ingested_at"))
    assert "Aggregate [_sort" in plan._jdf.queryExecution().optimizedPlan().toString()
