"""Column expressions on hand-built rows, including the edge cases of each rule."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from meterflow.functions import columns as c


def test_tokens_and_null(spark):
    df = spark.createDataFrame([("2000000000000",), ("2000000000001",), ("2000000000499",), (None,)], "m string")
    got = [r[0] for r in df.select(c.meter_token("m")).collect()]
    assert got == ["***95ea", "***791e", "***2be5", None]


def test_masked_meter_keeps_masked(spark):
    df = spark.createDataFrame([("***abcd",), (" 2000000000000",), (None,)], "m string")
    got = [r[0] for r in df.select(c.masked_meter("m")).collect()]
    assert got[0] == "***abcd" and got[1].startswith("***") and len(got[1]) == 7 and got[2] is None


def test_dedupe_key(spark):
    df = spark.createDataFrame([("2000000000000", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))],
                               "m string, t timestamp")
    assert df.select(c.dedupe_key("m", "t")).first()[0] == \
        "2cc92a210c427e752292ff0b0603fa5321cda3d3d176531e5f9a61fb039d40a0"


def test_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 12, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(c.day_of_week("t")).first()[0] == 1


def test_score_bands_are_strict_and_nan_is_lowest(spark):
    df = spark.createDataFrame([(0.6,), (0.8,), (0.9,), (0.91,), (0.7,), (0.85,), (0.86,), (float("nan"),), (None,)],
                               "s double")
    rows = df.select(c.anomaly_type("s"), c.severity("s")).collect()
    assert [r[0] for r in rows[:4]] == ["maintenance", "network_anomaly", "meter_malfunction", "theft"]
    assert [r[1] for r in rows[4:7]] == ["low", "medium", "high"]
    assert rows[7][0] == rows[8][0] == "maintenance" and rows[7][1] == rows[8][1] == "low"


def test_parse_actions_malformed_gives_empty(spark):
    # Trails made up for the test: NULL, empty, junk, truncated, a lone object and a full array.
    texts = [None, "", "oops", '[{"ts": "t"', '{"ts":"t","actor":"a","action":"x"}',
             '[{"ts":"t","actor":"a","action":"x","note":null}]']
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    sizes = [r[0] for r in df.select(F.size(c.parse_actions("a"))).collect()]
    assert sizes == [0, 0, 0, 0, 1, 1]


def test_case_number_first_digit_run(spark):
    df = spark.createDataFrame([("RPT-1042",), ("RPT-7",), ("RPT-x",), ("A12-34",), (None,)], "id string")
    assert [r[0] for r in df.select(c.case_number("id")).collect()] == [1042, 7, None, 12, None]


def test_exact_sum_rules(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None), ("c", float("nan")), ("c", 1.0),
                                ("d", -0.0001), ("d", 0.0003)], "k string, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(c.exact_kwh_sum("v")).collect()}
    assert got["a"] == 0.3 and got["b"] is None and got["c"] != got["c"] and got["d"] == 0.0002


def test_meter_id_from_household(spark):
    df = spark.createDataFrame([(41000000005,), (-1,)], "h long")
    assert [r[0] for r in df.select(c.meter_id("h")).collect()] == ["2001000000005", "2009999999999"]


def test_report_units_round_half_up_exactly(spark):
    from meterflow.operators.metrics import report_units
    df = spark.createDataFrame([("a", 0.865, 1.005, dt.datetime(2024, 1, 1, 7, 30, tzinfo=dt.timezone.utc)),
                                ("b", None, float("nan"), None)],
                               "anomaly_id string, anomaly_score double, kwh double, interval_start_ts timestamp")
    rows = {r.anomaly_id: r for r in report_units(df).collect()}
    assert (rows["a"].score_pct, rows["a"].kwh_2dp, rows["a"].slot_label) == (87, 1.01, "07:30")
    assert rows["b"].score_pct is None and rows["b"].kwh_2dp != rows["b"].kwh_2dp


def test_with_meter_token_adds_a_column(spark):
    from meterflow.functions.columns import with_meter_token
    rows = with_meter_token(spark.createDataFrame([("2000000000001",), (None,)], "mpan_id string")).collect()
    wanted = "***" + hashlib.sha256(b"2000000000001").hexdigest()[:4]
    assert [r.tokenized_mpan for r in rows] == [wanted, None]
