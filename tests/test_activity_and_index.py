"""Bitmaps of reporting meters and the index of the access log, against plain queries."""

from pyspark.sql import functions as F

from meterflow.operators import activity, governance
from meterflow.sources.tables import read_table
from tests.support import rows_of_spark


def test_bitmaps_count_any_range(spark, odd):
    rows = read_table(spark, odd, "meter_readings")
    early = rows.filter("interval_start_ts < '2024-01-10'")
    numbers = activity.number_meters(rows, known=activity.number_meters(early))
    meters = rows.select("mpan_id").dropna().distinct().count()
    assert numbers.agg(F.count_distinct("mpan_id"), F.count_distinct("number"), F.min("number"), F.max("number")).first() \
        == (meters, meters, 1, meters)
    bitmaps = activity.daily_bitmaps(rows, numbers).cache()
    for first, last in (("2024-01-03", "2024-01-03"), ("2024-01-05", "2024-01-19"), ("2020-01-01", "2030-01-01"), ("1999-01-01", "1999-01-02")):
        want = rows.filter(F.to_date("interval_start_ts").between(first, last)).agg(F.count_distinct("mpan_id")).first()[0]
        assert activity.meters_between(bitmaps, first, last).first().meters == want


def test_index_finds_what_a_scan_finds(spark, odd, tmp_path):
    log = read_table(spark, odd, "access_log")
    # Made up for the test: names that are short, not in Latin letters, or hold the letters of a search apart.
    names = ["", "ab", "abc", "abcab", "abxbca", "ünï😀cöde", None]
    extra = spark.createDataFrame([(n,) for n in names], "object string").select(
        F.lit("2024-01-05").cast("timestamp").alias("event_time"), F.lit("x").alias("user_identity"), F.lit("r").alias("role"),
        F.create_map(F.lit("full_name_arg"), "object").alias("request_params"))
    log = log.unionByName(extra, allowMissingColumns=True)
    governance.index_access_log(log, str(tmp_path))
    for text in ("anomalies", "abc", "abca", "a", "", "ï😀c", "nowhere"):
        got = governance.search_access_index(spark, str(tmp_path), text, 50)
        assert rows_of_spark(got) == rows_of_spark(governance.audit_search(log, text, 50)), text
