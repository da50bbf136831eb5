"""Exact counts of reporting meters for any range of days, from one bitmap per day.

Every meter has a number, and a day's bitmaps have one bit per meter that reported. Bitmaps of several
days are merged by a bitwise OR, so a range is counted without reading a single reading again. A bitmap
covers some 32,000 meters in 4 KB; larger fleets have several a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import gap_free_numbers


def number_meters(readings: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each meter (``mpan_id``) with a ``number`` from 1. Meters in ``known`` keep theirs; new ones follow."""
    meters = readings.select("mpan_id").dropna().distinct()
    if known is None:
        return gap_free_numbers(meters, [F.col("mpan_id")], 1, "number")
    last = known.agg(F.coalesce(F.max("number"), F.lit(0)).alias("n")).first().n
    new = meters.join(known, "mpan_id", "left_anti")
    return known.unionByName(gap_free_numbers(new, [F.col("mpan_id")], last + 1, "number"))


def daily_bitmaps(readings: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per UTC date and block of meters (``day``, ``block``, ``bits``). Readings without meter or slot are left out."""
    seen = readings.select("mpan_id", F.to_date("interval_start_ts").alias("day")).dropna().distinct()
    return (seen.join(numbers, "mpan_id").groupBy("day", F.bitmap_bucket_number("number").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))


def meters_between(bitmaps: DataFrame, first: str, last: str) -> DataFrame:
    """One row, ``meters``: how many distinct meters reported from ``first`` to ``last``, both dates included."""
    days = bitmaps.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    blocks = days.groupBy("block").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    return blocks.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("meters"))


def active_meters(bitmaps: DataFrame, days: int = 7) -> DataFrame:
    """Per date with readings: the meters that reported on it, and in the ``days`` ending with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spans = bitmaps.select("*", ahead.alias("_ahead")).withColumn("day", F.date_add("day", F.col("_ahead")))
    blocks = spans.groupBy("day", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("recent"),
        F.sum(F.when(F.col("_ahead") == 0, F.bitmap_count("bits")).otherwise(0)).alias("today"))
    return (blocks.groupBy("day").agg(F.sum("today").alias("meters"), F.sum("recent").alias("recent_meters"))
            .filter("meters > 0"))
