"""Data completeness and delivery timeliness of the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.refine import grid_readings

SLOTS_PER_DAY = 48
# Delay bands of a delivery after its slot start, in hours: [lower, upper).
DELAY_BANDS = [("under_1h", None, 1), ("h1_to_8", 1, 8), ("h8_to_48", 8, 48), ("over_48h", 48, None)]


def reading_completeness(latest: DataFrame) -> DataFrame:
    """Per meter and UTC date: on-grid slots received and their share of the 48 in a day.

    Missing slots are what settlement fills with estimates, so low completeness
    explains low settlement accuracy.
    """
    g = grid_readings(latest)
    return (g.groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("slots"))
            .withColumn("completeness", F.col("slots") / F.lit(float(SLOTS_PER_DAY))))


def delivery_latency(readings: DataFrame) -> DataFrame:
    """Deliveries per data collector and UTC delivery date, split by delay band.

    The collector is the ``dcNN`` folder of ``source_file``; rows without both
    times are not counted.
    """
    timed = readings.filter(F.col("ingested_at").isNotNull() & F.col("interval_start_ts").isNotNull())
    delay = (F.unix_micros("ingested_at") - F.unix_micros("interval_start_ts")) / F.lit(3_600_000_000.0)
    collector = F.nullif(F.regexp_extract("source_file", "^(dc[0-9]+)/", 1), F.lit(""))
    bands = []
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay < hi)
        bands.append(F.count_if(cond).alias(name))
    return (timed.groupBy(collector.alias("collector"), F.to_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), *bands))
