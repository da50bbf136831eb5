"""Synthetic half-hourly readings built by Spark from ``spark.range`` (for demos, tests and load trials).

Profiles (``m`` is the household number, ``s`` the slot 0-47, ``h = s / 2``,
``u`` uniform on [0, 1) from a hash of the row key and the seed; kWh is
rounded to four places):

- ``seed``:  0.3 + 0.4 * (1 + (s/48 - 0.5)^2) * (0.8 + 0.04 * (m mod 10)), source 'synthetic'
- ``flat``:  0.3 + 0.06 * (m mod 5), source 'batch_synthetic'
- ``noisy``: max(0.01, 0.5 * (1 + (h - 14)^2 / 200) * (0.8 + 0.4 * u)), no source label

Rows are generated in parallel by every task; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import meter_id

PROFILES = ("seed", "flat", "noisy")


def generate_readings(spark: SparkSession, meters: int = 500, days: int = 14, start: str = "2024-01-01",
                      profile: str = "seed", seed: int = 42) -> DataFrame:
    """Readings for ``meters`` households over ``days`` days from ``start`` (UTC), 48 slots a day."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    epoch = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    ids = spark.range(meters * days * 48)
    m = (F.col("id") / (days * 48)).cast("long")
    day = ((F.col("id") / 48).cast("long") % days)
    s = F.col("id") % 48
    if profile == "seed":
        kwh = 0.3 + 0.4 * (1 + F.pow(s / 48.0 - 0.5, 2)) * (0.8 + 0.04 * (m % 10))
        source = F.lit("synthetic")
    elif profile == "flat":
        kwh = 0.3 + 0.06 * (m % 5)
        source = F.lit("batch_synthetic")
    else:
        u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(2**53)).cast("double") / float(2**53)
        kwh = F.greatest(F.lit(0.01), 0.5 * (1 + F.pow(s / 2.0 - 14, 2) / 200) * (0.8 + 0.4 * u))
        source = F.lit(None).cast("string")
    return ids.select(
        m.alias("household_id"), meter_id(m).alias("mpan_id"),
        F.timestamp_seconds(F.lit(epoch) + day * 86400 + s * 1800).alias("interval_start_ts"),
        F.round(kwh, 4).alias("kwh"), source.alias("source_file"))
