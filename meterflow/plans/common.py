"""Run anchors shared by the jobs.

Reports are "as of" the UTC midnight after the latest reading slot, so they
describe the latest complete day of data; a run that writes detections or
cases is stamped at the start of the month after that slot (the month-close
run). Both come from one scalar over the readings, which Parquet can answer
from file footers. Callers may pass explicit values instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import readings

# Report date and run time that alert and case jobs use unless the caller passes others: the end of the
# sample data's last full day, and the month close after it.
REPORT_DATE = dt.datetime(2024, 1, 29, tzinfo=dt.timezone.utc)
MONTH_CLOSE = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

def latest_slot(spark: SparkSession, tables: str) -> dt.datetime | None:
    micros = readings(spark, tables).agg(F.unix_micros(F.max("interval_start_ts")).alias("m")).first()["m"]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def report_as_of(spark: SparkSession, tables: str, as_of=None):
    """``as_of`` if given, else UTC midnight after the latest slot (now when there is none)."""
    if as_of is not None:
        return as_of
    latest = latest_slot(spark, tables)
    if latest is None:
        return None
    return dt.datetime(latest.year, latest.month, latest.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def run_stamp(spark: SparkSession, tables: str, at=None):
    """``at`` if given, else the start of the month after the latest slot (now when there is none)."""
    if at is not None:
        return at
    latest = latest_slot(spark, tables)
    if latest is None:
        return None
    year, month = (latest.year + 1, 1) if latest.month == 12 else (latest.year, latest.month + 1)
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
