"""Scalar column expressions used across the batch and streaming jobs.

Every function here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none of them starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefix of masked meter ids and the placeholder used when a case has no meter.
MASK_PREFIX = "***"
NO_METER = "***----"

# Half-hour slot length in seconds and microseconds.
SLOT_SECONDS = 1800
SLOT_MICROS = SLOT_SECONDS * 1_000_000

# Scale used for exact sums of kWh, which carry at most four decimals.
KWH_SCALE = 10_000
#: A thousand times what the largest grid connection can draw in half an hour.
HUGE_KWH = 1e9

# Schema of one case trail entry; `note` is optional in stored JSON.
ACTION_ENTRY = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("note", T.StringType()),
])
ACTION_TRAIL = T.ArrayType(ACTION_ENTRY)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meter_id(household_id) -> Column:
    """13-digit meter id derived from a household id: 2000000000000 + (id mod 10^10)."""
    return F.lpad((F.lit(2_000_000_000_000) + F.pmod(_col(household_id), F.lit(10**10))).cast("string"), 13, "0")


def meter_token(mpan) -> Column:
    """Display token: '***' + first four hex digits of SHA-256 of the id as stored. NULL stays NULL.

    The token has 16 bits, so many meters share one at fleet scale; use it for
    display only, never to join, group or count.
    """
    return F.concat(F.lit(MASK_PREFIX), F.substring(F.sha2(_col(mpan), 256), 1, 4))


def with_meter_token(df, mpan: str = "mpan_id", name: str = "tokenized_mpan"):
    """Add the display token of ``mpan`` as ``name``."""
    return df.withColumn(name, meter_token(mpan))


def masked_meter(mpan) -> Column:
    """Keep an id that is already masked, otherwise replace it by its token."""
    c = _col(mpan)
    return F.when(c.startswith(MASK_PREFIX), c).otherwise(meter_token(c))


def dedupe_key(mpan, ts) -> Column:
    """SHA-256 hex of 'mpan|yyyy-MM-dd HH:mm:ss' (UTC); a NULL part is skipped with its separator."""
    return F.sha2(F.concat_ws("|", _col(mpan), F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")), 256)


def day_start(ts) -> Column:
    """UTC midnight of a timestamp, as a timestamp."""
    return F.date_trunc("day", _col(ts))


def on_grid(ts) -> Column:
    """True when the timestamp is a whole number of half hours since the epoch."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(SLOT_MICROS)) == 0


def slot_of_day(ts) -> Column:
    """Half-hour slot of the UTC day, 0-47."""
    c = _col(ts)
    return (F.hour(c) * 2 + F.floor(F.minute(c) / 30)).cast("int")


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts) -> Column:
    """UTC weekday, Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(ts)).cast("int")


def is_number(c) -> Column:
    """Non-NULL and not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def exact_kwh_sum(kwh) -> Column:
    """Sum of kWh exact to four decimals, returned as double.

    Values are summed as scaled 64-bit integers (exact and order independent,
    so results never depend on partitioning), NULL is ignored, NaN anywhere
    makes NaN, and an all-NULL group gives NULL. Values from ``HUGE_KWH`` on,
    infinite ones included, don't fit such integers and are added as doubles.
    """
    c = _col(kwh)
    huge = F.abs(c) >= HUGE_KWH
    exact = F.sum(F.when(~F.isnan(c) & ~huge, F.round(c * KWH_SCALE).cast("long"))) / F.lit(float(KWH_SCALE))
    rest = F.sum(F.when(~F.isnan(c) & huge, c))
    has_nan = F.max(F.isnan(c).cast("int")) == 1
    return F.when(has_nan, F.lit(float("nan"))).otherwise(F.when(rest.isNull(), exact).otherwise(
        rest + F.coalesce(exact, F.lit(0.0))))


def anomaly_type(score) -> Column:
    """Score bands: > 0.9 theft, > 0.8 meter_malfunction, > 0.6 network_anomaly, else maintenance.

    NULL and NaN scores take the lowest band (NaN compares above every number in Spark).
    """
    s = _col(score)
    ok = is_number(s)
    return (F.when(ok & (s > 0.9), "theft")
            .when(ok & (s > 0.8), "meter_malfunction")
            .when(ok & (s > 0.6), "network_anomaly")
            .otherwise("maintenance"))


def severity(score) -> Column:
    """Severity bands: > 0.85 high, > 0.7 medium, else low; NULL and NaN are low."""
    s = _col(score)
    ok = is_number(s)
    return F.when(ok & (s > 0.85), "high").when(ok & (s > 0.7), "medium").otherwise("low")


def iso_timestamp(ts) -> Column:
    """ISO-8601 text to the second in UTC, e.g. 2024-02-01T00:00:00Z (assumes a UTC session)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def case_number(report_id) -> Column:
    """First run of digits in a case id as an integer; NULL when there is none."""
    digits = F.regexp_extract(_col(report_id), "[0-9]+", 0)
    return F.when(digits != "", digits).try_cast("bigint")


def case_id(number) -> Column:
    """'RPT-' followed by the unpadded number."""
    return F.concat(F.lit("RPT-"), _col(number).cast("string"))


def parse_actions(text) -> Column:
    """Case trail JSON text to an array of {ts, actor, action, note}.

    A lone object counts as a one-entry trail; NULL, empty or malformed text
    gives an empty array.
    """
    return F.coalesce(F.from_json(_col(text), ACTION_TRAIL), F.array().cast(ACTION_TRAIL))


def encode_actions(trail) -> Column:
    """Trail array to JSON text, writing every field (NULL as null)."""
    return F.to_json(_col(trail), {"ignoreNullFields": "false"})


def action_entry(ts_text, actor, action, note) -> Column:
    return F.struct(
        _col(ts_text).cast("string").alias("ts"),
        _col(actor).cast("string").alias("actor"),
        _col(action).cast("string").alias("action"),
        _col(note).cast("string").alias("note"),
    )


def round_half_up(c, places: int) -> Column:
    """Round half up (Spark's ``round``); NaN stays NaN, NULL stays NULL."""
    x = _col(c)
    return F.when(F.isnan(x), x).otherwise(F.round(x, places))


TOKEN_SQL_FUNCTION = "tokenize_mpan"


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``tokenize_mpan(x)`` callable from SQL as a native SQL function (no Python worker)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {TOKEN_SQL_FUNCTION}(mpan STRING) RETURNS STRING "
        "RETURN concat('***', substring(sha2(mpan, 256), 1, 4))"
    )
