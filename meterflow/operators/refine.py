"""Bronze to silver to gold: horizon, latest-wins dedupe, daily totals, display layers.

Readings arrive many times: re-deliveries, corrections and a head end that
re-sends its whole history. The silver rule keeps, per meter and slot, the
delivery with the greatest ``ingested_at`` (then kWh, source file, household).
It is written as an aggregate of ``max(struct(...))`` rather than a window so
that Spark combines duplicates map-side before the shuffle: a hot meter whose
slots arrive thousands of times shrinks to one row per slot and task before
any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import (
    dedupe_key,
    day_start,
    exact_kwh_sum,
    is_number,
    meter_token,
    on_grid,
)

KEY = ["mpan_id", "interval_start_ts"]
# Latest-wins order: greatest ingested_at, then kwh, source_file, household_id.
LATEST_ORDER = ["ingested_at", "kwh", "source_file", "household_id"]
SILVER_COLUMNS = ["mpan_id", "interval_start_ts", "kwh", "source_file", "ingested_at", "_dedupe_key", "household_id"]
GOLD_COLUMNS = ["mpan_id", "tokenized_mpan", "interval_start_ts", "kwh", "source_file", "ingested_at"]


def latest_event_time(df: DataFrame, ts: str = "interval_start_ts") -> DataFrame:
    """One row, ``max_ts``: the greatest non-NULL slot; NULL when empty."""
    return df.agg(F.max(ts).alias("max_ts"))


def horizon_cutoff_micros(df: DataFrame, hours: float, ts: str = "interval_start_ts") -> int | None:
    """Microseconds of (latest slot - hours), or None when there is no slot.

    A single scalar reaches the driver; with Parquet input Spark can answer the
    maximum from file footers.
    """
    latest = df.agg(F.unix_micros(F.max(ts)).alias("m")).first()["m"]
    if latest is None:
        return None
    return int(latest - hours * 3_600_000_000)


def trailing_horizon(df: DataFrame, hours: float | None = 48, cutoff_micros: int | None = None,
                     ts: str = "interval_start_ts") -> DataFrame:
    """Keep rows with ``ts >= max(ts) - hours`` (inclusive; NULL fails). No max keeps all.

    The cutoff becomes a literal so the filter reaches the Parquet scan and
    skips row groups. ``hours=None`` keeps the whole history.
    """
    if hours is None:
        return df
    if cutoff_micros is None:
        cutoff_micros = horizon_cutoff_micros(df, hours, ts)
    if cutoff_micros is None:
        return df
    return df.filter(F.col(ts) >= F.timestamp_micros(F.lit(cutoff_micros)))


def keep_best(df: DataFrame, keys: list[str], order: list[Column | str], names: list[str] | None = None) -> DataFrame:
    """One whole row per key: the row whose ``order`` struct is greatest.

    NULL ranks below every value and NaN above every number (Spark's ordering).
    All remaining columns join the struct as final tie-breaks, so the result
    never depends on row order or partitioning. Partial aggregation runs
    before the shuffle, which absorbs hot keys.
    """
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = names or [o if isinstance(o, str) else f"_o{i}" for i, o in enumerate(order)]
    rest = [c for c in cols if c not in keys and c not in names]
    best = F.max(F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *rest)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def sort_number() -> Column:
    """A number that rises with the slot and that few readings of different meters share.

    A sort compares the first eight bytes of its keys, and whole keys only where these are equal. As the first key,
    this number spares most of those comparisons: all meters share their slots, and meter ids their leading bytes.
    """
    second = F.coalesce(F.unix_seconds("interval_start_ts"), F.lit(0))
    return F.shiftleft(second, 24) + F.hash("mpan_id").bitwiseAND(F.lit(2**24 - 1))


def dedupe_latest(df: DataFrame) -> DataFrame:
    """Latest readings: one row per (mpan_id, interval_start_ts), latest delivery winning.

    Keys compare exactly as stored; a NULL key part forms its own group.
    Idempotent: running it on its own output returns it unchanged.
    """
    numbered = df.withColumn("_sort", sort_number())
    return keep_best(numbered, ["_sort", "interval_start_ts", "mpan_id"], LATEST_ORDER).drop("_sort")


def daily_consumption(latest: DataFrame) -> DataFrame:
    """Per meter and UTC day: ``total_kwh`` (exact to 4 dp) and ``readings`` (NULL kWh counted)."""
    return (latest.groupBy("mpan_id", day_start("interval_start_ts").alias("day"))
            .agg(exact_kwh_sum("kwh").alias("total_kwh"), F.count(F.lit(1)).alias("readings")))


def refine_silver(bronze: DataFrame, hours: float | None = 48, cutoff_micros: int | None = None) -> DataFrame:
    """Bronze to silver: trailing horizon, latest-wins dedupe and the SHA-256 dedupe key."""
    kept = trailing_horizon(bronze, hours, cutoff_micros)
    latest = dedupe_latest(kept.select("household_id", "mpan_id", "interval_start_ts", "kwh", "source_file",
                                       "ingested_at"))
    return latest.withColumn("_dedupe_key", dedupe_key("mpan_id", "interval_start_ts")).select(*SILVER_COLUMNS)


def gold_readings(silver: DataFrame) -> DataFrame:
    """Silver to gold: add the display token; drop household and dedupe key."""
    return silver.select("mpan_id", meter_token("mpan_id").alias("tokenized_mpan"), "interval_start_ts", "kwh",
                         "source_file", "ingested_at")


def curated_readings(gold: DataFrame) -> DataFrame:
    """Curated extract without raw ids or source labels; the token is recomputed as ``mpan_display``."""
    return gold.select(meter_token("mpan_id").alias("mpan_display"), "interval_start_ts", "kwh", "ingested_at")


def settlement_view(gold: DataFrame) -> DataFrame:
    """Settlement audience: raw id and token, no source label."""
    return gold.select("mpan_id", "tokenized_mpan", "interval_start_ts", "kwh", "ingested_at")


def research_view(gold: DataFrame) -> DataFrame:
    """Research and monitoring audience: stored token as ``mpan_display``, no raw id."""
    return gold.select(F.col("tokenized_mpan").alias("mpan_display"), "interval_start_ts", "kwh", "ingested_at")


def grid_readings(latest: DataFrame) -> DataFrame:
    """Rows the pattern detectors use: non-NULL meter and a slot on the half-hour grid."""
    return latest.filter(F.col("mpan_id").isNotNull() & F.col("interval_start_ts").isNotNull()
                         & on_grid("interval_start_ts"))


# Data-quality reasons, in the order they are reported.
QUALITY_REASONS = ["null_mpan_id", "null_interval", "null_kwh", "nan_kwh", "negative_kwh", "off_grid"]


def validate_readings(df: DataFrame) -> DataFrame:
    """Tag each reading with its quality failures (``reasons``, never NULL) and ``is_valid``."""
    m, t, k = F.col("mpan_id"), F.col("interval_start_ts"), F.col("kwh")
    checks = [m.isNull(), t.isNull(), k.isNull(), F.isnan(k), is_number(k) & (k < 0),
              t.isNotNull() & ~on_grid(t)]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUALITY_REASONS)]))
    return df.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def late_readings(df: DataFrame, hours: float = 48) -> DataFrame:
    """Rows delivered strictly more than ``hours`` after their slot, with ``delay_hours``.

    Stateless, so the same expression tags a batch or a stream.
    """
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("interval_start_ts")
    return (df.withColumn("delay_hours", delay_micros / F.lit(3_600_000_000.0))
            .filter(delay_micros > F.lit(int(hours * 3_600_000_000))))


def reconcile_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Readings added, removed or changed between two silver runs, keyed null-safely.

    NULL equals NULL and NaN equals NaN when comparing kWh; unchanged keys are omitted.
    """
    b = before.select(F.col("mpan_id").alias("_bm"), F.col("interval_start_ts").alias("_bt"),
                      F.col("kwh").alias("kwh_before"), F.lit(True).alias("_in_b"))
    a = after.select(F.col("mpan_id").alias("_am"), F.col("interval_start_ts").alias("_at"),
                     F.col("kwh").alias("kwh_after"), F.lit(True).alias("_in_a"))
    j = b.join(a, F.col("_bm").eqNullSafe(F.col("_am")) & F.col("_bt").eqNullSafe(F.col("_at")), "full_outer")
    change = (F.when(F.col("_in_b").isNull(), "added")
              .when(F.col("_in_a").isNull(), "removed")
              .when(~F.col("kwh_before").eqNullSafe(F.col("kwh_after")), "changed"))
    return (j.select(F.coalesce("_am", "_bm").alias("mpan_id"), F.coalesce("_at", "_bt").alias("interval_start_ts"),
                     change.alias("change"), "kwh_before", "kwh_after",
                     (F.col("kwh_after") - F.col("kwh_before")).alias("kwh_diff"))
            .filter(F.col("change").isNotNull()))
