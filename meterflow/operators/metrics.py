"""Fleet measures over the latest readings and stored detections.

Every measure is a single aggregation pass with partial aggregation; time
filters compare the stored slot with a literal so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import (
    exact_kwh_sum,
    is_number,
    masked_meter,
    on_grid,
    round_half_up,
)


def ts_literal(value) -> Column:
    """A timestamp literal from 'YYYY-MM-DD HH:MM[:SS]' (UTC), an aware datetime, or None for now."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    return F.to_timestamp(F.lit(str(value)))


def since(df: DataFrame, as_of, days: float | None = None, hours: float | None = None,
          col: str = "interval_start_ts") -> DataFrame:
    """Rows with ``col >= as_of - interval``; no upper bound, so later rows pass."""
    span = dt.timedelta(days=days or 0, hours=hours or 0)
    return df.filter(F.col(col) >= ts_literal(as_of) - F.expr(f"INTERVAL {int(span.total_seconds())} SECONDS"))


def _interval(days: float = 0, hours: float = 0) -> Column:
    seconds = int(dt.timedelta(days=days, hours=hours).total_seconds())
    return F.expr(f"INTERVAL {seconds} SECONDS")


def consumption_summary(latest: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One row: distinct meters, energy, readings and latest slot since ``as_of - days``."""
    recent = since(latest, as_of, days=days)
    return recent.agg(F.count_distinct("mpan_id").alias("total_mpans"),
                      exact_kwh_sum("kwh").alias("total_kwh"),
                      F.count(F.lit(1)).alias("total_readings"),
                      F.max("interval_start_ts").alias("latest_reading_ts"))


def distinct_meters(readings: DataFrame, as_of, windows: tuple = (7, None)) -> DataFrame:
    """Exact distinct meters per look-back (days; None means all time), in one pass."""
    t = ts_literal(as_of)
    aggs = []
    for i, days in enumerate(windows):
        m = F.col("mpan_id") if days is None else F.when(F.col("interval_start_ts") >= t - _interval(days),
                                                           F.col("mpan_id"))
        aggs.append(F.count_distinct(m).alias(f"_m{i}"))
    wide = readings.select("mpan_id", "interval_start_ts").agg(*aggs)
    rows = [F.struct(F.lit(d).cast("int").alias("days"), F.col(f"_m{i}").alias("meters"))
            for i, d in enumerate(windows)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.days", "r.meters")


def total_kwh(latest: DataFrame, as_of, windows: tuple = (1, 7)) -> DataFrame:
    """Fleet energy per look-back in days, one row per setting, from a single aggregation."""
    t = ts_literal(as_of)
    aggs = [exact_kwh_sum(F.when(F.col("interval_start_ts") >= t - _interval(d), F.col("kwh"))).alias(f"_k{i}")
            for i, d in enumerate(windows)]
    # The longest look-back as a filter, so that the scan skips older slots.
    recent = latest.filter(F.col("interval_start_ts") >= t - _interval(max(windows)))
    wide = recent.select("interval_start_ts", "kwh").agg(*aggs)
    rows = [F.struct(F.lit(d).cast("int").alias("days"), F.col(f"_k{i}").alias("total_kwh"))
            for i, d in enumerate(windows)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.days", "r.total_kwh")


def daily_trend(latest: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Fleet energy, readings and meters per UTC date over ``[as_of - days, as_of)``."""
    t = ts_literal(as_of)
    window = latest.filter((F.col("interval_start_ts") >= t - _interval(days)) & (F.col("interval_start_ts") < t))
    return (window.groupBy(F.to_date("interval_start_ts").alias("day"))
            .agg(exact_kwh_sum("kwh").alias("total_kwh"), F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("mpan_id").alias("meters")))


def kpi_change(latest: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Percent change of meters, energy and readings: last ``days`` against the ``days`` before."""
    t = ts_literal(as_of)
    ts = F.col("interval_start_ts")
    cur = (ts >= t - _interval(days)) & (ts < t)
    prev = (ts >= t - _interval(2 * days)) & (ts < t - _interval(days))
    scoped = latest.filter((ts >= t - _interval(2 * days)) & (ts < t))
    wide = scoped.agg(
        F.count_distinct(F.when(cur, F.col("mpan_id"))).cast("double").alias("meters_c"),
        F.count_distinct(F.when(prev, F.col("mpan_id"))).cast("double").alias("meters_p"),
        exact_kwh_sum(F.when(cur, F.col("kwh"))).alias("kwh_c"),
        exact_kwh_sum(F.when(prev, F.col("kwh"))).alias("kwh_p"),
        F.count_if(cur).cast("double").alias("readings_c"),
        F.count_if(prev).cast("double").alias("readings_p"),
    )
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_c").alias("current"), F.col(f"{m}_p").alias("previous"))
            for m in ("meters", "kwh", "readings")]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    change = F.when(F.col("previous") != 0,
                    (F.col("current") - F.col("previous")) / F.col("previous") * 100)
    return out.withColumn("change_pct", change)


def half_hourly_series(latest: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Fleet total and mean per slot over the ``hours`` ending at ``as_of``: every slot, ends included."""
    t = ts_literal(as_of)
    points = hours * 2 + 1
    start = t - _interval(hours=hours)
    slots = latest.sparkSession.range(points).select(
        (start + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") * 30).cast("int"))).alias("slot_ts"))
    ts = F.col("interval_start_ts")
    # Only on-grid slots can equal a series point, so at most `points` groups survive.
    in_window = latest.filter((ts >= start) & (ts <= t) & on_grid(ts))
    agg = (in_window.groupBy(ts.alias("_ts"))
           .agg(exact_kwh_sum("kwh").alias("total_kwh"), F.count("kwh").alias("_values"),
                F.count(F.lit(1)).alias("readings")))
    # At most `points` rows on each side: a bounded broadcast.
    joined = slots.join(F.broadcast(agg), F.col("slot_ts") == F.col("_ts"), "left")
    return joined.select(
        "slot_ts", "total_kwh",
        F.when(F.col("_values") > 0, F.col("total_kwh") / F.col("_values")).alias("mean_kwh"),
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"))


def daily_fleet_series(latest: DataFrame) -> DataFrame:
    """Fleet energy per UTC day with readings; days of NULL slots excluded."""
    return (latest.filter(F.col("interval_start_ts").isNotNull())
            .groupBy(F.to_date("interval_start_ts").alias("day"))
            .agg(exact_kwh_sum("kwh").alias("value")))


def sparklines(series: DataFrame, n: int = 12, order: str = "day", value: str = "value") -> DataFrame:
    """Last ``n`` points, last ``n`` at even and at odd positions (0 = oldest), and the latest value.

    The series has one row per day, so gathering it into one row is bounded by the calendar span.
    """
    pts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), F.col(value).alias("v"))))
    values = F.transform(pts, lambda p: p["v"])
    one = series.agg(values.alias("vals"))
    even = F.filter(F.col("vals"), lambda x, i: i % 2 == 0)
    odd = F.filter(F.col("vals"), lambda x, i: i % 2 == 1)

    def tail(arr: Column) -> Column:
        return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)

    return one.select(tail(F.col("vals")).alias("last_n"), tail(even).alias("even_n"), tail(odd).alias("odd_n"),
                      F.try_element_at(F.col("vals"), F.lit(-1)).alias("latest"))


def anomaly_stats(anomalies: DataFrame) -> DataFrame:
    """Detections, high-severity detections and mean score as a whole percent (0 when none)."""
    score = F.col("anomaly_score").cast("decimal(12,6)")
    pct = F.round(F.sum(score) * 100 / F.count(score), 0)
    return anomalies.agg(F.count(F.lit(1)).alias("anomalies"),
                         F.count_if(F.col("severity") == "high").alias("high"),
                         F.coalesce(pct.cast("int"), F.lit(0)).alias("avg_score_pct"))


def anomaly_type_counts(anomalies: DataFrame, as_of) -> DataFrame:
    """Types by count among detections created in the UTC calendar month of ``as_of``."""
    t = ts_literal(as_of)
    month = F.date_trunc("month", t)
    scoped = anomalies.filter((F.col("created_at") >= month) & (F.col("created_at") < F.add_months(month, 1)
                                                                 .cast("timestamp")))
    counts = scoped.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("anomalies"))
    # One row per distinct type: a tiny frame, ranked in one task.
    rank = F.row_number().over(Window.orderBy(F.desc("anomalies"), F.asc_nulls_first("anomaly_type")))
    return counts.withColumn("rank", rank.cast("int"))


def anomalies_per_day(anomalies: DataFrame) -> DataFrame:
    """Detections and high-severity detections per UTC creation date."""
    return (anomalies.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("anomalies"), F.count_if(F.col("severity") == "high").alias("high")))


def ranked_top(df: DataFrame, order: list[Column], limit: int, columns: list) -> DataFrame:
    """First ``limit`` rows in ``order`` with rank 1..n (Spark plans a partial top-k per task)."""
    top = df.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def recent_order() -> list:
    return [F.desc_nulls_last("created_at"), F.asc_nulls_first("anomaly_id"), F.asc_nulls_first("mpan_id"),
                F.asc_nulls_first("interval_start_ts"), F.desc_nulls_last("anomaly_score")]
ANOMALY_COLUMNS = ["anomaly_id", "mpan_id", "interval_start_ts", "kwh", "anomaly_score", "anomaly_type",
                   "severity", "created_at"]


def recent_anomalies(anomalies: DataFrame, limit: int = 100) -> DataFrame:
    """The newest detections by creation time with all eight columns."""
    return ranked_top(anomalies, recent_order(), limit, ANOMALY_COLUMNS)


def top_order() -> list:
    return [F.desc_nulls_last("anomaly_score"), F.desc_nulls_last("created_at"), F.asc_nulls_first("anomaly_id"),
             F.asc_nulls_first("mpan_id"), F.asc_nulls_first("interval_start_ts")]


def top_anomalies(anomalies: DataFrame, as_of, days: int = 7, k: int = 10) -> DataFrame:
    """Highest-scoring detections created since ``as_of - days``, with the display token only."""
    recent = since(anomalies, as_of, days=days, col="created_at")
    cols = ["anomaly_id", masked_meter("mpan_id").alias("tokenized_mpan"), "interval_start_ts", "kwh",
            "anomaly_score", "anomaly_type", "severity", "created_at"]
    return ranked_top(recent, top_order(), k, cols)


def report_units(anomalies: DataFrame) -> DataFrame:
    """Display units: score percent, kWh to two places, million kWh to one place, 'HH:mm' slot."""
    score = F.col("anomaly_score")
    return anomalies.select(
        "anomaly_id",
        # Scores carry six decimals: scale them exactly before rounding half up.
        F.when(~F.isnan(score), F.round(score.cast("decimal(12,6)") * 100, 0)).cast("int").alias("score_pct"),
        round_half_up("kwh", 2).alias("kwh_2dp"),
        round_half_up(F.col("kwh") / 1_000_000, 1).alias("kwh_million"),
        F.date_format("interval_start_ts", "HH:mm").alias("slot_label"))


def anomaly_overlay(latest: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Fleet energy per slot with the number of stored detections at that slot (0 when none)."""
    energy = (latest.filter(F.col("interval_start_ts").isNotNull())
              .groupBy(F.col("interval_start_ts").alias("ts")).agg(exact_kwh_sum("kwh").alias("kwh")))
    marks = anomalies.groupBy(F.col("interval_start_ts").alias("_ats")).agg(F.count(F.lit(1)).alias("_n"))
    joined = energy.join(marks, F.col("ts") == F.col("_ats"), "left")
    return joined.select("ts", "kwh", F.coalesce("_n", F.lit(0)).alias("anomalies"))


def market_aggregates(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy by region and day, region subtotals and a grand total; no meter ids.

    Takes per-meter daily totals, so the registry join sees one row per meter
    and day instead of one per reading; re-summing 4-dp totals stays exact.
    """
    reg = registry.select(F.col("mpan_id").alias("_rm"), "region")
    joined = daily.join(reg, F.col("mpan_id") == F.col("_rm"), "inner")
    rolled = (joined.rollup("region", F.to_date("day").alias("day"))
              .agg(F.grouping_id().alias("_g"), exact_kwh_sum("total_kwh").alias("total_kwh"),
                   F.count_distinct("mpan_id").alias("meters")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "region", "day", "total_kwh", "meters")


def research_aggregates(latest: DataFrame, registry: DataFrame, min_meters: int = 5) -> DataFrame:
    """Region-week aggregates; groups with fewer than ``min_meters`` meters are suppressed."""
    reg = registry.filter(F.col("region").isNotNull()).select(F.col("mpan_id").alias("_rm"), "region")
    week = F.to_date(F.date_trunc("week", "interval_start_ts"))
    # One row per meter and week meets the registry, not one per reading.
    weeks = (latest.filter(F.col("interval_start_ts").isNotNull()).groupBy("mpan_id", week.alias("week_start"))
             .agg(F.count(F.lit(1)).alias("_readings"), exact_kwh_sum("kwh").alias("_kwh"), F.count("kwh").alias("_n")))
    out = (weeks.join(reg, F.col("mpan_id") == F.col("_rm"), "inner").groupBy("region", "week_start")
           .agg(F.count(F.lit(1)).alias("meters"), F.sum("_readings").alias("readings"),
                exact_kwh_sum("_kwh").alias("total_kwh"), F.sum("_n").alias("_values")))
    return (out.filter(F.col("meters") >= min_meters)
            .select("region", "week_start", "meters", "readings", "total_kwh",
                    F.when(F.col("_values") > 0, F.col("total_kwh") / F.col("_values")).alias("mean_kwh")))


def approx_daily_meters(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct meters per UTC date (mergeable, fixed memory per group)."""
    scoped = readings.filter(F.col("mpan_id").isNotNull() & F.col("interval_start_ts").isNotNull())
    return (scoped.groupBy(F.to_date("interval_start_ts").alias("day"))
            .agg(F.approx_count_distinct("mpan_id", rsd).cast("double").alias("approx_meters")))


def approx_consumption_quantiles(daily: DataFrame, registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: meter-day count and approximate p50, p90, p99 of daily energy (a quantile sketch)."""
    valid = daily.filter(is_number("total_kwh") & F.col("day").isNotNull())
    reg = registry.select(F.col("mpan_id").alias("_rm"), "region")
    joined = valid.join(reg, F.col("mpan_id") == F.col("_rm"), "inner")
    q = F.percentile_approx("total_kwh", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("region").agg(F.count(F.lit(1)).alias("meter_days"), q.alias("_q"))
    return out.select("region", "meter_days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
