"""Pattern detectors over the latest readings.

Each detector works on per-meter series. After dedupe a meter holds at most
one row per slot, so a per-meter window is bounded by the history length
(48 rows a day) even for a meter whose head end re-sends its data many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import HUGE_KWH, KWH_SCALE, SLOT_MICROS, is_number, slot_of_day
from meterflow.operators.refine import grid_readings
from meterflow.session import shared_root, shuffle_partitions

SLOTS_A_DAY = 48


def join_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge runs of equal kWh that follow on from each other within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("run_start")
    follows = ((F.lag("kwh").over(w) == F.col("kwh"))
               & (F.unix_micros("run_start") - F.unix_micros(F.lag("run_end").over(w)) == SLOT_MICROS))
    numbered = (runs.withColumn("_start", F.when(follows, 0).otherwise(1))
                .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "_run")
            .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                 F.sum("slots").cast("int").alias("slots"), F.first("kwh").alias("kwh")).drop("_run"))


def stuck_meters(latest: DataFrame, min_slots: int = 6) -> DataFrame:
    """Runs of identical kWh (zeros included) in consecutive slots of one meter.

    A missing slot, a NULL or NaN value, or a different value ends a run. Runs are found within each
    day; only those that are long enough or touch midnight are then joined across days.
    """
    slots = grid_readings(latest).filter(is_number("kwh")).select(
        "mpan_id", F.to_date("interval_start_ts").alias("_day"), F.col("interval_start_ts").alias("run_start"),
        F.col("interval_start_ts").alias("run_end"), F.lit(1).alias("slots"), "kwh")
    in_day = join_runs(slots, "mpan_id", "_day")
    at_midnight = (slot_of_day("run_start") == 0) | (slot_of_day("run_end") == SLOTS_A_DAY - 1)
    runs = join_runs(in_day.filter((F.col("slots") >= min_slots) | at_midnight).drop("_day"), "mpan_id")
    return runs.filter(F.col("slots") >= min_slots).select("mpan_id", "run_start", "run_end", "slots", "kwh")


def meter_day_means(latest: DataFrame) -> DataFrame:
    """Mean of valid kWh per meter and UTC date on the grid, with the day number since 1970."""
    g = grid_readings(latest).filter(is_number("kwh"))
    return (g.groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
            .agg(F.avg("kwh").alias("day_mean"))
            .withColumn("x", F.datediff("day", F.lit("1970-01-01").cast("date"))))


def sudden_drops(latest: DataFrame, ratio: float = 0.3, days: int = 7, min_prior: int = 3) -> DataFrame:
    """Meter-days whose mean falls below ``ratio`` x the mean of the prior ``days`` day means."""
    d = meter_day_means(latest)
    prior = Window.partitionBy("mpan_id").orderBy("x").rangeBetween(-days, -1)
    scored = (d.withColumn("baseline_mean", F.avg("day_mean").over(prior))
              .withColumn("prior_days", F.count("day_mean").over(prior).cast("int")))
    return (scored.filter((F.col("prior_days") >= min_prior) & (F.col("baseline_mean") > 0)
                          & (F.col("day_mean") < ratio * F.col("baseline_mean")))
            .select("mpan_id", "day", "day_mean", "baseline_mean", "prior_days"))


def cluster_event_meters(latest: DataFrame, registry: DataFrame, factor: float = 2) -> DataFrame:
    """Valid grid readings of registered, clustered meters, marked high or low against the meter's median.

    The median is a window over the meter's own rows (bounded by its slot
    count), so the readings are not read twice to join a per-meter table back.
    """
    g = grid_readings(latest).filter(is_number("kwh")).select("mpan_id", "interval_start_ts", "kwh")
    with_median = g.withColumn("_median", F.median("kwh").over(Window.partitionBy("mpan_id")))
    reg = registry.filter(F.col("cluster").isNotNull()).select(F.col("mpan_id").alias("_rm"), "cluster")
    j = with_median.join(reg, F.col("mpan_id") == F.col("_rm"), "inner")
    return j.select("cluster", F.col("interval_start_ts").alias("slot_ts"), "mpan_id",
                    (F.col("kwh") > factor * F.col("_median")).alias("_high"),
                    ((F.col("_median") > 0) & (F.col("kwh") < F.col("_median") / factor)).alias("_low"))


def _qualifies(affected, reporting, share: float, min_meters: int):
    return (affected >= min_meters) & (affected >= share * reporting)


def cluster_events(latest: DataFrame, registry: DataFrame, factor: float = 2, share: float = 0.5,
                   min_meters: int = 3) -> DataFrame:
    """Slots where at least ``min_meters`` and ``share`` of a cluster's reporting meters spike or drop together.

    A meter spikes above ``factor`` x its own median and drops below median / ``factor``;
    the median is exact per meter.
    """
    marked = cluster_event_meters(latest, registry, factor)
    per_slot = (marked.groupBy("cluster", "slot_ts")
                .agg(F.count(F.lit(1)).alias("reporting"), F.count_if("_high").alias("high"),
                     F.count_if("_low").alias("low")))
    sides = F.array(F.struct(F.lit("spike").alias("direction"), F.col("high").alias("affected")),
                    F.struct(F.lit("drop").alias("direction"), F.col("low").alias("affected")))
    both = per_slot.select("cluster", "slot_ts", "reporting", F.explode(sides).alias("e"))
    return (both.filter(_qualifies(F.col("e.affected"), F.col("reporting"), share, min_meters))
            .select("cluster", "slot_ts", "e.direction", "reporting", "e.affected"))


def cluster_event_hits(latest: DataFrame, registry: DataFrame, factor: float = 2, share: float = 0.5,
                       min_meters: int = 3) -> DataFrame:
    """One row per affected meter of each cluster event: cluster, slot_ts, direction, mpan_id.

    Counts come from a window over each (cluster, slot), a group of one
    feeder's meters, so no event table is joined back.
    """
    marked = cluster_event_meters(latest, registry, factor)
    w = Window.partitionBy("cluster", "slot_ts")
    counted = (marked.withColumn("_reporting", F.count(F.lit(1)).over(w))
               .withColumn("_highs", F.sum(F.col("_high").cast("int")).over(w))
               .withColumn("_lows", F.sum(F.col("_low").cast("int")).over(w)))
    spike = F.col("_high") & _qualifies(F.col("_highs"), F.col("_reporting"), share, min_meters)
    drop = F.col("_low") & _qualifies(F.col("_lows"), F.col("_reporting"), share, min_meters)
    direction = F.when(spike, "spike").when(drop, "drop")
    return (counted.withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .select("cluster", "slot_ts", "direction", "mpan_id"))


def meter_drift(latest: DataFrame, per_day: float = 0.02, min_r2: float = 0.9, min_days: int = 7) -> DataFrame:
    """Meters whose daily mean follows a steady line whose slope, relative to their mean, is large."""
    d = meter_day_means(latest)
    fit = (d.groupBy("mpan_id")
           .agg(F.count(F.lit(1)).cast("int").alias("days"), F.regr_slope("day_mean", "x").alias("_slope"),
                F.regr_r2("day_mean", "x").alias("r2"), F.avg("day_mean").alias("_mean")))
    rel = fit.withColumn("rel_slope", F.col("_slope") / F.col("_mean"))
    return (rel.filter((F.col("days") >= min_days) & (F.col("_mean") > 0) & (F.abs("rel_slope") >= per_day)
                       & (F.col("r2") >= min_r2))
            .select("mpan_id", "days", "rel_slope", "r2"))


def profile_outliers(latest: DataFrame, z: float = 3, repeats: int = 3) -> DataFrame:
    """Readings more than ``z`` population standard deviations from the meter's mean for that slot of day."""
    g = (grid_readings(latest).filter(is_number("kwh")).select("mpan_id", "interval_start_ts", "kwh")
         .withColumn("_slot", slot_of_day("interval_start_ts")))
    w = Window.partitionBy("mpan_id", "_slot")
    stats = (g.withColumn("slot_mean", F.avg("kwh").over(w))
             .withColumn("slot_std", F.stddev_pop("kwh").over(w)))
    out = stats.filter((F.col("slot_std") > 0) & (F.abs(F.col("kwh") - F.col("slot_mean")) > z * F.col("slot_std")))
    counted = out.withColumn("meter_outliers", F.count(F.lit(1)).over(Window.partitionBy("mpan_id")))
    return counted.select("mpan_id", "interval_start_ts", "kwh", "slot_mean", "slot_std", "meter_outliers",
                          (F.col("meter_outliers") >= repeats).alias("repeat"))


def slot_profiles(readings: DataFrame) -> DataFrame:
    """Count and exact sums of kWh and its square per meter and slot of day, the stored form of usual values.

    Sums are whole numbers of scaled kWh, so profiles can be added up and taken apart without rounding.
    Readings from ``HUGE_KWH`` on don't fit and are only counted, as ``huge``.
    """
    rows = grid_readings(readings).select("mpan_id", "interval_start_ts", "kwh", F.lit(1).alias("sign"))
    return _profile_of(_signed_moments(rows))


def update_profiles(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Profiles after ``changes``, the differences between two runs as ``reconcile_runs`` gives them.

    New values are added and replaced or removed ones subtracted, so the readings of other days aren't read.
    """
    sides = F.array(F.struct(F.col("kwh_after").alias("kwh"), F.lit(1).alias("sign")),
                    F.struct(F.col("kwh_before").alias("kwh"), F.lit(-1).alias("sign")))
    rows = grid_readings(changes).select("mpan_id", "interval_start_ts", F.inline(sides))
    return _profile_of(profiles.unionByName(_signed_moments(rows)))


def _signed_moments(rows: DataFrame) -> DataFrame:
    """What each reading adds to its profile (``sign`` 1) or takes from it (-1)."""
    fits = F.abs("kwh") < HUGE_KWH
    scaled = F.when(fits, F.round(F.col("kwh") * KWH_SCALE)).otherwise(0).cast("decimal(14,0)")
    return rows.filter(is_number("kwh")).select(
        "mpan_id", slot_of_day("interval_start_ts").alias("slot"), F.when(fits, F.col("sign")).otherwise(0).cast("long").alias("n"),
        (F.col("sign") * scaled).cast("decimal(38,0)").alias("total"),
        (F.col("sign") * scaled * scaled).cast("decimal(38,0)").alias("squares"),
        F.when(fits, 0).otherwise(F.col("sign")).cast("long").alias("huge"))


def _profile_of(moments: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(t).alias(c) for c, t in
            (("n", "long"), ("total", "decimal(38,0)"), ("squares", "decimal(38,0)"), ("huge", "long"))]
    return moments.groupBy("mpan_id", "slot").agg(*sums).filter((F.col("n") > 0) | (F.col("huge") > 0))


def outliers_by_profile(readings: DataFrame, profiles: DataFrame, z: float = 3) -> DataFrame:
    """Readings more than ``z`` population standard deviations from the mean that their profile holds.

    Slots of a meter with a huge reading have no usual value, so nothing is an outlier there.
    """
    n, total = F.col("n").cast("decimal(10,0)"), F.col("total").cast("decimal(19,0)")
    spread = n * F.col("squares") - total * total
    usual = profiles.filter((F.col("huge") == 0) & (spread > 0)).select(
        F.col("mpan_id").alias("_meter"), F.col("slot").alias("_slot"),
        (F.col("total").cast("double") / F.col("n") / KWH_SCALE).alias("slot_mean"),
        (F.sqrt(spread.cast("double")) / F.col("n") / KWH_SCALE).alias("slot_std"))
    rows = grid_readings(readings).filter(is_number("kwh")).select("mpan_id", "interval_start_ts", "kwh")
    joined = rows.join(usual, (F.col("mpan_id") == F.col("_meter")) & (slot_of_day("interval_start_ts") == F.col("_slot")))
    return (joined.filter(F.abs(F.col("kwh") - F.col("slot_mean")) > z * F.col("slot_std"))
            .select("mpan_id", "interval_start_ts", "kwh", "slot_mean", "slot_std"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Missing slot ranges between a meter's consecutive readings (any kWh counts).

    Each meter and day becomes a number with one bit per slot that has a reading. Repeated deliveries set
    the same bit, so raw deliveries will do, and only days are put in order, not readings.
    """
    slot = (F.unix_micros("interval_start_ts") / SLOT_MICROS).cast("long")
    days = (grid_readings(readings).select("mpan_id", slot.alias("_slot"))
            .groupBy("mpan_id", F.floor(F.col("_slot") / SLOTS_A_DAY).alias("_day"))
            .agg(F.min("_slot").alias("_first"), F.max("_slot").alias("_last"),
                 F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(_slot, {SLOTS_A_DAY}) AS INT))")).alias("_bits")))
    before = F.lag("_last").over(Window.partitionBy("mpan_id").orderBy("_day"))
    broken = ((F.col("_first") - F.col("_before") > 1)
              | (F.bit_count("_bits") < F.col("_last") - F.col("_first") + 1))
    present = F.expr(f"filter(sequence(_first, _last), s -> getbit(_bits, CAST(pmod(s, {SLOTS_A_DAY}) AS INT)) = 1)")
    read = (days.withColumn("_before", before).filter(broken)
            .select("mpan_id", F.array_compact(F.concat(F.array("_before"), present)).alias("_read")))
    pairs = F.expr("inline(transform(sequence(1, size(_read) - 1), i -> struct(_read[i - 1] AS a, _read[i] AS b)))")
    return (read.select("mpan_id", pairs).filter("b - a > 1")
            .select("mpan_id", F.timestamp_micros((F.col("a") + 1) * SLOT_MICROS).alias("gap_start"),
                    F.timestamp_micros((F.col("b") - 1) * SLOT_MICROS).alias("gap_end"),
                    (F.col("b") - F.col("a") - 1).alias("missing_slots")))


ALERT_COLUMNS = ["mpan_id", "anomaly_type", "severity", "detector", "first_ts", "last_ts"]


def checkpoint_as_dealt(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the checkpoint folder; later steps know how they are partitioned and sorted.

    Adaptive plans don't pass their partitioning on to a checkpoint, so this one step is planned without.
    Its shuffles still get the number of partitions that adaptive plans start with, which rises with the input.
    """
    spark = rows.sparkSession
    shared_root(spark)
    planned = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(shuffle_partitions(spark))}
    before = {key: spark.conf.get(key) for key in planned}
    try:
        for key, value in planned.items():
            spark.conf.set(key, value)
        return rows.checkpoint()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def detector_input(latest: DataFrame) -> DataFrame:
    """Grid readings with only the detector columns, checkpointed once for several detectors.

    The checkpoint cuts the dedupe lineage: every detector reads the same materialised rows,
    and a lost executor recomputes from files rather than from raw deliveries. Rows are partitioned
    by meter and sorted by slot, so no detector has to shuffle or sort its meters again.
    """
    return checkpoint_as_dealt(grid_readings(latest).select("mpan_id", "interval_start_ts", "kwh")
                               .repartition(shuffle_partitions(latest.sparkSession), "mpan_id")
                               .sortWithinPartitions("mpan_id", "interval_start_ts"))


def meter_pattern_alerts(latest: DataFrame, registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Typed alerts from every detector at default settings, with the taxonomy's severity."""
    latest = detector_input(latest)
    day_end = F.expr("INTERVAL 23 HOURS 30 MINUTES")
    first_last = (grid_readings(latest).groupBy(F.col("mpan_id").alias("_fm"))
                  .agg(F.min("interval_start_ts").alias("_first"), F.max("interval_start_ts").alias("_last")))
    parts = [
        stuck_meters(latest).select("mpan_id", F.lit("meter_malfunction").alias("anomaly_type"),
                                    F.lit("stuck_meters").alias("detector"), F.col("run_start").alias("first_ts"),
                                    F.col("run_end").alias("last_ts")),
        sudden_drops(latest).select("mpan_id", F.lit("theft").alias("anomaly_type"),
                                    F.lit("sudden_drops").alias("detector"),
                                    F.col("day").cast("timestamp").alias("first_ts"),
                                    (F.col("day").cast("timestamp") + day_end).alias("last_ts")),
        cluster_event_hits(latest, registry).select("mpan_id", F.lit("network_anomaly").alias("anomaly_type"),
                                                    F.lit("cluster_events").alias("detector"),
                                                    F.col("slot_ts").alias("first_ts"),
                                                    F.col("slot_ts").alias("last_ts")),
        meter_drift(latest).join(first_last, F.col("mpan_id") == F.col("_fm"), "inner")
        .select("mpan_id", F.lit("maintenance").alias("anomaly_type"), F.lit("meter_drift").alias("detector"),
                F.col("_first").alias("first_ts"), F.col("_last").alias("last_ts")),
        profile_outliers(latest).filter("repeat")
        .select("mpan_id", F.lit("maintenance").alias("anomaly_type"), F.lit("profile_outliers").alias("detector"),
                F.col("interval_start_ts").alias("first_ts"), F.col("interval_start_ts").alias("last_ts")),
    ]
    alerts = parts[0]
    for p in parts[1:]:
        alerts = alerts.unionByName(p)
    tax = taxonomy.select(F.col("id").alias("_tid"), F.col("severity"))
    return alerts.join(tax, F.col("anomaly_type") == F.col("_tid"), "left").select(*ALERT_COLUMNS)


def meter_fault_summary(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry meter: counts of findings from each detector (zeros and false when none)."""
    latest = detector_input(latest)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("mpan_id").alias(f"_{name}_m")).agg(F.count(F.lit(1)).alias(name))

    tables = [
        counts(stuck_meters(latest), "stuck_runs"),
        counts(sudden_drops(latest), "drop_days"),
        counts(cluster_event_hits(latest, registry), "cluster_hits"),
        counts(meter_drift(latest), "_drift"),
        counts(profile_outliers(latest), "outliers"),
        counts(reading_gaps(latest), "gaps"),
    ]
    out = registry.select("mpan_id", "region", "supplier")
    for t in tables:
        key = t.columns[0]
        out = out.join(t, F.col("mpan_id") == F.col(key), "left").drop(key)
    return out.select(
        "mpan_id", "region", "supplier",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stuck_runs", "drop_days", "cluster_hits")],
        (F.coalesce("_drift", F.lit(0)) > 0).alias("drifting"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("outliers", "gaps")])
