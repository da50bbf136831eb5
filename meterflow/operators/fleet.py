"""The clean reading history and what it says about the fleet: full series, load profiles, churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import exact_kwh_sum, is_number, slot_of_day
from meterflow.operators.detectors import reading_gaps
from meterflow.operators.refine import dedupe_latest, grid_readings, validate_readings


def clock_reset(ts: str) -> Column:
    """True for a time on 1970-01-01 UTC, where a meter lands that lost its clock."""
    return F.to_date(ts) == F.lit("1970-01-01").cast("date")


def trimmed_id(mpan: str) -> Column:
    """The meter id without surrounding spaces; an empty id is NULL."""
    return F.nullif(F.trim(mpan), F.lit(""))


def split_readings(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid deliveries; together they hold every delivered row once.

    Meter ids are trimmed first. Besides the checks of ``validate_readings``, a clock reset makes a
    row invalid. Invalid rows carry their ``reasons``.
    """
    tagged = validate_readings(delivered.withColumn("mpan_id", trimmed_id("mpan_id"))).drop("is_valid")
    reset = F.when(F.coalesce(clock_reset("interval_start_ts"), F.lit(False)), F.array(F.lit("clock_reset")))
    tagged = tagged.withColumn("reasons", F.concat("reasons", F.coalesce(reset, F.array().cast("array<string>"))))
    valid = F.size("reasons") == 0
    return tagged.filter(valid).drop("reasons"), tagged.filter(~valid)


def clean_readings(valid: DataFrame) -> DataFrame:
    """The latest valid delivery per meter and slot, so a bad re-delivery never replaces a good reading."""
    return dedupe_latest(valid)


def complete_series(clean: DataFrame) -> DataFrame:
    """Every half-hour slot of a meter from its first to its last clean reading.

    A missing slot takes the meter's mean for that time of day, else its mean over all slots. Both
    come from one row per meter with at most 48 means; only the missing slots are generated.
    """
    per_slot = (clean.groupBy("mpan_id", slot_of_day("interval_start_ts").alias("_slot"))
                .agg(exact_kwh_sum("kwh").alias("_kwh"), F.count("kwh").alias("_n")))
    usual = (per_slot.groupBy(F.col("mpan_id").alias("_meter"))
             .agg(F.map_from_entries(F.collect_list(F.struct("_slot", F.col("_kwh") / F.col("_n")))).alias("_means"),
                  (F.sum("_kwh") / F.sum("_n")).alias("_mean")))
    slots = F.sequence("gap_start", "gap_end", F.expr("INTERVAL 30 MINUTES"))
    missing = reading_gaps(clean).select("mpan_id", F.explode(slots).alias("interval_start_ts"))
    estimate = F.coalesce(F.try_element_at("_means", slot_of_day("interval_start_ts")), F.col("_mean"))
    filled = (missing.join(usual, F.col("mpan_id") == F.col("_meter"))
              .select("mpan_id", "interval_start_ts", estimate.alias("kwh"), F.lit(False).alias("is_actual"),
                      F.lit(True).alias("filled")))
    return clean.select("mpan_id", "interval_start_ts", "kwh", "is_actual",
                        F.lit(False).alias("filled")).unionByName(filled)


def cluster_load_profile(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feeder cluster and slot of day: days with a load, mean and peak load, and mean energy per reading."""
    usable = (grid_readings(latest).filter(is_number("kwh") & ~clock_reset("interval_start_ts"))
              .select("mpan_id", "interval_start_ts", "kwh"))
    clusters = (registry.filter(F.col("cluster").isNotNull())
                .select(F.col("mpan_id").alias("_meter"), "cluster"))
    loads = (usable.join(clusters, F.col("mpan_id") == F.col("_meter"))
             .groupBy("cluster", "interval_start_ts")
             .agg(exact_kwh_sum("kwh").alias("_load"), F.count(F.lit(1)).alias("_readings")))
    return (loads.groupBy("cluster", slot_of_day("interval_start_ts").alias("slot_of_day"))
            .agg(F.count(F.lit(1)).alias("days"), (exact_kwh_sum("_load") / F.count(F.lit(1))).alias("mean_kwh"),
                 F.max("_load").alias("peak_kwh"), (exact_kwh_sum("_load") / F.sum("_readings"))
                 .alias("mean_meter_kwh")))


def meter_churn(delivered: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC day with readings: fleet size, meters that start or stop, and registered meters.

    Deliveries shrink to one row per meter and day before anything else. The running totals are
    windows over one row per calendar day.
    """
    meter_days = (delivered.select(trimmed_id("mpan_id").alias("mpan_id"), "interval_start_ts")
                  .filter(F.col("mpan_id").isNotNull() & ~clock_reset("interval_start_ts"))
                  .groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
                  .agg(F.min("interval_start_ts").alias("_first")))
    spans = meter_days.groupBy("mpan_id").agg(F.min("_first").alias("_first"), F.min("day").alias("_start"),
                                              F.max("day").alias("_stop"))
    known = (registry.groupBy(F.col("mpan_id").alias("_meter"))
             .agg(F.min("registered_at").alias("_registered_at")))
    in_time = F.coalesce(F.col("_registered_at") <= F.col("_first"), F.lit(False))
    spans = spans.join(known, F.col("mpan_id") == F.col("_meter"), "left").withColumn("_in_time", in_time)

    counts = ["_reads", "started", "stopped", "started_registered", "_registered"]

    def events(rows: DataFrame, day: Column, **marks: Column) -> DataFrame:
        one = {name: marks.get(name, F.lit(0)).cast("long") for name in counts}
        return rows.groupBy(day.alias("day")).agg(*(F.sum(c).alias(name) for name, c in one.items()))

    per_day = (events(meter_days, F.col("day"), _reads=F.lit(1))
               .unionByName(events(spans, F.col("_start"), started=F.lit(1), started_registered=F.col("_in_time")))
               .unionByName(events(spans, F.col("_stop"), stopped=F.lit(1)))
               .unionByName(events(registry.filter("registered_at IS NOT NULL"), F.to_date("registered_at"),
                                   _registered=F.lit(1)))
               .groupBy("day").agg(*(F.sum(c).alias(c) for c in counts)))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last_day = F.max(F.when(F.col("_reads") > 0, F.col("day"))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (per_day
            .withColumn("fleet", F.sum("started").over(so_far) - F.sum("stopped").over(so_far) + F.col("stopped"))
            .withColumn("registered", F.sum("_registered").over(so_far))
            .withColumn("stopped", F.when(F.col("day") == last_day, F.lit(0)).otherwise(F.col("stopped")))
            .filter(F.col("_reads") > 0)
            .select("day", "fleet", "started", "stopped", "started_registered",
                    (F.col("started") - F.col("started_registered")).alias("started_unregistered"), "registered"))


def registry_reconciliation(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Meters whose readings and registry row disagree, per kind of disagreement, with the energy it concerns.

    Readings are added up per stored id and household before they meet the registry.
    """
    meter = F.trim("mpan_id")
    held = (latest.filter(meter != "").groupBy(meter.alias("meter"), (F.col("mpan_id") != meter).alias("padded"), "household_id")
            .agg(F.count("*").alias("n"), exact_kwh_sum(F.when(is_number("kwh"), F.col("kwh"))).alias("kwh")))
    known = registry.select(F.col("mpan_id").alias("_id"), F.col("household_id").alias("_household"),
                            (F.coalesce(F.trim("supplier"), F.lit("")) == "").alias("_unsupplied"))
    issues = {"unregistered": F.col("_id").isNull(), "silent": F.col("meter").isNull(),
              "padded_id": F.col("_id").isNotNull() & F.col("padded"),
              "other_household": F.col("household_id") != F.col("_household"),
              "no_supplier": F.col("_unsupplied") & F.col("meter").isNotNull()}
    found = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in issues.items())))
    return (held.join(known, F.col("meter") == F.col("_id"), "full_outer")
            .select(F.coalesce("meter", "_id").alias("mpan_id"), F.explode(found).alias("issue"), "n", "kwh")
            .groupBy("mpan_id", "issue").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
                                             F.coalesce(exact_kwh_sum("kwh"), F.lit(0.0)).alias("kwh")))


def settlement_run(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy per supplier and slot of gap-free series, split by how it is known; the supplier NULL has the rest.

    Delivered energy has four decimals and is summed exactly; estimates of filled slots have any number of them.
    """
    suppliers = registry.select(F.col("mpan_id").alias("_id"), "supplier")
    kind = F.when(F.col("filled"), "filled").when(F.col("is_actual"), "actual").otherwise("estimated")

    def energy(name: str) -> Column:
        add = F.sum if name == "filled" else exact_kwh_sum
        return F.coalesce(add(F.when(kind == name, F.col("kwh"))), F.lit(0.0)).alias(f"{name}_kwh")

    total = F.col("actual_kwh") + F.col("estimated_kwh") + F.col("filled_kwh")
    return (series.join(suppliers, F.col("mpan_id") == F.col("_id"), "left").groupBy("supplier", "interval_start_ts")
            .agg(F.count("*").alias("meters"), *map(energy, ["actual", "estimated", "filled"]))
            .withColumn("total_kwh", total)
            .withColumn("accuracy", F.when(F.col("total_kwh") != 0, F.col("actual_kwh") / F.col("total_kwh"))))
