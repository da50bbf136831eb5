"""Settlement accuracy: the share of energy settled on actual (not estimated) reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import HUGE_KWH, SLOT_MICROS, exact_kwh_sum, is_number
from meterflow.operators.detectors import checkpoint_as_dealt, reading_gaps, stuck_meters
from meterflow.operators.refine import LATEST_ORDER
from meterflow.session import shuffle_partitions

KWH = "decimal(18,4)"


def _settled(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid readings of registered meters with supplier and UTC date.

    Readings are first reduced to one row per meter and day (actual and total
    energy), so the registry join sees 48x fewer rows than there are readings.
    """
    valid = latest.filter(F.col("interval_start_ts").isNotNull() & is_number("kwh"))
    actual = F.coalesce(F.col("is_actual"), F.lit(False))
    per_meter_day = (valid.groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
                     .agg(exact_kwh_sum("kwh").alias("total_kwh"),
                          exact_kwh_sum(F.when(actual, F.col("kwh")).otherwise(F.lit(0.0))).alias("actual_kwh")))
    reg = registry.select(F.col("mpan_id").alias("_rm"), "supplier")
    return per_meter_day.join(reg, F.col("mpan_id") == F.col("_rm"), "inner").drop("_rm")


def settlement_accuracy(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per supplier (as stored) and UTC date: total and actual energy and their ratio."""
    per = (_settled(latest, registry).groupBy("supplier", "day")
           .agg(exact_kwh_sum("total_kwh").alias("total_kwh"), exact_kwh_sum("actual_kwh").alias("actual_kwh")))
    return per.withColumn("accuracy", F.when(F.col("total_kwh") != 0, F.col("actual_kwh") / F.col("total_kwh")))


def accuracy_breaches(latest: DataFrame, registry: DataFrame, target: float = 0.99, k: int = 5) -> DataFrame:
    """Supplier-days under ``target`` with the ``k`` meters holding the most estimated energy."""
    settled = _settled(latest, registry)
    per = (settled.groupBy("supplier", "day")
           .agg(exact_kwh_sum("total_kwh").alias("_t"), exact_kwh_sum("actual_kwh").alias("_a")))
    breaches = (per.withColumn("accuracy", F.when(F.col("_t") != 0, F.col("_a") / F.col("_t")))
                .filter(F.col("accuracy") < target)
                .select(F.col("supplier").alias("_bs"), F.col("day").alias("_bd"), "accuracy"))
    est = (settled.withColumn("estimated_kwh",
                              F.round(F.col("total_kwh") - F.col("actual_kwh"), 4))
           .filter(F.col("estimated_kwh") > 0))
    j = est.join(breaches, F.col("supplier").eqNullSafe(F.col("_bs")) & (F.col("day") == F.col("_bd")), "inner")
    w = Window.partitionBy("supplier", "day").orderBy(F.desc("estimated_kwh"), F.asc("mpan_id"))
    # Spark turns rank <= k into a per-task group limit before the shuffle.
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("supplier", "day", "accuracy", "rank", "mpan_id", "estimated_kwh")


def supplier_estimation_trend(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per supplier and ISO week: energy, energy on estimated reads, their share and its weekly change.

    The week-on-week change is a window over one supplier's weeks, a series
    bounded by the calendar span.
    """
    settled = _settled(latest, registry).withColumn("week_start", F.to_date(F.date_trunc("week", "day")))
    weekly = (settled.groupBy("supplier", "week_start")
              .agg(exact_kwh_sum("total_kwh").alias("total_kwh"), exact_kwh_sum("actual_kwh").alias("_actual")))
    estimated = F.round(F.col("total_kwh") - F.col("_actual"), 4)
    shares = (weekly.withColumn("estimated_kwh", estimated)
              .withColumn("estimated_share", F.when(F.col("total_kwh") != 0,
                                                    F.col("estimated_kwh") / F.col("total_kwh"))))
    w = Window.partitionBy("supplier").orderBy("week_start")
    return (shares.withColumn("share_change", F.col("estimated_share") - F.lag("estimated_share").over(w))
            .select("supplier", "week_start", "total_kwh", "estimated_kwh", "estimated_share", "share_change"))


def _per_supplier_day(meter_days: DataFrame, registry: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures of ``meter_days`` per supplier, day and ``keys``; unregistered meters drop out."""
    reg = registry.select(F.col("mpan_id").alias("_rm"), "supplier")
    measures = [c for c in meter_days.columns if c not in ("mpan_id", "day", *keys)]
    return (meter_days.join(reg, F.col("mpan_id") == F.col("_rm"))
            .groupBy("supplier", "day", *keys).agg(*(F.sum(c).alias(c) for c in measures)))


def _exact(kwh: Column) -> Column:
    """kWh as a decimal, so that sums don't depend on their order; 0 unless it is a number below ``HUGE_KWH``."""
    return F.when(is_number(kwh) & (F.abs(kwh) < HUGE_KWH), kwh.cast(KWH)).otherwise(F.lit(0).cast(KWH))


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part.cast("double") / total.cast("double"))


def settlement_corrections(delivered: DataFrame, registry: DataFrame, run_at: Column) -> DataFrame:
    """Per supplier and day: readings that deliveries since ``run_at`` added, removed or changed, and their effect.

    Both runs' winning deliveries come from one aggregation per meter and slot.
    """
    delivery = F.struct(*LATEST_ORDER, "is_actual")
    known = F.col("ingested_at").isNull() | (F.col("ingested_at") < run_at)
    runs = (delivered.filter(F.col("interval_start_ts").isNotNull() & F.col("mpan_id").isNotNull())
            .groupBy("interval_start_ts", "mpan_id")
            .agg(F.max(F.when(known, delivery)).alias("_b"), F.max(delivery).alias("_a")))
    before, after = is_number("_b.kwh"), is_number("_a.kwh")
    differs = F.col("_b.kwh") != F.col("_a.kwh")
    meter_days = (runs.filter(before | after)
                  .groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
                  .agg(F.count_if(after & ~before).alias("added"), F.count_if(before & ~after).alias("removed"),
                       F.count_if(before & after & differs).alias("changed"),
                       F.sum(_exact(F.col("_b.kwh"))).alias("_before"), F.sum(_exact(F.col("_a.kwh"))).alias("_after"),
                       F.sum(F.when(F.col("_b.is_actual"), _exact(F.col("_b.kwh"))).otherwise(0)).alias("_before_act"),
                       F.sum(F.when(F.col("_a.is_actual"), _exact(F.col("_a.kwh"))).otherwise(0)).alias("_after_act")))
    return _per_supplier_day(meter_days, registry).select(
        "supplier", "day", "added", "removed", "changed", F.col("_before").cast("double").alias("kwh_before"),
        F.col("_after").cast("double").alias("kwh_after"),
        (F.col("_after") - F.col("_before")).cast("double").alias("kwh_diff"),
        _share(F.col("_before_act"), F.col("_before")).alias("accuracy_before"),
        _share(F.col("_after_act"), F.col("_after")).alias("accuracy_after"))


def settlement_history(delivered: DataFrame, registry: DataFrame) -> DataFrame:
    """Per supplier, day and delivery date: energy and accuracy known by the end of that date.

    A later delivery date always wins, so each date's best delivery of a slot replaces the one before
    it. Only these differences are summed; no day is settled again for every delivery date.
    """
    delivery = F.struct(*LATEST_ORDER, "is_actual")
    best = (delivered.filter(F.col("interval_start_ts").isNotNull() & F.col("mpan_id").isNotNull())
            .groupBy("interval_start_ts", "mpan_id", F.to_date("ingested_at").alias("delivered_on"))
            .agg(F.max(delivery).alias("_d")))
    kwh = _exact(F.col("_d.kwh"))
    valued = best.select("interval_start_ts", "mpan_id", "delivered_on", kwh.alias("_total"),
                         F.when(F.col("_d.is_actual"), kwh).otherwise(F.lit(0).cast(KWH)).alias("_actual"))
    slot = Window.partitionBy("interval_start_ts", "mpan_id").orderBy(F.asc_nulls_first("delivered_on"))

    def change(name: str) -> Column:
        return F.col(name) - F.coalesce(F.lag(name).over(slot), F.lit(0).cast(KWH))

    changes = valued.select("interval_start_ts", "mpan_id", "delivered_on", change("_total").alias("_total"),
                            change("_actual").alias("_actual"))
    meter_days = (changes.groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"), "delivered_on")
                  .agg(F.sum("_total").alias("_total"), F.sum("_actual").alias("_actual")))
    # One supplier-day's delivery dates, a series bounded by the calendar.
    series = Window.partitionBy("supplier", "day").orderBy(F.asc_nulls_first("delivered_on"))
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    known = (_per_supplier_day(meter_days, registry, "delivered_on")
             .withColumn("_total", F.sum("_total").over(so_far)).withColumn("_actual", F.sum("_actual").over(so_far))
             .filter(F.col("delivered_on").isNotNull()))
    return known.select(
        "supplier", "day", "delivered_on", F.col("_total").cast("double").alias("total_kwh"),
        (F.col("_total") - F.coalesce(F.lag("_total").over(series), F.lit(0))).cast("double").alias("kwh_change"),
        _share(F.col("_actual"), F.col("_total")).alias("accuracy"))


def settlement_lineage(delivered: DataFrame, latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per supplier, day and delivery file: rows delivered, readings settled from it and their energy."""
    keys = ["mpan_id", F.to_date("interval_start_ts").alias("day"), "source_file"]
    none = F.lit(0).cast("long")
    arrived = (delivered.filter(F.col("interval_start_ts").isNotNull()).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("delivered"))
               .select("*", none.alias("settled"), F.lit(0).cast(KWH).alias("settled_kwh")))
    settled = (latest.filter(F.col("interval_start_ts").isNotNull() & is_number("kwh")).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("settled"), F.sum(_exact(F.col("kwh"))).alias("settled_kwh"))
               .withColumn("delivered", none))
    return (_per_supplier_day(arrived.unionByName(settled), registry, "source_file")
            .withColumn("settled_kwh", F.col("settled_kwh").cast("double")))


def _slots_per_day(ranges: DataFrame, start: str, end: str, days: DataFrame, name: str) -> DataFrame:
    """Half-hour slots inside a meter's ranges, both ends included, on each of its UTC dates in ``days``.

    A range can span decades when a clock was reset, so it isn't split into days. Both midnights of a date get
    the number of range slots before them; the date has as many as these differ by. Ranges must not overlap.
    """
    first = F.unix_micros(start)
    midnights = F.array(*(F.unix_micros(F.date_add("day", n).cast("timestamp")) for n in (0, 1)))
    spans = ranges.select("mpan_id", F.lit(None).cast("date").alias("_d"), first.alias("_t"), first.alias("_from"),
                          ((F.unix_micros(end) - first) / SLOT_MICROS + 1).cast("long").alias("_n"))
    asked = days.select("mpan_id", F.col("day").alias("_d"), F.explode(midnights).alias("_t"))
    so_far = Window.partitionBy("mpan_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    begun = F.max(F.when(F.col("_from").isNotNull(), F.struct("_from", "_n"))).over(so_far)
    counted = (spans.unionByName(asked, allowMissingColumns=True)
               .withColumn("_last", begun).withColumn("_all", F.sum("_n").over(so_far)).filter(F.col("_d").isNotNull()))
    ahead = F.greatest(F.col("_last._n") - ((F.col("_t") - F.col("_last._from")) / SLOT_MICROS).cast("long"), F.lit(0))
    before = F.coalesce(F.col("_all") - ahead, F.lit(0))
    return counted.groupBy(F.col("mpan_id").alias("_m"), "_d").agg((F.max(before) - F.min(before)).alias(name))


def accuracy_breach_causes(latest: DataFrame, registry: DataFrame, target: float = 0.99,
                           late_hours: int = 48) -> DataFrame:
    """Supplier-days under ``target``: each meter with estimated reads, its share of the loss and signs of a cause.

    The signs are slots missing, delivered late or stuck on one value on that day. The latest
    readings are brought together by meter once, since every step follows the meters.
    """
    estimated = is_number("kwh") & ~F.coalesce("is_actual", F.lit(False))
    delay = F.unix_micros("ingested_at") - F.unix_micros("interval_start_ts")
    rows = (latest.filter(F.col("interval_start_ts").isNotNull() & F.col("mpan_id").isNotNull())
            .select("mpan_id", "interval_start_ts", "kwh", estimated.alias("_is_estimated"),
                    (delay > late_hours * 2 * SLOT_MICROS).alias("_is_late")))
    # A task then sums up and sorts the same readings several times at once, so it gets fewer of them.
    latest = checkpoint_as_dealt(rows.repartition(3 * shuffle_partitions(latest.sparkSession), "mpan_id")
                                 .sortWithinPartitions("mpan_id", F.to_date("interval_start_ts"), "interval_start_ts"))
    # Totals, breaches and both signs start from these rows, a small part of the readings.
    meter_days = checkpoint_as_dealt(
        latest.groupBy("mpan_id", F.to_date("interval_start_ts").alias("day"))
        .agg(F.sum(_exact(F.col("kwh"))).alias("_total"),
             F.sum(F.when(F.col("_is_estimated"), _exact(F.col("kwh"))).otherwise(0)).alias("_estimated"),
             F.count_if("_is_estimated").alias("estimated_slots"), F.count_if("_is_late").alias("late_slots")))
    totals = _per_supplier_day(meter_days.select("mpan_id", "day", "_total", "_estimated"), registry)
    accuracy = _share(F.col("_total") - F.col("_estimated"), F.col("_total"))
    breaches = totals.filter(accuracy < target).select(F.col("supplier").alias("_bs"), F.col("day").alias("_bd"),
                                                       F.col("_total").alias("_all"))
    reg = registry.select(F.col("mpan_id").alias("_rm"), "supplier")
    found = (meter_days.filter("estimated_slots > 0").join(reg, F.col("mpan_id") == F.col("_rm"))
             .join(breaches, F.col("supplier").eqNullSafe(F.col("_bs")) & (F.col("day") == F.col("_bd"))))
    days = meter_days.filter("estimated_slots > 0").select("mpan_id", "day")
    for signs in (_slots_per_day(reading_gaps(latest), "gap_start", "gap_end", days, "missing_slots"),
                  _slots_per_day(stuck_meters(latest), "run_start", "run_end", days, "stuck_slots")):
        found = found.join(signs, (F.col("mpan_id") == F.col("_m")) & (F.col("day") == F.col("_d")),
                           "left").drop("_m", "_d")
    none = F.lit(0).cast("long")
    return found.select("supplier", "day", "mpan_id", "estimated_slots",
                        F.col("_estimated").cast("double").alias("estimated_kwh"),
                        _share(F.col("_estimated"), F.col("_all")).alias("accuracy_loss"),
                        F.coalesce("missing_slots", none).alias("missing_slots"), "late_slots",
                        F.coalesce("stuck_slots", none).alias("stuck_slots"))
