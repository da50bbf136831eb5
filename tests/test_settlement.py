"""Signs of a cause behind low settlement accuracy."""

import datetime as dt

from meterflow.operators import settlement
from meterflow.operators.settlement import _slots_per_day

UTC = dt.timezone.utc


def test_slots_of_a_range_over_decades_are_counted_only_on_the_days_asked_for(spark):
    """A meter whose clock was reset to 1970 has one gap of 54 years."""
    ranges = spark.createDataFrame(
        [("a", dt.datetime(1970, 1, 1, 0, 30, tzinfo=UTC), dt.datetime(2024, 1, 2, 0, 30, tzinfo=UTC)),
         ("a", dt.datetime(2024, 1, 2, 22, tzinfo=UTC), dt.datetime(2024, 1, 3, 0, tzinfo=UTC))],
        "mpan_id STRING, s TIMESTAMP, e TIMESTAMP")
    days = spark.createDataFrame([("a", dt.date(2024, 1, d)) for d in (1, 2, 3, 4)] + [("b", dt.date(2024, 1, 1))],
                                 "mpan_id STRING, day DATE")
    counted = _slots_per_day(ranges, "s", "e", days, "n").collect()
    assert {(r._m, r._d.day): r.n for r in counted} == {("a", 1): 48, ("a", 2): 2 + 4, ("a", 3): 1, ("a", 4): 0, ("b", 1): 0}


def test_readings_are_brought_together_by_meter_once(spark, monkeypatch):
    """No sign of a cause shuffles the readings again; those without a meter or a slot count nowhere."""
    plans = []
    for name in ("reading_gaps", "stuck_meters"):
        def recorded(rows, find=getattr(settlement, name)):
            found = find(rows)
            plans.append(found._jdf.queryExecution().executedPlan().toString())
            return found

        monkeypatch.setattr(settlement, name, recorded)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    slots = [start + dt.timedelta(minutes=30 * n) for n in (0, 1, 2, 3, 4, 5, 8)]
    late = start + dt.timedelta(days=2, hours=1, minutes=15)
    rows = [("a", slot, 1.0, late, n > 0) for n, slot in enumerate(slots)]
    rows += [("b", start, 3.0, None, True), (None, start, 5.0, late, False), ("a", None, 5.0, late, False)]
    latest = spark.createDataFrame(rows, "mpan_id STRING, interval_start_ts TIMESTAMP, kwh DOUBLE, ingested_at TIMESTAMP, is_actual BOOLEAN")
    registry = spark.createDataFrame([("a", None), ("b", None)], "mpan_id STRING, supplier STRING")
    causes = settlement.accuracy_breach_causes(latest, registry).collect()
    assert [tuple(r) for r in causes] == [(None, start.date(), "a", 1, 1.0, 0.1, 2, 3, 6)]
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
