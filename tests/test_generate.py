"""The synthetic reading generator's profiles."""

import pytest
from pyspark.sql import functions as F

from meterflow.sources.generate import generate_readings


def test_seed_profile_values(spark):
    df = generate_readings(spark, meters=10, days=2)
    assert df.count() == 10 * 2 * 48
    at = {(r.household_id, r.interval_start_ts.hour, r.interval_start_ts.minute): r.kwh for r in df.collect()}
    assert at[(0, 0, 0)] == 0.7 and at[(0, 12, 0)] == 0.62 and at[(9, 0, 0)] == 0.88
    assert df.select("mpan_id").distinct().count() == 10


def test_flat_and_noisy_bounds(spark):
    flat = {r.kwh for r in generate_readings(spark, meters=100, days=1, start="2024-02-14", profile="flat")
            .select("kwh").distinct().collect()}
    assert flat == {0.3, 0.36, 0.42, 0.48, 0.54}
    noisy = generate_readings(spark, meters=20, days=7, profile="noisy")
    lo, hi = noisy.agg(F.min("kwh"), F.max("kwh")).first()
    assert 0.4 <= lo and hi <= 1.188
    with pytest.raises(ValueError):
        generate_readings(spark, profile="other")
