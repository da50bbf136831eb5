"""Jobs without expected-result SQL, checked against brute-force computations on the same tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from meterflow.operators import detectors, refine
from meterflow.plans import alerts, model, patterns, pipeline, readings, reports


def test_approx_daily_meters_within_five_percent(spark, medium):
    got = {r.day: r.approx_meters for r in reports.approx_daily_meters(spark, medium).collect()}
    raw = spark.read.parquet(f"{medium}/meter_readings.parquet").filter("mpan_id IS NOT NULL AND "
                                                                       "interval_start_ts IS NOT NULL")
    exact = {r.day: r.n for r in raw.groupBy(F.to_date("interval_start_ts").alias("day"))
             .agg(F.count_distinct("mpan_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_group_values_of_the_right_rank(spark, medium):
    out = {r.region: r for r in reports.approx_consumption_quantiles(spark, medium).collect()}
    daily = readings.daily_consumption(spark, medium).filter("NOT isnan(total_kwh) AND day IS NOT NULL")
    reg = spark.read.parquet(f"{medium}/meter_registry.parquet").select("mpan_id", "region")
    values = {}
    for r in daily.join(reg, "mpan_id").select("region", "total_kwh").collect():
        values.setdefault(r.region, []).append(r.total_kwh)
    assert set(out) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert out[region].meter_days == n
        for q, got in ((0.5, out[region].p50), (0.9, out[region].p90), (0.99, out[region].p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_exact_repeatable_and_seeded(spark, small):
    a = model.sample_readings(spark, small, n=100, seed=7).collect()
    b = model.sample_readings(spark, small, n=100, seed=7).collect()
    c = model.sample_readings(spark, small, n=100, seed=8).collect()
    def key(r):
        return (str(r.mpan_id), str(r.interval_start_ts))

    assert len(a) == 100 and len({key(r) for r in a}) == 100
    assert sorted(map(key, a)) == sorted(map(key, b)) and sorted(map(key, a)) != sorted(map(key, c))
    total = readings.dedupe_readings(spark, small).count()
    assert model.sample_readings(spark, small, n=total + 50, seed=7).count() == total


def test_role_shapes_and_refusals(spark, small):
    research = pipeline.read_as_role(spark, small, "MARKET_MONITOR", "readings")
    assert research.columns == ["mpan_display", "interval_start_ts", "kwh", "ingested_at"]
    assert research.filter(F.col("mpan_display").rlike("^[0-9]{13}$")).count() == 0
    for role, dataset in (("RESEARCH_ANALYST", "anomalies"), ("CONTRACTOR", "readings"), (None, "readings")):
        with pytest.raises(PermissionError):
            pipeline.read_as_role(spark, small, role, dataset)


def test_share_has_no_raw_ids(spark, small):
    manifest = {r.table_name: r for r in pipeline.publish_share(spark, small).collect()}
    assert set(manifest) == {"gold_consumption_curated", "gold_anomalies"}
    shared = pipeline.read_share(spark, small, "gold_anomalies")
    assert shared.count() == manifest["gold_anomalies"].row_count
    assert shared.filter(F.trim("mpan_id").rlike("^[0-9]{13}$")).count() == 0


def test_batch_refresh_counts(spark, small):
    counts = {r.table_name: r.rows for r in pipeline.meter_batch_refresh(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/meter_readings.parquet")
    silver = refine.refine_silver(raw)
    assert counts["bronze"] == raw.count()
    assert counts["silver"] == counts["gold"] == counts["curated"] == silver.count()
    assert counts["daily"] == refine.daily_consumption(silver).count()


def test_batch_refresh_can_be_rerun(spark, small):
    prefix = f"rerun_{uuid.uuid4().hex[:8]}"
    first, second = ({r.table_name: r.rows for r in pipeline.meter_batch_refresh(spark, small, prefix=prefix).collect()}
                     for _ in range(2))
    assert second.pop("bronze") == 2 * first.pop("bronze")
    assert second == first
    assert spark.table(f"{prefix}_gold.consumption_half_hourly").count() == second["gold"]


def test_alerts_and_summary_agree_with_detectors(spark, medium):
    latest = readings.latest_readings(spark, medium)
    alerts_df = patterns.meter_pattern_alerts(spark, medium)
    by_detector = {r.detector: r["count"] for r in alerts_df.groupBy("detector").count().collect()}
    assert by_detector.get("stuck_meters", 0) == detectors.stuck_meters(latest).count()
    assert by_detector.get("profile_outliers", 0) == detectors.profile_outliers(latest).filter("repeat").count()
    severity = {r.anomaly_type: r.severity for r in alerts_df.select("anomaly_type", "severity").distinct().collect()}
    assert severity.get("meter_malfunction", "medium") == "medium"
    summary = patterns.meter_fault_summary(spark, medium)
    assert summary.count() == spark.read.parquet(f"{medium}/meter_registry.parquet").count()
    gaps = detectors.reading_gaps(latest).join(summary.select("mpan_id"), "mpan_id", "left_semi").count()
    assert summary.agg(F.sum("gaps")).first()[0] == gaps


def test_label_changes_are_flagged(spark, small):
    out = alerts.reclassify_anomalies(spark, small)
    stored = spark.read.parquet(f"{small}/anomalies.parquet")
    assert out.count() == stored.count()
    assert out.filter("label_changed").count() > 0


def test_score_anomalies_quality_and_ids(spark, medium):
    new = model.score_anomalies(spark, medium)
    stored = spark.read.parquet(f"{medium}/anomalies.parquet")
    rows = new.collect()
    numbers = sorted(int(r.anomaly_id[3:]) for r in rows)
    top = stored.select(F.regexp_extract("anomaly_id", "^an_([0-9]+)$", 1).alias("n")).filter("n != ''") \
        .agg(F.max(F.col("n").cast("long"))).first()[0]
    assert numbers == list(range(top + 1, top + 1 + len(rows)))
    keys = {(r.mpan_id, r.interval_start_ts) for r in stored.select("mpan_id", "interval_start_ts").collect()}
    assert not any((r.mpan_id, r.interval_start_ts) in keys for r in rows)
    latest = readings.dedupe_readings(spark, medium)
    spikes = latest.filter("kwh >= 8 AND NOT isnan(kwh) AND interval_start_ts IS NOT NULL").collect()
    fresh = [(r.mpan_id, r.interval_start_ts) for r in spikes if (r.mpan_id, r.interval_start_ts) not in keys]
    flagged = {(r.mpan_id, r.interval_start_ts) for r in rows}
    # Spikes already stored are never re-flagged; the rest must be caught.
    assert sum(k in flagged for k in fresh) >= 0.95 * len(fresh)
    assert all(r.created_at.year == 2024 and r.created_at.month == 2 for r in rows)


def test_batch_refresh_finds_the_latest_readings_once(spark, small, monkeypatch):
    plans, train = [], pipeline.model.train
    monkeypatch.setattr(pipeline.model, "train", lambda spark, features, store: (
        plans.append(features._jdf.queryExecution().optimizedPlan().toString()), train(spark, features, store)))
    pipeline.meter_batch_refresh(spark, small)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
