"""The isolation forest: a hand-built tree, planted outliers, and repeatable scores."""

import numpy as np
import pandas as pd
import pytest

from meterflow.operators import forest


def test_average_path():
    assert forest.average_path(1) == 0.0 and forest.average_path(2) == 1.0
    assert abs(forest.average_path(256) - 10.2448) < 1e-3


def test_hand_built_tree_scores():
    # One tree: root splits kwh at 5; left is a leaf of 255 rows, right a leaf of 1 row.
    nodes = pd.DataFrame({"tree": [0, 0, 0], "node": [0, 1, 2], "feature": [0, -1, -1],
                          "split": [5.0, np.nan, np.nan], "size": [256, 255, 1]})
    f = forest.Forest.from_nodes(nodes, 256, 8)
    x = np.array([[1.0, 0, 1], [9.0, 0, 1]])
    c = forest.average_path(256)
    expected = [2 ** (-(1 + forest.average_path(255)) / c), 2 ** (-1 / c)]
    assert np.allclose(f.score(x), expected)


def test_steps_equal_a_walk_of_every_tree(spark):
    feats = forest.eligible(_grid(spark, 5))
    model = forest.fit_forest(feats, trees=30, sample_size=200, seed=3).forest
    splits = model.steps()[0]
    # Readings on a split, beside it, and far outside the range of the training data.
    kwh = np.r_[splits, np.nextafter(splits, -np.inf), -np.inf, np.inf, -3.0, 1e9]
    draw = np.random.default_rng(2)
    rows = pd.DataFrame({"kwh": kwh, "hour": draw.integers(0, 24, len(kwh)), "day_of_week": draw.integers(1, 8, len(kwh))})
    scored = forest.score_frame(spark.createDataFrame(rows), model, forest.FEATURES).toPandas()
    assert np.array_equal(scored["anomaly_score"], model.score(scored[forest.FEATURES].to_numpy()))


def _grid(spark, outliers):
    rng = np.random.default_rng(5)
    rows = [(f"m{m}", i, round(float(rng.uniform(0.2, 1.6)), 4), (i // 2) % 24, 1 + (i // 48) % 7)
            for m in range(12) for i in range(336)]
    rows += [(f"m{m}", 1000 + m, 12.8 + 7 * m, 3, 2) for m in range(outliers)]
    pdf = pd.DataFrame(rows, columns=["mpan_id", "slot", "kwh", "hour", "day_of_week"])
    df = spark.createDataFrame(pdf)
    return df.selectExpr("mpan_id", "timestamp_seconds(slot * 1800) AS interval_start_ts", "kwh", "hour",
                         "day_of_week")


def test_scores_do_not_depend_on_partitioning(spark):
    feats = _grid(spark, 5)
    fit = forest.fit_forest(feats, trees=20, sample_size=128, seed=7)
    a = forest.score_frame(forest.eligible(feats), fit.forest, forest.KEY)
    b = forest.score_frame(forest.eligible(feats.repartition(5)), fit.forest, forest.KEY)
    sa = {(r.mpan_id, r.interval_start_ts): r.anomaly_score for r in a.collect()}
    sb = {(r.mpan_id, r.interval_start_ts): r.anomaly_score for r in b.collect()}
    assert sa == sb and all(0 < v <= 1 for v in sa.values())


def test_quality_on_meter_readings(spark, medium):
    """About 1% of readings score above the threshold, and every spike of 8 kWh or more does."""
    from pyspark.sql import functions as F
    from meterflow.operators import refine

    latest = refine.dedupe_latest(spark.read.parquet(f"{medium}/meter_readings.parquet"))
    feats = forest.model_features(latest)
    fit = forest.fit_forest(feats)
    scored = forest.score_frame(forest.eligible(feats), fit.forest, forest.KEY + ["kwh"])
    r = scored.agg(F.avg((F.col("anomaly_score") > fit.threshold).cast("int")).alias("share"),
                   F.count_if(F.col("kwh") >= 8).alias("spikes"),
                   F.count_if((F.col("kwh") >= 8) & (F.col("anomaly_score") > fit.threshold)).alias("hit")).first()
    assert 0.5 < fit.threshold < 1 and 0.005 <= r.share <= 0.015
    assert r.spikes > 0 and r.hit >= 0.95 * r.spikes


def test_fit_is_repeatable(spark):
    feats = _grid(spark, 2)
    a = forest.fit_forest(feats, trees=10, sample_size=64, seed=1)
    b = forest.fit_forest(feats.repartition(3), trees=10, sample_size=64, seed=1)
    assert a.threshold == pytest.approx(b.threshold)
    assert np.array_equal(a.forest.feature, b.forest.feature)


def test_refuses_fewer_than_two_rows(spark):
    one = _grid(spark, 0).limit(1)
    with pytest.raises(ValueError):
        forest.fit_forest(one)


def test_rows_that_no_tree_draws_are_dropped_by_a_compiled_filter(spark):
    rows = spark.range(5000).selectExpr("CAST(id AS STRING) AS mpan_id", "timestamp_seconds(id * 1800) AS interval_start_ts",
                                        "CAST(id % 7 AS DOUBLE) AS kwh", "CAST(id % 24 AS INT) AS hour", "1 AS day_of_week")
    few = forest.tree_samples(rows, 5000, 5, 16, 3)
    assert "least(" in few._jdf.queryExecution().optimizedPlan().toString()
    everyone = forest.tree_samples(rows, 5000, 5, 16, 3, bound=1.0)
    assert sorted(few.collect()) == sorted(everyone.collect())


def test_training_stores_its_samples_but_not_the_features_again(spark, monkeypatch):
    stored, write = [], forest.written
    monkeypatch.setattr(forest, "written", lambda df, path: (stored.append(path.rsplit("/", 1)[1]), write(df, path))[1])
    rows = spark.range(500).selectExpr("cast(id AS STRING) AS mpan_id", "timestamp_seconds(id * 1800) AS interval_start_ts",
                                       "id % 7 + 0.5D AS kwh")
    forest.fit_forest(forest.model_features(rows), trees=3, sample_size=32)
    assert set(stored) <= {"samples", "all-samples"}
