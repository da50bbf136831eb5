"""Every eligible reading can reach every tree."""

from pyspark.sql import functions as F

from meterflow.operators.forest import tree_samples


def test_samples_draw_from_all_rows(spark):
    n, trees, size = 150_000, 200, 256
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("mpan_id"), F.lit("2024-01-01").cast("timestamp").alias("interval_start_ts"),
        F.col("id").cast("double").alias("kwh"), F.lit(1).alias("hour"), F.lit(1).alias("day_of_week"))
    samples = tree_samples(rows, n, trees, size, seed=1)
    per_tree = samples.groupBy("tree").agg(F.count("*").alias("n")).collect()
    assert [r.n for r in per_tree] == [size] * trees
    # 51,200 independent draws from 150,000 rows reach about 43,400 of them; from 100,000 rows, 40,100.
    assert samples.select("kwh").distinct().count() > 42_500
