"""Gap-free numbering over many buckets and partitions."""

from pyspark.sql import functions as F

from meterflow.operators.joins import gap_free_numbers


def test_numbers_form_one_range_in_order(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    out = gap_free_numbers(df, [F.asc("v")], 10).collect()
    pairs = sorted((r.v, r._number) for r in out)
    assert [n for _, n in pairs] == list(range(10, 5010))


def test_hot_key_is_split_and_numbered(spark):
    # A third of the rows share one leading sort key.
    hot = spark.range(3000).select(F.lit(0).alias("k"), F.col("id").alias("v"))
    rest = spark.range(6000).select((F.col("id") % 50 + 1).alias("k"), F.col("id").alias("v"))
    out = gap_free_numbers(hot.unionByName(rest), [F.asc("k"), F.asc("v")]).collect()
    got = sorted((r.k, r.v, r._number) for r in out)
    assert [n for _, _, n in got] == list(range(9000))
