"""How much of a large table one task gets."""

import os

from meterflow.session import configure
from meterflow.sources import tables


def test_a_task_reads_a_small_piece_and_shuffles_have_as_many_partitions(spark, tmp_path):
    """Numbers made up for the test stand for readings; they fill files of 100 MB in row groups of 1 MB."""
    configure(spark)
    path = os.path.join(str(tmp_path), "meter_readings.parquet")
    (spark.range(0, 13_000_000, numPartitions=1).selectExpr("xxhash64(id) AS n").write
     .option("parquet.block.size", 1 << 20).parquet(path))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        scan = tables.read_table(spark, str(tmp_path), "meter_readings")
        tables.spread(scan)
        assert scan.rdd.getNumPartitions() >= 6
        assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) == scan.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_small_partitions_of_a_shuffle_are_joined_to_a_bounded_size(spark, tmp_path):
    """50 MB of numbers made up for the test stand for readings."""
    configure(spark)
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64,
                     "spark.sql.adaptive.coalescePartitions.minPartitionNum": 1}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(3_000_000).selectExpr("xxhash64(id) AS a", "xxhash64(id, 1) AS b")
        rows.repartition("a").write.parquet(f"{tmp_path}/rows")
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(spark.read.parquet(f"{tmp_path}/rows").inputFiles()) >= 5
