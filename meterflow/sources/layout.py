"""File layout rewrites: clustering by day and meter for data skipping, and compaction of small files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.store import replace_table


def day_strip(days: DataFrame, strips: int) -> Column:
    """Which of about ``strips`` spans of whole UTC days a slot falls in, each holding a like share of rows.

    Spans follow quantiles of the data, so a few wild dates (a meter that lost its clock) don't stretch them.
    """
    day = F.unix_date(F.to_date("interval_start_ts"))
    steps = [i / strips for i in range(1, strips)]
    cuts = days.agg(F.percentile_approx(day, steps, 10_000).alias("c")).first()["c"] if steps else []
    strip = F.lit(0)
    for cut in sorted(set(cuts or [])):
        strip = strip + (day > cut).cast("int")
    return F.coalesce(strip, F.lit(-1))


def cluster_readings(spark: SparkSession, latest: DataFrame, path: str, rows_per_file: int = 1_000_000,
                     min_files: int = 64) -> DataFrame:
    """Rewrite readings so that both a filter on a day and one on a meter skip most files. Rows are unchanged.

    Rows are ordered by span of days, then meter, then slot. With n files in about sqrt(n) spans, a
    day lies in the files of one span and a meter in one or two files of each. Every other span runs
    through the meters backwards, so a file across two spans holds neighbouring meters only. The
    whole order is the range key, so rows of one busy day or meter can still be split between files.
    """
    def arrange(rows: DataFrame) -> DataFrame:
        files = max(min_files, math.ceil(rows.count() / rows_per_file))
        forwards = F.pmod("_strip", F.lit(2)) == 0
        order = [F.asc("_strip"), F.when(forwards, F.col("mpan_id")).asc(), F.when(~forwards, F.col("mpan_id")).desc(),
                 F.asc("interval_start_ts")]
        return (rows.withColumn("_strip", day_strip(rows, math.isqrt(files))).repartitionByRange(files, *order)
                .sortWithinPartitions(*order).drop("_strip"))

    # A file's range of meters is wide where few meters report; Bloom filters rule the others out.
    return replace_table(spark, latest, path, arrange=arrange, options={"parquet.bloom.filter.enabled#mpan_id": "true"})


def cluster_by_time(spark: SparkSession, df: DataFrame, path: str, time: str, rows_per_file: int = 1_000_000,
                    min_files: int = 16) -> DataFrame:
    """Rewrite rows in the order of ``time``, so that a day's rows lie in neighbouring files. Rows are unchanged.

    Rows of one instant are told apart by a hash, so a run that stamps all of its rows alike fills several files.
    """
    def arrange(rows: DataFrame) -> DataFrame:
        files = max(min_files, math.ceil(rows.count() / rows_per_file))
        return (rows.withColumn("_rest", F.xxhash64(*rows.columns)).repartitionByRange(files, time, "_rest")
                .sortWithinPartitions(time).drop("_rest"))

    return replace_table(spark, df, path, arrange=arrange)


def files_per_day(table: DataFrame, name: str, time: str) -> DataFrame:
    """Per UTC day of ``time``, the rows and the files that hold any of them, beside all files with rows."""
    file = F.col("_metadata.file_path")
    per_file = table.groupBy(F.to_date(time).alias("day"), file.alias("file")).agg(F.count("*").alias("rows"))
    total = per_file.agg(F.count_distinct("file").alias("table_files"))
    return (per_file.groupBy("day").agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"))
            .crossJoin(F.broadcast(total)).select(F.lit(name).alias("table_name"), "day", "row_count", "files", "table_files"))


def compact_table(spark: SparkSession, df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite rows into balanced files of at most ``rows_per_file`` rows each; rows unchanged."""
    n = df.count()
    files = max(1, math.ceil(n / rows_per_file))
    return replace_table(spark, df, path, max_records_per_file=rows_per_file,
                         arrange=lambda rows: rows.repartition(files))
