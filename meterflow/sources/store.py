"""Parquet tables that stay whole while they are rewritten.

Tables in the catalog are replaced by location: the new rows go to a folder of their own, and the table,
or each partition, is then pointed at it. A run that stops at any step leaves every table readable with
its old or its new rows, and a table can be replaced by a plan that reads it. The old folders stay, to go
back to or to delete; this library doesn't delete them.

Tables without a name are plain folders. Replacing one swaps it with a complete new folder beside it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and the path as its own type."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _file_system(spark, path)
    return fs.exists(folder)


def _has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds files or partitions; a table that was only declared has none."""
    fs, folder = _file_system(spark, path)
    return fs.exists(folder) and any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(folder))


def _beside(path: str, what: str) -> str:
    return f"{path.rstrip('/')}.{what}-{uuid.uuid4().hex[:12]}"


def _rename(spark: SparkSession, path: str, to: str) -> None:
    fs, source = _file_system(spark, path)
    if not fs.rename(source, _file_system(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None,
                  arrange: Callable[[DataFrame], DataFrame] | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df``; returns the table read back.

    The old files stay beside the table as ``<path>.replaced-<id>``, to go back to or to delete; this
    library doesn't delete them. ``arrange`` shapes the new files (partitioning and order). It may
    count or sample the rows, so it gets a written copy of them, which is removed afterwards.
    """
    staged = _beside(path, "staging")
    if arrange:
        df.write.parquet(staged)
        df = arrange(spark.read.parquet(staged))
    writer = df.write.partitionBy(*partition_by or []).options(**options or {})
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if _has_files(spark, path):
        new = _beside(path, "new")
        writer.parquet(new)
        _rename(spark, path, _beside(path, "replaced"))
        _rename(spark, new, path)
        spark.catalog.refreshByPath(path)
    else:
        writer.mode("append").parquet(path)
    if arrange:
        fs, copy = _file_system(spark, staged)
        fs.delete(copy, True)
    return spark.read.parquet(path)


def _location(spark: SparkSession, name: str) -> str:
    """The folder that a table in the catalog points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0].data_type


def _version(folder: str) -> str:
    """A new folder for a version of a table; later ones sort behind earlier ones."""
    return f"{folder}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def declare_table(spark: SparkSession, name: str, columns: str, folder: str, partition_by: list[str] | None = None) -> None:
    """Make sure that the table ``name`` exists, with its versions under ``folder``.

    A table that the catalog knows there stays as it is. If it knows none, as in a session whose catalog ended with
    the session before, an unpartitioned table starts from its newest complete version, any other one empty.
    """
    if spark.catalog.tableExists(name):
        known = os.path.dirname(_location(spark, name).rstrip("/"))
        if known.removeprefix("file:") == folder.rstrip("/").removeprefix("file:"):
            return
        spark.sql(f"DROP TABLE {name}")
    fs, versions = _file_system(spark, folder)
    complete = [] if partition_by or not fs.exists(versions) else sorted(
        f.getPath().getName() for f in fs.listStatus(versions) if exists(spark, f"{f.getPath()}/_SUCCESS"))
    location = f"{folder.rstrip('/')}/{complete[-1]}" if complete else _version(folder.rstrip("/"))
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}'")


def switch_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of an unpartitioned table in the catalog; columns that it lacks are added to it."""
    new = _version(os.path.dirname(_location(spark, name)))
    df.write.parquet(new)
    known = {column.lower() for column in spark.table(name).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    return spark.table(name)


def switch_partitions(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace only the partitions that ``df`` has rows for; returns the whole table.

    They are switched one by one, a few at a time. Each holds its old or its new rows at any time, so a run that stopped
    half-way is completed by running it again.
    """
    new = _version(os.path.dirname(_location(spark, name)))
    parts = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    df.write.partitionBy(*parts).parquet(new)
    written_to = {unquote(os.path.dirname(file)) for file in spark.read.schema(df.schema).parquet(new).inputFiles()}
    known = {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    added, moved = [], []
    for folder in sorted(written_to):
        partition = "/".join(folder.split("/")[-len(parts):])
        values = [unquote(part.split("=", 1)[1]) for part in partition.split("/")]
        spec = ", ".join(f"{part} = " + ("NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{value}'")
                         for part, value in zip(parts, values, strict=True))
        if partition in known:
            moved.append(f"PARTITION ({spec}) SET LOCATION '{folder}'")
        else:
            added.append(f"PARTITION ({spec}) LOCATION '{folder}'")
    with ThreadPoolExecutor(8) as commands:
        list(commands.map(lambda command: spark.sql(f"ALTER TABLE {name} {command}"), moved))
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    return spark.table(name)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the partitions of a plain folder that ``df`` has rows for, by Spark's dynamic overwrite.

    Spark deletes the old partitions before it moves the new ones in, so use this only for rows that a run
    which stopped in between writes again, such as a stream's batch.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
     .parquet(path))
    return spark.read.schema(df.schema).parquet(path)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Append rows to a table in the catalog (no duplicate check); returns the table."""
    df.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


def read_rows(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The rows of a plain folder, none if it has no files yet."""
    return spark.read.schema(columns).parquet(path) if exists(spark, path) else spark.createDataFrame([], columns)


def append_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Append rows to the Parquet table at ``path`` (no duplicate check); returns the table read back."""
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new table and read back, so that it is computed once."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_apart(df: DataFrame, table: Column, folder: str, tables: list[str]) -> DataFrame:
    """Write each row to the one of the new ``tables`` under ``folder`` that ``table`` names; returns all rows read back.

    ``df`` is computed once. Nothing is written if one of the tables exists.
    """
    spark, paths = df.sparkSession, [f"{folder.rstrip('/')}/{name}" for name in tables]
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(path)
    staged = _beside(f"{folder.rstrip('/')}/tables", "staging")
    df.withColumn("_table", table).write.partitionBy("_table").parquet(staged)
    for name, path in zip(tables, paths, strict=True):
        if exists(spark, f"{staged}/_table={name}"):
            _rename(spark, f"{staged}/_table={name}", path)
        else:
            write_table(df.limit(0), path)
    fs, copy = _file_system(spark, staged)
    fs.delete(copy, True)
    return spark.read.schema(df.schema).parquet(*paths)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)
