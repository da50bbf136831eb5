"""Session helpers shared by every job.

All timestamps in the meter data are UTC; every job pins the session time zone
so day boundaries, ISO text and hour-of-day features never depend on where the
driver runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings take about 11 bytes in a file but 150 or more in memory, where tasks sort them: read smaller pieces.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled readings are packed as tightly (13 bytes each): don't join small partitions into tasks beyond this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Latest-wins dedupe is a sort aggregate over a struct; compile it like other aggregates.
    "spark.sql.codegen.aggregate.sortAggregate.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, adaptive execution)."""
    for key, value in UTC_CONF.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with; ``sources.tables.spread`` raises it with the input."""
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
               or spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(master: str = "local[*]", app: str = "meterflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests; clusters pass their own."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**UTC_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage (HDFS, S3, ...), since executors
    write tables there and may be lost at any time. Only when the setting is
    absent in a local session is a private folder created; a cluster session
    without it is refused, because its executors would not see such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark).rstrip('/')}/meterflow-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
