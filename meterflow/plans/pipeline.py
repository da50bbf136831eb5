"""The batch chain: bronze to silver to gold, audience views, quality side tables, exports and the share.

Stages pass data only through written tables, so any stage can be rerun
from the tables before it, and lineage is cut at every layer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.columns import register_sql_functions
from meterflow.operators import anomalies as anomaly_ops
from meterflow.operators import governance, refine
from meterflow.operators.forest import model_features
from meterflow.plans import model
from meterflow.plans.common import run_stamp
from meterflow.plans.readings import latest_readings
from meterflow.plans.sql import LATEST_READINGS_SQL
from meterflow.session import configure, shared_root, work_dir
from meterflow.sources import files, layout, share
from meterflow.sources.layers import Layers
from meterflow.sources.store import write_apart, write_table, written
from meterflow.sources.tables import READING_COLUMNS, anomalies, readings

SETTLEMENT_VIEW = "v_settlement_consumption"
RESEARCH_VIEW = "v_research_consumption"


def silver_from(spark: SparkSession, bronze: DataFrame, layers: Layers, hours: float | None = 48) -> DataFrame:
    """Refine bronze into silver and overwrite the silver table (declared columns first, household added)."""
    return layers.overwrite_evolving(refine.refine_silver(bronze, hours), "silver", "consumption_cleaned")


def gold_from(spark: SparkSession, silver: DataFrame, layers: Layers) -> DataFrame:
    """Rewrite gold readings, the gold daily table and the curated table from silver."""
    register_sql_functions(spark)
    gold = layers.overwrite(refine.gold_readings(silver), "gold", "consumption_half_hourly")
    layers.overwrite(refine.daily_consumption(gold), "gold", "consumption_daily_agg")
    layers.overwrite(refine.curated_readings(gold), "gold", "gold_consumption_curated")
    return gold


def create_views(spark: SparkSession, layers: Layers) -> None:
    """(Re)create the settlement and research views over the gold readings table."""
    gold = layers.name("gold", "consumption_half_hourly")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {SETTLEMENT_VIEW} AS "
              f"SELECT mpan_id, tokenized_mpan, interval_start_ts, kwh, ingested_at FROM {gold}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {RESEARCH_VIEW} AS "
              f"SELECT tokenized_mpan AS mpan_display, interval_start_ts, kwh, ingested_at FROM {gold}")


def _layers(spark: SparkSession, name: str) -> Layers:
    configure(spark)
    folder = work_dir(spark, name)
    return Layers(spark, f"meterflow_{os.path.basename(folder).replace('-', '_')}", folder).create()


def refine_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze (the delivered readings) to silver over the 48 hours before the latest slot."""
    layers = _layers(spark, "silver")
    return silver_from(spark, readings(spark, tables), layers).select(*refine.SILVER_COLUMNS)


REFINE_SILVER_SQL = """
WITH b AS (SELECT * FROM meter_readings
           WHERE interval_start_ts >= (SELECT max(interval_start_ts) FROM meter_readings) - INTERVAL 48 HOUR
              OR (SELECT max(interval_start_ts) FROM meter_readings) IS NULL),
l AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY mpan_id, interval_start_ts
        ORDER BY ingested_at DESC NULLS LAST, kwh DESC NULLS LAST, source_file DESC NULLS LAST,
                 household_id DESC NULLS LAST) = 1)
SELECT mpan_id, interval_start_ts, kwh, source_file, ingested_at,
       sha256(concat_ws('|', mpan_id, strftime(interval_start_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')))
         AS _dedupe_key,
       household_id
FROM l
"""


def _gold(spark: SparkSession, tables: str, name: str) -> tuple[Layers, DataFrame]:
    layers = _layers(spark, name)
    silver = silver_from(spark, readings(spark, tables), layers)
    return layers, gold_from(spark, silver, layers)


def curate_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Silver to gold with display tokens; rewrites the gold, daily and curated tables."""
    return _gold(spark, tables, "gold")[1]


GOLD_SQL = f"""
SELECT mpan_id, '***' || substr(sha256(mpan_id), 1, 4) AS tokenized_mpan, interval_start_ts, kwh, source_file,
       ingested_at
FROM ({REFINE_SILVER_SQL})
"""
CURATE_GOLD_SQL = GOLD_SQL


def settlement_view(spark: SparkSession, tables: str) -> DataFrame:
    """The settlement audience view over freshly built gold readings."""
    layers, _ = _gold(spark, tables, "views")
    create_views(spark, layers)
    return spark.table(SETTLEMENT_VIEW)


SETTLEMENT_VIEW_SQL = f"SELECT mpan_id, tokenized_mpan, interval_start_ts, kwh, ingested_at FROM ({GOLD_SQL})"


def research_view(spark: SparkSession, tables: str) -> DataFrame:
    """The research audience view over freshly built gold readings."""
    layers, _ = _gold(spark, tables, "views")
    create_views(spark, layers)
    return spark.table(RESEARCH_VIEW)


RESEARCH_VIEW_SQL = f"SELECT tokenized_mpan AS mpan_display, interval_start_ts, kwh, ingested_at FROM ({GOLD_SQL})"


def read_as_role(spark: SparkSession, tables: str, role: str = "MARKET_MONITOR",
                 dataset: str = "readings") -> DataFrame:
    """What ``role`` may read of ``dataset``; refused combinations raise ``PermissionError``."""
    shapes = {"settlement": settlement_view, "research": research_view, "anomalies": anomalies, "share": publish_share}
    return shapes[governance.shape_for_role(role, dataset)](spark, tables)


READ_AS_ROLE_SQL = RESEARCH_VIEW_SQL


def validate_readings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quality tags on every delivered reading, split into a table of valid rows and a quarantine.

    Under ``out``, ``valid`` is for the next step and ``quarantine`` holds the others.
    """
    configure(spark)
    tagged = refine.validate_readings(readings(spark, tables))
    table = F.when(F.col("is_valid"), "valid").otherwise("quarantine")
    return write_apart(tagged, table, out or work_dir(spark, "quality"), ["valid", "quarantine"])


VALIDATE_READINGS_SQL = """
SELECT *, len(reasons) = 0 AS is_valid FROM (
  SELECT *, list_filter([CASE WHEN mpan_id IS NULL THEN 'null_mpan_id' END,
                         CASE WHEN interval_start_ts IS NULL THEN 'null_interval' END,
                         CASE WHEN kwh IS NULL THEN 'null_kwh' END,
                         CASE WHEN isnan(kwh) THEN 'nan_kwh' END,
                         CASE WHEN kwh < 0 AND NOT isnan(kwh) THEN 'negative_kwh' END,
                         CASE WHEN epoch_us(interval_start_ts) % 1800000000 <> 0 THEN 'off_grid' END],
                        lambda x: x IS NOT NULL) AS reasons
  FROM meter_readings)
"""


def late_readings(spark: SparkSession, tables: str, hours: float = 48) -> DataFrame:
    """Readings delivered more than ``hours`` after their slot, written to a side table."""
    configure(spark)
    late = refine.late_readings(readings(spark, tables), hours)
    path = os.path.join(work_dir(spark, "late"), "late_readings")
    write_table(late, path)
    return spark.read.parquet(path)


LATE_READINGS_SQL = """
SELECT *, (epoch_us(ingested_at) - epoch_us(interval_start_ts)) / 3600000000.0 AS delay_hours
FROM meter_readings WHERE ingested_at > interval_start_ts + INTERVAL 48 HOUR
"""


def ingest_readings(spark: SparkSession, csv_path: str, layers: Layers, at, source: str = "csv_ingest") -> DataFrame:
    """Read a folder of headed readings CSV, stamp source and ingest time, append to bronze.

    The delivery is staged first and the staged copy appended, so the returned
    rows are exactly the rows appended. A missing or unreadable path raises;
    no substitute data is ever produced.
    """
    delivery = files.stamp_ingest(files.read_readings_csv(spark, csv_path), at, source)
    staged = os.path.join(layers.root, "_deliveries", os.path.basename(csv_path.rstrip("/")))
    write_table(delivery, staged)
    appended = spark.read.parquet(staged)
    layers.append(appended, "bronze", "consumption_raw")
    return appended


def export_readings_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the four reading columns as headed CSV and read them back with the ingest reader."""
    configure(spark)
    path = os.path.join(work_dir(spark, "csv"), "readings")
    files.write_readings_csv(readings(spark, tables), path)
    return files.read_readings_csv(spark, path)


EXPORT_READINGS_CSV_SQL = "SELECT household_id, mpan_id, interval_start_ts, kwh FROM meter_readings"


def export_json_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Export stored detections as JSON lines with explicit nulls and read them back."""
    configure(spark)
    path = os.path.join(work_dir(spark, "json"), "anomalies")
    files.export_json_rows(anomalies(spark, tables), path)
    return files.read_json_rows(spark, path)


EXPORT_JSON_ROWS_SQL = "SELECT * FROM anomalies"


def cluster_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the latest readings clustered by day and meter; rows read back unchanged."""
    path = os.path.join(work_dir(spark, "layout"), "latest_clustered")
    return layout.cluster_readings(spark, latest_readings(spark, tables), path).select(*READING_COLUMNS)


CLUSTER_READINGS_SQL = LATEST_READINGS_SQL


def compact_readings(spark: SparkSession, tables: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the raw readings into bounded, balanced files; rows read back unchanged."""
    configure(spark)
    path = os.path.join(work_dir(spark, "layout"), "readings_compacted")
    return layout.compact_table(spark, readings(spark, tables), path, rows_per_file).select(*READING_COLUMNS)


COMPACT_READINGS_SQL = "SELECT * FROM meter_readings"


def optimize_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Lay out gold readings by time and meter and detections by creation time; report the files of each day."""
    configure(spark)
    folder = work_dir(spark, "upkeep")
    stored = {"consumption_half_hourly": latest_readings(spark, tables), "anomalies": anomalies(spark, tables)}
    stored = {name: written(rows, os.path.join(folder, name)) for name, rows in stored.items()}
    readings_laid = layout.cluster_readings(spark, stored["consumption_half_hourly"], f"{folder}/consumption_half_hourly")
    anomalies_laid = layout.cluster_by_time(spark, stored["anomalies"], f"{folder}/anomalies", "created_at")
    return layout.files_per_day(readings_laid, "consumption_half_hourly", "interval_start_ts").unionByName(
        layout.files_per_day(anomalies_laid, "anomalies", "created_at"))


def share_datasets(spark: SparkSession, tables: str, name: str = "share") -> tuple[str, dict]:
    layers, _ = _gold(spark, tables, name)
    curated = layers.read("gold", "gold_consumption_curated")
    return layers.root, {"gold_consumption_curated": curated,
                         "gold_anomalies": anomaly_ops.shared_anomalies(anomalies(spark, tables))}


def publish_share(spark: SparkSession, tables: str) -> DataFrame:
    """Export curated readings and masked detections with a manifest; returns the manifest."""
    root, datasets = share_datasets(spark, tables)
    return share.publish_share(spark, datasets, os.path.join(root, "share"))


def read_share(spark: SparkSession, tables: str, table: str | None = "gold_anomalies") -> DataFrame:
    """A recipient's read of one shared dataset (or the manifest when ``table`` is None)."""
    root, datasets = share_datasets(spark, tables, "share_read")
    share.publish_share(spark, datasets, os.path.join(root, "share"))
    return share.read_share(spark, os.path.join(root, "share"), table)


def meter_batch_refresh(spark: SparkSession, tables: str, at=None, prefix: str | None = None) -> DataFrame:
    """Run the whole batch chain from empty layers and report the row counts of the tables written.

    create layers -> ingest one delivery into bronze -> silver -> gold, daily and
    curated -> views -> train, score and append detections -> publish the share.
    The model learns from the whole history in bronze. Any failing stage raises and
    stops the run. A ``prefix`` keeps its folder, so a rerun adds a delivery to bronze
    and rebuilds the rest; without one, each run starts from empty layers.
    """
    configure(spark)
    stamp = run_stamp(spark, tables, at)
    folder = os.path.join(shared_root(spark), "meterflow-layers", prefix) if prefix else work_dir(spark, "batch")
    layers = Layers(spark, prefix or f"meterflow_{os.path.basename(folder).replace('-', '_')}", folder).create()
    delivery = files.stamp_ingest(readings(spark, tables).select(*files.CSV_COLUMNS), stamp)
    bronze = layers.append(delivery, "bronze", "consumption_raw")
    silver = silver_from(spark, bronze, layers)
    gold = gold_from(spark, silver, layers)
    create_views(spark, layers)
    store = os.path.join(folder, "models")
    # Training and scoring read the same features: find the latest readings once.
    features = written(model_features(refine.dedupe_latest(bronze)), os.path.join(work_dir(spark, "features"), "latest"))
    model.train(spark, features, store)
    if spark.table(layers.name("gold", "anomalies")).isEmpty():
        layers.append(anomalies(spark, tables), "gold", "anomalies")
    new = model.new_detections(spark, features, store, layers.read("gold", "anomalies"), stamp)
    detections = layers.append(new, "gold", "anomalies")
    layers.overwrite(anomaly_ops.shared_anomalies(detections), "shared", "gold_anomalies")
    curated = layers.read("gold", "gold_consumption_curated")
    share.publish_share(spark, {"gold_consumption_curated": curated,
                                "gold_anomalies": layers.read("shared", "gold_anomalies")},
                        os.path.join(work_dir(spark, "share"), "share"))
    counts = [("bronze", "bronze", "consumption_raw"), ("silver", "silver", "consumption_cleaned"),
              ("gold", "gold", "consumption_half_hourly"), ("daily", "gold", "consumption_daily_agg"),
              ("curated", "gold", "gold_consumption_curated")]
    rows = [(label, layers.read(layer, table).count()) for label, layer, table in counts]
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT")

