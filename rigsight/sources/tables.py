"""Load the raw tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "assets",
    "test_runs",
    "channel_readings",
    "snapshot_files",
    "detector_scores",
    "model_predictions",
    "maintenance_log",
    "archive_runs",
    "archive_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
