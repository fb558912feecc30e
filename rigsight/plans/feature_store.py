"""Maintain the stored snapshot feature table, computing only runs not yet stored.

The store is Parquet partitioned by run.  A refresh finds the runs already
present (from the partition values alone), computes features only for files
of the other runs (a left anti join, pruned before any file is parsed), and
writes with dynamic partition overwrite, so only the recomputed runs' folders
are replaced.  Spark commits the new partitions at the end of the job, so a
stopped refresh leaves no half-written run and the next refresh picks up
exactly the runs still missing.  ``force`` rebuilds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.signal import snapshot_features
from rigsight.session import fresh_folder, path_exists
from rigsight.sources.snapshots import ingest
from rigsight.sources.tables import read_table

FEATURE_COLUMNS = ["run_id", "snapshot_time", "bearing", "feature", "value"]


def stored_runs(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, store):
        return None
    return spark.read.parquet(store).select("run_id").distinct()


def refresh_features(spark: SparkSession, files: DataFrame, runs: DataFrame, store: str, force: bool = False) -> DataFrame:
    """Bring the store up to date with ``files``; returns the stored table."""
    done = None if force else stored_runs(spark, store)
    todo = files if done is None else files.join(done, "run_id", "left_anti")
    waves, _ = ingest(todo, runs)
    feats = snapshot_features(waves, runs).select(*FEATURE_COLUMNS)
    writer = feats.repartition("run_id", F.to_date("snapshot_time")).write.partitionBy("run_id")
    if force:
        writer.mode("overwrite").parquet(store)
    else:  # each run appears whole or not at all, also in the first write
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store)
    return spark.read.parquet(store).select(*FEATURE_COLUMNS)


def incremental_feature_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a store from empty, then refresh it again (a no-op), and return it."""
    store = fresh_folder(spark, "feature_store")
    files = read_table(spark, tables_dir, "snapshot_files")
    runs = read_table(spark, tables_dir, "test_runs")
    refresh_features(spark, files, runs, store)
    return refresh_features(spark, files, runs, store)
