"""Clean gateway readings: one value per run, snapshot and channel.

Gateways resend rows and send corrections later as new rows.  The clean table
keeps, for each (run, snapshot time, channel), the row ingested last (ties to
the larger reading id), after normalising channel spelling.  NaN, negative
error codes and missing values become null.  The winner is picked with a
max-of-struct aggregate, which Spark combines map-side before the shuffle, so
resent copies never cross the network twice and the result does not depend on
row order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import clean_value, norm_name
from rigsight.session import fresh_folder
from rigsight.sources.tables import read_table

KEY = ["run_id", "snapshot_time", "channel"]
COLUMNS = ["run_id", "snapshot_time", "channel", "asset_id", "value", "ingested_at", "reading_id"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Winner per key by (ingested_at, reading_id); rows must have a normalised channel."""
    win = F.max(F.struct("ingested_at", "reading_id", "asset_id", "value")).alias("_w")
    return rows.groupBy(*KEY).agg(win).select(
        *KEY,
        F.col("_w.asset_id").alias("asset_id"),
        F.col("_w.value").alias("value"),
        F.col("_w.ingested_at").alias("ingested_at"),
        F.col("_w.reading_id").alias("reading_id"),
    )


def normalise(raw: DataFrame) -> DataFrame:
    return raw.select(
        "run_id",
        "snapshot_time",
        norm_name(F.col("channel")).alias("channel"),
        "asset_id",
        F.col("value").cast("double").alias("value"),
        "ingested_at",
        "reading_id",
    )


def curate_readings(raw: DataFrame) -> DataFrame:
    """Clean readings from raw ``channel_readings`` rows."""
    best = latest_per_key(normalise(raw))
    return best.select(*KEY, "asset_id", clean_value(F.col("value")).alias("value"), "ingested_at", "reading_id")


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_readings(read_table(spark, tables_dir, "channel_readings"))


def write_curated(clean: DataFrame, path: str) -> None:
    """Store the curated table partitioned by run; rewrites only the runs present.

    Tasks take adjoining ranges of runs and times, so there are hardly more files than runs, and a
    very long run is still written by several tasks.
    """
    (
        clean.repartitionByRange("run_id", "snapshot_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def curate_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate all readings, store the table, and return it as stored."""
    path = fresh_folder(spark, "curated_readings")
    write_curated(clean_readings(spark, tables_dir), path)
    return spark.read.parquet(path).select(*COLUMNS)


# DuckDB statement of the clean readings, reused by the statements of the
# queries built on them.
CLEAN_READINGS_CTE = """
clean AS (
    SELECT run_id, snapshot_time, channel, asset_id,
           CASE WHEN value IS NULL OR isnan(value) OR value < 0 THEN NULL ELSE value END AS value,
           ingested_at, reading_id
    FROM (
        SELECT run_id, snapshot_time, lower(trim(channel)) AS channel, asset_id, value,
               ingested_at, reading_id,
               row_number() OVER (PARTITION BY run_id, snapshot_time, lower(trim(channel))
                                  ORDER BY ingested_at DESC, reading_id DESC) AS rn
        FROM channel_readings
    ) WHERE rn = 1
)"""

CURATE_READINGS_SQL = (
    "WITH" + CLEAN_READINGS_CTE + "\nSELECT run_id, snapshot_time, channel, asset_id, value, ingested_at, reading_id FROM clean"
)
