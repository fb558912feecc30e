"""Keep the curated readings table current from the gateway reading stream.

Each micro-batch is reduced to its own winners per (run, snapshot, channel)
and written as one delta folder named by the batch id.  Writing a batch again
after a restart replaces its folder, and the stream's checkpoint records which
input files were consumed, so a restart neither loses nor repeats rows.  The
table is read merge-on-read: the latest row per key over all deltas, exactly
the rule of the batch curation, so late rows and corrections apply however
late they arrive.  ``compact`` folds the deltas into one base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigsight.functions.columns import clean_value
from rigsight.session import fresh_folder
from rigsight.sources.readings import COLUMNS, KEY, latest_per_key, normalise
from rigsight.sources.tables import table_path
from rigsight.streaming.files import parquet_stream


def upsert_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write this batch's winners as the delta folder of ``batch_id`` (replacing any earlier try)."""
    delta = latest_per_key(normalise(batch))
    delta.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def start_curated_readings_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = parquet_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_curated_table(spark: SparkSession, table: str) -> DataFrame:
    """The curated readings as of the last committed batch."""
    deltas = spark.read.parquet(table)
    best = latest_per_key(deltas.select(*COLUMNS))
    return best.select(*KEY, "asset_id", clean_value(F.col("value")).alias("value"), "ingested_at", "reading_id")


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Fold all deltas into one folder (batch_id=-1) under ``target`` for faster reads."""
    best = latest_per_key(spark.read.parquet(table).select(*COLUMNS))
    best.write.mode("overwrite").parquet(f"{target}/batch_id=-1")


def streaming_curated_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the reading stream into a fresh curated table and return the table."""
    folder = fresh_folder(spark, "curated_stream")
    query = start_curated_readings_stream(
        spark, table_path(tables_dir, "channel_readings"), f"{folder}/table", f"{folder}/checkpoint",
    )
    query.awaitTermination()
    return read_curated_table(spark, f"{folder}/table")
