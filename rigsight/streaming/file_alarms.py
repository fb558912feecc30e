"""Watch running tests: alarms per bearing, kept current while raw snapshot files arrive.

Scaling limits and alarm boundaries are fixed before the stream starts.  Each micro-batch
stores the scaled feature vectors of its sound files, and then works out the alarms again from
the earliest snapshot it brought.  Files may come in any order: a late one corrects every result
after it.  What a batch writes is named by its id, so a repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigsight.functions.ranking import dense_positions
from rigsight.operators.learned.custom_models import SlotMeans, alarm_boundaries, alarm_counts, model_forecasts, with_density
from rigsight.operators.series import SEQ_LEN, forecast_windows
from rigsight.operators.signal import feature_vectors, scale_slots, scaling_limits, snapshot_features, split_windows
from rigsight.session import fresh_folder, stored
from rigsight.sources.snapshots import channel_samples, ingest, rank_copies, validate_files
from rigsight.sources.tables import read_table, table_path
from rigsight.streaming.files import parquet_stream

#: Pairs before one that its density covers.
DENSITY_PAIRS = 30


def store_boundaries(files: DataFrame, runs: DataFrame, folder: str, model=None) -> None:
    """Learn each run's scaling limits and alarm boundaries from files at hand, and store both in ``folder``."""
    waves, _ = ingest(files, runs)
    vectors = stored(feature_vectors(snapshot_features(waves, runs)), "feature_vectors")
    vectors = stored(vectors.join(dense_positions(vectors, ["run_id"], "snapshot_time"), ["run_id", "snapshot_time"]), "known-vectors")
    scaling_limits(vectors).write.parquet(f"{folder}/limits")
    forecasts = model_forecasts(split_windows(vectors), model or SlotMeans()).select("run_id", "position", "target", "forecast")
    alarm_boundaries(stored(forecasts, "forecasts")).write.parquet(f"{folder}/bounds")


def _store_vectors(batch: DataFrame, batch_id: int, runs: DataFrame, folder: str) -> DataFrame:
    """Scaled feature vectors of the batch's sound files, with what tells copies apart."""
    spark = batch.sparkSession
    sound = rank_copies(validate_files(batch, runs)).where(F.col("reason").isNull()).select(
        "run_id", "snapshot_time", "received_at", "file_id", channel_samples().alias("channels")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = feature_vectors(snapshot_features(sound.select("run_id", "snapshot_time", F.inline("channels")), runs))
        path = f"{folder}/vectors/batch_id={batch_id}"
        scale_slots(vectors, spark.read.parquet(f"{folder}/limits")).join(
            sound.drop("channels"), ["run_id", "snapshot_time"]).write.mode("overwrite").parquet(path)
    finally:
        sound.unpersist()
    return spark.read.parquet(path)


def process_batch(batch: DataFrame, batch_id: int, runs: DataFrame, folder: str, model=None) -> None:
    """Store the batch's feature vectors, and the alarms of all pairs that they may have changed."""
    spark = batch.sparkSession
    since = _store_vectors(batch, batch_id, runs, folder).groupBy("run_id").agg(F.min("snapshot_time").alias("since"))
    known = spark.read.parquet(f"{folder}/vectors").where(F.col("batch_id") <= batch_id).join(since, "run_id").groupBy(
        "run_id", "snapshot_time", "since").agg(F.min_by("x", F.struct("received_at", "file_id")).alias("x"))
    # the first changed pair needs the pairs of its density, and the first of those its window
    latest_first = Window.partitionBy("run_id").orderBy(F.desc("snapshot_time"))
    before = known.where("snapshot_time < since").withColumn("back", F.row_number().over(latest_first)).where(
        F.col("back") <= SEQ_LEN + DENSITY_PAIRS).drop("back")
    vectors = stored(known.where("snapshot_time >= since").unionByName(before), "changed-vectors")
    placed = vectors.drop("since").join(dense_positions(vectors, ["run_id"], "snapshot_time"), ["run_id", "snapshot_time"])
    forecasts = model_forecasts(forecast_windows(placed.withColumn("width", F.size("x"))), model or SlotMeans())
    alarms = with_density(alarm_counts(forecasts, spark.read.parquet(f"{folder}/bounds")), DENSITY_PAIRS)
    alarms.join(since, "run_id").where("target_time >= since").select(
        "run_id", "bearing", F.col("target_time").alias("snapshot_time"), "n_alarms", "density"
    ).write.mode("overwrite").parquet(f"{folder}/alarms/batch_id={batch_id}")


def start_file_alarm_stream(spark: SparkSession, source: str, runs: DataFrame, folder: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, model=None) -> StreamingQuery:
    """Work through what has arrived at ``source``; ``folder`` holds the boundaries, and gets vectors and alarms."""
    return (
        parquet_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, runs, folder, model))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_file_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms and their density per run, bearing and forecast snapshot, as the latest batch left them."""
    latest = spark.read.parquet(f"{folder}/alarms").groupBy("run_id", "bearing", "snapshot_time").agg(
        F.max_by(F.struct("n_alarms", "density"), "batch_id").alias("latest"))
    return latest.select("run_id", "bearing", "snapshot_time", "latest.n_alarms", "latest.density")


def streaming_file_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms of all archived runs, as if their files arrived now."""
    folder = fresh_folder(spark, "file_alarm_stream")
    runs = read_table(spark, tables_dir, "archive_runs")
    store_boundaries(read_table(spark, tables_dir, "archive_files"), runs, folder)
    start_file_alarm_stream(
        spark, table_path(tables_dir, "archive_files"), runs, folder, f"{folder}/checkpoint").awaitTermination()
    return read_file_alarms(spark, folder)
