"""Track, from the detector score stream, each run's first snapshot with two agreeing detectors.

Each micro-batch writes its own current scores as a delta folder (named by
batch id, so a replay replaces it), then recomputes the first alarm of every
run the batch touched from all score deltas of those runs, and writes those
runs' answers as an alarm delta.  The result is the latest answer per run.
Re-scores that lower the votes can move or remove a run's alarm; only the
final state counts.  Work per batch grows with the touched runs, not with the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigsight.operators.alarms import vote_counts
from rigsight.session import fresh_folder
from rigsight.sources.scores import current_scores
from rigsight.sources.tables import table_path
from rigsight.streaming.files import parquet_stream

SCORE_COLUMNS = ["run_id", "snapshot_time", "detector", "score", "is_outlier", "scored_at", "score_id"]


def first_vote_alarms(current: DataFrame, quorum: int = 2) -> DataFrame:
    """Per run, the earliest snapshot with at least ``quorum`` votes and its votes (null if none)."""
    votes = vote_counts(current)
    hit = F.when(F.col("votes") >= quorum, F.struct("snapshot_time", "votes"))
    return votes.groupBy("run_id").agg(F.min(hit).alias("_first")).select(
        "run_id", F.col("_first.snapshot_time").alias("first_alarm_time"), F.col("_first.votes").alias("votes")
    )


def process_batch(batch: DataFrame, batch_id: int, folder: str, quorum: int = 2) -> None:
    spark = batch.sparkSession
    scores_path, alarms_path = f"{folder}/scores", f"{folder}/alarms"
    current_scores(batch).select(*SCORE_COLUMNS).write.mode("overwrite").parquet(f"{scores_path}/batch_id={batch_id}")
    deltas = spark.read.parquet(scores_path).where(F.col("batch_id") <= batch_id)
    touched = batch.select("run_id").distinct()
    history = deltas.join(touched, "run_id", "left_semi").select(*SCORE_COLUMNS)
    # the deltas already hold normalised names; the winner rule is the same
    answers = first_vote_alarms(current_scores(history), quorum)
    answers.write.mode("overwrite").parquet(f"{alarms_path}/batch_id={batch_id}")


def start_vote_alarm_stream(
    spark: SparkSession, source: str, folder: str, checkpoint: str,
    max_files_per_trigger: int | None = None, quorum: int = 2,
) -> StreamingQuery:
    return (
        parquet_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, bid: process_batch(df, bid, folder, quorum))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_vote_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The latest answer per run; runs whose latest answer has no alarm are left out."""
    deltas = spark.read.parquet(f"{folder}/alarms")
    latest = deltas.groupBy("run_id").agg(
        F.max_by(F.struct("first_alarm_time", "votes"), F.col("batch_id")).alias("_a")
    )
    return latest.select(
        "run_id", F.col("_a.first_alarm_time").alias("first_alarm_time"), F.col("_a.votes").cast("int").alias("votes")
    ).where(F.col("first_alarm_time").isNotNull())


def streaming_vote_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "vote_alarm_stream")
    query = start_vote_alarm_stream(
        spark, table_path(tables_dir, "detector_scores"), f"{folder}/state", f"{folder}/checkpoint",
    )
    query.awaitTermination()
    return read_vote_alarms(spark, f"{folder}/state")


STREAMING_VOTE_ALARMS_SQL = """
WITH cur AS (
    SELECT run_id, snapshot_time, detector, is_outlier FROM (
        SELECT run_id, snapshot_time, lower(trim(detector)) AS detector, is_outlier,
               row_number() OVER (PARTITION BY run_id, snapshot_time, lower(trim(detector))
                                  ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM detector_scores
    ) WHERE rn = 1
),
votes AS (SELECT run_id, snapshot_time, sum(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END)::INTEGER AS votes
          FROM cur GROUP BY run_id, snapshot_time)
SELECT run_id, min(snapshot_time) AS first_alarm_time, arg_min(votes, snapshot_time) AS votes
FROM votes WHERE votes >= 2 GROUP BY run_id"""
