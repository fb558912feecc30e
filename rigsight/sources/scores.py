"""Current detector scores: the latest score per run, snapshot and detector.

The scoring service re-scores some snapshots later; only the row with the
latest ``scored_at`` (ties to the larger ``score_id``) counts.  Detector names
are trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import norm_name
from rigsight.sources.tables import read_table


def current_scores(raw: DataFrame) -> DataFrame:
    rows = raw.select(
        "run_id", "snapshot_time", norm_name(F.col("detector")).alias("detector"),
        "scored_at", "score_id", "score", "is_outlier",
    )
    win = F.max(F.struct("scored_at", "score_id", "score", "is_outlier")).alias("_w")
    return rows.groupBy("run_id", "snapshot_time", "detector").agg(win).select(
        "run_id",
        "snapshot_time",
        "detector",
        F.col("_w.score").alias("score"),
        F.col("_w.is_outlier").alias("is_outlier"),
        F.col("_w.scored_at").alias("scored_at"),
        F.col("_w.score_id").alias("score_id"),
    )


def load_current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_scores(read_table(spark, tables_dir, "detector_scores"))


CURRENT_SCORES_CTE = """
cur AS (
    SELECT run_id, snapshot_time, detector, score, is_outlier, scored_at, score_id FROM (
        SELECT run_id, snapshot_time, lower(trim(detector)) AS detector, score, is_outlier,
               scored_at, score_id,
               row_number() OVER (PARTITION BY run_id, snapshot_time, lower(trim(detector))
                                  ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM detector_scores
    ) WHERE rn = 1
)"""
