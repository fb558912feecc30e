"""Shared pieces for the detectors: input rows, training runs and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.ranking import exact_percentiles
from rigsight.operators.series import detector_input, load_vectors
from rigsight.session import stored

CONTAMINATION = 0.05
SEED = 123
MAX_WIDTH = 8


def detector_rows(spark: SparkSession, tables_dir: str, train_run: int | None = None) -> DataFrame:
    """(run_id, snapshot_time, x, position, n, width): filled vectors per run and snapshot.

    Written once to the work folder: every detector reads it several times
    (fits, thresholds, scores), and none of them should re-clean the raw readings.
    """
    return stored(detector_input(load_vectors(spark, tables_dir), train_run), "detector_rows")


def training_runs(rows: DataFrame) -> DataFrame:
    """The training run of each channel layout: its smallest run id. One row per width."""
    return rows.groupBy("width").agg(F.min("run_id").alias("train_run"))


def slot(i: int):
    return F.try_element_at(F.col("x"), F.lit(i + 1))


def filled_rows(vectors: DataFrame) -> DataFrame:
    """(run_id, snapshot_time, position, n, width, train_run, x): missing slots filled with training means."""
    layouts = training_runs(vectors)
    train = vectors.join(layouts, ["width"]).where(F.col("run_id") == F.col("train_run"))
    means = train.groupBy("width").agg(F.array(*[F.avg(slot(i)) for i in range(MAX_WIDTH)]).alias("_means"))
    filled = vectors.join(F.broadcast(layouts.join(means, "width")), "width").withColumn(  # one row per layout
        "x", F.transform("x", lambda v, i: F.coalesce(v, F.try_element_at(F.col("_means"), i + 1)))
    )
    return filled.select("run_id", "snapshot_time", "position", "n", "width", "train_run", "x")


def quantile_threshold(scores: DataFrame, group_cols: list[str], fraction: float = CONTAMINATION) -> DataFrame:
    """Linear (1 - fraction) quantile of the scores per group, as column ``threshold``."""
    return exact_percentiles(scores, group_cols, "score", [(0, 1.0 - fraction)], out_col="threshold").drop("p")


def flag(scores: DataFrame, thresholds: DataFrame, keys: list[str]) -> DataFrame:
    out = scores.join(thresholds, keys, "left")
    return out.withColumn("anomaly", F.when(F.col("score") > F.col("threshold"), 1).otherwise(0))
