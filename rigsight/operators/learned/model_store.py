"""Score every run with the saved weights of all learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.learned.forecasting import convlstm_forecast_job
from rigsight.operators.learned.reconstruction import bilstm_reconstruction_scores_job
from rigsight.operators.learned.variational import vae_scores_job


def learned_model_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and run: snapshots, how many have a loss, and the mean loss under the reloaded weights.

    Models without saved weights for the present tables are fitted and saved first.
    """
    losses = [
        bilstm_reconstruction_scores_job(spark, tables_dir).select(F.lit("reconstruction").alias("model"), "run_id", "loss"),
        vae_scores_job(spark, tables_dir).select(F.lit("variational").alias("model"), "run_id", F.col("score").alias("loss")),
        convlstm_forecast_job(spark, tables_dir).select(F.lit("forecaster").alias("model"), "run_id", F.col("mse").alias("loss")),
    ]
    return losses[0].unionByName(losses[1]).unionByName(losses[2]).groupBy("model", "run_id").agg(
        F.count("*").alias("snapshots"), F.count("loss").alias("scored"), F.avg("loss").alias("mean_loss"))
