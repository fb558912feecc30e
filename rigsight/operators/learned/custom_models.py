"""Judge any forecasting model that has ``predict``, under any loss, by the alarms it would have raised.

The model goes to the tasks once and sees windows in batches.  Its residuals give alarms per bearing in the
same two steps as those of the built-in forecaster: a boundary from each run's early part, then the share of
alarms over the snapshots before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rigsight.functions.columns import floor_fraction
from rigsight.functions.frames import BLOCK_ROWS, home_rows, with_halo_blocks
from rigsight.operators.learned import convlstm
from rigsight.operators.series import SEQ_LEN
from rigsight.operators.signal import FEATURES, N_BEARINGS, split_windows_job
from rigsight.session import ship_package, stored
from rigsight.sources.tables import read_table

SLOTS = len(FEATURES) * N_BEARINGS
BATCH = 1024


class SlotMeans:
    """Forecasts that each feature stays at its mean over the window."""

    def predict(self, seq: np.ndarray) -> np.ndarray:
        known = ~np.isnan(seq)
        return np.divide(np.where(known, seq, 0).sum(axis=1), known.sum(axis=1), out=np.full(seq.shape[::2], np.nan), where=known.any(axis=1))


class FittedForecaster:
    """The convolutional-recurrent forecaster with given weights, such as stored ones."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def predict(self, seq: np.ndarray) -> np.ndarray:
        return convlstm.predict(self.weights, convlstm.windows(pd.DataFrame({"seq": list(seq)})))


def absolute_error(target: Column, forecast: Column) -> Column:
    return F.abs(target - forecast)


def model_forecasts(windows: DataFrame, model) -> DataFrame:
    """Windows with ``forecast``, what ``model.predict`` says for each; it takes an array (windows, steps, slots).

    Missing inputs reach the model as NaN, and NaN in its answer becomes null.
    """
    ship_package(windows.sparkSession)
    predict = predict_batch_udf(
        lambda: model.predict, return_type=ArrayType(DoubleType()), batch_size=BATCH, input_tensor_shapes=[[SEQ_LEN, SLOTS]])
    inputs = F.transform(F.flatten("seq"), lambda v: F.coalesce(v, F.lit(float("nan"))))
    return windows.withColumn("forecast", F.transform(predict(inputs), lambda v: F.when(~F.isnan(v), v)))


def _residuals() -> Column:
    return F.transform(F.arrays_zip("target", "forecast"), lambda v: v["target"] - v["forecast"])


def alarm_boundaries(forecasts: DataFrame, test_size: float = 0.6, k: float = 3.0) -> DataFrame:
    """Per run, bounds: each slot's mean + k * std of its residuals over the run's first pairs."""
    pairs = forecasts.groupBy("run_id").agg(F.count("*").alias("_m"))
    early = forecasts.join(pairs, "run_id").where(F.col("position") - SEQ_LEN < floor_fraction(F.col("_m"), 1.0 - test_size))
    return early.select("run_id", F.posexplode(_residuals()).alias("slot", "e")).groupBy("run_id", "slot").agg(
        (F.avg("e") + k * F.stddev_pop("e")).alias("bound")
    ).groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "bound"))).alias("bounds"))  # a slot per feature and bearing


def alarm_counts(forecasts: DataFrame, bounds: DataFrame, loss: Callable[[Column, Column], Column] = absolute_error) -> DataFrame:
    """Per run, pair and bearing: alarms among its features, and the sum and number of its losses.

    A feature is an alarm where its squared residual exceeds its boundary.  Residuals are null where the target or
    forecast is.
    """
    rows = forecasts.select(
        "run_id", "position", "target_time", _residuals().alias("e"),
        F.transform(F.arrays_zip("target", "forecast"), lambda v: loss(v["target"], v["forecast"])).alias("loss"))

    def of_bearing(bearing: Column) -> Column:
        slots = F.transform(F.sequence(F.lit(0), F.lit(len(FEATURES) - 1)), lambda feature: feature * N_BEARINGS + bearing - 1)

        def is_alarm(slot: Column) -> Column:
            e = F.get("e", slot)
            return F.coalesce(e * e > F.try_element_at("bounds", slot), F.lit(False))

        losses = F.filter(F.transform(slots, lambda slot: F.get("loss", slot)), lambda v: v.isNotNull())
        return F.struct(
            bearing.alias("bearing"), F.size(F.filter(slots, is_alarm)).alias("n_alarms"),
            F.aggregate(losses, F.lit(0.0), lambda total, v: total + v).alias("loss"), F.size(losses).alias("n_losses"))

    bearings = F.transform(F.sequence(F.lit(1), F.lit(N_BEARINGS)), of_bearing)
    return rows.join(bounds, "run_id", "left").select("run_id", "position", "target_time", F.inline(bearings))


def with_density(counts: DataFrame, window: int = 30, block: int = BLOCK_ROWS) -> DataFrame:
    """Adds density: the bearing's alarms over the ``window`` pairs before, by the most there could be."""
    frame = Window.partitionBy("run_id", "bearing", "_blk").orderBy("position").rowsBetween(-window, -1)
    before = F.coalesce(F.sum("n_alarms").over(frame), F.lit(0))
    return home_rows(with_halo_blocks(counts, "position", before=window, after=0, block=block).withColumn(
        "density", before / F.lit(float(window * len(FEATURES)))))


def judge_model(windows: DataFrame, runs: DataFrame, model=None, loss: Callable[[Column, Column], Column] = absolute_error) -> DataFrame:
    """One row per run and bearing: the model's mean loss, its alarms, and when they were first sustained.

    ``model`` is any object with ``predict`` (by default the mean of each window), ``loss`` a function of the columns
    target and forecast.  ``first_time`` is the first pair with a density over one half.
    """
    scored = stored(model_forecasts(windows, model or SlotMeans()).select("run_id", "position", "target_time", "target", "forecast"), "forecasts")
    found = with_density(alarm_counts(scored, alarm_boundaries(scored), loss)).groupBy("run_id", "bearing").agg(
        F.try_divide(F.sum("loss"), F.sum("n_losses")).alias("mean_loss"), F.sum("n_alarms").alias("n_alarms"),
        F.max("density").alias("max_density"), F.min(F.when(F.col("density") > 0.5, F.col("target_time"))).alias("first_time"))
    return found.join(runs.select("run_id", "broken_bearings"), "run_id", "left").select(
        *found.columns, F.array_contains("broken_bearings", F.col("bearing")).alias("broken"))


def custom_model_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the mean of the last thirty snapshots would have warned of every archived run's failures."""
    return judge_model(split_windows_job(spark, tables_dir), read_table(spark, tables_dir, "archive_runs"))
