"""Reconstruction scoring with the bidirectional LSTM model.

For each channel layout the training run is the layout's smallest run id.
Missing slots are filled with the training run's slot means, and every run of
the layout is min-max scaled with the training run's per-slot range.  The
model is fitted on the training run's vectors (``fitting.fit``), then every
snapshot of every run of the layout is reconstructed in Arrow batches with the
chosen epoch's weights, and its loss is the mean absolute error or the mean
Huber loss across channels.

Alarms: the training run is flagged at its own 90th percentile loss and every
other run at its own 99th, each percentile rounded to four places; a row is
an alarm when its loss reaches the threshold.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import round_half_even
from rigsight.functions.ranking import exact_percentiles
from rigsight.operators.detectors.common import MAX_WIDTH, SEED, filled_rows, slot
from rigsight.operators.learned import bilstm
from rigsight.operators.learned.fitting import SHARD_ROWS, FitResult, ModelSpec, Optimiser, fit
from rigsight.operators.learned.weights import fit_once
from rigsight.operators.series import load_vectors
from rigsight.session import ship_package, stored

# The optimiser and loss pairs compared by the experiment grid:
# (experiment, optimiser, loss).
EXPERIMENTS = [(1, "adam", "mae"), (2, "adam", "huber"), (3, "adamw", "mae"), (4, "adamw", "huber")]
DEFAULT_EXPERIMENT = 4
EPOCHS = 50
BATCH = 32
RATE = 2e-4

SCORE_SCHEMA = (
    "run_id long, snapshot_time timestamp_ntz, position int, width int, train_run long, "
    "experiment int, reconstruction array<double>, mae double, huber double, loss double"
)


def scaled_rows(vectors: DataFrame) -> DataFrame:
    """(run_id, snapshot_time, position, n, width, train_run, x): filled and min-max scaled vectors."""
    filled = filled_rows(vectors)
    fitted = filled.where(F.col("run_id") == F.col("train_run")).groupBy("width").agg(
        F.array(*[F.min(slot(i)) for i in range(MAX_WIDTH)]).alias("_lo"),
        F.array(*[F.max(slot(i)) for i in range(MAX_WIDTH)]).alias("_hi"),
    )
    out = filled.join(F.broadcast(fitted), "width")  # one row per layout

    def scale(v, i):
        lo = F.try_element_at(F.col("_lo"), i + 1)
        spread = F.try_element_at(F.col("_hi"), i + 1) - lo
        return F.when(spread == 0, v - lo).otherwise(F.try_divide(v - lo, spread))

    return out.select(
        "run_id", "snapshot_time", "position", "n", "width", "train_run", F.transform("x", scale).alias("x")
    )


def complete(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull()))


def layouts_of(rows: DataFrame) -> list[tuple[int, int]]:
    """(width, train_run) per channel layout: at most one row per layout."""
    return [(r.width, r.train_run) for r in rows.select("width", "train_run").distinct().collect()]


def model_key(width: int, experiment: int) -> str:
    return f"w{width}-e{experiment}"


def fit_reconstruction(
    rows: DataFrame, experiments=(DEFAULT_EXPERIMENT,), epochs: int = EPOCHS, batch: int = BATCH,
    rate: float = RATE, shard_size: int = SHARD_ROWS,
) -> tuple[FitResult, list[tuple[int, int]]]:
    """Fit one model per layout and experiment on the layout's training run."""
    layouts = layouts_of(rows)
    chosen = [e for e in EXPERIMENTS if e[0] in set(experiments)]
    specs = [
        ModelSpec(
            key=model_key(w, exp), data_key=f"w{w}", kind="bilstm", hyper={"width": w, "loss": loss},
            optimiser=Optimiser.named(opt, rate), batch_size=batch, seed=SEED,
        )
        for w, _ in layouts for exp, opt, loss in chosen
    ]
    train = complete(rows.where(F.col("run_id") == F.col("train_run"))).select(
        F.concat(F.lit("w"), F.col("width").cast("string")).alias("data_key"), "position", "n", "x"
    )
    return fit(train, specs, epochs, shard_size), layouts


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack(series.to_numpy()).astype(np.float64)


def score_rows(rows: DataFrame, weights: dict[tuple[int, int], tuple[dict, str]]) -> DataFrame:
    """Reconstruct every row of ``rows`` with the weights of its layout, per experiment.

    ``weights`` maps (width, experiment) to (weights, loss name); it is a
    handful of small arrays, shipped as a broadcast.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(pickle.dumps(weights))

    def run(batches):
        models = pickle.loads(bc.value)
        for pdf in batches:
            out = []
            for (width, exp), (params, loss) in models.items():
                part = pdf[pdf["width"] == width]
                if part.empty:
                    continue
                ok = part["x"].map(lambda v: v is not None and not any(t is None or t != t for t in v))
                res = part[["run_id", "snapshot_time", "position", "width", "train_run"]].copy()
                res["experiment"] = exp
                res["reconstruction"] = None
                res["mae"] = np.nan
                res["huber"] = np.nan
                if ok.any():
                    x = _stack(part.loc[ok, "x"])
                    y = bilstm.reconstruct(params, x)
                    res.loc[ok, "reconstruction"] = pd.Series(list(y), index=part.index[ok.to_numpy()])
                    res.loc[ok, "mae"] = bilstm.row_loss(y, x, "mae")
                    res.loc[ok, "huber"] = bilstm.row_loss(y, x, "huber")
                res["loss"] = res["mae"] if loss == "mae" else res["huber"]
                out.append(res)
            if out:
                yield pd.concat(out, ignore_index=True)

    return rows.mapInPandas(run, SCORE_SCHEMA)


def holdout_losses(rows: DataFrame, result: FitResult, layouts, experiments, best_only: bool = False) -> DataFrame:
    """Mean loss of every epoch's weights, or the best epoch's, on each held-out run (all runs but the training run).

    Each task reduces its rows to sums per (run, experiment, epoch) before the
    shuffle, so only those partial sums move.
    """
    spark = rows.sparkSession
    ship_package(spark)
    losses = {e[0]: e[2] for e in EXPERIMENTS}

    def epochs_of(key: str) -> list[tuple[int, dict]]:
        best = result.best_epoch(key)
        return [(e + 1, params) for e, params in enumerate(result.epochs[key]) if not best_only or e == best]

    models = {(w, exp): (losses[exp], epochs_of(model_key(w, exp))) for w, _ in layouts for exp in experiments}
    bc = spark.sparkContext.broadcast(pickle.dumps(models))
    held = complete(rows.where(F.col("run_id") != F.col("train_run"))).select("run_id", "width", "x")

    def run(batches):
        per_model = pickle.loads(bc.value)
        for pdf in batches:
            out = []
            for (width, exp), (loss, epochs) in per_model.items():
                part = pdf[pdf["width"] == width]
                if part.empty:
                    continue
                x = _stack(part["x"])
                runs = part["run_id"].to_numpy()
                for epoch, params in epochs:
                    y = bilstm.reconstruct(params, x)
                    frame = pd.DataFrame({"run_id": runs, "l": bilstm.row_loss(y, x, loss)})
                    sums = frame.groupby("run_id")["l"].agg(["sum", "count"]).reset_index()
                    for r in sums.itertuples(index=False):
                        out.append((int(r.run_id), width, exp, epoch, float(r.sum), int(r.count)))
            if out:
                yield pd.DataFrame(out, columns=["run_id", "width", "experiment", "epoch", "loss_sum", "rows"])

    partial = held.mapInPandas(
        run, "run_id long, width int, experiment int, epoch int, loss_sum double, rows long"
    )
    return partial.groupBy("run_id", "width", "experiment", "epoch").agg(
        (F.sum("loss_sum") / F.sum("rows")).alias("holdout_loss"), F.sum("rows").alias("rows")
    )


def history(spark: SparkSession, result: FitResult, layouts) -> DataFrame:
    names = {e[0]: e for e in EXPERIMENTS}
    train_run = dict(layouts)
    rows = []
    for key, epoch, loss, best in result.history_rows():
        w, exp = int(key.split("-")[0][1:]), int(key.split("-e")[1])
        _, opt, loss_name = names[exp]
        rows.append((w, train_run[w], exp, opt, loss_name, epoch, loss, best))
    return spark.createDataFrame(
        rows, "width int, train_run long, experiment int, optimizer string, loss string, "
              "epoch int, train_loss double, best boolean",
    )


def best_weights(result: FitResult, layouts, experiment: int = DEFAULT_EXPERIMENT) -> dict:
    loss = {e[0]: e[2] for e in EXPERIMENTS}[experiment]
    return {(w, experiment): (result.best(model_key(w, experiment)), loss) for w, _ in layouts}


def percentile_alarms(scores: DataFrame, train_p: float = 90, test_p: float = 99) -> DataFrame:
    """Threshold each run at a rounded percentile of its own losses and flag losses at or above it."""
    pct = exact_percentiles(
        scores.select("run_id", "loss"), ["run_id"], "loss",
        [(int(train_p), train_p / 100.0), (int(test_p), test_p / 100.0)],
    )
    kinds = scores.select("run_id", "train_run").distinct()
    thr = pct.join(kinds, "run_id").where(
        F.col("p") == F.when(F.col("run_id") == F.col("train_run"), F.lit(int(train_p))).otherwise(F.lit(int(test_p)))
    ).select("run_id", F.col("p").alias("percentile"), round_half_even(F.col("value")).alias("threshold"))
    out = scores.join(thr, "run_id", "left")
    return out.withColumn(
        "anomaly", F.when(F.col("loss").isNull(), None).when(F.col("loss") >= F.col("threshold"), 1).otherwise(0)
    )


# ---------------------------------------------------------------- jobs

def reconstruction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_rows(load_vectors(spark, tables_dir))


def fitted_reconstruction(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FitResult, list[tuple[int, int]]]:
    """Scaled rows, the default experiment's fit to them, and their layouts."""
    vectors = stored(load_vectors(spark, tables_dir), "run_vectors")
    rows = stored(scaled_rows(vectors), "bilstm_rows")
    return rows, fit_once("reconstruction", vectors, lambda: fit_reconstruction(rows)[0]), layouts_of(rows)


def bilstm_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on each layout's scaled training run; the loss of every epoch, best epoch marked."""
    _, result, layouts = fitted_reconstruction(spark, tables_dir)
    return history(spark, result, layouts)


def bilstm_reconstruction_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct every snapshot of every run with the best epoch's weights."""
    rows, result, layouts = fitted_reconstruction(spark, tables_dir)
    return score_rows(rows, best_weights(result, layouts))


def bilstm_holdout_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean loss per held-out run and epoch of the default experiment."""
    rows, result, layouts = fitted_reconstruction(spark, tables_dir)
    return holdout_losses(rows, result, layouts, [DEFAULT_EXPERIMENT]).drop("experiment")


def bilstm_experiment_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four optimiser/loss pairs fitted together; per layout and experiment, the losses to compare."""
    rows = stored(reconstruction_rows(spark, tables_dir), "bilstm_rows")
    experiments = [e[0] for e in EXPERIMENTS]
    result, layouts = fit_reconstruction(rows, experiments)
    hist = history(spark, result, layouts)
    best = hist.where("best").select(
        "width", "train_run", "experiment", "optimizer", "loss",
        F.col("epoch").alias("best_epoch"), F.col("train_loss").alias("best_train_loss"),
    )
    last = hist.groupBy("width", "experiment").agg(F.max_by("train_loss", "epoch").alias("last_train_loss"))
    held = holdout_losses(rows, result, layouts, experiments, best_only=True)
    held_best = held.join(best.select("width", "experiment", F.col("best_epoch").alias("epoch")),
                          ["width", "experiment", "epoch"])
    held_mean = held_best.groupBy("width", "experiment").agg(
        (F.sum(F.col("holdout_loss") * F.col("rows")) / F.sum("rows")).alias("holdout_loss"),
    )
    return best.join(last, ["width", "experiment"]).join(held_mean, ["width", "experiment"], "left")


def reconstruction_alarm_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training run, score all runs, and flag rows at the rounded percentile thresholds."""
    rows, result, layouts = fitted_reconstruction(spark, tables_dir)
    scores = stored(score_rows(rows, best_weights(result, layouts)), "bilstm_scores")
    return percentile_alarms(scores).select(
        "run_id", "snapshot_time", "width", "train_run", "loss", "percentile", "threshold", "anomaly"
    )
