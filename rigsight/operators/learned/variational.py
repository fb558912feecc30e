"""Variational autoencoder jobs: fit, latent states, scores, ELBO and state-based alarms.

For each channel layout the training run is the layout's smallest run id;
missing slots are filled with its slot means (values are not rescaled).  The
run is split chronologically (the last 30% is test), and the model is fitted
on the stride-one 30-step windows of the training part with the shared
data-parallel fitting job: Adam 1e-3, 100 epochs, batches of 10 windows.

Scoring works on windows too: every snapshot of every run is scored as the
last step of the window of up to 30 snapshots that ends at it, from a zero
state.  A snapshot's recurrent state therefore sees at most the previous 29
snapshots rather than the whole run, which keeps each task's work bounded
however long a run is.  Latent draws and evaluation noise are seeded per
(run, snapshot) or (run, window), so scores are reproducible.

State-based threshold: a radial-kernel regression of the training run's
scores on its latent states predicts an expected score for every snapshot;
a snapshot is an alarm when its score exceeds the prediction plus c (c = 0).
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.detectors.common import SEED, filled_rows
from rigsight.operators.learned import svr, vae
from rigsight.operators.learned.fitting import FitResult, ModelSpec, Optimiser, fit
from rigsight.operators.learned.reconstruction import complete, layouts_of
from rigsight.operators.learned.weights import fit_once
from rigsight.operators.series import SEQ_LEN, load_vectors, trailing_windows, vae_training_windows
from rigsight.functions.columns import floor_fraction
from rigsight.session import ship_package, stored

EPOCHS = 100
BATCH = 10
RATE = 1e-3
TEST = 0.3
WINDOW_SHARD_ROWS = 256
SVR_EPOCHS = 60
SVR_BATCH = 256
SVR_RATE = 0.05
MARGIN = 0.0
#: Windows that a task scores at once.
PIECE = 512

STATE_SCHEMA = (
    "run_id long, snapshot_time timestamp_ntz, position int, width int, train_run long, "
    "score double, z_mu array<double>, z_cov array<double>, z array<double>, "
    "mean array<double>, covariance array<array<double>>"
)


def _window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))


def training_windows(rows: DataFrame) -> DataFrame:
    """(data_key, run_id, position, n, seq): the training run's windows from the training part."""
    train = complete(rows.where(F.col("run_id") == F.col("train_run")))
    windows = vae_training_windows(train, TEST, SEQ_LEN)
    keyed = windows.join(train.select("run_id", "width").distinct(), "run_id")
    return keyed.join(_window_counts(windows), "run_id").select(
        F.concat(F.lit("w"), F.col("width").cast("string")).alias("data_key"), "run_id",
        F.col("window_idx").alias("position"), "n", "seq",
    )


def test_windows(rows: DataFrame) -> DataFrame:
    """(run_id, width, window_idx, seq): stride-one windows over the training run's test part."""
    train = complete(rows.where(F.col("run_id") == F.col("train_run")))
    n_train = F.col("n") - floor_fraction(F.col("n"), TEST)
    tail = train.where(F.col("position") >= n_train).withColumn("position", F.col("position") - n_train) \
        .withColumn("n", floor_fraction(F.col("n"), TEST))
    windows = vae_training_windows(tail, 0.0, SEQ_LEN)
    return windows.join(train.select("run_id", "width").distinct(), "run_id").select(
        "run_id", "width", "window_idx", "seq"
    )


def fit_vae(rows: DataFrame, epochs: int = EPOCHS, shard_size: int = WINDOW_SHARD_ROWS):
    layouts = layouts_of(rows)
    specs = [
        ModelSpec(key=f"w{w}", data_key=f"w{w}", kind="vae", hyper={"width": w},
                  optimiser=Optimiser(lr=RATE), batch_size=BATCH, seed=SEED)
        for w, _ in layouts
    ]
    return fit(training_windows(rows), specs, epochs, shard_size), layouts


def window_draws(seqs: np.ndarray, keys: np.ndarray, k: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Standard normal draws for the corruption and the ``k`` states of each window, windows along axis 1.

    Those of a window come from a generator seeded by (seed, run, window), so they do not depend on its batch.
    """
    steps, count, d = seqs.shape
    noise = np.empty_like(seqs)
    eps = np.empty((steps, count, k))
    for j in range(count):
        rng = np.random.default_rng([seed, int(keys[j, 0]) & 0x7FFFFFFF, int(keys[j, 1])])
        noise[:, j] = rng.standard_normal((steps, d))
        eps[:, j] = rng.standard_normal((steps, k))
    return noise, eps


def window_elbo(params: dict, seqs: np.ndarray, noise: np.ndarray, eps: np.ndarray) -> np.ndarray:
    """ELBO per window (standard normal prior, no dropout, corrupted input), windows along axis 1."""
    z_mu, z_s, _, x_mu, x_s = vae.expected(params, seqs + vae.NOISE * noise, eps)
    nll = vae.gaussian_losses(seqs, x_mu, x_s)
    kl = 0.5 * (np.trace(vae.matrix_exp(z_s) - z_s, axis1=-2, axis2=-1) + (z_mu * z_mu).sum(axis=-1) - eps.shape[-1])
    return -(nll + kl).sum(axis=0)


def elbo_by_epoch(windows: DataFrame, result: FitResult) -> DataFrame:
    """Mean ELBO over each run's test windows for every epoch's weights (partial sums per task)."""
    spark = windows.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(pickle.dumps(result.epochs))

    def run(batches):
        per_key = pickle.loads(bc.value)
        for pdf in batches:
            out = []
            for (run_id, width), part in pdf.groupby(["run_id", "width"]):
                epochs = per_key.get(f"w{int(width)}")
                if not epochs:
                    continue
                for start in range(0, len(part), PIECE):
                    piece = part[start : start + PIECE]
                    seqs = vae.windows_array(piece["seq"].to_numpy())
                    draws = window_draws(seqs, piece[["run_id", "window_idx"]].to_numpy(), epochs[0]["enc_mu_W"].shape[0])
                    for e, params in enumerate(epochs):
                        values = window_elbo(params, seqs, *draws)
                        out.append((int(run_id), int(width), e + 1, float(values.sum()), len(values)))
            if out:
                yield pd.DataFrame(out, columns=["run_id", "width", "epoch", "elbo_sum", "windows"])

    partial = windows.mapInPandas(run, "run_id long, width int, epoch int, elbo_sum double, windows long")
    return partial.groupBy("run_id", "width", "epoch").agg(
        (F.sum("elbo_sum") / F.sum("windows")).alias("eval_elbo"), F.sum("windows").alias("windows")
    )


def known_windows(rows: DataFrame) -> DataFrame:
    """Each row with the window ``seq`` that ends at it, without vectors that miss a value.

    ``seq`` is null where the row's own vector misses one.
    """
    def whole(vector):
        return vector.isNotNull() & ~F.exists(vector, lambda v: v.isNull())

    return trailing_windows(rows, SEQ_LEN).withColumn("seq", F.when(whole(F.col("x")), F.filter("seq", whole))).drop("x")


def latent_states(rows: DataFrame, weights: dict[int, dict], seed: int = SEED) -> DataFrame:
    """Per snapshot: its score, its latent mean, covariance and drawn state, and the Gaussian expected there.

    Every row of ``rows`` gives one.  Where its vector misses a value or its layout has no
    weights, the results are null.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(pickle.dumps(weights))
    keys = ["run_id", "snapshot_time", "position", "width", "train_run"]

    def run(batches):
        models = pickle.loads(bc.value)
        for pdf in batches:
            out = []
            pdf = pdf.assign(_len=[0 if seq is None else len(seq) for seq in pdf["seq"]])
            for (width, length, _), part in pdf.groupby(["width", "_len", np.arange(len(pdf)) // PIECE]):
                params = models.get(int(width))
                if params is None or not length:
                    out.append(part[keys].assign(score=np.nan, z_mu=None, z_cov=None, z=None, mean=None, covariance=None))
                    continue
                length //= width
                x = np.concatenate(part["seq"].to_list()).reshape(len(part), length, width).transpose(1, 0, 2)
                k = params["enc_mu_W"].shape[0]
                eps = np.stack([
                    np.random.default_rng([seed, int(r) & 0x7FFFFFFF, int(p)]).standard_normal((int(length), k))
                    for r, p in zip(part["run_id"], part["position"])
                ]).transpose(1, 0, 2)
                z_mu, z_s, z, x_mu, x_s = vae.expected(params, x, eps, slice(-1, None))
                frame = part[keys].copy()
                frame["score"], spread = vae.gaussian_scores(x[-1], x_mu[0], x_s[0])
                frame["z_mu"] = list(z_mu[-1])
                frame["z_cov"] = list(vae.matrix_exp(z_s[-1]).reshape(len(frame), -1))
                frame["z"] = list(z[-1])
                frame["mean"] = list(x_mu[0])
                frame["covariance"] = [list(c) for c in (spread + spread.transpose(0, 2, 1)) / 2]
                out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)

    return known_windows(rows).withColumn("seq", F.flatten("seq")).mapInPandas(run, STATE_SCHEMA)


def fit_threshold(states: DataFrame, epochs: int = SVR_EPOCHS) -> dict[int, tuple[dict, dict]]:
    """Per layout, the radial-kernel regression of the training run's scores on its states."""
    spark = states.sparkSession
    train = states.where((F.col("run_id") == F.col("train_run")) & F.col("score").isNotNull())
    stats = train.groupBy("width").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")
    ).collect()  # one row per layout
    spread = {
        r.width: r.v for r in train.select("width", F.explode("z").alias("_e"))
        .groupBy("width").agg(F.var_pop("_e").alias("v")).collect()
    }  # one row per layout
    specs = []
    for r in stats:
        k = vae.STATE
        var = spread.get(r.width) or 1.0
        hyper = svr.projection(k, 1.0 / (k * var), np.random.default_rng(SEED))
        hyper.update({"n": int(r.n), "start": float(r.mean_score)})
        specs.append(ModelSpec(key=f"w{r.width}", data_key=f"w{r.width}", kind="svr", hyper=hyper,
                               optimiser=Optimiser(lr=SVR_RATE), batch_size=SVR_BATCH, seed=SEED))
    rows = train.join(train.groupBy("width").agg(F.count(F.lit(1)).alias("n")), "width").select(
        F.concat(F.lit("w"), F.col("width").cast("string")).alias("data_key"), "position", "n", "z", "score"
    )
    result = fit(rows, specs, epochs)
    return {int(s.key[1:]): (result.epochs[s.key][-1], s.hyper) for s in specs}


def state_based_flags(states: DataFrame, models: dict[int, tuple[dict, dict]], margin: float = MARGIN) -> DataFrame:
    """Flag scores above what the latent state lets expect; a snapshot without a score has no flag."""
    spark = states.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(pickle.dumps(models))

    def run(batches):
        fitted = pickle.loads(bc.value)
        for pdf in batches:
            pdf = pdf.copy()
            pdf["threshold"] = np.nan
            for width, part in pdf[pdf["z"].notna()].groupby("width"):
                if int(width) not in fitted:
                    continue
                params, hyper = fitted[int(width)]
                z = np.stack(part["z"].to_numpy()).astype(np.float64)
                pdf.loc[part.index, "threshold"] = svr.predict(params, z, hyper) + margin
            yield pdf.drop(columns="z")

    return states.select("run_id", "snapshot_time", "width", "train_run", "score", "z").mapInPandas(
        run, "run_id long, snapshot_time timestamp_ntz, width int, train_run long, score double, "
             "threshold double",
    ).withColumn("anomaly", (F.col("score") > F.col("threshold")).cast("int"))


# ---------------------------------------------------------------- jobs

def fitted_vae(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FitResult, list[tuple[int, int]]]:
    """Filled rows, the model fitted on their training runs, and their layouts."""
    vectors = stored(load_vectors(spark, tables_dir), "run_vectors")
    rows = stored(filled_rows(vectors), "vae_rows")
    return rows, fit_once("variational", vectors, lambda: fit_vae(rows)[0]), layouts_of(rows)


def final_weights(result: FitResult) -> dict[int, dict]:
    """Final weights per layout; none for a layout whose training run had no full window."""
    return {
        int(k[1:]): v[-1] for k, v in result.epochs.items()
        if v and any(np.isfinite(loss) for loss in result.losses[k])
    }


def vae_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and held-out ELBO of every epoch, per layout's training run."""
    rows, result, layouts = fitted_vae(spark, tables_dir)
    train = spark.createDataFrame(
        [(int(k[1:]), e + 1, -loss) for k, losses in result.losses.items() for e, loss in enumerate(losses)],
        "width int, epoch int, train_elbo double",
    )
    # one run's windows are few, but each is scored under every epoch's weights
    windows = test_windows(rows).repartition(spark.sparkContext.defaultParallelism, "run_id", "window_idx")
    held = elbo_by_epoch(windows, result).select("width", "epoch", "eval_elbo", "windows")
    runs = spark.createDataFrame(layouts, "width int, train_run long")
    return train.join(runs, "width").join(held, ["width", "epoch"], "left")


def vae_latent_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, result, _ = fitted_vae(spark, tables_dir)
    return latent_states(rows, final_weights(result)).drop("score", "mean", "covariance")


def vae_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, result, _ = fitted_vae(spark, tables_dir)
    return latent_states(rows, final_weights(result)).select(
        "run_id", "snapshot_time", "position", "width", "train_run", "score"
    )


def vae_elbo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ELBO of each run's windows of 30 snapshots without missing values, under the final weights."""
    rows, result, _ = fitted_vae(spark, tables_dir)
    last = len(next(iter(result.epochs.values()), []))
    final = FitResult(specs={}, epochs={f"w{width}": [weights] for width, weights in final_weights(result).items()})
    windows = known_windows(rows).where(F.size("seq") == SEQ_LEN).select(
        "run_id", "width", F.col("position").alias("window_idx"), "seq")
    per_run = elbo_by_epoch(windows, final).select("run_id", F.col("eval_elbo").alias("mean_elbo"), "windows")
    return per_run.withColumn("epoch", F.lit(last))


def vae_reconstruct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and covariance of the channels that the model expects at every snapshot."""
    rows, result, _ = fitted_vae(spark, tables_dir)
    return latent_states(rows, final_weights(result)).select("run_id", "snapshot_time", "mean", "covariance")


def state_based_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, result, _ = fitted_vae(spark, tables_dir)
    states = stored(latent_states(rows, final_weights(result)), "vae_states")
    return state_based_flags(states, fit_threshold(states))


def vae_alarm_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: snapshots scored, alarms raised and the first and last alarm time."""
    rows, result, _ = fitted_vae(spark, tables_dir)
    states = stored(latent_states(rows, final_weights(result)), "vae_states")
    flags = stored(state_based_flags(states, fit_threshold(states)), "vae_flags")
    alarm_time = F.when(F.col("anomaly") == 1, F.col("snapshot_time"))
    return flags.groupBy("run_id", "width", "train_run").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.coalesce(F.sum("anomaly"), F.lit(0)).alias("alarms"),
        F.min(alarm_time).alias("first_alarm"),
        F.max(alarm_time).alias("last_alarm"),
        F.avg("score").alias("mean_score"),
    )
