"""Score whole runs with the variational model, its state carried from the first snapshot to the last.

A run is one sequence, however long, but it is worked on in blocks.  A block needs the state that the
block before it ends with.  At first every block starts from a guess, all at once; then end states
are handed on and blocks whose start has changed are worked on again, until nothing changes.  A model that forgets
settles after two or three rounds; one that never forgets takes a round per block, and both give what one
plain pass gives.  The decoder follows in the same way, from the state in which the encoder ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.operators.detectors.common import SEED
from rigsight.operators.learned import vae
from rigsight.operators.learned.reconstruction import complete
from rigsight.operators.learned.variational import final_weights, fitted_vae
from rigsight.session import ship_package, stored

#: Snapshots of a run that one task works on in turn.
BLOCK = 2048
#: States that differ by less count as equal; scores are then well within a millionth.
SETTLED = 1e-12

_BLOCK = ["run_id", "block"]
_SCORED = "run_id long, snapshot_time timestamp_ntz, mean array<double>, covariance array<array<double>>, score double"


def _pass(weights: dict, side: str, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of the encoder or decoder over a block, and the state in which it ends."""
    h, c = np.asarray(state, dtype=float).reshape(2, -1, 1, weights[f"{side}0_Whh"].shape[1])
    out, h, c, _ = vae.lstm_forward(weights, side, len(h), x[:, None], h, c)
    return out, np.concatenate([h.ravel(), c.ravel()])


def _per_block(blocks: DataFrame, models: dict[int, dict], work: Callable[[dict, pd.Series], pd.DataFrame | dict], schema: str) -> DataFrame:
    """What ``work`` finds for each block; a task holds one block at a time, however many it gets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [work(models[block["width"]], block) for _, block in rows.iterrows()]
        return pd.concat([part if isinstance(part, pd.DataFrame) else pd.DataFrame([part]) for part in found])

    return blocks.groupBy(*_BLOCK).applyInPandas(run, schema)


def _matrix(rows) -> np.ndarray:
    return np.stack(list(rows)).astype(float)


def settled_states(blocks: DataFrame, models: dict[int, dict], side: str, column: str, start: DataFrame) -> DataFrame:
    """The state in which each block starts: (run_id, block, state).

    ``blocks`` has run_id, block, next_block, width and the inputs in ``column``; ``start`` has the state (run_id,
    state) of each run's first block.
    """
    def ends(weights: dict, block: pd.Series) -> dict:
        return {"run_id": block["run_id"], "block": block["next_block"], "new": _pass(weights, side, _matrix(block[column]), block["state"])[1]}

    inner = blocks.where(F.col("next_block").isNotNull())  # no block waits for the last one
    # a run's first state is right; for the other blocks it is the guess
    states = stored(blocks.select(*_BLOCK).join(start, "run_id"), "states")
    changed = states
    while not changed.isEmpty():
        handed_on = _per_block(inner.select(*_BLOCK, "next_block", "width", column).join(changed, _BLOCK),
                               models, ends, "run_id long, block long, new array<double>")
        both = stored(states.join(handed_on, _BLOCK, "left"), "states")
        gap = F.array_max(F.zip_with("state", "new", lambda old, new: F.abs(old - new)))
        changed = both.where(gap > SETTLED).select(*_BLOCK, F.col("new").alias("state"))
        states = both.select(*_BLOCK, F.coalesce("new", "state").alias("state"))
    return states


def score_runs(rows: DataFrame, models: dict[int, dict], block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """The Gaussian expected at each snapshot (mean, covariance) and the snapshot's negative log-likelihood under it.

    ``rows`` has run_id, snapshot_time, position, width and x; ``models`` has weights for each width.  A snapshot
    that misses a value gives nulls, and the state passes over it; a run without a model gives nulls
    throughout.  Latent draws depend on run and position alone, so neither blocks nor other runs change a row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    known = complete(rows.where(F.col("width").isin(list(models))))
    in_run = Window.partitionBy("run_id").orderBy("block")  # one row per block
    blocks = stored(
        known.groupBy("run_id", "width", F.floor(F.col("position") / block).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "snapshot_time", "x"))).alias("_rows"))
        .select("run_id", "width", "block", F.col("_rows.position").alias("position"), F.col("_rows.snapshot_time").alias("snapshot_time"),
                F.col("_rows.x").alias("x"), F.lead("block").over(in_run).alias("next_block")), "blocks")
    size = 2 * vae.LAYERS * vae.HIDDEN
    zero = blocks.select("run_id", F.array_repeat(F.lit(0.0), size).alias("state")).distinct()

    def encode(weights: dict, part: pd.Series) -> dict:
        out, end = _pass(weights, "enc", _matrix(part["x"]), part["state"])
        mean, log_cov, _ = vae._heads(weights, "enc", out, None, False)
        draws = np.stack([np.random.default_rng([seed, int(part["run_id"]) & 0x7FFFFFFF, int(position)]).standard_normal(mean.shape[-1])
                          for position in part["position"]])
        z, _ = vae.sample_states(mean, log_cov, draws[:, None])
        return {"run_id": part["run_id"], "block": part["block"], "z": list(z[:, 0]), "end": end}

    def decode(weights: dict, part: pd.Series) -> pd.DataFrame:
        x = _matrix(part["x"])
        out, _ = _pass(weights, "dec", _matrix(part["z"]), part["state"])
        mean, log_cov, _ = vae._heads(weights, "dec", out, None, False)
        spread, _ = vae.matrix_function(log_cov[:, 0], np.exp)
        return pd.DataFrame({
            "run_id": part["run_id"], "snapshot_time": part["snapshot_time"], "mean": list(mean[:, 0]),
            "covariance": [list(matrix) for matrix in vae.sym(spread)], "score": vae.gaussian_nll(x, mean[:, 0], log_cov[:, 0])[0]})

    starts = settled_states(blocks, models, "enc", "x", zero)
    encoded = stored(_per_block(
        blocks.join(starts, _BLOCK), models, encode, "run_id long, block long, z array<array<double>>, end array<double>"), "encoded")
    inputs = blocks.join(encoded, _BLOCK)
    last = inputs.where(F.col("next_block").isNull()).select("run_id", F.col("end").alias("state"))
    starts = settled_states(inputs, models, "dec", "z", last)
    scored = _per_block(inputs.join(starts, _BLOCK), models, decode, _SCORED)
    return rows.select("run_id", "snapshot_time").join(scored, ["run_id", "snapshot_time"], "left")


def vae_run_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected Gaussian and score of every snapshot, each run seen as one sequence by the fitted model."""
    rows, result, _ = fitted_vae(spark, tables_dir)
    return score_runs(rows, final_weights(result))
