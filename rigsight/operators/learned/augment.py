"""Reproducible Gaussian noise on model input windows.

Every element of every window gets its own standard normal draw, derived by
Box-Muller from two 64-bit hashes of (seed, run, window, epoch, step, slot).
The draw depends only on those keys, so the same window, epoch and seed give
the same noise on any cluster, in any partitioning and after any retry, and
the whole computation stays in JVM expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.detectors.common import SEED
from rigsight.operators.series import load_vectors, vae_training_windows

SIGMA = 0.1
_MANTISSA = float(1 << 53)


def _uniform(*keys: Column) -> Column:
    """A uniform draw in (0, 1) from the hash of ``keys``."""
    bits = F.pmod(F.xxhash64(*keys), F.lit(1 << 53).cast("long")).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_MANTISSA)


def gaussian(*keys: Column) -> Column:
    """A standard normal draw determined by ``keys`` (Box-Muller)."""
    u1 = _uniform(*keys, F.lit(1))
    u2 = _uniform(*keys, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def noise_augment(
    windows: DataFrame, epochs=(0,), seed: int = SEED, sigma: float = SIGMA, window_col: str = "window_idx"
) -> DataFrame:
    """(run_id, window_idx, epoch, seed, seq, noisy) for every window and requested epoch.

    ``noisy`` is ``seq`` plus sigma times a standard normal draw per element;
    null elements stay null.
    """
    tagged = windows.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    key = [F.lit(int(seed)), F.col("run_id"), F.col(window_col), F.col("epoch")]
    noisy = F.transform(
        "seq",
        lambda row, t: F.transform(row, lambda v, j: v + F.lit(float(sigma)) * gaussian(*key, t, j)),
    )
    return tagged.select(
        "run_id", window_col, "epoch", F.lit(int(seed)).alias("seed"), "seq", noisy.alias("noisy")
    )


def noise_augment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noisy copies of every run's training windows for the first epoch."""
    return noise_augment(vae_training_windows(load_vectors(spark, tables_dir)))
