"""Approximate k-th-neighbour distances for very long runs.

Rows are ordered along a few random projections; each row's candidates are
its W neighbours on either side in each ordering (a sorted-neighbourhood
search), so work is n * 2W * projections instead of n^2.  A run that fits in
one block is ordered and compared in one task; a longer one is ordered by
Spark and compared block by block.  Rows that end up with fewer than k
candidates are scored again by the exact blocked method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.frames import BLOCK_ROWS, with_halo_blocks
from rigsight.functions.ranking import rank_within
from rigsight.operators.detectors.common import SEED, detector_rows
from rigsight.operators.detectors.knn import K, knn_scores, usable
from rigsight.session import ship_package, stored


def nearest_in_order(x: np.ndarray, names: np.ndarray, neighbours: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k smallest distances to the rows at most ``neighbours`` places away, and the names of those rows.

    Rows of the same name are no neighbours.  Missing neighbours have an infinite distance.
    """
    n, shifts = len(x), range(1, min(neighbours, len(x) - 1) + 1)
    distance = np.full((n, max(k, 2 * neighbours)), np.inf)
    other = np.zeros(distance.shape, dtype=names.dtype)
    for shift in shifts:
        square = np.zeros(n - shift)
        for slot in range(x.shape[1]):
            square += (x[shift:, slot] - x[:-shift, slot]) ** 2
        found = np.where(names[shift:] != names[:-shift], np.sqrt(square), np.inf)
        distance[:-shift, 2 * shift - 2], other[:-shift, 2 * shift - 2] = found, names[shift:]
        distance[shift:, 2 * shift - 1], other[shift:, 2 * shift - 1] = found, names[:-shift]
    best = np.lexsort((other, distance), axis=1)[:, :k]
    return np.take_along_axis(distance, best, axis=1), np.take_along_axis(other, best, axis=1)


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.concatenate(rows.to_list()).astype(float).reshape(len(rows), -1)


def _whole_run(dirs: np.ndarray, neighbours: int, k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(rows["x"])
        _, names = np.unique(rows["snapshot_time"].to_numpy(), return_inverse=True)
        distances, others = [], []
        for direction in dirs:
            along = np.zeros(len(x))
            for slot in range(x.shape[1]):
                along += x[:, slot] * direction[slot]
            order = np.lexsort((names, along))
            place = np.argsort(order)
            distance, other = nearest_in_order(x[order], names[order], neighbours, k)
            distances.append(distance[place])
            others.append(other[place])
        distance, other = np.concatenate(distances, axis=1), np.concatenate(others, axis=1)
        order = np.lexsort((other, distance), axis=1)
        distance, other = np.take_along_axis(distance, order, axis=1), np.take_along_axis(other, order, axis=1)
        # the same neighbour found along several projections counts once
        new = np.isfinite(distance)
        new[:, 1:] &= (other[:, 1:] != other[:, :-1]) | (distance[:, 1:] != distance[:, :-1])
        counted = new.cumsum(axis=1)
        enough = counted[:, -1] >= k
        return pd.DataFrame({
            "run_id": rows["run_id"], "snapshot_time": rows["snapshot_time"],
            "score": distance[np.arange(len(x)), (counted >= k).argmax(axis=1)]})[enough]

    return run


def _block(neighbours: int, k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_ord", ignore_index=True)
        distance, other = nearest_in_order(_matrix(rows["x"]), rows["snapshot_time"].to_numpy(), neighbours, k)
        home, near = np.nonzero(np.isfinite(distance) & (rows["_blk"] == rows["_home"]).to_numpy()[:, None])
        return pd.DataFrame({"run_id": rows["run_id"].to_numpy()[home], "snapshot_time": rows["snapshot_time"].to_numpy()[home],
                             "d": distance[home, near], "other": other[home, near]})

    return run


def approx_knn_scores(rows: DataFrame, k: int = K, neighbours: int = 24, projections: int = 8,
                      seed: int = SEED, block: int = BLOCK_ROWS) -> DataFrame:
    ship_package(rows.sparkSession)
    good = usable(rows).select("run_id", "snapshot_time", "x")
    width = rows.select(F.max(F.size("x"))).first()[0] or 1
    rng = np.random.default_rng(seed)
    dirs = rng.normal(size=(projections, width))
    sized = good.join(good.groupBy("run_id").agg(F.count("*").alias("_rows")), "run_id")
    score = "run_id long, snapshot_time timestamp_ntz, score double"
    approx = sized.where(F.col("_rows") <= block).drop("_rows").groupBy("run_id").applyInPandas(_whole_run(dirs, neighbours, k), score)
    long_runs = sized.where(F.col("_rows") > block).drop("_rows")
    if not long_runs.isEmpty():
        approx = approx.unionByName(_long_run_scores(long_runs, dirs, neighbours, k, block))
    approx = stored(approx, "approx-scores")
    short = rows.join(approx.select("run_id", "snapshot_time"), ["run_id", "snapshot_time"], "left_anti").select(
        "run_id", "snapshot_time", "x")
    # a row that misses a value has no score, so only the others need the exact method
    exact = knn_scores(rows.join(usable(short).select("run_id").distinct(), "run_id", "left_semi"), k=k)
    return approx.unionByName(short.drop("x").join(exact, ["run_id", "snapshot_time"], "left"))


def _long_run_scores(good: DataFrame, dirs: np.ndarray, neighbours: int, k: int, block: int) -> DataFrame:
    def along(a):
        return sum(
            (F.coalesce(F.try_element_at("x", F.lit(i + 1)), F.lit(0.0)) * F.lit(float(a[i])) for i in range(len(a))),
            F.lit(0.0),
        )

    # one copy of each row per projection; all orderings are ranked in one pass
    copies = good.select("run_id", "snapshot_time", "x", F.posexplode(F.array(*[along(a) for a in dirs]))
                         .alias("_t", "_proj"))
    ordered = rank_within(copies, ["run_id", "_t"], ["_proj", "snapshot_time"], rank_col="_ord")
    halo = with_halo_blocks(ordered, "_ord", before=neighbours, after=neighbours, block=block)
    # the k nearest overall are among the k nearest along each projection
    nearest = halo.select("run_id", "snapshot_time", "x", "_t", "_ord", "_blk", "_home").groupBy("run_id", "_t", "_blk").applyInPandas(
        _block(neighbours, k), "run_id long, snapshot_time timestamp_ntz, d double, other timestamp_ntz")
    # the same neighbour found along several projections counts once
    top = nearest.groupBy("run_id", "snapshot_time").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("d", "other"))), 1, k).getField("d").alias("_top"))
    return top.where(F.size("_top") >= k).select("run_id", "snapshot_time", F.element_at("_top", k).alias("score"))


def approx_knn_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_knn_scores(detector_rows(spark, tables_dir))
