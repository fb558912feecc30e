"""Data-parallel fitting of small neural models on Spark.

Training rows carry a ``data_key`` (which model family trains on them), a
``position`` (their order) and ``n`` (the number of rows of that key).  They are
cut into contiguous chronological shards of ``shard_rows`` rows and checkpointed to the shared folder with each shard in a partition of its own,
so every epoch re-reads them without a shuffle, runs one task per shard, and
a lost executor recomputes nothing upstream of the checkpoint.

One epoch is one Spark job: the current weights and optimiser moments of
every model travel as a broadcast, each shard runs its mini-batch steps in
NumPy in one task, and the returned weights and moments are averaged, weighted by
rows (federated averaging, McMahan et al. 2017).  Tasks add them up first, so the
driver gets ``SUMS`` weight vectors per model at most, whatever the data's size.
When a key has at most ``shard_rows`` rows it is one shard and the fit is the
plain sequential mini-batch fit.

A model kind is a module with ``init(hyper, rng)``, ``prepare(pdf, hyper)``
(the group's rows as NumPy arrays, in position order), ``n_items(data)``,
``batch(data, lo, hi)``, ``take(data, order)`` (for shuffling) and ``step(params, batch, carry, hyper, rng)``
returning ``(loss, grads, carry)``; the loss is minimised.
"""

from __future__ import annotations

import importlib
import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.session import ship_package

SHARD_ROWS = 4096
# Partial sums of weights that an epoch sends to the driver, at most, per model.
SUMS = 16

EPOCH_SCHEMA = "key string, shard long, rows long, batches long, loss_sum double, state binary"


@dataclass
class Optimiser:
    """Adam, or AdamW when ``decoupled`` (weight decay applied to the weights directly)."""

    lr: float
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    weight_decay: float = 0.0
    decoupled: bool = False

    @staticmethod
    def named(name: str, lr: float) -> "Optimiser":
        if name == "adam":
            return Optimiser(lr=lr)
        if name == "adamw":
            return Optimiser(lr=lr, weight_decay=0.01, decoupled=True)
        raise ValueError(f"unknown optimiser {name}")


def adam_update(params: dict, grads: dict, m: dict, v: dict, t: int, opt: Optimiser) -> None:
    """One in-place Adam/AdamW step; ``t`` is the 1-based step count."""
    c1 = 1.0 - opt.beta1**t
    c2 = 1.0 - opt.beta2**t
    for name, g in grads.items():
        p = params[name]
        if opt.weight_decay and not opt.decoupled:
            g = g + opt.weight_decay * p
        m[name] = opt.beta1 * m[name] + (1.0 - opt.beta1) * g
        v[name] = opt.beta2 * v[name] + (1.0 - opt.beta2) * g * g
        if opt.decoupled and opt.weight_decay:
            p *= 1.0 - opt.lr * opt.weight_decay
        p -= opt.lr * (m[name] / c1) / (np.sqrt(v[name] / c2) + opt.eps)


@dataclass
class ModelSpec:
    """One model to fit: which rows, which kind, its settings and optimiser."""

    key: str
    data_key: str
    kind: str
    hyper: dict
    optimiser: Optimiser
    batch_size: int
    seed: int = 0
    shuffle: bool = False


@dataclass
class FitResult:
    """Per model: averaged weights after every epoch, the epoch losses, and losses on held-out rows if taken."""

    specs: dict[str, ModelSpec]
    epochs: dict[str, list[dict]] = field(default_factory=dict)
    losses: dict[str, list[float]] = field(default_factory=dict)
    held_out: dict[str, list[float]] = field(default_factory=dict)

    def best_epoch(self, key: str) -> int:
        """0-based epoch with the lowest training loss (the first one on ties)."""
        return int(np.argmin(self.losses[key]))

    def best(self, key: str) -> dict:
        return self.epochs[key][self.best_epoch(key)]

    def history_rows(self) -> list[tuple]:
        out = []
        for key, losses in self.losses.items():
            best = self.best_epoch(key)
            for e, loss in enumerate(losses):
                out.append((key, e + 1, float(loss), e == best))
        return out


def kind_module(kind: str):
    return importlib.import_module(f"rigsight.operators.learned.{kind}")


def shard_rows(rows: DataFrame, shard_size: int = SHARD_ROWS) -> DataFrame:
    """Tag contiguous position ranges as shards, give each shard its own partition, and checkpoint.

    A key gets ceil(n / shard_size) shards.  Every epoch then runs one task per shard, all in
    parallel and without a shuffle.
    """
    sizes = {r["data_key"]: max(1, -(-r["n"] // shard_size)) for r in rows.groupBy("data_key").agg(F.max("n").alias("n")).collect()}
    total = max(1, sum(sizes.values()))
    first, before = [], 0
    for key, count in sorted(sizes.items()):  # one entry per model family
        first.append((key, before, count))
        before += count
    placement = rows.sparkSession.createDataFrame(first, "data_key string, _first int, _shards int")
    placed = rows.join(F.broadcast(placement), "data_key").withColumn(
        "shard", F.floor(F.col("position") * F.col("_shards") / F.col("n")).cast("long"))
    return placed.withColumn("_place", (F.col("_first") + F.col("shard")).cast("int")).repartitionById(
        total, "_place").drop("_place", "_first", "_shards").checkpoint()


def _epoch_partition(specs: dict[str, ModelSpec], state_bc, epoch: int):
    """Per partition: gather its rows (one shard) and run the epoch on each group in it."""
    run = _epoch_function(specs, state_bc, epoch)

    def over(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        whole = pd.concat(frames, ignore_index=True)
        for _, group in whole.groupby(["data_key", "shard"], sort=False):
            yield run(group)

    return over


def _epoch_function(specs: dict[str, ModelSpec], state_bc, epoch: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        data_key = pdf["data_key"].iloc[0]
        shard = int(pdf["shard"].iloc[0])
        pdf = pdf.sort_values("position", kind="stable").reset_index(drop=True)
        state = state_bc.value
        out = []
        prepared = {}
        for key, spec in specs.items():
            if spec.data_key != data_key:
                continue
            kind = kind_module(spec.kind)
            if spec.kind not in prepared:
                prepared[spec.kind] = kind.prepare(pdf, spec.hyper)
            data = prepared[spec.kind]
            params, m, v, t = pickle.loads(state[key])
            rng = np.random.default_rng([spec.seed, epoch, shard])
            n = kind.n_items(data)
            if spec.shuffle:
                data = kind.take(data, rng.permutation(n))
            carry = None
            loss_sum, batches = 0.0, 0
            for lo in range(0, n, spec.batch_size):
                hi = min(n, lo + spec.batch_size)
                loss, grads, carry = kind.step(params, kind.batch(data, lo, hi), carry, spec.hyper, rng)
                t += 1
                adam_update(params, grads, m, v, t, spec.optimiser)
                loss_sum += float(loss)
                batches += 1
            out.append((key, shard, n, batches, loss_sum, pickle.dumps((params, m, v, t))))
        return pd.DataFrame(out, columns=["key", "shard", "rows", "batches", "loss_sum", "state"])

    return run


def _added(batches):
    """Sum the weights, moments and losses of the shards in a partition, per model."""
    sums: dict[str, list] = {}
    for batch in batches:
        for row in batch.itertuples():
            if not row.rows:
                continue
            *parts, t = pickle.loads(row.state)
            scaled = [{name: row.rows * value for name, value in part.items()} for part in parts]
            if row.key not in sums:
                sums[row.key] = [row.rows, row.batches, row.loss_sum, scaled, t]
                continue
            own = sums[row.key]
            own[0], own[1], own[2], own[4] = own[0] + row.rows, own[1] + row.batches, own[2] + row.loss_sum, max(own[4], t)
            for total, part in zip(own[3], scaled):
                for name, value in part.items():
                    total[name] = total[name] + value
    yield pd.DataFrame(
        [(key, 0, own[0], own[1], own[2], pickle.dumps((*own[3], own[4]))) for key, own in sums.items()],
        columns=["key", "shard", "rows", "batches", "loss_sum", "state"])


def fit(rows: DataFrame, specs: list[ModelSpec], epochs: int, shard_size: int = SHARD_ROWS,
        after_epoch=None) -> FitResult:
    """Fit every spec for ``epochs`` epochs over its ``data_key`` rows; one Spark job per epoch.

    ``after_epoch(epoch, result)`` runs after each epoch; returning True stops the fit.
    """
    spark = rows.sparkSession
    ship_package(spark)
    by_key = {s.key: s for s in specs}
    state = {}
    for s in specs:
        params = kind_module(s.kind).init(s.hyper, np.random.default_rng(s.seed))
        zeros = {k: np.zeros_like(v) for k, v in params.items()}
        state[s.key] = (params, zeros, {k: np.zeros_like(v) for k, v in params.items()}, 0)
    result = FitResult(specs=by_key, epochs={k: [] for k in by_key}, losses={k: [] for k in by_key})
    shards = shard_rows(rows, shard_size)
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast({k: pickle.dumps(v) for k, v in state.items()})
        fn = _epoch_partition(by_key, bc, epoch)
        returned = shards.mapInPandas(fn, EPOCH_SCHEMA).repartition(SUMS).mapInPandas(_added, EPOCH_SCHEMA).collect()
        bc.unpersist()
        for key in by_key:
            mine = [r for r in returned if r.key == key and r.rows > 0]
            if not mine:
                result.losses[key].append(float("nan"))
                result.epochs[key].append(state[key][0])
                continue
            unpacked = [pickle.loads(r.state) for r in mine]
            rows_seen = float(sum(r.rows for r in mine))
            params, m, v = ({name: sum(u[i][name] for u in unpacked) / rows_seen for name in unpacked[0][i]} for i in range(3))
            t = max(u[3] for u in unpacked)
            state[key] = (params, m, v, t)
            batches = sum(r.batches for r in mine)
            loss = sum(r.loss_sum for r in mine) / batches if batches else float("nan")
            result.losses[key].append(loss)
            result.epochs[key].append({k: a.copy() for k, a in params.items()})
        if after_epoch is not None and after_epoch(epoch, result):
            break
    return result

