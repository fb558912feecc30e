"""Bidirectional LSTM reconstruction model, as NumPy arithmetic on row batches.

Each snapshot vector is fed to the LSTM as a sequence of length one from a
zero state, in both directions; the two final hidden states are concatenated
and passed through dense(12) + ReLU, channel dropout and dense(width).  With a
single step from a zero state the forget gate and the recurrent weights never
act (they multiply the zero state), so each direction keeps only its input,
cell and output gates: c = sigmoid(i) * tanh(g), h = sigmoid(o) * tanh(c).

The dropout acts on the (rows, 12) hidden layer as channel dropout does on an
unbatched input: a dropped row has its whole hidden vector zeroed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

HIDDEN = 32
DENSE = 12
DROPOUT = 0.1
HUBER_BETA = 1.0
#: Rows reconstructed at once.
PIECE = 512


def _sigmoid(a: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * a))


def init(hyper: dict, rng: np.random.Generator) -> dict:
    """Uniform initialisation with the usual 1/sqrt(fan) bounds for LSTM and dense layers."""
    d, h = int(hyper["width"]), int(hyper.get("hidden", HIDDEN))
    k = 1.0 / np.sqrt(h)
    p = {}
    for side in ("f", "b"):
        p[f"W_{side}"] = rng.uniform(-k, k, size=(3 * h, d))
        p[f"b_{side}"] = rng.uniform(-k, k, size=3 * h) + rng.uniform(-k, k, size=3 * h)
    k1 = 1.0 / np.sqrt(2 * h)
    p["W1"] = rng.uniform(-k1, k1, size=(DENSE, 2 * h))
    p["b1"] = rng.uniform(-k1, k1, size=DENSE)
    k2 = 1.0 / np.sqrt(DENSE)
    p["W2"] = rng.uniform(-k2, k2, size=(d, DENSE))
    p["b2"] = rng.uniform(-k2, k2, size=d)
    return p


def _direction(p: dict, side: str, x: np.ndarray):
    h = p[f"W_{side}"].shape[0] // 3
    a = x @ p[f"W_{side}"].T + p[f"b_{side}"]
    i, g, o = _sigmoid(a[:, :h]), np.tanh(a[:, h:2 * h]), _sigmoid(a[:, 2 * h:])
    c = i * g
    tc = np.tanh(c)
    return o * tc, (i, g, o, tc)


def forward(p: dict, x: np.ndarray, mask: np.ndarray | None = None):
    """Reconstruction of the rows of ``x``; ``mask`` scales hidden rows in training."""
    hf, cf = _direction(p, "f", x)
    hb, cb = _direction(p, "b", x)
    hcat = np.concatenate([hf, hb], axis=1)
    a1 = hcat @ p["W1"].T + p["b1"]
    r = np.maximum(a1, 0.0)
    rd = r if mask is None else r * mask
    y = rd @ p["W2"].T + p["b2"]
    return y, (hcat, a1, r, rd, cf, cb)


def reconstruct(p: dict, x: np.ndarray) -> np.ndarray:
    """Reconstruction of many rows in pieces that stay in the processor's cache."""
    return np.concatenate([forward(p, x[at : at + PIECE])[0] for at in range(0, max(1, len(x)), PIECE)])


def row_loss(y: np.ndarray, x: np.ndarray, loss: str) -> np.ndarray:
    """Per-row mean over channels of the absolute error or the Huber loss (beta 1)."""
    e = y - x
    if loss == "mae":
        return np.abs(e).mean(axis=1)
    a = np.abs(e)
    return np.where(a < HUBER_BETA, 0.5 * e * e / HUBER_BETA, a - 0.5 * HUBER_BETA).mean(axis=1)


def _loss_grad(y: np.ndarray, x: np.ndarray, loss: str) -> np.ndarray:
    e = y - x
    if loss == "mae":
        return np.sign(e) / e.size
    return np.clip(e / HUBER_BETA, -1.0, 1.0) / e.size


def loss_and_grads(p: dict, x: np.ndarray, loss: str, mask: np.ndarray | None = None):
    y, (hcat, a1, r, rd, cf, cb) = forward(p, x, mask)
    value = float(row_loss(y, x, loss).mean())
    dy = _loss_grad(y, x, loss)
    g = {"W2": dy.T @ rd, "b2": dy.sum(axis=0)}
    dr = dy @ p["W2"]
    if mask is not None:
        dr = dr * mask
    da1 = dr * (a1 > 0)
    g["W1"] = da1.T @ hcat
    g["b1"] = da1.sum(axis=0)
    dh = da1 @ p["W1"]
    h = p["W_f"].shape[0] // 3
    for side, cache, dhs in (("f", cf, dh[:, :h]), ("b", cb, dh[:, h:])):
        i, gg, o, tc = cache
        do = dhs * tc
        dc = dhs * o * (1.0 - tc * tc)
        da = np.concatenate([dc * gg * i * (1.0 - i), dc * i * (1.0 - gg * gg), do * o * (1.0 - o)], axis=1)
        g[f"W_{side}"] = da.T @ x
        g[f"b_{side}"] = da.sum(axis=0)
    return value, g


# ---------------------------------------------------------------- fitting-job interface

def prepare(pdf: pd.DataFrame, hyper: dict) -> np.ndarray:
    return np.stack(pdf["x"].to_numpy()).astype(np.float64)


def n_items(data: np.ndarray) -> int:
    return len(data)


def batch(data: np.ndarray, lo: int, hi: int) -> np.ndarray:
    return data[lo:hi]


def take(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    return data[order]


def step(p: dict, x: np.ndarray, carry, hyper: dict, rng: np.random.Generator):
    keep = 1.0 - DROPOUT
    mask = (rng.random((len(x), 1)) < keep) / keep
    value, grads = loss_and_grads(p, x, hyper["loss"], mask)
    return value, grads, carry
