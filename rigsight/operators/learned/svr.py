"""Support vector regression with a radial kernel, approximated for distributed fitting.

The radial kernel exp(-gamma |a - b|^2) is approximated by random Fourier
features phi(z) = sqrt(2 / D) cos(W z + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi)
(Rahimi and Recht 2007), and the regression f(z) = w . phi(z) + w0 is fitted on
the primal epsilon-insensitive objective 0.5 |w|^2 + C sum max(0, |y - f| - eps),
divided by the row count so that mini-batches estimate it without bias.
gamma defaults to 1 / (k var(z)) over all state elements, as the usual
"scale" setting does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

FEATURES = 200
C = 1.0
EPSILON = 0.1


def projection(k: int, gamma: float, rng: np.random.Generator, features: int = FEATURES) -> dict:
    return {
        "proj": rng.normal(scale=np.sqrt(2.0 * gamma), size=(features, k)),
        "phase": rng.uniform(0.0, 2.0 * np.pi, size=features),
    }


def featurise(z: np.ndarray, hyper: dict) -> np.ndarray:
    proj, phase = hyper["proj"], hyper["phase"]
    return np.sqrt(2.0 / len(phase)) * np.cos(z @ proj.T + phase)


def predict(params: dict, z: np.ndarray, hyper: dict) -> np.ndarray:
    return featurise(z, hyper) @ params["w"] + params["w0"][0]


def init(hyper: dict, rng: np.random.Generator) -> dict:
    return {"w": np.zeros(len(hyper["phase"])), "w0": np.array([float(hyper.get("start", 0.0))])}


def prepare(pdf: pd.DataFrame, hyper: dict):
    z = np.stack(pdf["z"].to_numpy()).astype(np.float64)
    return featurise(z, hyper), pdf["score"].to_numpy(dtype=np.float64)


def n_items(data) -> int:
    return len(data[1])


def batch(data, lo: int, hi: int):
    return data[0][lo:hi], data[1][lo:hi]


def take(data, order: np.ndarray):
    return data[0][order], data[1][order]


def step(params: dict, part, carry, hyper: dict, rng: np.random.Generator):
    phi, y = part
    eps, c, n = hyper.get("epsilon", EPSILON), hyper.get("C", C), float(hyper["n"])
    r = phi @ params["w"] + params["w0"][0] - y
    outside = np.abs(r) > eps
    loss = 0.5 * float(params["w"] @ params["w"]) / n + c * float(np.maximum(np.abs(r) - eps, 0.0).mean())
    sign = np.where(outside, np.sign(r), 0.0) * c / len(y)
    grads = {"w": params["w"] / n + phi.T @ sign, "w0": np.array([sign.sum()])}
    return loss, grads, carry
