import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rigsight.operators.learned import augment, bilstm, reconstruction, svr
from rigsight.operators.learned.fitting import FitResult, ModelSpec, Optimiser, adam_update, fit
from rigsight.operators.learned.weights import fit_once


def numeric_check(params, value, grads, picks=4, seed=0):
    rng = np.random.default_rng(seed)
    worst = 0.0
    for name, arr in params.items():
        for _ in range(picks):
            idx = tuple(rng.integers(0, s) for s in arr.shape)
            old = arr[idx]
            arr[idx] = old + 1e-6
            up = value()
            arr[idx] = old - 1e-6
            down = value()
            arr[idx] = old
            num = (up - down) / 2e-6
            if abs(num) + abs(grads[name][idx]) > 1e-6:
                worst = max(worst, abs(num - grads[name][idx]) / (abs(num) + abs(grads[name][idx])))
    return worst


@pytest.mark.parametrize("loss", ["mae", "huber"])
def test_bilstm_gradients(loss):
    rng = np.random.default_rng(0)
    p = bilstm.init({"width": 4, "hidden": 5}, rng)
    x = rng.random((7, 4))
    mask = (rng.random((7, 1)) < 0.8) / 0.8
    _, g = bilstm.loss_and_grads(p, x, loss, mask)
    assert numeric_check(p, lambda: bilstm.loss_and_grads(p, x, loss, mask)[0], g) < 1e-4


def _made_up_rows(n=120, width=4, seed=3):
    """Made-up snapshot vectors: a slow drift with small noise."""
    rng = np.random.default_rng(seed)
    t = np.linspace(0, 1, n)[:, None]
    return 0.3 + 0.4 * t * np.arange(1, width + 1) / width + 0.02 * rng.normal(size=(n, width))


def _sequential_fit(x, spec, epochs):
    params = bilstm.init(spec.hyper, np.random.default_rng(spec.seed))
    m = {k: np.zeros_like(v) for k, v in params.items()}
    v = {k: np.zeros_like(a) for k, a in params.items()}
    t = 0
    for epoch in range(epochs):
        rng = np.random.default_rng([spec.seed, epoch, 0])
        for lo in range(0, len(x), spec.batch_size):
            _, grads, _ = bilstm.step(params, x[lo:lo + spec.batch_size], None, spec.hyper, rng)
            t += 1
            adam_update(params, grads, m, v, t, spec.optimiser)
    return params


def test_single_shard_fit_is_the_sequential_fit(spark):
    x = _made_up_rows()
    n = len(x)
    rows = spark.createDataFrame(
        [("w4", i, n, [float(a) for a in x[i]]) for i in range(n)], "data_key string, position int, n long, x array<double>"
    )
    spec = ModelSpec(key="m", data_key="w4", kind="bilstm", hyper={"width": 4, "loss": "huber"},
                     optimiser=Optimiser.named("adamw", 1e-2), batch_size=16, seed=11)
    result = fit(rows, [spec], epochs=3)
    want = _sequential_fit(x, spec, 3)
    for name, arr in want.items():
        np.testing.assert_allclose(result.epochs["m"][-1][name], arr, rtol=1e-10, atol=1e-12)
    assert len(result.losses["m"]) == 3


def test_sharded_fit_learns_and_scores_like_numpy(spark):
    x = _made_up_rows(n=200)
    n = len(x)
    df = spark.createDataFrame(
        [(1, i, n, 4, 1, [float(a) for a in x[i]]) for i in range(n)]
        + [(2, i, 3, 4, 1, [0.5, None, 0.5, 0.5] if i == 1 else [0.5, 0.5, 0.5, 0.5]) for i in range(3)],
        "run_id long, position int, n long, width int, train_run long, x array<double>",
    ).withColumn("snapshot_time", F.timestamp_seconds(F.col("position") * 600).cast("timestamp_ntz"))
    result, layouts = reconstruction.fit_reconstruction(df, epochs=25, rate=1e-2, shard_size=50)
    losses = result.losses["w4-e4"]
    assert losses[-1] < 0.5 * losses[0]
    weights = reconstruction.best_weights(result, layouts)
    got = {(r.run_id, r.position): r for r in reconstruction.score_rows(df, weights).collect()}
    params = result.best("w4-e4")
    y, _ = bilstm.forward(params, x)
    want = bilstm.row_loss(y, x, "huber")
    for i in range(n):
        assert got[(1, i)].loss == pytest.approx(want[i], rel=1e-9)
        assert got[(1, i)].mae == pytest.approx(float(np.abs(y[i] - x[i]).mean()), rel=1e-9)
    assert got[(2, 1)].loss is None and got[(2, 0)].loss is not None


def test_percentile_alarms_round_and_compare_inclusively(spark):
    rng = np.random.default_rng(4)
    losses = {1: rng.random(50), 2: rng.random(40)}
    rows = [(run, i, float(v), 1) for run, vals in losses.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "run_id long, position int, loss double, train_run long")
    out = reconstruction.percentile_alarms(df).collect()
    for run, p in ((1, 90), (2, 99)):
        thr = np.round(np.percentile(losses[run], p), 4)
        mine = [r for r in out if r.run_id == run]
        assert all(r.threshold == pytest.approx(thr, abs=1e-12) for r in mine)
        assert sum(r.anomaly for r in mine) == int((losses[run] >= thr).sum())


def test_noise_is_reproducible_and_gaussian(spark):
    seqs = [(1, w, [[1.0, None], [2.0, 3.0]] * 50) for w in range(40)]
    df = spark.createDataFrame(seqs, "run_id long, window_idx int, seq array<array<double>>")
    a = augment.noise_augment(df, epochs=(0, 1)).collect()
    b = augment.noise_augment(df.repartition(5), epochs=(0, 1)).collect()
    key = {(r.run_id, r.window_idx, r.epoch): r.noisy for r in b}
    assert all(key[(r.run_id, r.window_idx, r.epoch)] == r.noisy for r in a)
    d = np.array([n[0] - s[0] for r in a for n, s in zip(r.noisy, r.seq)])
    assert abs(d.mean()) < 0.01 and d.std() == pytest.approx(0.1, rel=0.05)
    assert all(n[1] is None for r in a for n, s in zip(r.noisy, r.seq) if s[1] is None)
    e0 = {r.window_idx: r.noisy for r in a if r.epoch == 0}
    e1 = {r.window_idx: r.noisy for r in a if r.epoch == 1}
    assert e0[0] != e1[0]


def test_kernel_regression_fits_held_out_points(spark):
    rng = np.random.default_rng(6)
    z = rng.normal(size=(600, 2))
    y = np.sin(z[:, 0]) + 0.5 * z[:, 1] ** 2
    hyper = svr.projection(2, 0.5, np.random.default_rng(1))
    hyper.update({"n": 500, "start": float(y[:500].mean())})
    rows = spark.createDataFrame(
        [("k", i, 500, [float(a) for a in z[i]], float(y[i])) for i in range(500)],
        "data_key string, position int, n long, z array<double>, score double",
    )
    spec = ModelSpec(key="k", data_key="k", kind="svr", hyper=hyper, optimiser=Optimiser(lr=0.05), batch_size=64)
    result = fit(rows, [spec], epochs=40)
    pred = svr.predict(result.epochs["k"][-1], z[500:], hyper)
    assert np.mean(np.abs(pred - y[500:])) < 0.5 * np.mean(np.abs(y[500:] - y[500:].mean()))


def test_a_changed_table_is_fitted_anew_and_equal_rows_reuse_weights(spark):
    fits = []

    def fit_mean(rows):
        def run():
            fits.append(1)
            mean = np.array([[row.v for row in rows.collect()]]).mean(axis=1, keepdims=True)
            return FitResult(specs={}, epochs={"m": [{"w": mean, "b": np.zeros(2)}]}, losses={"m": [0.5]}, held_out={"m": [0.25]})
        return run

    rows = spark.createDataFrame([(1, 2.0), (2, 4.0)], "id int, v double")
    first = fit_once("mean", rows, fit_mean(rows))
    again = fit_once("mean", rows.repartition(3), fit_mean(rows))
    assert len(fits) == 1
    assert first.epochs["m"][0]["w"].tolist() == again.epochs["m"][0]["w"].tolist() == [[3.0]]
    assert again.epochs["m"][0]["b"].shape == (2,) and again.losses == {"m": [0.5]} and again.held_out == {"m": [0.25]}
    changed = spark.createDataFrame([(1, 2.0), (2, 8.0)], "id int, v double")
    assert fit_once("mean", changed, fit_mean(changed)).epochs["m"][0]["w"].tolist() == [[5.0]]


def test_many_rows_are_reconstructed_in_pieces():
    import tracemalloc

    from rigsight.operators.learned import bilstm

    rng = np.random.default_rng(5)
    weights, rows = bilstm.init({"width": 4}, rng), rng.random((10_000, 4))
    tracemalloc.start()
    found = bilstm.reconstruct(weights, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found, bilstm.forward(weights, rows)[0])
    assert peak < 8e6


def test_best_epochs_are_held_out_alone(spark):
    """Losses of the best epoch don't need those of the others."""
    from rigsight.operators.learned import bilstm, reconstruction
    from rigsight.operators.learned.fitting import FitResult

    epochs = [bilstm.init({"width": 2}, np.random.default_rng(seed)) for seed in range(3)]
    result = FitResult(specs={}, epochs={"w2-e4": epochs}, losses={"w2-e4": [0.3, 0.1, 0.2]})
    rows = spark.createDataFrame([(run, 1, 2, [0.1 * run, 0.5]) for run in (1, 2, 3)], "run_id long, train_run long, width int, x array<double>")
    every = reconstruction.holdout_losses(rows, result, [(2, 1)], [4])
    best = reconstruction.holdout_losses(rows, result, [(2, 1)], [4], best_only=True)
    assert every.count() == 6
    assert sorted(best.collect()) == sorted(every.where("epoch = 2").collect())
