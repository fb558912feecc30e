import numpy as np
import pytest
from rigsight.operators.learned.custom_models import custom_model_alarms_job
from rigsight.operators.signal import split_windows_job


def by_hand(pairs, forecast, loss):
    """Per run and bearing: mean loss, alarms, largest density, first time, by plain loops."""
    found = {}
    for run, own in pairs.groupby("run_id"):
        own = own.sort_values("position")
        seq = np.stack([np.stack(list(s)) for s in own.seq]).astype(float)
        target = np.stack(list(own.target)).astype(float)
        guess = forecast(seq)
        e = target - guess
        early = e[: int(np.floor(len(e) * (1 - 0.6)))]
        alarm = e**2 > np.nanmean(early, axis=0) + 3 * np.nanstd(early, axis=0)
        for bearing in range(1, 5):
            slots = np.arange(bearing - 1, 28, 4)
            hits = alarm[:, slots].sum(axis=1)
            density = np.array([hits[max(0, t - 30):t].sum() / 210 for t in range(len(hits))])
            above = np.flatnonzero(density > 0.5)
            found[run, bearing] = (np.nanmean(loss(target, guess)[:, slots]), hits.sum(), density.max(), own.target_time.iloc[above[0]] if len(above) else None)
    return found


def same(rows, want):
    got = {(r.run_id, r.bearing): r for r in rows.collect()}
    assert set(got) == set(want)
    for key, (loss, alarms, density, first) in want.items():
        assert got[key].mean_loss == pytest.approx(loss) and got[key].max_density == pytest.approx(density)
        assert (got[key].n_alarms, got[key].first_time) == (alarms, first)
    return got


def test_archived_runs(spark, sf001):
    pairs = split_windows_job(spark, sf001).toPandas()
    got = same(custom_model_alarms_job(spark, sf001), by_hand(pairs, lambda seq: np.nanmean(seq, axis=1), lambda t, f: np.abs(t - f)))
    broken = {r.run_id: r.broken_bearings for r in spark.read.parquet(f"{sf001}/archive_runs.parquet").collect()}
    assert all(r.broken == (None if broken[run] is None else bearing in broken[run]) for (run, bearing), r in got.items())
    assert any(r.first_time for r in got.values())
