import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.operators import signal
from rigsight.sources import snapshots
from tests.compare import assert_same

CASES = [
    ("snapshot_catalog", snapshots.snapshot_catalog_job, snapshots.CATALOG_SQL, ["file_id"]),
    ("ingest_snapshot_files", snapshots.ingest_snapshot_files_job, snapshots.INGEST_SNAPSHOT_FILES_SQL, ["run_id", "snapshot_time", "channel"]),
    ("read_snapshots_long", snapshots.read_snapshots_long_job, snapshots.READ_SNAPSHOTS_LONG_SQL, ["run_id", "snapshot_time", "channel", "sample_idx"]),
    ("mean_abs_series", signal.mean_abs_series_job, signal.MEAN_ABS_SERIES_SQL, ["run_id", "snapshot_time", "channel"]),
    ("snapshot_features", signal.snapshot_features_job, signal.SNAPSHOT_FEATURES_SQL, ["run_id", "snapshot_time", "bearing", "feature"]),
    ("feature_vectors", signal.feature_vectors_job, signal.FEATURE_VECTORS_SQL, ["run_id", "snapshot_time"]),
    ("detrend", signal.detrend_job, signal.DETREND_SQL, ["run_id", "snapshot_time", "channel", "sample_idx"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql, key):
    for folder in (sf001, odd):
        assert assert_same(job(spark, folder), folder, sql, key, rel=1e-7, abs_tol=1e-9) > 0


def test_rolling_mean_short_window(spark, sf001):
    pos = signal._positioned(spark, sf001)
    got = signal.rolling_mean(pos, window=1000)
    assert assert_same(got, sf001, signal.rolling_mean_sql(1000),
                       ["run_id", "snapshot_time", "channel", "sample_idx"], rel=1e-7, abs_tol=1e-9) > 0


def test_rolling_mean_forgets_a_huge_sample(spark):
    rows = spark.createDataFrame([(1, "c", p, float(v)) for p, v in enumerate([1, 1e17, 1, 1, 1, 4, 1])], "run_id long, channel string, p long, value double")
    rows = rows.selectExpr("*", "timestamp_ntz'2024-01-01' AS snapshot_time", "cast(p AS int) AS sample_idx")
    for window, want in ((2, [None, 5e16, 5e16, 1, 1, 2.5, 2.5]), (3, [None, None, 1e17 / 3, 1e17 / 3, 1, 2, 2]), (8, [None] * 7)):
        got = [r.mean for r in signal.rolling_mean(rows, window).orderBy("sample_idx").collect()]
        assert got == [v if v is None else pytest.approx(v, rel=1e-12) for v in want]


def test_quarantine_reasons(spark, sf001):
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    runs = spark.read.parquet(f"{sf001}/test_runs.parquet")
    # made-up broken files for the test: short, non-numeric, bad name, copy, CRLF
    base = files.orderBy("file_id").limit(1).collect()[0]
    good = base.content
    lines = good.rstrip("\n").split("\n")
    rows = [
        (1, base.run_id, "p/a", "2024.06.22.07.20.27", base.received_at, good),
        (2, base.run_id, "p/b", "2024.06.22.07.25.27", base.received_at, "\n".join(lines[:-1]) + "\n"),
        (3, base.run_id, "p/c", "2024.06.22.07.30.27", base.received_at, good.replace(lines[3], "x\t1\t2\t3", 1)),
        (4, base.run_id, "p/d", "2024.06.22.07.35", base.received_at, good),
        (5, base.run_id, "p/a", "2024.06.22.07.20.27", base.received_at, good),
        (6, base.run_id, "p/e", "2024.06.22.07.40.27", base.received_at, good.replace("\n", "\r\n")),
        (7, base.run_id, "p/f", "2024.13.22.07.40.27", base.received_at, good),
    ]
    df = spark.createDataFrame(rows, "file_id long, run_id long, file_path string, file_name string, received_at timestamp_ntz, content string")
    waves, bad = snapshots.ingest(df, runs)
    reasons = {r.file_id: r.reason for r in bad.collect()}
    assert reasons == {2: "wrong_sample_count", 3: "non_numeric", 4: "bad_name", 5: "duplicate", 7: "bad_name"}
    accepted = {r.file_id for r in waves.select("file_id").distinct().collect()}
    assert accepted == {1, 6}


def test_each_file_is_checked_once_and_cells_are_plain_numbers(spark):
    """Cells made up for this test: only plain finite numbers are samples, whatever else a cast would take."""
    cells = {"1.": None, ".5": None, "-2e3": None, "+1E-2": None, "": "non_numeric", ".": "non_numeric", "1d": "non_numeric", " 1": "non_numeric",
             "1\r": "non_numeric", "NaN": "non_numeric", "Infinity": "non_numeric", "0x1": "non_numeric", "1-2": "non_numeric", "-1e999": "non_finite"}
    files = spark.createDataFrame(
        [(i, 1, f"2020.01.01.00.00.{i:02d}", i, f"3\t{cell}\r\n4\t5") for i, cell in enumerate(cells)],
        "file_id long, run_id long, file_name string, received_at long, content string")
    runs = spark.createDataFrame([(1, 2, 2)], "run_id long, n_channels int, samples_per_snapshot int")
    waves, quarantine = snapshots.ingest(files, runs)
    assert {r.file_id: r.reason for r in quarantine.collect()} == {i: reason for i, reason in enumerate(cells.values()) if reason}
    assert {r.file_id: r.samples for r in waves.where("channel = 'b2_ch2'").collect()} == {
        i: [float(cell), 5.0] for i, (cell, reason) in enumerate(cells.items()) if not reason}
    assert "Union" not in waves._jdf.queryExecution().optimizedPlan().toString()


def test_band_worked_examples():
    n, rate = 20480, 20000.0
    t = np.arange(n) / rate
    bands = signal.band_magnitudes_np(np.stack([np.sin(2 * np.pi * 250 * t), np.sin(2 * np.pi * 1000 * t),
                                                np.ones(n), (-1.0) ** np.arange(n)]), rate)
    np.testing.assert_allclose(bands[0], [40, 0, 0, 0, 0], atol=1e-6)
    np.testing.assert_allclose(bands[1], [0, 13.333333, 0, 0, 0], atol=1e-5)
    np.testing.assert_allclose(bands[2], 0, atol=1e-6)
    np.testing.assert_allclose(bands[3], 0, atol=1e-6)


def test_run_spectrum_matches_numpy(spark, sf0001):
    pos = signal.detrend(signal._positioned(spark, sf0001))
    runs = spark.read.parquet(f"{sf0001}/test_runs.parquet")
    spec = signal.run_spectrum(pos, runs)
    got = {}
    for r in spec.collect():
        got.setdefault((r.run_id, r.channel), {})[r.freq_idx] = (r.magnitude, r.freq_hz)
    series = {}
    for r in pos.select("run_id", "channel", "p", "detrended").collect():
        series.setdefault((r.run_id, r.channel), {})[r.p] = r.detrended
    assert set(got) == set(series)
    rate = {r.run_id: r.sample_rate_hz for r in runs.collect()}
    for key, pts in series.items():
        x = np.array([pts[i] for i in range(len(pts))])
        want = np.abs(np.fft.fft(x))
        mags = np.array([got[key][k][0] for k in range(len(x))])
        np.testing.assert_allclose(mags, want, rtol=1e-7, atol=1e-7)
        assert got[key][5][1] == pytest.approx(5 * rate[key[0]] / len(x))


def test_spectrum_small_example(spark):
    # one channel, two snapshots of two samples: 1, 2, 3, 4
    pos = spark.createDataFrame(
        [(1, "b1_ch1", 0, 0, 1.0, 2, 2), (1, "b1_ch1", 0, 1, 2.0, 2, 2),
         (1, "b1_ch1", 1, 0, 3.0, 2, 2), (1, "b1_ch1", 1, 1, 4.0, 2, 2)],
        "run_id long, channel string, _snap int, sample_idx int, value double, _nsnap long, _len int",
    )
    runs = spark.createDataFrame([(1, 4)], "run_id long, sample_rate_hz int")
    out = sorted((r.freq_idx, r.magnitude) for r in signal.run_spectrum(pos, runs, "value").collect())
    np.testing.assert_allclose([m for _, m in out], [10, 2.828427, 2, 2.828427], atol=1e-6)


@pytest.mark.parametrize("n_snaps", [1, 3, 4])
def test_spectrum_of_odd_and_even_numbers_of_snapshots(spark, n_snaps):
    x = np.random.default_rng(n_snaps).normal(size=n_snaps * 5)
    pos = spark.createDataFrame([(1, "b1_ch1", p // 5, p % 5, float(v), n_snaps, 5) for p, v in enumerate(x)],
                                "run_id long, channel string, _snap int, sample_idx int, value double, _nsnap long, _len int")
    out = sorted((r.freq_idx, r.magnitude) for r in signal.run_spectrum(pos, spark.createDataFrame([(1, 4)], "run_id long, sample_rate_hz int"), "value").collect())
    assert [k for k, _ in out] == list(range(len(x)))
    np.testing.assert_allclose([m for _, m in out], np.abs(np.fft.fft(x)), atol=1e-9)


def test_pooled_training_and_blocks(spark, sf001):
    pairs = signal.pooled_training_set_job(spark, sf001)
    blocks = signal.forecaster_blocks(pairs)
    row = blocks.join(pairs, ["run_id", "position"]).orderBy("run_id", "position").first()
    for b in range(5):
        for s in range(6):
            for g in range(4):
                for f in range(7):
                    assert row.blocks[b][s][g][f] == row.seq[6 * b + s][f * 4 + g]
    vec = signal.feature_vectors_positioned(spark, sf001)
    n = {r.run_id: r.n for r in vec.select("run_id", "n").distinct().collect()}
    counts = {r.run_id: r["count"] for r in pairs.groupBy("run_id").count().collect()}
    for run, size in n.items():
        m = size - 30
        assert counts.get(run, 0) == max(m - int(np.floor(m * 0.6)), 0)


def test_pooled_training_set_against_numpy(spark):
    rng = np.random.default_rng(7)
    rows, data = [], {}
    for run, n in ((1, 80), (2, 45), (3, 20)):
        x = rng.normal(size=(n, 3))
        x[:, 2] = 5.0  # a constant slot scales to value - min
        data[run] = x
        for i in range(n):
            rows.append((run, i, n, [float(v) for v in x[i]]))
    vec = spark.createDataFrame(rows, "run_id long, position int, n long, x array<double>").withColumn(
        "snapshot_time", F.timestamp_seconds(F.col("position") * 600).cast("timestamp_ntz"))
    got = {(r.run_id, r.position): r for r in signal.pooled_training_set(vec, 0.6, 30, block=16).collect()}
    want = set()
    for run, x in data.items():
        n = len(x)
        fit = x[: int(np.floor(n * 0.4))]
        lo, hi = fit.min(axis=0), fit.max(axis=0)
        spread = np.where(hi == lo, 1.0, hi - lo)
        sx = (x - lo) / spread
        m = n - 30
        for i in range(30, 30 + max(m - int(np.floor(m * 0.6)), 0)):
            want.add((run, i))
            r = got[(run, i)]
            np.testing.assert_allclose(np.array(r.seq), sx[i - 30:i], atol=1e-12)
            np.testing.assert_allclose(np.array(r.target), sx[i], atol=1e-12)
    assert set(got) == want
