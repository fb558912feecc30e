"""Signal features from accepted snapshot waveforms.

Per-snapshot statistics (mean absolute value, peak, population std) are
higher-order array expressions that stay in the JVM.  Band magnitudes need a
Fourier transform: a pandas UDF receives Arrow batches of waveforms and runs
one batched ``numpy.fft.rfft`` per batch, with no shuffle.  Whole-run spectra
use the two-pass (four-step) FFT, so no task ever holds a whole run's samples.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from rigsight.functions.columns import floor_fraction, layout_table
from rigsight.functions.frames import BLOCK_ROWS
from rigsight.functions.ranking import dense_positions
from rigsight.operators.series import SEQ_LEN, forecast_windows
from rigsight.session import fresh_folder, ship_package, stored
from rigsight.sources.snapshots import ACCEPTED_CTE, LONG_CTE, accepted_waveforms, ingest, read_snapshots_long
from rigsight.sources.tables import read_table

# Frequency band edges in Hz; band i covers (edge[i], edge[i+1]].
BAND_EDGES = [0.0, 250.0, 1000.0, 2500.0, 5000.0, 10000.0]
FEATURES = ["peak", "std", "band_1", "band_2", "band_3", "band_4", "band_5"]
N_BEARINGS = 4
#: Samples that are transformed at once.
TRANSFORMED = 1 << 19


def mean_abs_series(waves: DataFrame) -> DataFrame:
    """Mean absolute sample value per run, snapshot and channel."""
    total = F.aggregate("samples", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return waves.select("run_id", "snapshot_time", "channel", (total / F.size("samples")).alias("value"))


def export_series(series: DataFrame, path: str) -> None:
    """One CSV folder per run, time first, with a header row."""
    (
        series.repartition("run_id", F.to_date("snapshot_time"))
        .sortWithinPartitions("run_id", "snapshot_time", "channel")
        .select("run_id", "snapshot_time", "channel", "value")
        .write.mode("overwrite").option("header", True).partitionBy("run_id").csv(path)
    )


def band_magnitudes_np(x: np.ndarray, rate: float, edges=BAND_EDGES) -> np.ndarray:
    """Mean |DFT| in each band for the rows of ``x`` (all of one length N).

    Only bins 0 < k < N/2 count: DC and the Nyquist bin are left out.  A band
    without any bin is NaN (null).
    """
    n = x.shape[1]
    spec = np.abs(np.fft.rfft(x, axis=1))
    k = np.arange(spec.shape[1])
    freq = k * rate / n
    keep = (k > 0) & (2 * k < n)
    out = np.full((x.shape[0], len(edges) - 1), np.nan)
    for b in range(len(edges) - 1):
        sel = keep & (freq > edges[b]) & (freq <= edges[b + 1])
        if sel.any():
            out[:, b] = spec[:, sel].mean(axis=1)
    return out


@pandas_udf(ArrayType(DoubleType()))
def band_magnitudes(samples: pd.Series, rate: pd.Series) -> pd.Series:
    """Five band magnitudes per waveform; rows of equal length are transformed together."""
    out = [None] * len(samples)
    lengths = samples.map(len).to_numpy()
    rates = rate.to_numpy(dtype=float)
    for n in np.unique(lengths):
        for r in np.unique(rates[lengths == n]):
            idx = np.nonzero((lengths == n) & (rates == r))[0]
            if n == 0:
                continue
            size = max(1, TRANSFORMED // int(n))
            for part in (idx[at : at + size] for at in range(0, len(idx), size)):
                mat = np.stack([np.asarray(samples.iloc[i], dtype=float) for i in part])
                for i, bands in zip(part, band_magnitudes_np(mat, float(r))):
                    out[i] = [None if np.isnan(v) else float(v) for v in bands]
    return pd.Series(out)


def snapshot_features(waves: DataFrame, runs: DataFrame) -> DataFrame:
    """Peak, population std and five band magnitudes of each bearing's first channel."""
    spark = waves.sparkSession
    ship_package(spark)
    primary = F.broadcast(layout_table(spark).where("primary").select("n_channels", "channel", "bearing"))  # twelve fixed rows
    meta = runs.select("run_id", "n_channels", F.col("sample_rate_hz").cast("double").alias("_rate"))
    w = waves.join(meta, "run_id").join(primary, ["n_channels", "channel"])
    n = F.size("samples")
    # the mean is its own column first: inside the std's lambda it would be re-summed per sample
    centred = w.withColumn("_mean", F.aggregate("samples", F.lit(0.0), lambda a, x: a + x) / n)
    mean = F.col("_mean")
    feats = centred.select(
        "run_id", "snapshot_time", "bearing",
        F.array_max(F.transform("samples", F.abs)).alias("peak"),
        F.sqrt(F.aggregate("samples", F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n).alias("std"),
        band_magnitudes(F.col("samples"), F.col("_rate")).alias("_bands"),
    )
    values = F.array(
        F.struct(F.lit("peak").alias("feature"), F.col("peak").alias("value")),
        F.struct(F.lit("std").alias("feature"), F.col("std").alias("value")),
        *[
            F.struct(F.lit(f"band_{b + 1}").alias("feature"), F.element_at("_bands", b + 1).alias("value"))
            for b in range(len(BAND_EDGES) - 1)
        ],
    )
    return feats.select("run_id", "snapshot_time", F.col("bearing").cast("int"), F.inline(values))


def feature_vectors(features: DataFrame) -> DataFrame:
    """Pack 28 features feature-major: slot = feature_index * 4 + (bearing - 1)."""
    idx = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature")) - 1
    slotted = features.select(
        "run_id", "snapshot_time", (idx * N_BEARINGS + F.col("bearing") - 1).cast("int").alias("slot"), "value"
    )
    packed = slotted.groupBy("run_id", "snapshot_time").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("_m")
    )
    width = len(FEATURES) * N_BEARINGS
    x = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.try_element_at(F.col("_m"), i))
    return packed.select("run_id", "snapshot_time", x.cast("array<double>").alias("x"))


def with_global_position(waves: DataFrame) -> DataFrame:
    """One row per sample with p, its position within the run's channel, counting snapshots in time order.

    Whole waveforms are joined with their place in the run, so no single samples are shuffled.
    """
    per_snap = waves.select("run_id", "snapshot_time", F.size("samples").alias("_len"))
    pos = dense_positions(per_snap, ["run_id"], "snapshot_time", pos_col="_snap")
    length = per_snap.groupBy("run_id", "snapshot_time").agg(F.max("_len").alias("_len"))
    meta = pos.join(length, ["run_id", "snapshot_time"]).select("run_id", "snapshot_time", "_snap", "_len", F.col("n").alias("_nsnap"))
    out = read_snapshots_long(waves.join(meta, ["run_id", "snapshot_time"]), "_snap", "_len", "_nsnap")
    return out.withColumn("p", F.col("_snap").cast("long") * F.col("_len") + F.col("sample_idx"))


def detrend(positioned: DataFrame) -> DataFrame:
    """Subtract each run channel's least-squares line in the global sample position."""
    fit = positioned.groupBy("run_id", "channel").agg(
        F.regr_slope("value", F.col("p").cast("double")).alias("_b"),
        F.avg("value").alias("_my"),
        F.avg(F.col("p").cast("double")).alias("_mp"),
    )
    fit = fit.select(
        "run_id", "channel", F.coalesce(F.col("_b"), F.lit(0.0)).alias("_b"), "_my", "_mp"
    )
    out = positioned.join(fit, ["run_id", "channel"])
    line = F.col("_my") + F.col("_b") * (F.col("p").cast("double") - F.col("_mp"))
    return out.withColumn("detrended", F.col("value") - line)


def rolling_mean(positioned: DataFrame, window: int = 20480) -> DataFrame:
    """Trailing mean of the last ``window`` samples, crossing snapshot boundaries; null until full.

    Samples are cut into blocks of ``window``.  A mean's samples are the end of one block and the beginning of the
    next, so it is the sum of a suffix and a prefix.  Nothing is subtracted: a huge sample leaves no trace in later means.
    """
    at, own = F.col("_at"), F.col("_late") == 0
    rows = positioned.withColumn("_at", F.col("p") % window).withColumn("_late", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_blk", F.floor(F.col("p") / window) + F.col("_late"))  # each sample also serves the block after its own
    block = Window.partitionBy("run_id", "channel", "_blk")
    begun = F.sum(F.when(own, F.col("value"))).over(block.orderBy(at).rangeBetween(Window.unboundedPreceding, 0))
    before = F.sum(F.when(~own, F.col("value"))).over(block.orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("_sum", begun + F.coalesce(before, F.lit(0.0))).where(own).select(
        "run_id", "snapshot_time", "channel", "sample_idx", F.when(F.col("p") >= window - 1, F.col("_sum") / float(window)).alias("mean"))


GROUP_VALUES = 1 << 20


def run_spectrum(positioned: DataFrame, runs: DataFrame, value_col: str = "detrended") -> DataFrame:
    """|DFT| of each run channel's whole sample sequence, one row per frequency index.

    With M snapshots of S samples (N = M*S, p = m*S + l): first an FFT of length
    M over m for every (channel, l), times the twiddle exp(-2 pi i l k1 / N);
    then an FFT of length S over l for every (channel, k1), giving bin
    k = k1 + M*k2.  Samples are real, so bins k and N - k are equally large, and
    only k1 up to M/2 is handed on.  Positions l (then k1) are grouped so that a group holds
    about ``GROUP_VALUES`` values, and each group is one 2-D numpy FFT; no task
    ever holds a whole run.
    """
    ship_package(positioned.sparkSession)
    src = positioned.select(
        "run_id", "channel", F.col("_snap").alias("snap"), F.col("sample_idx").alias("l"),
        F.col(value_col).alias("x"), F.col("_nsnap").alias("n_snaps"), F.col("_len").alias("snap_len"),
    ).withColumn("lgrp", F.floor(F.col("l") / F.greatest(F.lit(1), F.floor(F.lit(GROUP_VALUES) / F.col("n_snaps")))))

    def first_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        big_m, big_s = int(pdf["n_snaps"].iloc[0]), int(pdf["snap_len"].iloc[0])
        ls = np.unique(pdf["l"].to_numpy())
        col = np.searchsorted(ls, pdf["l"].to_numpy())
        mat = np.zeros((big_m, len(ls)))
        mat[pdf["snap"].to_numpy(), col] = pdf["x"].to_numpy(dtype=float)
        y = np.fft.rfft(mat, axis=0)
        k1 = np.arange(len(y))
        y = y * np.exp(-2j * np.pi * np.outer(k1, ls) / (big_m * big_s))
        return pd.DataFrame({
            "run_id": pdf["run_id"].iloc[0], "channel": pdf["channel"].iloc[0],
            "l": np.tile(ls, len(y)), "k1": np.repeat(k1, len(ls)),
            "re": y.real.ravel(), "im": y.imag.ravel(), "n_snaps": big_m, "snap_len": big_s,
        })

    stage1 = src.groupBy("run_id", "channel", "lgrp").applyInPandas(
        first_pass, "run_id long, channel string, l int, k1 long, re double, im double, n_snaps long, snap_len int"
    ).withColumn("kgrp", F.floor(F.col("k1") / F.greatest(F.lit(1), F.floor(F.lit(GROUP_VALUES) / F.col("snap_len")))))

    def second_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        big_m, big_s = int(pdf["n_snaps"].iloc[0]), int(pdf["snap_len"].iloc[0])
        ks = np.unique(pdf["k1"].to_numpy())
        col = np.searchsorted(ks, pdf["k1"].to_numpy())
        mat = np.zeros((big_s, len(ks)), dtype=complex)
        mat[pdf["l"].to_numpy(), col] = pdf["re"].to_numpy() + 1j * pdf["im"].to_numpy()
        z = np.fft.fft(mat, axis=0)
        bins, size = ks[None, :] + big_m * np.arange(big_s)[:, None], np.abs(z)
        twin = (ks > 0) & (2 * ks != big_m)  # the mirror images of the others are among these bins already
        return pd.DataFrame({
            "run_id": pdf["run_id"].iloc[0], "channel": pdf["channel"].iloc[0],
            "freq_idx": np.concatenate([bins.ravel(), (big_m * big_s - bins[:, twin]).ravel()]),
            "n_total": big_m * big_s, "magnitude": np.concatenate([size.ravel(), size[:, twin].ravel()]),
        })

    stage2 = stage1.groupBy("run_id", "channel", "kgrp").applyInPandas(
        second_pass, "run_id long, channel string, freq_idx long, n_total long, magnitude double"
    )
    rate = runs.select("run_id", F.col("sample_rate_hz").cast("double").alias("_rate"))
    out = stage2.join(rate, "run_id")
    return out.select(
        "run_id", "channel", "freq_idx",
        (F.col("freq_idx") * F.col("_rate") / F.col("n_total")).alias("freq_hz"), "magnitude",
    )


def pooled_training_set(vectors: DataFrame, test_size: float = 0.6, seq_len: int = SEQ_LEN,
                        block: int = BLOCK_ROWS) -> DataFrame:
    """Per run: min-max scale slots on the leading prefix, pair windows, keep the training pairs."""
    pairs = scaled_forecast_pairs(vectors, test_size, seq_len, block)
    m = F.col("n") - F.lit(seq_len)
    n_test = floor_fraction(m, test_size)
    return pairs.where((F.col("position") - seq_len) < m - n_test).select(
        "run_id", "position", "target_time", "seq", "target"
    )


def split_windows(vectors: DataFrame, test_size: float = 0.6, seq_len: int = SEQ_LEN,
                  block: int = BLOCK_ROWS) -> DataFrame:
    """Every run's scaled forecast pairs in time order, the last part of them marked as test."""
    m = F.col("n") - F.lit(seq_len)
    train = (F.col("position") - seq_len) < m - floor_fraction(m, test_size)
    return scaled_forecast_pairs(vectors, test_size, seq_len, block).select(
        "run_id", "position", "target_time", F.when(train, "train").otherwise("test").alias("split"), "seq", "target")


def series_position(positioned: DataFrame, runs: DataFrame) -> DataFrame:
    """Each sample's position in its run and the recorded time up to it; pauses do not count."""
    rates = runs.select("run_id", "sample_rate_hz")
    return positioned.join(rates, "run_id").select(
        "run_id", "snapshot_time", "channel", "sample_idx", F.col("p").cast("long").alias("position"),
        (F.col("p") / F.col("sample_rate_hz")).alias("elapsed_s"))


def scaling_limits(vectors: DataFrame, test_size: float = 0.6) -> DataFrame:
    """Each run's smallest and largest value per slot over its leading prefix: run_id, limits (slot to the two)."""
    fit = F.col("position") < floor_fraction(F.col("n"), 1.0 - float(test_size))
    slots = vectors.where(fit).select("run_id", F.posexplode("x").alias("slot", "v")).where(F.col("v").isNotNull())
    return slots.groupBy("run_id", "slot").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("lo", "hi")))).alias("limits"))


def scale_slots(vectors: DataFrame, limits: DataFrame) -> DataFrame:
    """Vectors with each slot of x moved and scaled to its run's limits; slots without limits become null."""
    def scale(v, i):
        known = F.try_element_at("limits", i)
        spread = known["hi"] - known["lo"]
        return F.when(spread == 0, v - known["lo"]).otherwise(F.try_divide(v - known["lo"], spread))

    return vectors.join(limits, "run_id", "left").withColumn("x", F.transform("x", scale)).drop("limits")


def scaled_forecast_pairs(vectors: DataFrame, test_size: float = 0.6, seq_len: int = SEQ_LEN,
                          block: int = BLOCK_ROWS) -> DataFrame:
    """Every run's forecast pairs after min-max scaling on the run's leading prefix, with the run's ``n``."""
    scaled = scale_slots(vectors, scaling_limits(vectors, test_size))
    pairs = forecast_windows(scaled.withColumn("width", F.size("x")), seq_len, block)
    return pairs.join(vectors.select("run_id", "n").distinct(), "run_id")


def forecaster_blocks(pairs: DataFrame, n_blocks: int = 5, steps: int = 6, bearings: int = N_BEARINGS,
                      n_features: int = len(FEATURES)) -> DataFrame:
    """blocks[b][s][g][f] = seq[steps*b + s][f*bearings + g]: each step a bearing-by-feature grid."""
    def grid(b):
        return F.transform(
            F.sequence(F.lit(0), F.lit(steps - 1)),
            lambda s: F.transform(
                F.sequence(F.lit(0), F.lit(bearings - 1)),
                lambda g: F.transform(
                    F.sequence(F.lit(0), F.lit(n_features - 1)),
                    lambda f: F.element_at(F.element_at("seq", b * steps + s + 1), f * bearings + g + 1),
                ),
            ),
        )

    blocks = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), grid)
    return pairs.select("run_id", "position", blocks.alias("blocks"))


# ---------------------------------------------------------------------------
# Jobs over a tables folder.

def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_features(accepted_waveforms(spark, tables_dir), read_table(spark, tables_dir, "test_runs"))


def _positioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    waves = stored(accepted_waveforms(spark, tables_dir), "waveforms")  # read for positions, samples and fits
    return with_global_position(waves)


def mean_abs_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every accepted file and write one CSV series per run."""
    series = stored(mean_abs_series(accepted_waveforms(spark, tables_dir)), "mean_abs_series")
    export_series(series, fresh_folder(spark, "mean_abs_series_csv"))
    return series


def snapshot_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the feature table, store it by run, and return it as stored."""
    path = fresh_folder(spark, "snapshot_features")
    _features(spark, tables_dir).write.mode("overwrite").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).select("run_id", "snapshot_time", "bearing", "feature", "value")


def feature_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(_features(spark, tables_dir))


def detrend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detrend(_positioned(spark, tables_dir)).select(
        "run_id", "snapshot_time", "channel", "sample_idx", "detrended"
    )


def rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_mean(_positioned(spark, tables_dir))


def run_spectrum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_spectrum(detrend(_positioned(spark, tables_dir)), read_table(spark, tables_dir, "test_runs"))


def series_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the raw samples of every run and give the recorded time at each."""
    return series_position(_positioned(spark, tables_dir), read_table(spark, tables_dir, "test_runs"))


def split_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test windows of all archived runs, so that whole runs can be scored again."""
    runs = read_table(spark, tables_dir, "archive_runs")
    waves, _ = ingest(read_table(spark, tables_dir, "archive_files"), runs)
    return split_windows(_with_positions(feature_vectors(snapshot_features(waves, runs))))


def feature_vectors_positioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_positions(feature_vectors(_features(spark, tables_dir)))


def _with_positions(vec: DataFrame) -> DataFrame:
    vec = stored(vec, "feature_vectors")  # read for positions, limits and windows
    pos = dense_positions(vec, ["run_id"], "snapshot_time")
    return vec.join(pos, ["run_id", "snapshot_time"])


def pooled_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_training_set(feature_vectors_positioned(spark, tables_dir))


def forecaster_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecaster_blocks(pooled_training_set(feature_vectors_positioned(spark, tables_dir)))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

MEAN_ABS_SERIES_SQL = "WITH" + ACCEPTED_CTE + """
SELECT run_id, snapshot_time, channel, list_avg(list_transform(samples, lambda v: abs(v))) AS value FROM waves"""

_PRIMARY = "('b1_ch1', 'b2_ch3', 'b3_ch5', 'b4_ch7')"

FEATURES_CTE = ACCEPTED_CTE + f""",
prim AS (
    SELECT w.run_id, w.snapshot_time, regexp_extract(w.channel, '^b(\\d+)', 1)::INTEGER AS bearing,
           w.samples, t.sample_rate_hz AS fs
    FROM waves w JOIN test_runs t USING (run_id)
    WHERE t.n_channels = 4 OR w.channel IN {_PRIMARY}
),
pts AS (SELECT run_id, snapshot_time, bearing, fs, len(samples) AS n,
               unnest(samples) AS x, unnest(range(len(samples))) AS j FROM prim),
bins AS (SELECT DISTINCT run_id, snapshot_time, bearing, fs, n FROM pts),
kk AS (SELECT b.*, r.range AS k FROM bins b, range(1, 100000) r WHERE 2 * r.range < b.n),
dft AS (
    SELECT kk.run_id, kk.snapshot_time, kk.bearing, kk.k, kk.k * kk.fs / kk.n AS freq,
           sqrt(pow(sum(p.x * cos(2 * pi() * p.j * kk.k / kk.n)), 2)
              + pow(sum(p.x * sin(2 * pi() * p.j * kk.k / kk.n)), 2)) AS mag
    FROM kk JOIN pts p USING (run_id, snapshot_time, bearing)
    GROUP BY kk.run_id, kk.snapshot_time, kk.bearing, kk.k, kk.fs, kk.n
),
edges(band, lo, hi) AS (VALUES (1, 0.0, 250.0), (2, 250.0, 1000.0), (3, 1000.0, 2500.0),
                               (4, 2500.0, 5000.0), (5, 5000.0, 10000.0)),
bands AS (
    SELECT b.run_id, b.snapshot_time, b.bearing, e.band,
           avg(d.mag) FILTER (WHERE d.freq > e.lo AND d.freq <= e.hi) AS value
    FROM bins b CROSS JOIN edges e
    LEFT JOIN dft d ON d.run_id = b.run_id AND d.snapshot_time = b.snapshot_time AND d.bearing = b.bearing
    GROUP BY b.run_id, b.snapshot_time, b.bearing, e.band
),
feats AS (
    SELECT run_id, snapshot_time, bearing, 'peak' AS feature, list_max(list_transform(samples, lambda v: abs(v))) AS value FROM prim
    UNION ALL
    SELECT run_id, snapshot_time, bearing, 'std', sqrt(list_avg(list_transform(samples, lambda v: pow(v - list_avg(samples), 2)))) FROM prim
    UNION ALL
    SELECT run_id, snapshot_time, bearing, 'band_' || band, value FROM bands
)"""

SNAPSHOT_FEATURES_SQL = "WITH" + FEATURES_CTE + "\nSELECT run_id, snapshot_time, bearing, feature, value FROM feats"

FEATURE_VECTORS_SQL = "WITH" + FEATURES_CTE + """,
slots AS (
    SELECT run_id, snapshot_time,
           (list_position(['peak', 'std', 'band_1', 'band_2', 'band_3', 'band_4', 'band_5'], feature) - 1) * 4
               + bearing - 1 AS slot, value
    FROM feats
),
grid AS (SELECT DISTINCT run_id, snapshot_time FROM slots)
SELECT g.run_id, g.snapshot_time, list(s.value ORDER BY r.range) AS x
FROM grid g CROSS JOIN range(28) r
LEFT JOIN slots s ON s.run_id = g.run_id AND s.snapshot_time = g.snapshot_time AND s.slot = r.range
GROUP BY g.run_id, g.snapshot_time"""

POSITIONED_CTE = LONG_CTE + """,
snaps AS (
    SELECT run_id, snapshot_time, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_time) - 1 AS snap,
           max(len(samples)) AS s
    FROM waves GROUP BY run_id, snapshot_time
),
positioned AS (SELECT l.*, sn.snap * sn.s + l.sample_idx AS p FROM long l JOIN snaps sn USING (run_id, snapshot_time))"""

DETREND_SQL = "WITH" + POSITIONED_CTE + """,
fit AS (SELECT run_id, channel, coalesce(regr_slope(value, p), 0) AS b, avg(value) AS my, avg(p) AS mp
        FROM positioned GROUP BY run_id, channel)
SELECT x.run_id, x.snapshot_time, x.channel, x.sample_idx, x.value - (f.my + f.b * (x.p - f.mp)) AS detrended
FROM positioned x JOIN fit f USING (run_id, channel)"""

def rolling_mean_sql(window: int = 20480) -> str:
    return "WITH" + POSITIONED_CTE + f"""
SELECT run_id, snapshot_time, channel, sample_idx,
       CASE WHEN p >= {window - 1} THEN avg(value) OVER (PARTITION BY run_id, channel ORDER BY p
                                    ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW) END AS mean
FROM positioned"""


ROLLING_MEAN_SQL = rolling_mean_sql()
