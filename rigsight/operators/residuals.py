"""Reconstruction residuals and the alarms built on them.

Level one flags a channel when its squared residual exceeds a boundary fitted
on the run's training prefix; level two is the share of level-one alarms on a
bearing over the previous W snapshots; sustained alarms and failure lead times
follow.  Rolling sums run per block of positions with a halo, so no run is
ever handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.functions.columns import bearing_of, floor_fraction, round_half_even, seconds_between
from rigsight.functions.frames import BLOCK_ROWS, home_rows, with_halo_blocks
from rigsight.functions.ranking import dense_positions, exact_percentiles
from rigsight.operators.series import POSITIONS_CTE, standard_scale
from rigsight.session import stored
from rigsight.sources.maintenance import bearing_failures
from rigsight.sources.predictions import CURRENT_PREDICTIONS_CTE, load_current_predictions
from rigsight.sources.readings import CLEAN_READINGS_CTE, clean_readings, curate_readings
from rigsight.sources.tables import read_table

MODEL_KEY = ["run_id", "model_version"]


def residuals(clean: DataFrame, predictions: DataFrame) -> DataFrame:
    """Clean readings beside current predictions; residual = actual - predicted."""
    pairs = clean.join(predictions, ["run_id", "snapshot_time", "channel"]).where(
        F.col("value").isNotNull() & F.col("predicted").isNotNull()
    )
    return pairs.select(
        "run_id", "model_version", "snapshot_time", "channel",
        F.col("value").alias("actual"), "predicted",
        (F.col("value") - F.col("predicted")).alias("residual"),
    )


def row_mae(res: DataFrame) -> DataFrame:
    """Mean absolute residual across a snapshot's channels."""
    return res.groupBy(*MODEL_KEY, "snapshot_time").agg(
        F.avg(F.abs("residual")).alias("loss"), F.count(F.lit(1)).cast("int").alias("n_channels")
    )


def huber(r):
    return F.when(F.abs(r) < 1, r * r / 2).otherwise(F.abs(r) - 0.5)


def row_huber(res: DataFrame) -> DataFrame:
    """Mean Huber (smooth L1) loss of the residuals across a snapshot's channels."""
    return res.groupBy(*MODEL_KEY, "snapshot_time").agg(
        F.avg(huber(F.col("residual"))).alias("loss"), F.count(F.lit(1)).cast("int").alias("n_channels")
    )


def percentile_flags(losses: DataFrame, p: float = 99, digits: int = 4) -> DataFrame:
    """Flag rows whose loss reaches the rounded p-th percentile of their group's losses."""
    thr = exact_percentiles(losses, MODEL_KEY, "loss", [(int(p), p / 100.0)], out_col="_raw")
    thr = thr.select(*MODEL_KEY, round_half_even(F.col("_raw"), digits).alias("threshold"))
    out = losses.join(thr, MODEL_KEY, "left")
    return out.select(
        *MODEL_KEY, "snapshot_time", "loss", "threshold",
        F.when(F.col("loss") >= F.col("threshold"), 1).otherwise(0).alias("anomaly"),
    )


def residual_alarms(res: DataFrame, test_size: float = 0.6, k: float = 3.0) -> DataFrame:
    """Level-one alarms: residual^2 > mean(e) + k * std_pop(e) over the training prefix.

    The squared error is compared with a boundary built from signed residuals,
    as the original method does.
    """
    pos = dense_positions(res, MODEL_KEY, "snapshot_time")
    rows = res.join(pos, [*MODEL_KEY, "snapshot_time"])
    fit = F.col("position") < floor_fraction(F.col("n"), 1.0 - float(test_size))
    bound = rows.where(fit).groupBy(*MODEL_KEY, "channel").agg(
        (F.avg("residual") + F.lit(float(k)) * F.stddev_pop("residual")).alias("boundary")
    )
    out = rows.join(bound, [*MODEL_KEY, "channel"], "left")
    return out.select(
        *MODEL_KEY, "snapshot_time", "channel", "residual", "boundary",
        (F.col("residual") * F.col("residual") > F.col("boundary")).alias("alarm"),
        "position",
    )


def _bearing_channels(alarms: DataFrame) -> DataFrame:
    """Number of channels of each bearing of a run."""
    return alarms.withColumn("bearing", bearing_of(F.col("channel"))).groupBy(*MODEL_KEY, "bearing").agg(
        F.countDistinct("channel").alias("_c")
    )


def _density(alarms: DataFrame, width: DataFrame, window: int, block: int) -> DataFrame:
    """Density at every position of ``alarms`` for each bearing in ``width``."""
    hits = alarms.withColumn("bearing", bearing_of(F.col("channel"))).groupBy(
        *MODEL_KEY, "bearing", "snapshot_time", "position"
    ).agg(F.sum(F.when(F.col("alarm"), 1).otherwise(0)).alias("_hits"))
    # a bearing without a reading at a snapshot still has a density there
    every = alarms.select(*MODEL_KEY, "snapshot_time", "position").distinct().join(width.drop("_c"), MODEL_KEY)
    per_pos = every.join(hits, [*MODEL_KEY, "bearing", "snapshot_time", "position"], "left").fillna(0, ["_hits"])
    halo = with_halo_blocks(per_pos, "position", before=window, after=0, block=block)
    frame = (
        Window.partitionBy(*MODEL_KEY, "bearing", "_blk")
        .orderBy(F.col("position").cast("long"))
        .rangeBetween(-window, -1)
    )
    summed = home_rows(halo.withColumn("_prev", F.sum("_hits").over(frame)))
    out = summed.join(width, [*MODEL_KEY, "bearing"])
    return out.select(
        *MODEL_KEY, F.col("bearing").cast("int"), "snapshot_time", F.col("position").cast("int").alias("slice_position"),
        (F.coalesce(F.col("_prev"), F.lit(0)).cast("double") / (F.lit(window) * F.col("_c"))).alias("density"),
    )


def alarm_density(alarms: DataFrame, window: int = 30, block: int = BLOCK_ROWS) -> DataFrame:
    """Per bearing, level-one alarms at positions t-W .. t-1 over (W * channels of the bearing)."""
    return _density(alarms, _bearing_channels(alarms), window, block).drop("slice_position")


def slice_series(alarms: DataFrame, start: int = -1000, stop: int | None = None, bearings: list[int] | None = None,
                 window: int = 30, block: int = BLOCK_ROWS) -> DataFrame:
    """Alarm density over the snapshots from ``start`` to before ``stop``, as if the run held no others.

    Negative ends count from the run's end.  ``bearings`` keeps only those bearings.
    """
    sizes = alarms.groupBy(*MODEL_KEY).agg((F.max("position") + 1).alias("_n"))

    def place(at: int):
        return F.greatest(F.col("_n") + at, F.lit(0)) if at < 0 else F.lit(at)

    last = F.col("_n") if stop is None else place(stop)
    kept = alarms.join(sizes, MODEL_KEY).where((F.col("position") >= place(start)) & (F.col("position") < last))
    width = _bearing_channels(alarms)
    if bearings is not None:
        width = width.where(F.col("bearing").isin(bearings))
    return _density(kept.withColumn("position", F.col("position") - place(start)), width, window, block)


def first_sustained_alarms(density: DataFrame, k: int = 10, level: float = 0.5) -> DataFrame:
    """Per run, model and bearing, the first ``k`` snapshots with density above ``level``."""
    w = Window.partitionBy(*MODEL_KEY, "bearing").orderBy("snapshot_time")
    ranked = density.where(F.col("density") > level).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *MODEL_KEY, "bearing", F.col("rank").cast("int"), "snapshot_time", "density"
    )


def failure_lead_time(res: DataFrame, sustained: DataFrame, log: DataFrame) -> DataFrame:
    """Seconds from the first sustained alarm of each bearing to its logged failure."""
    alarms = sustained.where(F.col("rank") == 1).select(
        *MODEL_KEY, "bearing", F.col("snapshot_time").alias("alarm_time")
    )
    models = res.select(*MODEL_KEY).distinct()
    fails = models.join(bearing_failures(log).withColumn("bearing", F.col("bearing").cast("int")), "run_id")
    out = alarms.join(fails, [*MODEL_KEY, "bearing"], "full")
    return out.select(
        *MODEL_KEY, "bearing", "alarm_time", "failed_at",
        seconds_between(F.col("alarm_time"), F.col("failed_at")).alias("lead_s"),
    )


def failure_labels(clean: DataFrame, runs: DataFrame, log: DataFrame) -> DataFrame:
    """Each run's channels, whether their bearing is known to break, and when it failed."""
    chans = clean.select("run_id", "channel").distinct().withColumn("bearing", bearing_of(F.col("channel")))
    broken = runs.select("run_id", "broken_bearings")
    fails = bearing_failures(log).withColumn("bearing", F.col("bearing").cast("int"))
    out = chans.join(broken, "run_id", "left").join(fails, ["run_id", "bearing"], "left")
    return out.select(
        "run_id", "channel", "bearing",
        F.when(F.col("broken_bearings").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.array_contains("broken_bearings", F.col("bearing"))).alias("broken"),
        "failed_at",
    )


def zscore_first_alarm(clean: DataFrame, runs: DataFrame, test_size: float = 0.6, p: float = 90) -> DataFrame:
    """When each channel first left its normal range.

    Score = |z| from the training prefix; threshold = rounded p-th percentile
    of the prefix scores; first and last flagged times from the report cutoff on.
    """
    z = standard_scale(clean, test_size).withColumn("score", F.abs("scaled"))
    thr = exact_percentiles(
        z.where(F.col("_fit")), ["run_id", "channel"], "score", [(int(p), p / 100.0)], out_col="_raw"
    ).select("run_id", "channel", round_half_even(F.col("_raw")).alias("threshold"))
    scored = z.join(stored(thr, "score_thresholds"), ["run_id", "channel"], "left").join(
        runs.select("run_id", "report_cutoff"), "run_id", "left"
    )
    flagged = F.col("score") >= F.col("threshold")
    late = flagged & (F.col("report_cutoff").isNull() | (F.col("snapshot_time") >= F.col("report_cutoff")))
    agg = scored.groupBy("run_id", "channel").agg(
        F.first("threshold", ignorenulls=True).alias("threshold"),
        F.sum(F.when(flagged, 1).otherwise(0)).cast("long").alias("n_flags"),
        F.min(F.when(late, F.col("snapshot_time"))).alias("first_alarm"),
        F.max(F.when(late, F.col("snapshot_time"))).alias("last_alarm"),
    )
    return agg.select(
        "run_id", "channel", "threshold", "n_flags", "first_alarm", "last_alarm",
        seconds_between(F.col("first_alarm"), F.col("last_alarm")).alias("lead_s"),
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder.

def load_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals of all predictions; readings of runs without any are left out before they are cleaned."""
    runs = F.broadcast(read_table(spark, tables_dir, "model_predictions").select("run_id").distinct())  # one id per run
    readings = read_table(spark, tables_dir, "channel_readings").join(runs, "run_id", "left_semi")
    return residuals(curate_readings(readings), load_current_predictions(spark, tables_dir))


def _stored_alarms(res: DataFrame) -> DataFrame:
    """Level-one alarms, written once: densities read them for hits, positions and the channels of each bearing."""
    return stored(residual_alarms(stored(res, "residuals")), "residual_alarms")


def residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_residuals(spark, tables_dir)


def row_mae_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_mae(load_residuals(spark, tables_dir))


def row_huber_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_huber(load_residuals(spark, tables_dir))


def constant_flags(losses: DataFrame, constant: float = 0.01) -> DataFrame:
    """Flag losses above one constant that holds for all runs and model versions."""
    return losses.withColumn("anomaly", F.coalesce(F.col("loss") > constant, F.lit(False)).cast("int"))


def constant_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose mean absolute reconstruction loss exceeds 0.01."""
    return constant_flags(row_mae(load_residuals(spark, tables_dir)))


def percentile_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentile_flags(row_mae(load_residuals(spark, tables_dir)))


def residual_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return residual_alarms(load_residuals(spark, tables_dir)).drop("position")


def slice_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm density over the last thousand snapshots of each run."""
    return slice_series(_stored_alarms(load_residuals(spark, tables_dir))).select(
        *MODEL_KEY, "bearing", "snapshot_time", "slice_position", "density")


def alarm_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarm_density(_stored_alarms(load_residuals(spark, tables_dir)))


def first_sustained_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_sustained_alarms(alarm_density(_stored_alarms(load_residuals(spark, tables_dir))))


def failure_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = stored(load_residuals(spark, tables_dir), "residuals")
    sustained = first_sustained_alarms(alarm_density(stored(residual_alarms(res), "residual_alarms")))
    return failure_lead_time(res, sustained, read_table(spark, tables_dir, "maintenance_log"))


def failure_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_labels(
        clean_readings(spark, tables_dir),
        read_table(spark, tables_dir, "test_runs"),
        read_table(spark, tables_dir, "maintenance_log"),
    )


def zscore_first_alarm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = clean_readings(spark, tables_dir).select("run_id", "snapshot_time", "channel", "value")
    return zscore_first_alarm(stored(readings, "clean_readings"), read_table(spark, tables_dir, "test_runs"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

RESIDUALS_CTE = CLEAN_READINGS_CTE + "," + CURRENT_PREDICTIONS_CTE + """,
res AS (
    SELECT c.run_id, p.model_version, c.snapshot_time, c.channel, c.value AS actual, p.predicted,
           c.value - p.predicted AS residual
    FROM clean c JOIN pred p USING (run_id, snapshot_time, channel)
    WHERE c.value IS NOT NULL AND p.predicted IS NOT NULL
)"""

RESIDUALS_SQL = "WITH" + RESIDUALS_CTE + "\nSELECT * FROM res"

ROW_MAE_SQL = "WITH" + RESIDUALS_CTE + """
SELECT run_id, model_version, snapshot_time, avg(abs(residual)) AS loss, count(*)::INTEGER AS n_channels
FROM res GROUP BY run_id, model_version, snapshot_time"""

ROW_HUBER_SQL = "WITH" + RESIDUALS_CTE + """
SELECT run_id, model_version, snapshot_time,
       avg(CASE WHEN abs(residual) < 1 THEN residual * residual / 2 ELSE abs(residual) - 0.5 END) AS loss,
       count(*)::INTEGER AS n_channels
FROM res GROUP BY run_id, model_version, snapshot_time"""

PERCENTILE_FLAGS_SQL = "WITH" + RESIDUALS_CTE + """,
l AS (SELECT run_id, model_version, snapshot_time, avg(abs(residual)) AS loss
      FROM res GROUP BY run_id, model_version, snapshot_time),
t AS (SELECT run_id, model_version, round_even(quantile_cont(loss, 0.99) * 10000, 0) / 10000 AS threshold
      FROM l GROUP BY run_id, model_version)
SELECT l.run_id, l.model_version, l.snapshot_time, l.loss, t.threshold,
       CASE WHEN l.loss >= t.threshold THEN 1 ELSE 0 END AS anomaly
FROM l JOIN t USING (run_id, model_version)"""

RESIDUAL_ALARMS_CTE = RESIDUALS_CTE + """,
rpos AS (
    SELECT run_id, model_version, snapshot_time,
           row_number() OVER (PARTITION BY run_id, model_version ORDER BY snapshot_time) - 1 AS position,
           count(*) OVER (PARTITION BY run_id, model_version) AS n
    FROM (SELECT DISTINCT run_id, model_version, snapshot_time FROM res)
),
rr AS (SELECT r.*, p.position, p.n FROM res r JOIN rpos p USING (run_id, model_version, snapshot_time)),
bound AS (
    SELECT run_id, model_version, channel, avg(residual) + 3 * stddev_pop(residual) AS boundary
    FROM rr WHERE position < floor(n * (1 - 0.6::DOUBLE)) GROUP BY run_id, model_version, channel
),
alarms AS (
    SELECT rr.run_id, rr.model_version, rr.snapshot_time, rr.channel, rr.residual, b.boundary,
           rr.residual * rr.residual > b.boundary AS alarm, rr.position
    FROM rr LEFT JOIN bound b USING (run_id, model_version, channel)
)"""

RESIDUAL_ALARMS_SQL = "WITH" + RESIDUAL_ALARMS_CTE + """
SELECT run_id, model_version, snapshot_time, channel, residual, boundary, alarm FROM alarms"""

DENSITY_CTE = RESIDUAL_ALARMS_CTE + """,
width AS (
    SELECT run_id, model_version, regexp_extract(channel, '^b(\\d+)', 1)::INTEGER AS bearing,
           count(DISTINCT channel) AS c
    FROM alarms GROUP BY ALL
),
hits AS (
    SELECT p.run_id, p.model_version, w.bearing, p.snapshot_time, p.position,
           (SELECT count(*) FROM alarms a WHERE a.alarm AND a.run_id = p.run_id AND a.model_version = p.model_version
            AND a.position = p.position AND regexp_extract(a.channel, '^b(\\d+)', 1)::INTEGER = w.bearing) AS h
    FROM (SELECT DISTINCT run_id, model_version, snapshot_time, position FROM alarms) p JOIN width w USING (run_id, model_version)
),
dens AS (
    SELECT h.run_id, h.model_version, h.bearing, h.snapshot_time,
           coalesce(sum(h.h) OVER (PARTITION BY h.run_id, h.model_version, h.bearing ORDER BY h.position
                                   RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::DOUBLE / (30 * w.c) AS density
    FROM hits h JOIN width w USING (run_id, model_version, bearing)
),
sustained AS (
    SELECT * FROM (
        SELECT run_id, model_version, bearing,
               (row_number() OVER (PARTITION BY run_id, model_version, bearing ORDER BY snapshot_time))::INTEGER AS rank,
               snapshot_time, density
        FROM dens WHERE density > 0.5
    ) WHERE rank <= 10
)"""

ALARM_DENSITY_SQL = "WITH" + DENSITY_CTE + "\nSELECT * FROM dens"

FIRST_SUSTAINED_ALARMS_SQL = "WITH" + DENSITY_CTE + "\nSELECT * FROM sustained"

FAILURE_LEAD_TIME_SQL = "WITH" + DENSITY_CTE + """,
fails AS (SELECT run_id, bearing, min(logged_at) AS failed_at FROM maintenance_log
          WHERE lower(trim(kind)) = 'failure' AND run_id IS NOT NULL AND bearing IS NOT NULL GROUP BY ALL),
models AS (SELECT DISTINCT run_id, model_version FROM res),
mf AS (SELECT m.run_id, m.model_version, f.bearing, f.failed_at FROM models m JOIN fails f USING (run_id)),
al AS (SELECT run_id, model_version, bearing, snapshot_time AS alarm_time FROM sustained WHERE rank = 1)
SELECT coalesce(al.run_id, mf.run_id) AS run_id, coalesce(al.model_version, mf.model_version) AS model_version,
       coalesce(al.bearing, mf.bearing)::INTEGER AS bearing, al.alarm_time, mf.failed_at,
       date_sub('second', al.alarm_time, mf.failed_at)::BIGINT AS lead_s
FROM al FULL JOIN mf ON al.run_id = mf.run_id AND al.model_version = mf.model_version AND al.bearing = mf.bearing"""

FAILURE_LABELS_SQL = "WITH" + CLEAN_READINGS_CTE + """,
chans AS (SELECT DISTINCT run_id, channel FROM clean),
fails AS (SELECT run_id, bearing, min(logged_at) AS failed_at FROM maintenance_log
          WHERE lower(trim(kind)) = 'failure' AND run_id IS NOT NULL AND bearing IS NOT NULL GROUP BY ALL)
SELECT c.run_id, c.channel, regexp_extract(c.channel, '^b(\\d+)', 1)::INTEGER AS bearing,
       CASE WHEN t.broken_bearings IS NULL THEN NULL
            ELSE list_contains(t.broken_bearings, regexp_extract(c.channel, '^b(\\d+)', 1)::INTEGER) END AS broken,
       f.failed_at
FROM chans c LEFT JOIN test_runs t USING (run_id)
LEFT JOIN fails f ON f.run_id = c.run_id AND f.bearing = regexp_extract(c.channel, '^b(\\d+)', 1)::INTEGER"""

ZSCORE_FIRST_ALARM_SQL = "WITH" + POSITIONS_CTE + """,
rows AS (SELECT c.*, p.position, p.n, p.position < floor(p.n * (1 - 0.6::DOUBLE)) AS fit
         FROM clean c JOIN pos p USING (run_id, snapshot_time)),
st AS (SELECT run_id, channel, avg(value) AS m, stddev_pop(value) AS s FROM rows
       WHERE fit AND value IS NOT NULL GROUP BY ALL),
z AS (SELECT r.*, abs((r.value - st.m) / CASE WHEN st.s = 0 THEN 1 ELSE st.s END) AS score
      FROM rows r LEFT JOIN st USING (run_id, channel)),
thr AS (SELECT run_id, channel, round_even(quantile_cont(score, 0.9) * 10000, 0) / 10000 AS threshold
        FROM z WHERE fit AND score IS NOT NULL GROUP BY ALL),
f AS (SELECT z.*, t.threshold, z.score >= t.threshold AS flagged, tr.report_cutoff
      FROM z LEFT JOIN thr t USING (run_id, channel) LEFT JOIN test_runs tr USING (run_id)),
agg AS (
    SELECT run_id, channel, max(threshold) AS threshold,
           sum(CASE WHEN flagged THEN 1 ELSE 0 END)::BIGINT AS n_flags,
           min(CASE WHEN flagged AND (report_cutoff IS NULL OR snapshot_time >= report_cutoff) THEN snapshot_time END) AS first_alarm,
           max(CASE WHEN flagged AND (report_cutoff IS NULL OR snapshot_time >= report_cutoff) THEN snapshot_time END) AS last_alarm
    FROM f GROUP BY run_id, channel
)
SELECT run_id, channel, threshold, n_flags, first_alarm, last_alarm,
       date_sub('second', first_alarm, last_alarm)::BIGINT AS lead_s
FROM agg"""
