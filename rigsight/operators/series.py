"""Series preparation: snapshot positions, splits, scaling, run vectors and windows.

Positions number a run's distinct snapshot times from 0, day by day
(``rigsight.functions.ranking``), so a very long run is spread over
many tasks.  Training statistics are small aggregates per (run, channel) joined
back to the rows.  Where they are stored first, Spark knows their size and need
not shuffle the readings to join them.  Windows are row frames evaluated per block of positions
(``rigsight.functions.frames``), never over a whole run in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS_4, CHANNELS_8, floor_fraction, layout_table
from rigsight.functions.frames import BLOCK_ROWS, block_window, home_rows, with_halo_blocks
from rigsight.functions.ranking import dense_positions
from rigsight.session import stored
from rigsight.sources.readings import CLEAN_READINGS_CTE, clean_readings
from rigsight.sources.tables import read_table

SEQ_LEN = 30


def snapshot_positions(clean: DataFrame) -> DataFrame:
    """(run_id, snapshot_time, position, n): distinct snapshot times numbered per run."""
    return dense_positions(clean, ["run_id"], "snapshot_time")


def chronological_split(clean: DataFrame, test: float = 0.3) -> DataFrame:
    """The last floor(n * test) positions of each run are 'test', the rest 'train'.

    When the floor is 0 every snapshot is training data.
    """
    pos = snapshot_positions(clean)
    n_test = floor_fraction(F.col("n"), test)
    return pos.select(
        "run_id",
        "snapshot_time",
        "position",
        F.when(F.col("position") >= F.col("n") - n_test, "test").otherwise("train").alias("split"),
    )


def _with_prefix_flag(clean: DataFrame, test_size: float) -> DataFrame:
    """Readings with ``_fit``: whether their snapshot is in the run's leading training prefix.  Those without a run or time are left out."""
    dated = clean.where(F.col("run_id").isNotNull() & F.to_date("snapshot_time").isNotNull())
    in_prefix = F.col("position") < floor_fraction(F.col("n"), 1.0 - float(test_size))
    ends = snapshot_positions(dated).groupBy("run_id").agg(F.max(F.when(in_prefix, F.col("snapshot_time"))).alias("_end"))
    rows = dated.join(stored(ends, "prefix_ends"), "run_id")  # one row per run
    return rows.withColumn("_fit", F.coalesce(F.col("snapshot_time") <= F.col("_end"), F.lit(False))).drop("_end")


def minmax_scale(clean: DataFrame, test_size: float = 0.5) -> DataFrame:
    """Min-max scale each run's channels on the run's leading training prefix; not clipped."""
    rows = _with_prefix_flag(clean, test_size)
    stats = (
        rows.where(F.col("_fit") & F.col("value").isNotNull())
        .groupBy("run_id", "channel")
        .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    )
    return _apply_minmax(rows, stats, ["run_id", "channel"])


def _apply_minmax(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    out = rows.join(stats, keys, "left")
    spread = F.col("_hi") - F.col("_lo")
    shifted = F.col("value") - F.col("_lo")
    scaled = F.when(spread == 0, shifted).otherwise(F.try_divide(shifted, spread))
    return out.select("run_id", "snapshot_time", "channel", "value", scaled.alias("scaled"))


def standard_scale(clean: DataFrame, test_size: float = 0.5) -> DataFrame:
    """z-scores from the mean and population std of each run's training prefix."""
    rows = _with_prefix_flag(clean, test_size)
    stats = (
        rows.where(F.col("_fit") & F.col("value").isNotNull())
        .groupBy("run_id", "channel")
        .agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
    )
    out = rows.join(stored(stats, "channel_statistics"), ["run_id", "channel"], "left")
    std = F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
    return out.select(
        "run_id", "snapshot_time", "channel", "value",
        F.try_divide(F.col("value") - F.col("_mean"), std).alias("scaled"), "_fit",
    )


def cross_run_scale(clean: DataFrame, fit_run: int, apply_run: int) -> DataFrame:
    """Min-max statistics per channel from ``fit_run`` applied to ``apply_run``'s readings."""
    stats = (
        clean.where((F.col("run_id") == F.lit(fit_run)) & F.col("value").isNotNull())
        .groupBy("channel")
        .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    )
    rows = clean.where(F.col("run_id") == F.lit(apply_run))
    return _apply_minmax(rows, stats, ["channel"])


def default_run_pair(clean: DataFrame) -> tuple[int | None, int | None]:
    """The two smallest run ids with readings: fit on the first, apply to the second."""
    ids = [r.run_id for r in clean.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    ids += [None] * (2 - len(ids))
    return ids[0], ids[1]


def run_vectors(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """One vector per run and distinct snapshot time, channels in the run's layout order.

    Returns (run_id, snapshot_time, position, n, width, x array<double>); a slot
    is null where the reading is missing or null.
    """
    spark = clean.sparkSession
    widths = runs.select("run_id", F.col("n_channels").cast("int").alias("width"))
    layout = F.broadcast(layout_table(spark).select(
        F.col("n_channels").alias("width"), "channel", "slot"))  # twelve fixed rows
    slots = clean.join(widths, "run_id").join(layout, ["width", "channel"])
    packed = slots.groupBy("run_id", "snapshot_time").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("_m")
    )
    times = snapshot_positions(clean).join(widths, "run_id")
    vec = times.join(packed, ["run_id", "snapshot_time"], "left")
    x = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.try_element_at(F.col("_m"), i))
    return vec.select(
        "run_id", "snapshot_time", "position", "n", "width", x.cast("array<double>").alias("x")
    )


def sliding_sequences(vectors: DataFrame, seq_len: int = SEQ_LEN, block: int = BLOCK_ROWS) -> DataFrame:
    """Windows of ``seq_len`` consecutive vectors, stride 1, starting at 0 <= i < n - seq_len."""
    halo = with_halo_blocks(vectors, "position", before=0, after=seq_len - 1, block=block)
    frame = block_window(["run_id"], "position").rowsBetween(0, seq_len - 1)
    seqs = home_rows(halo.withColumn("seq", F.collect_list("x").over(frame)))
    return seqs.where(F.col("position") < F.col("n") - seq_len).select(
        "run_id",
        F.col("position").alias("window_idx"),
        F.col("snapshot_time").alias("start_time"),
        "seq",
    )


def _preceding(vectors: DataFrame, seq_len: int, block: int) -> DataFrame:
    halo = with_halo_blocks(vectors, "position", before=seq_len, after=0, block=block)
    frame = block_window(["run_id"], "position").rowsBetween(-seq_len, -1)
    return home_rows(halo.withColumn("seq", F.collect_list("x").over(frame)))


def forecast_windows(vectors: DataFrame, seq_len: int = SEQ_LEN, block: int = BLOCK_ROWS) -> DataFrame:
    """The previous ``seq_len`` vectors as input and this vector as target, for positions >= seq_len."""
    pairs = _preceding(vectors, seq_len, block).where(F.col("position") >= seq_len)
    return pairs.select(
        "run_id", "position", F.col("snapshot_time").alias("target_time"), "seq",
        F.col("x").alias("target"),
    )


def padded_windows(vectors: DataFrame, seq_len: int = SEQ_LEN, block: int = BLOCK_ROWS) -> DataFrame:
    """Like ``forecast_windows`` for every position, front-padded with all-zero vectors."""
    pairs = _preceding(vectors, seq_len, block)
    zero = F.array_repeat(F.lit(0.0), F.col("width"))
    pad = F.array_repeat(zero, F.lit(seq_len) - F.size("seq"))
    return pairs.select(
        "run_id", "position", F.col("snapshot_time").alias("target_time"),
        F.concat(pad, F.col("seq")).alias("seq"), F.col("x").alias("target"),
    )


def trailing_windows(vectors: DataFrame, seq_len: int = SEQ_LEN, block: int = BLOCK_ROWS) -> DataFrame:
    """Each vector with up to ``seq_len - 1`` preceding ones: the window that ends at it, unpadded."""
    rows = _preceding(vectors, seq_len - 1, block)
    return rows.withColumn("seq", F.concat(F.col("seq"), F.array(F.col("x"))))


def vae_training_windows(
    vectors: DataFrame, test: float = 0.3, seq_len: int = SEQ_LEN, block: int = BLOCK_ROWS
) -> DataFrame:
    """Split each run first, then cut only its training part into stride-1 windows."""
    n_train = F.col("n") - floor_fraction(F.col("n"), test)
    train = vectors.where(F.col("position") < n_train).withColumn("_ntrain", n_train)
    halo = with_halo_blocks(train, "position", before=0, after=seq_len - 1, block=block)
    frame = block_window(["run_id"], "position").rowsBetween(0, seq_len - 1)
    seqs = home_rows(halo.withColumn("seq", F.collect_list("x").over(frame)))
    return seqs.where(F.col("position") < F.col("_ntrain") - seq_len).select(
        "run_id", F.col("position").alias("window_idx"), F.col("snapshot_time").alias("start_time"), "seq"
    )


def slot_means(vectors: DataFrame, max_width: int = 8) -> DataFrame:
    """Per run, the mean of each slot's non-null values, as an array."""
    means = [F.avg(F.try_element_at(F.col("x"), F.lit(i + 1))) for i in range(max_width)]
    return vectors.groupBy("run_id").agg(F.array(*means).alias("_means"))


def detector_input(vectors: DataFrame, train_run: int | None = None) -> DataFrame:
    """Fill null slots with the mean of the same channel in the training run (each run its own by default).

    A slot stays null if the training run has no value of that channel, also because its rig has other channels.
    """
    means = slot_means(vectors)
    if train_run is None:
        joined = vectors.join(means, "run_id", "left")
        filled = F.transform("x", lambda v, i: F.coalesce(v, F.try_element_at(F.col("_means"), i + 1)))
    else:
        names = F.when(F.col("width") == 8, F.array(*map(F.lit, CHANNELS_8))).otherwise(F.array(*map(F.lit, CHANNELS_4)))
        own = vectors.where(F.col("run_id") == train_run).select("run_id", "width").limit(1)
        by_channel = F.map_from_arrays(names, F.slice("_means", F.lit(1), F.size(names)))
        fit = F.broadcast(means.join(own, "run_id").select(by_channel.alias("_by_channel")))  # one row
        joined = vectors.join(fit, how="left").withColumn("_names", names)
        filled = F.transform("x", lambda v, i: F.coalesce(v, F.try_element_at("_by_channel", F.get("_names", i))))
    return joined.select("run_id", "snapshot_time", filled.alias("x"), "position", "n", "width")


def load_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_vectors(clean_readings(spark, tables_dir), read_table(spark, tables_dir, "test_runs"))


def chronological_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chronological_split(clean_readings(spark, tables_dir))


def minmax_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minmax_scale(clean_readings(spark, tables_dir))


def standard_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard_scale(clean_readings(spark, tables_dir)).select(
        "run_id", "snapshot_time", "channel", "value", "scaled"
    )


def cross_run_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_readings(spark, tables_dir)
    fit_run, apply_run = default_run_pair(clean)
    return cross_run_scale(clean, fit_run, apply_run)


def sliding_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_sequences(load_vectors(spark, tables_dir))


def forecast_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_windows(load_vectors(spark, tables_dir))


def padded_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return padded_windows(load_vectors(spark, tables_dir))


def vae_training_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vae_training_windows(load_vectors(spark, tables_dir))


def detector_input_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detector_input(load_vectors(spark, tables_dir)).select("run_id", "snapshot_time", "x")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

_LAYOUT_ROWS = ", ".join(
    [f"(8, '{c}', {i})" for i, c in enumerate(CHANNELS_8)]
    + [f"(4, '{c}', {i})" for i, c in enumerate(CHANNELS_4)]
)

POSITIONS_CTE = CLEAN_READINGS_CTE + """,
pos AS (
    SELECT run_id, snapshot_time,
           (row_number() OVER (PARTITION BY run_id ORDER BY snapshot_time) - 1)::INTEGER AS position,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM (SELECT DISTINCT run_id, snapshot_time FROM clean)
)"""

VECTORS_CTE = POSITIONS_CTE + f""",
layout(n_channels, channel, slot) AS (VALUES {_LAYOUT_ROWS}),
vec AS (
    SELECT p.run_id, p.snapshot_time, p.position, p.n, t.n_channels AS width,
           list(c.value ORDER BY l.slot) AS x
    FROM pos p
    JOIN test_runs t ON t.run_id = p.run_id
    JOIN layout l ON l.n_channels = t.n_channels
    LEFT JOIN clean c ON c.run_id = p.run_id AND c.snapshot_time = p.snapshot_time AND c.channel = l.channel
    GROUP BY p.run_id, p.snapshot_time, p.position, p.n, t.n_channels
)"""

CHRONOLOGICAL_SPLIT_SQL = "WITH" + POSITIONS_CTE + """
SELECT run_id, snapshot_time, position,
       CASE WHEN position >= n - floor(n * 0.3::DOUBLE) THEN 'test' ELSE 'train' END AS split
FROM pos"""


def _scale_sql(test_size: float, standard: bool) -> str:
    stat = (
        "avg(value) AS a, stddev_pop(value) AS b" if standard else "min(value) AS a, max(value) AS b"
    )
    scaled = (
        "(r.value - s.a) / CASE WHEN s.b = 0 THEN 1 ELSE s.b END"
        if standard
        else "CASE WHEN s.b = s.a THEN r.value - s.a ELSE (r.value - s.a) / (s.b - s.a) END"
    )
    return "WITH" + POSITIONS_CTE + f""",
rows AS (SELECT c.*, p.position, p.n FROM clean c JOIN pos p USING (run_id, snapshot_time)),
stats AS (
    SELECT run_id, channel, {stat} FROM rows
    WHERE position < floor(n * (1 - {float(test_size)!r}::DOUBLE)) AND value IS NOT NULL
    GROUP BY run_id, channel
)
SELECT r.run_id, r.snapshot_time, r.channel, r.value, {scaled} AS scaled
FROM rows r LEFT JOIN stats s USING (run_id, channel)"""


MINMAX_SCALE_SQL = _scale_sql(0.5, standard=False)
STANDARD_SCALE_SQL = _scale_sql(0.5, standard=True)

CROSS_RUN_SCALE_SQL = "WITH" + CLEAN_READINGS_CTE + """,
ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS k FROM (SELECT DISTINCT run_id FROM clean)),
stats AS (
    SELECT channel, min(value) AS lo, max(value) AS hi FROM clean
    WHERE run_id = (SELECT run_id FROM ids WHERE k = 1) AND value IS NOT NULL GROUP BY channel
)
SELECT c.run_id, c.snapshot_time, c.channel, c.value,
       CASE WHEN s.hi = s.lo THEN c.value - s.lo ELSE (c.value - s.lo) / (s.hi - s.lo) END AS scaled
FROM clean c LEFT JOIN stats s USING (channel)
WHERE c.run_id = (SELECT run_id FROM ids WHERE k = 2)"""

SLIDING_SEQUENCES_SQL = "WITH" + VECTORS_CTE + """
SELECT run_id, window_idx, start_time, seq FROM (
    SELECT run_id, position AS window_idx, snapshot_time AS start_time, n,
           list(x) OVER (PARTITION BY run_id ORDER BY position
                         ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS seq
    FROM vec
) WHERE window_idx < n - 30"""

FORECAST_WINDOWS_SQL = "WITH" + VECTORS_CTE + """
SELECT run_id, position, target_time, seq, target FROM (
    SELECT run_id, position, snapshot_time AS target_time, x AS target,
           list(x) OVER (PARTITION BY run_id ORDER BY position
                         ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS seq
    FROM vec
) WHERE position >= 30"""

PADDED_WINDOWS_SQL = "WITH" + VECTORS_CTE + """
SELECT run_id, position, target_time,
       list_concat(list_transform(range(30 - len(coalesce(seq, []))),
                                  lambda i: list_transform(range(width), lambda j: 0.0::DOUBLE)),
                   coalesce(seq, [])) AS seq,
       target
FROM (
    SELECT run_id, position, width, snapshot_time AS target_time, x AS target,
           list(x) OVER (PARTITION BY run_id ORDER BY position
                         ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS seq
    FROM vec
)"""

VAE_TRAINING_WINDOWS_SQL = "WITH" + VECTORS_CTE + """
SELECT run_id, window_idx, start_time, seq FROM (
    SELECT run_id, position AS window_idx, snapshot_time AS start_time,
           n - floor(n * 0.3::DOUBLE) AS n_train,
           list(x) OVER (PARTITION BY run_id ORDER BY position
                         ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS seq
    FROM vec WHERE position < n - floor(n * 0.3::DOUBLE)
) WHERE window_idx < n_train - 30"""

DETECTOR_INPUT_SQL = "WITH" + VECTORS_CTE + """,
slots AS (SELECT run_id, snapshot_time, unnest(x) AS v, unnest(range(len(x))) AS slot FROM vec),
means AS (SELECT run_id, slot, avg(v) AS m FROM slots GROUP BY run_id, slot)
SELECT s.run_id, s.snapshot_time, list(coalesce(s.v, m.m) ORDER BY s.slot) AS x
FROM slots s JOIN means m USING (run_id, slot)
GROUP BY s.run_id, s.snapshot_time"""
