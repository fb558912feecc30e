"""Distribution statistics of readings and scores: percentiles, profiles, histograms, densities.

Exact percentiles use the distributed ranking of ``rigsight.functions.ranking``;
the approximate ones use Spark's mergeable quantile sketch, which is combined
map-side and never sorts a group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.ranking import exact_percentiles
from rigsight.sources.readings import CLEAN_READINGS_CTE, clean_readings
from rigsight.sources.scores import CURRENT_SCORES_CTE, load_current_scores

SCORE_PERCENTILES = [(50, 0.50), (90, 0.90), (95, 0.95), (99, 0.99)]
POOLED_QUANTILES = [i / 100 for i in range(80, 100)]
HIST_BINS = 30
DENSITY_GRID = 200
# Width of a density box and reach of a kernel, in bandwidths, and the terms of a box's series.
DENSITY_BOX, DENSITY_REACH, DENSITY_TERMS = 0.5, 39.0, 20
# Ranks at which a quantile sketch is read; half a step is a quarter of a thousandth.
RANK_STEPS = 2000


def score_percentiles(current: DataFrame) -> DataFrame:
    """Exact linearly interpolated percentiles 50, 90, 95 and 99 per run and detector."""
    return exact_percentiles(current, ["run_id", "detector"], "score", SCORE_PERCENTILES)


def approx_score_percentiles(current: DataFrame, size: int = 8192) -> DataFrame:
    """Sketch-based percentiles; each value is one of the group's scores, next to the wanted rank.

    The sketch keeps about ``size`` scores per group, which holds the rank error well under a
    thousandth of the group; groups up to that size are exact.
    """
    agg = current.where(F.col("score").isNotNull()).groupBy("run_id", "detector").agg(
        F.kll_sketch_agg_double("score", F.lit(size)).alias("_sketch"), F.count("*").alias("_n"))
    # Spark takes only constant ranks, so a fine grid of quantiles is read and each group picks its own
    grid = F.kll_sketch_get_quantile_double("_sketch", F.lit([step / RANK_STEPS for step in range(RANK_STEPS + 1)]))
    wanted = F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(f).alias("_f")) for p, f in SCORE_PERCENTILES]))
    rank = (F.round(F.col("_f") * (F.col("_n") - 1)) + 0.5) / F.col("_n")
    return agg.select("run_id", "detector", "_n", grid.alias("_grid"), wanted).select(
        "run_id", "detector", F.col("p").cast("int").alias("p"),
        F.get("_grid", F.round(rank * RANK_STEPS).cast("int")).alias("value"))


def pooled_quantiles(clean: DataFrame) -> DataFrame:
    """Quantiles 0.80 to 0.99 of all channels' non-null clean values pooled per run."""
    return exact_percentiles(
        clean, ["run_id"], "value", [(q, q) for q in POOLED_QUANTILES], label_col="q", label_type="double"
    )


def series_profile(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each run's channels (non-null values)."""
    basic = clean.groupBy("run_id", "channel").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_percentiles(
        clean, ["run_id", "channel"], "value", [("p25", 0.25), ("p50", 0.50), ("p75", 0.75)],
        label_col="q", label_type="string",
    )
    wide = quart.groupBy("run_id", "channel").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(q) for q in ("p25", "p50", "p75")]
    )
    out = basic.join(wide, ["run_id", "channel"], "left")
    return out.select(
        "run_id", "channel", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def value_histogram(clean: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """``bins`` equal-width bins of each run's channel values; empty bins appear with 0."""
    vals = clean.where(F.col("value").isNotNull())
    stats = vals.groupBy("run_id", "channel").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = vals.join(stats, ["run_id", "channel"]).select(
        "run_id", "channel",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)))
        .cast("int").alias("bin"),
    )
    counts = binned.groupBy("run_id", "channel", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("run_id", "channel", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["run_id", "channel", "bin"], "left")
    return out.select(
        "run_id", "channel", "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def score_density(current: DataFrame, grid: int = DENSITY_GRID) -> DataFrame:
    """Gaussian kernel density of each run's detector scores on a fixed grid.

    Bandwidth h = s * n^(-1/5) from the sample std s.  Scores are summed up in boxes of half a
    bandwidth as a few moments around the middle of the box, from which a short series gives the
    box's kernels at any point (a fast Gauss transform).  So each score is read once, and only
    boxes meet the grid.  The sums differ from direct ones by rounding only.
    """
    keys = ["run_id", "detector"]
    stats = current.groupBy(*keys).agg(
        F.count("score").alias("_n"), F.stddev_samp("score").alias("_s"),
        F.min("score").alias("_lo"), F.max("score").alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.select(*keys, "_n", h.alias("_h"), "_lo", ((F.col("_hi") - F.col("_lo") + 6 * h) / F.lit(float(grid - 1))).alias("_step"))

    # exp(-(t - y)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k * exp(-y^2 / 2) * y^k / k!
    y = (F.col("score") - F.col("_lo")) / F.col("_h") - (F.col("_box") + 0.5) * DENSITY_BOX
    moments = [F.sum(F.exp(-F.col("_y") * F.col("_y") / 2) * F.pow("_y", F.lit(float(k))) / math.factorial(k)).alias(f"_m{k}")
               for k in range(DENSITY_TERMS)]
    boxes = (
        current.where(F.col("score").isNotNull()).join(stats.select(*keys, "_h", "_lo"), keys)
        .withColumn("_box", F.floor((F.col("score") - F.col("_lo")) / F.col("_h") / DENSITY_BOX))
        .select(*keys, "_box", y.alias("_y")).groupBy(*keys, "_box").agg(*moments)
    )
    points = stats.withColumn("grid_idx", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))).select(
        *keys, "grid_idx", "_n", "_h", (F.col("_lo") - 3 * F.col("_h") + F.col("grid_idx") * F.col("_step")).alias("x"))

    # a box reaches the grid points at which its kernels are above zero in double precision
    middle = (F.col("_box") + 0.5) * DENSITY_BOX + 3
    step = F.col("_step") / F.col("_h")
    first = F.greatest(F.ceil((middle - DENSITY_REACH) / step), F.lit(0))
    last = F.least(F.floor((middle + DENSITY_REACH) / step), F.lit(grid - 1))
    near = boxes.join(stats.select(*keys, "_h", "_step"), keys).where(first <= last).withColumn(
        "grid_idx", F.explode(F.sequence(first.cast("int"), last.cast("int")))).withColumn("_t", F.col("grid_idx") * step - middle)
    series = F.col(f"_m{DENSITY_TERMS - 1}")
    for k in reversed(range(DENSITY_TERMS - 1)):
        series = series * F.col("_t") + F.col(f"_m{k}")
    sums = near.groupBy(*keys, "grid_idx").agg(F.sum(F.exp(-F.col("_t") * F.col("_t") / 2) * series).alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return points.join(sums, [*keys, "grid_idx"], "left").select(
        *keys, "grid_idx", "x", (F.coalesce("_sum", F.lit(0.0)) / norm).alias("density"))


def score_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_percentiles(load_current_scores(spark, tables_dir))


def approx_score_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_score_percentiles(load_current_scores(spark, tables_dir))


def pooled_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_quantiles(clean_readings(spark, tables_dir))


def series_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_profile(clean_readings(spark, tables_dir))


def value_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_histogram(clean_readings(spark, tables_dir))


def score_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_density(load_current_scores(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

SCORE_PERCENTILES_SQL = "WITH" + CURRENT_SCORES_CTE + """,
agg AS (SELECT run_id, detector, quantile_cont(score, [0.5, 0.9, 0.95, 0.99]) AS v FROM cur GROUP BY run_id, detector)
SELECT run_id, detector, unnest([50, 90, 95, 99]) AS p, unnest(v) AS value FROM agg"""

_Q_LIST = "[" + ", ".join(f"{q!r}::DOUBLE" for q in POOLED_QUANTILES) + "]"

POOLED_QUANTILES_SQL = "WITH" + CLEAN_READINGS_CTE + f""",
agg AS (SELECT run_id, quantile_cont(value, {_Q_LIST}) AS v FROM clean WHERE value IS NOT NULL GROUP BY run_id)
SELECT run_id, unnest({_Q_LIST}) AS q, unnest(v) AS value FROM agg"""

SERIES_PROFILE_SQL = "WITH" + CLEAN_READINGS_CTE + """
SELECT run_id, channel, count(value)::BIGINT AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM clean GROUP BY run_id, channel"""

VALUE_HISTOGRAM_SQL = "WITH" + CLEAN_READINGS_CTE + """,
v AS (SELECT run_id, channel, value FROM clean WHERE value IS NOT NULL),
s AS (SELECT run_id, channel, min(value) AS m, max(value) AS mx, (max(value) - min(value)) / 30.0::DOUBLE AS w
      FROM v GROUP BY run_id, channel),
b AS (SELECT v.run_id, v.channel,
             CASE WHEN s.mx = s.m THEN 0 ELSE least(floor((v.value - s.m) / s.w), 29) END::INTEGER AS bin
      FROM v JOIN s USING (run_id, channel)),
c AS (SELECT run_id, channel, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT s.run_id, s.channel, g.bin::INTEGER AS bin, s.m + g.bin * s.w AS bin_lo, s.m + (g.bin + 1) * s.w AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM s CROSS JOIN (SELECT range AS bin FROM range(30)) g
LEFT JOIN c ON c.run_id = s.run_id AND c.channel = s.channel AND c.bin = g.bin"""

SCORE_DENSITY_SQL = "WITH" + CURRENT_SCORES_CTE + """,
s AS (SELECT run_id, detector, count(score) AS n, stddev_samp(score) AS sd, min(score) AS m, max(score) AS mx
      FROM cur GROUP BY run_id, detector HAVING count(score) >= 2 AND stddev_samp(score) > 0),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM s),
g AS (SELECT h.*, r.range AS j, h.m - 3 * h.h + r.range * ((h.mx - h.m + 6 * h.h) / 199.0::DOUBLE) AS x
      FROM h CROSS JOIN range(200) r)
SELECT g.run_id, g.detector, g.j::INTEGER AS grid_idx, g.x,
       sum(exp(-pow((g.x - c.score) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN cur c USING (run_id, detector)
GROUP BY g.run_id, g.detector, g.j, g.x, g.n, g.h"""
