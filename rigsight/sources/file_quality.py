"""How complete and sound each run's raw snapshot files are, to be looked at before models are trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.sources.snapshots import CELL_PATTERN, NAME_PATTERN, channel_samples, validate_files
from rigsight.sources.tables import read_table

COUNTS = ["n_copies", "n_bad_name", "n_bad_length", "n_bad_cells", "n_accepted", "n_constant"]


def _missing_snapshots(accepted: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshots that the gaps between accepted ones leave room for, per run.

    Gaps are taken within each day, and then between the days' ends, so a long run spreads over tasks.
    """
    times = accepted.select("run_id", "snapshot_time", F.to_date("snapshot_time").alias("day"))
    in_day = Window.partitionBy("run_id", "day").orderBy("snapshot_time")
    steps = times.withColumn("before", F.lag("snapshot_time").over(in_day))
    ends = times.groupBy("run_id", "day").agg(F.min("snapshot_time").alias("snapshot_time"), F.max("snapshot_time").alias("last"))
    overnight = ends.select("run_id", "snapshot_time", F.lag("last").over(Window.partitionBy("run_id").orderBy("day")).alias("before"))
    gaps = steps.select("run_id", "snapshot_time", "before").unionByName(overnight).where(F.col("before").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("before"), F.col("snapshot_time"))
    return gaps.join(runs.select("run_id", "interval_s").where("interval_s > 0"), "run_id").groupBy("run_id").agg(
        F.sum(F.greatest(F.floor(seconds / F.col("interval_s") + 0.5) - 1, F.lit(0))).cast("long").alias("missing"))


def file_quality_report(files: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: its files by the first fault that fits, constant channels and missing snapshots.

    A file counts as a copy (n_copies) if one of the same name came before it, then under a name that is no time
    (n_bad_name), a wrong number of lines (n_bad_length), lines with a wrong number of cells or cells that are no
    numbers (n_bad_cells), or as accepted (n_accepted).  n_constant counts the channels of accepted files that hold one
    value only, and n_missing the snapshots that are missing between accepted ones; it is null without a positive
    interval.  Files of runs that are not in ``runs`` are left out.
    """
    constant = F.size(F.filter(channel_samples(), lambda c: F.array_min(c["samples"]) == F.array_max(c["samples"])))
    arrivals = Window.partitionBy("run_id", "file_name").orderBy("received_at", "file_id")
    judged = validate_files(files.join(runs.select("run_id"), "run_id", "left_semi"), runs).select(
        "run_id", "file_name", "received_at", "file_id", "snapshot_time",
        F.when(F.col("snapshot_time").isNull(), "n_bad_name")
        .when(~F.coalesce(F.size("_cells") == F.col("_s"), F.lit(False)), "n_bad_length")
        .when(F.col("reason").isNotNull(), "n_bad_cells").otherwise("n_accepted").alias("verdict"),
        F.when(F.col("reason").isNull(), constant).otherwise(0).alias("constant"),
    ).withColumn("copy", F.row_number().over(arrivals)).withColumn(  # only verdicts are shuffled, no file contents
        "verdict", F.when((F.col("copy") > 1) & F.col("file_name").isNotNull(), "n_copies").otherwise(F.col("verdict")))
    accepted = F.col("verdict") == "n_accepted"
    counts = judged.groupBy("run_id").agg(
        *[F.count_if(F.col("verdict") == name).alias(name) for name in COUNTS[:-1]],
        F.sum(F.when(accepted, F.col("constant"))).alias(COUNTS[-1]))
    return runs.select("run_id", "interval_s").join(counts, "run_id", "left").join(
        _missing_snapshots(judged.where(accepted), runs), "run_id", "left").select(
        "run_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS],
        F.when(F.col("interval_s") > 0, F.coalesce("missing", F.lit(0))).alias("n_missing"))


def file_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every archived run's files."""
    return file_quality_report(read_table(spark, tables_dir, "archive_files"), read_table(spark, tables_dir, "archive_runs"))


FILE_QUALITY_SQL = f"""
WITH parsed AS (
    SELECT f.run_id, r.n_channels AS c, r.samples_per_snapshot AS s, r.interval_s,
           row_number() OVER (PARTITION BY f.run_id, f.file_name ORDER BY f.received_at, f.file_id) AS copy,
           CASE WHEN regexp_full_match(f.file_name, '{NAME_PATTERN}') THEN try_strptime(f.file_name, '%Y.%m.%d.%H.%M.%S') END AS t,
           string_split_regex(f.content, '\\r?\\n') AS lines,
           list_transform(CASE WHEN lines[-1] = '' THEN lines[:-2] ELSE lines END, lambda l: string_split(l, chr(9))) AS cells
    FROM archive_files f JOIN archive_runs r USING (run_id)
),
judged AS (
    SELECT *, CASE WHEN copy > 1 THEN 'copy' WHEN t IS NULL THEN 'name' WHEN len(cells) <> s THEN 'length'
                   WHEN len(list_filter(cells, lambda r: len(r) <> c OR len(list_filter(r, lambda x:
                        NOT regexp_full_match(x, '{CELL_PATTERN}') OR NOT isfinite(coalesce(TRY_CAST(x AS DOUBLE), 'inf'::DOUBLE)))) > 0)) > 0
                   THEN 'cells' ELSE 'ok' END AS verdict
    FROM parsed
),
gaps AS (
    SELECT run_id, interval_s, date_diff('second', lag(t) OVER (PARTITION BY run_id ORDER BY t), t) AS gap FROM judged WHERE verdict = 'ok'
),
missing AS (SELECT run_id, sum(greatest(floor(gap / interval_s + 0.5) - 1, 0)) AS n FROM gaps WHERE interval_s > 0 GROUP BY run_id),
counts AS (
    SELECT run_id, count(*) FILTER (verdict = 'copy') AS copies, count(*) FILTER (verdict = 'name') AS names,
           count(*) FILTER (verdict = 'length') AS lengths, count(*) FILTER (verdict = 'cells') AS bad, count(*) FILTER (verdict = 'ok') AS good,
           sum(len(list_filter(range(c), lambda j: len(list_distinct(list_transform(cells, lambda r: TRY_CAST(r[j + 1] AS DOUBLE)))) = 1))) FILTER (verdict = 'ok') AS constant
    FROM judged GROUP BY run_id
)
SELECT r.run_id, coalesce(copies, 0)::BIGINT AS n_copies, coalesce(names, 0)::BIGINT AS n_bad_name, coalesce(lengths, 0)::BIGINT AS n_bad_length,
       coalesce(bad, 0)::BIGINT AS n_bad_cells, coalesce(good, 0)::BIGINT AS n_accepted, coalesce(constant, 0)::BIGINT AS n_constant,
       CASE WHEN r.interval_s > 0 THEN coalesce(n, 0)::BIGINT END AS n_missing
FROM archive_runs r LEFT JOIN counts USING (run_id) LEFT JOIN missing USING (run_id)"""
