"""Detector voting, gating, first alarms and lead times over current detector scores.

Every aggregate here is keyed by (run, snapshot) or (run, detector) and is
combined map-side before its shuffle.  Per-run reductions (first alarm, last
alarm) are min/max aggregates, so even a run holding a third of all scores is
reduced in parallel before one row per run reaches its final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.functions.columns import DETECTORS, seconds_between
from rigsight.session import fresh_folder, stored
from rigsight.sources.maintenance import run_failures
from rigsight.sources.readings import CLEAN_READINGS_CTE, clean_readings
from rigsight.sources.scores import CURRENT_SCORES_CTE, load_current_scores
from rigsight.sources.tables import read_table

QUORUMS = ("one", "several", "all")


def _fired():
    return F.when(F.col("is_outlier") == 1, 1).otherwise(0)


def anomaly_counts(current: DataFrame) -> DataFrame:
    """Flagged and total current rows per run and detector."""
    agg = current.groupBy("run_id", "detector").agg(
        F.sum(_fired()).cast("long").alias("flagged"), F.count(F.lit(1)).alias("total")
    )
    return agg.withColumn("share", F.col("flagged") / F.col("total"))


def detector_gate(counts: DataFrame, thresh: float = 0.10) -> DataFrame:
    """Keep a detector for a run only when it flags fewer than ``thresh`` of the run's rows."""
    return counts.select(
        "run_id", "detector", "flagged", "total",
        (F.col("flagged") < F.lit(float(thresh)) * F.col("total")).alias("kept"),
    )


def counted_scores(current: DataFrame, gated: bool = False, thresh: float = 0.10) -> DataFrame:
    if not gated:
        return current
    kept = detector_gate(anomaly_counts(current), thresh).where("kept").select("run_id", "detector")
    return current.join(kept, ["run_id", "detector"], "left_semi")


def vote_counts(current: DataFrame, gated: bool = False, thresh: float = 0.10) -> DataFrame:
    """Detectors firing (votes) and detectors scoring (n_detectors) per run and snapshot."""
    return counted_scores(current, gated, thresh).groupBy("run_id", "snapshot_time").agg(
        F.sum(_fired()).cast("int").alias("votes"), F.count(F.lit(1)).cast("int").alias("n_detectors")
    )


def detectors_per_run(current: DataFrame) -> DataFrame:
    """D: distinct detectors with any current row in the run."""
    return current.select("run_id", "detector").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_detectors")
    )


def unanimous_alarms(current: DataFrame, gated: bool = False, thresh: float = 0.10) -> DataFrame:
    """Snapshots at which every detector scoring the run fired."""
    counted = counted_scores(current, gated, thresh)
    votes = vote_counts(counted).select("run_id", "snapshot_time", "votes")
    d = detectors_per_run(counted)
    return votes.join(d, "run_id").where(
        (F.col("votes") == F.col("n_detectors")) & (F.col("n_detectors") >= 1)
    ).select("run_id", "snapshot_time", "n_detectors")


def _votes_with_names(counted: DataFrame) -> DataFrame:
    return counted.groupBy("run_id", "snapshot_time").agg(
        F.sum(_fired()).cast("int").alias("votes"),
        F.array_sort(F.collect_list(F.when(F.col("is_outlier") == 1, F.col("detector")))).alias("detectors"),
    )


def _first_where(cond):
    return F.min(F.when(cond, F.struct("snapshot_time", "detectors")))


def _after_cutoff(df: DataFrame, runs: DataFrame) -> DataFrame:
    cut = runs.select("run_id", "report_cutoff")
    return df.join(cut, "run_id", "left").where(
        F.col("report_cutoff").isNull() | (F.col("snapshot_time") >= F.col("report_cutoff"))
    )


def earliest_detection(current: DataFrame, runs: DataFrame) -> DataFrame:
    """First snapshot from the report cutoff on with one, several or all votes, and who fired."""
    d = detectors_per_run(current)
    votes = _after_cutoff(_votes_with_names(current), runs).join(d, "run_id")
    per_run = votes.groupBy("run_id").agg(
        _first_where(F.col("votes") >= 1).alias("one"),
        _first_where(F.col("votes") >= 2).alias("several"),
        _first_where(F.col("votes") == F.col("n_detectors")).alias("all"),
        F.max(F.when(F.col("votes") >= 1, F.col("snapshot_time"))).alias("last_time"),
    )
    all_runs = d.select("run_id").join(per_run, "run_id", "left")
    rows = F.array(*[F.struct(F.lit(q).alias("quorum"), F.col(q).alias("hit")) for q in QUORUMS])
    out = all_runs.select("run_id", "last_time", F.inline(rows))
    return out.select(
        "run_id", "quorum",
        F.col("hit.snapshot_time").alias("first_time"),
        F.col("hit.detectors").alias("detectors"),
        "last_time",
    )


def lead_time(current: DataFrame, runs: DataFrame, log: DataFrame) -> DataFrame:
    """Seconds from the first alarm at each quorum to the last alarm and to the logged failure."""
    first = earliest_detection(current, runs)
    fails = run_failures(log)
    out = first.join(fails, "run_id", "left")
    return out.select(
        "run_id", "quorum", "first_time", "last_time", "failed_at",
        seconds_between(F.col("first_time"), F.col("last_time")).alias("lead_s"),
        seconds_between(F.col("first_time"), F.col("failed_at")).alias("failure_lead_s"),
    )


def first_alarms(current: DataFrame, runs: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` snapshots from the cutoff on where any detector fired, per run."""
    votes = _after_cutoff(vote_counts(current), runs).where(F.col("votes") >= 1)
    w = Window.partitionBy("run_id").orderBy("snapshot_time")
    ranked = votes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_id", F.col("rank").cast("int"), "snapshot_time", "votes")


def top_by_detector(current: DataFrame, k: int = 1) -> DataFrame:
    """Per run and detector the ``k`` highest scores, earlier snapshots first on ties."""
    w = Window.partitionBy("run_id", "detector").orderBy(F.desc("score"), F.asc("snapshot_time"))
    ranked = current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_id", "detector", F.col("rank").cast("int"), "snapshot_time", "score")


def detector_matrix(current: DataFrame, detectors=DETECTORS) -> DataFrame:
    """One row per run and snapshot: each detector's flag and score side by side."""
    flags = [
        F.max(F.when(F.col("detector") == d, F.col("is_outlier"))).cast("int").alias(f"{d}_flag")
        for d in detectors
    ]
    scores = [
        F.max(F.when(F.col("detector") == d, F.col("score"))).alias(f"{d}_score") for d in detectors
    ]
    return current.groupBy("run_id", "snapshot_time").agg(*flags, *scores)


def export_per_run(df: DataFrame, path: str) -> None:
    """One CSV folder per run (run_id=...), days spread over tasks; each file has a header and its rows in time order."""
    (
        df.repartition("run_id", F.to_date("snapshot_time"))
        .sortWithinPartitions("run_id", "snapshot_time")
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("run_id")
        .csv(path)
    )


def scores_at_flags(current: DataFrame) -> DataFrame:
    return current.where(F.col("is_outlier") == 1).select("run_id", "snapshot_time", "detector", "score")


def readings_at_alarms(clean: DataFrame, current: DataFrame, quorum: int = 1) -> DataFrame:
    """Clean readings at snapshots where at least ``quorum`` detectors fired."""
    votes = vote_counts(current).where(F.col("votes") >= quorum).select("run_id", "snapshot_time", "votes")
    return clean.join(votes, ["run_id", "snapshot_time"]).select(
        "run_id", "snapshot_time", "channel", "value", "votes"
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder.

def vote_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_counts(load_current_scores(spark, tables_dir))


def distinct_labels(current: DataFrame) -> DataFrame:
    """Each label that a detector gave in a run; a missing label counts as one of its own."""
    return current.select("run_id", "detector", F.col("is_outlier").cast("int").alias("label")).distinct()


def distinct_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels per run and detector, to spot detectors that never or always fire."""
    return distinct_labels(load_current_scores(spark, tables_dir))


def unpivot_scores(matrix: DataFrame, detectors=DETECTORS) -> DataFrame:
    """One row per snapshot and detector from the wide table; null scores stay."""
    return matrix.select("run_id", "snapshot_time", *(F.col(f"{d}_score").alias(d) for d in detectors)).unpivot(
        ["run_id", "snapshot_time"], list(detectors), "model", "score")


def unpivot_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector matrix as one long table, six rows per snapshot."""
    return unpivot_scores(detector_matrix(load_current_scores(spark, tables_dir)))


def anomaly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly_counts(load_current_scores(spark, tables_dir))


def detector_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detector_gate(anomaly_counts(load_current_scores(spark, tables_dir)))


def unanimous_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unanimous_alarms(load_current_scores(spark, tables_dir))


def earliest_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "test_runs")
    return earliest_detection(load_current_scores(spark, tables_dir), runs).drop("last_time")


def lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "test_runs")
    log = read_table(spark, tables_dir, "maintenance_log")
    return lead_time(load_current_scores(spark, tables_dir), runs, log)


def first_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "test_runs")
    return first_alarms(load_current_scores(spark, tables_dir), runs)


def top_by_detector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_by_detector(load_current_scores(spark, tables_dir))


def detector_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide flag/score table, export one CSV folder per run, return the table."""
    matrix = stored(detector_matrix(load_current_scores(spark, tables_dir)), "detector_matrix")
    path = fresh_folder(spark, "detector_matrix_csv")
    export_per_run(matrix, path)
    return matrix


def scores_at_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_at_flags(load_current_scores(spark, tables_dir))


def readings_at_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_at_alarms(clean_readings(spark, tables_dir), load_current_scores(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

VOTES_CTE = CURRENT_SCORES_CTE + """,
votes AS (
    SELECT run_id, snapshot_time,
           sum(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END)::INTEGER AS votes,
           count(*)::INTEGER AS n_detectors,
           list_sort(list(detector) FILTER (WHERE is_outlier = 1)) AS fired
    FROM cur GROUP BY run_id, snapshot_time
),
dcount AS (SELECT run_id, count(DISTINCT detector)::INTEGER AS d FROM cur GROUP BY run_id)"""

VOTE_COUNTS_SQL = "WITH" + VOTES_CTE + "\nSELECT run_id, snapshot_time, votes, n_detectors FROM votes"

ANOMALY_COUNTS_SQL = "WITH" + CURRENT_SCORES_CTE + """
SELECT run_id, detector, sum(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END)::BIGINT AS flagged,
       count(*)::BIGINT AS total,
       sum(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS share
FROM cur GROUP BY run_id, detector"""

DETECTOR_GATE_SQL = "WITH" + CURRENT_SCORES_CTE + """,
c AS (SELECT run_id, detector, sum(CASE WHEN is_outlier = 1 THEN 1 ELSE 0 END)::BIGINT AS flagged,
             count(*)::BIGINT AS total FROM cur GROUP BY run_id, detector)
SELECT run_id, detector, flagged, total, flagged < 0.10::DOUBLE * total AS kept FROM c"""

UNANIMOUS_ALARMS_SQL = "WITH" + VOTES_CTE + """
SELECT v.run_id, v.snapshot_time, d.d AS n_detectors
FROM votes v JOIN dcount d USING (run_id) WHERE v.votes = d.d AND d.d >= 1"""

EARLIEST_CTE = VOTES_CTE + """,
cut AS (
    SELECT v.*, d.d FROM votes v JOIN dcount d USING (run_id) LEFT JOIN test_runs t USING (run_id)
    WHERE t.report_cutoff IS NULL OR v.snapshot_time >= t.report_cutoff
),
q(quorum, k) AS (VALUES ('one', 1), ('several', 2), ('all', 3)),
hits AS (
    SELECT d.run_id, q.quorum,
           (SELECT min(snapshot_time) FROM cut c WHERE c.run_id = d.run_id AND
               CASE q.k WHEN 1 THEN c.votes >= 1 WHEN 2 THEN c.votes >= 2 ELSE c.votes = c.d END) AS first_time
    FROM dcount d, q
),
early AS (
    SELECT h.run_id, h.quorum, h.first_time, v.fired AS detectors
    FROM hits h LEFT JOIN votes v ON v.run_id = h.run_id AND v.snapshot_time = h.first_time
)"""

EARLIEST_DETECTION_SQL = "WITH" + EARLIEST_CTE + "\nSELECT run_id, quorum, first_time, detectors FROM early"

LEAD_TIME_SQL = "WITH" + EARLIEST_CTE + """,
last AS (SELECT run_id, max(snapshot_time) AS last_time FROM cut WHERE votes >= 1 GROUP BY run_id),
fail AS (SELECT run_id, min(logged_at) AS failed_at FROM maintenance_log
         WHERE lower(trim(kind)) = 'failure' AND run_id IS NOT NULL GROUP BY run_id)
SELECT e.run_id, e.quorum, e.first_time, l.last_time, f.failed_at,
       date_sub('second', e.first_time, l.last_time)::BIGINT AS lead_s,
       date_sub('second', e.first_time, f.failed_at)::BIGINT AS failure_lead_s
FROM early e LEFT JOIN last l USING (run_id) LEFT JOIN fail f USING (run_id)"""

FIRST_ALARMS_SQL = "WITH" + VOTES_CTE + """,
cut AS (
    SELECT v.* FROM votes v LEFT JOIN test_runs t USING (run_id)
    WHERE (t.report_cutoff IS NULL OR v.snapshot_time >= t.report_cutoff) AND v.votes >= 1
)
SELECT run_id, rank, snapshot_time, votes FROM (
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY snapshot_time))::INTEGER AS rank,
           snapshot_time, votes FROM cut
) WHERE rank <= 5"""

TOP_BY_DETECTOR_SQL = "WITH" + CURRENT_SCORES_CTE + """
SELECT run_id, detector, rank, snapshot_time, score FROM (
    SELECT run_id, detector, snapshot_time, score,
           (row_number() OVER (PARTITION BY run_id, detector ORDER BY score DESC, snapshot_time ASC))::INTEGER AS rank
    FROM cur
) WHERE rank <= 1"""

DETECTOR_MATRIX_SQL = "WITH" + CURRENT_SCORES_CTE + "\nSELECT run_id, snapshot_time, " + ", ".join(
    [f"max(CASE WHEN detector = '{d}' THEN is_outlier END)::INTEGER AS {d}_flag" for d in DETECTORS]
    + [f"max(CASE WHEN detector = '{d}' THEN score END) AS {d}_score" for d in DETECTORS]
) + "\nFROM cur GROUP BY run_id, snapshot_time"

SCORES_AT_FLAGS_SQL = "WITH" + CURRENT_SCORES_CTE + """
SELECT run_id, snapshot_time, detector, score FROM cur WHERE is_outlier = 1"""

READINGS_AT_ALARMS_SQL = "WITH" + VOTES_CTE + "," + CLEAN_READINGS_CTE + """
SELECT c.run_id, c.snapshot_time, c.channel, c.value, v.votes
FROM clean c JOIN votes v USING (run_id, snapshot_time) WHERE v.votes >= 1"""
