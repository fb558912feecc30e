"""Raw snapshot files: catalogue, validation, quarantine and waveforms.

A snapshot file is headerless tab-separated text, one line per sample and one
column per channel, named by its time as ``yyyy.MM.dd.HH.mm.ss``.  Validation
runs as SQL expressions on each file row (map-only, whole-stage code); only
the winners among copies are chosen with one shuffle keyed by (run, file
name).  Accepted files become one ordered sample array per channel.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS_4, CHANNELS_8
from rigsight.functions.ranking import rank_within
from rigsight.session import fresh_folder
from rigsight.sources.tables import read_table

# A snapshot file name: year.month.day.hour.minute.second, nothing else.
NAME_PATTERN = r"^(\d{4})\.(\d{2})\.(\d{2})\.(\d{2})\.(\d{2})\.(\d{2})\z"
# A sample cell: optional sign, digits with an optional point, optional exponent.
CELL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What no number has: other characters, and a carriage return that ends no line.
FOREIGN_PATTERN = r"[^0-9eE+.\t\r\n-]|\r(?!\n)"
MAX_DOUBLE = 1.7976931348623157e308

WAVEFORM_COLUMNS = ["run_id", "snapshot_time", "channel", "file_id", "samples"]


def snapshot_time_from_name(name: Column) -> Column:
    """The time a file name stands for; null unless the name is exactly a valid time."""
    def part(i: int) -> Column:
        return F.regexp_extract(name, NAME_PATTERN, i).cast("int")

    ok = name.rlike(NAME_PATTERN)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)"))
    return F.when(ok & (part(6) <= 59), ts)


def snapshot_catalog(files: DataFrame, name_contains: str | None = None) -> DataFrame:
    """Every file row with its parsed time and its position among the run's parsed files."""
    listed = files if name_contains is None else files.where(F.col("file_name").contains(name_contains))
    rows = listed.select("file_id", "run_id", "file_name", snapshot_time_from_name(F.col("file_name")).alias("snapshot_time"))
    parsed = rows.where(F.col("snapshot_time").isNotNull())
    ranked = rank_within(parsed, ["run_id"], ["snapshot_time", "file_id"], rank_col="position")
    pos = ranked.select("file_id", F.col("position").cast("int"))
    return rows.join(pos, "file_id", "left").select("file_id", "run_id", "file_name", "snapshot_time", "position")


def _lines(content: Column) -> Column:
    parts = F.split(content, r"\r?\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def validate_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Each file with its cells as numbers and a rejection reason (null when the file is sound).

    Without foreign characters, exactly the cells of ``CELL_PATTERN`` can be cast, so each is looked at once.
    """
    layout = runs.select("run_id", F.col("n_channels").alias("_c"), F.col("samples_per_snapshot").alias("_s"))
    rows = files.join(layout, "run_id", "left").select(
        "file_id", "run_id", "file_name", "received_at", "_c", "_s",
        snapshot_time_from_name(F.col("file_name")).alias("snapshot_time"),
        F.col("content").rlike(FOREIGN_PATTERN).alias("_foreign"),
        F.transform(_lines(F.col("content")), lambda line: F.split(line, "\t", -1).try_cast("array<double>")).alias("_cells"),
    )
    def all_rows(pred):
        return F.forall("_cells", pred)

    reason = (
        F.when(F.col("_c").isNull(), "unknown_run")
        .when(F.col("snapshot_time").isNull(), "bad_name")
        .when(F.size("_cells") != F.col("_s"), "wrong_sample_count")
        .when(~all_rows(lambda r: F.size(r) == F.col("_c")), "wrong_column_count")
        .when(F.col("_foreign") | F.exists("_cells", lambda r: F.exists(r, lambda c: c.isNull())), "non_numeric")
        .when(~all_rows(lambda r: (F.array_max(r) <= MAX_DOUBLE) & (F.array_min(r) >= -MAX_DOUBLE)), "non_finite")
    )
    return rows.withColumn("reason", reason).drop("_foreign")


def rank_copies(checked: DataFrame) -> DataFrame:
    """Among sound files, copies of one (run, name) count once: earliest received, then smaller id.

    Files with a fault are no copies; each is a group of its own, so that they spread over tasks.
    """
    sound = F.col("reason").isNull()
    w = Window.partitionBy("run_id", "file_name", "_fault").orderBy("received_at", "file_id")
    return checked.withColumn("_fault", F.when(~sound, F.col("file_id"))).withColumn(
        "_copy", F.when(sound, F.row_number().over(w))).drop("_fault").withColumn(
        "reason", F.when(F.col("_copy") > 1, F.lit("duplicate")).otherwise(F.col("reason")))


def channel_samples() -> Column:
    """The channels of a checked file that is sound, each with its samples in line order."""
    names = F.when(F.col("_c") == 8, F.array(*[F.lit(c) for c in CHANNELS_8])).otherwise(
        F.array(*[F.lit(c) for c in CHANNELS_4])
    )
    return F.transform(
        F.sequence(F.lit(0), F.col("_c") - 1),
        lambda j: F.struct(
            F.element_at(names, j + 1).alias("channel"),
            F.transform("_cells", lambda r: F.element_at(r, j + 1)).alias("samples"),
        ),
    )


def to_waveforms(accepted: DataFrame) -> DataFrame:
    """One row per accepted file and channel, samples in line order."""
    return accepted.select("run_id", "snapshot_time", "file_id", F.inline(channel_samples())).select(*WAVEFORM_COLUMNS)


def ingest(files: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(waveforms, quarantine) from raw file rows and the run table."""
    ranked = rank_copies(validate_files(files, runs))
    waves = to_waveforms(ranked.where(F.col("reason").isNull()))
    quarantine = ranked.where(F.col("reason").isNotNull()).select("file_id", "run_id", "file_name", "reason")
    return waves, quarantine


def accepted_waveforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    waves, _ = ingest(read_table(spark, tables_dir, "snapshot_files"), read_table(spark, tables_dir, "test_runs"))
    return waves


def read_snapshots_long(waves: DataFrame, *carried: str) -> DataFrame:
    """One row per sample: run, time, channel, 0-based line number, signed value and the ``carried`` columns."""
    return waves.select(
        "run_id", "snapshot_time", "channel", *carried, F.posexplode("samples").alias("sample_idx", "value")
    ).select("run_id", "snapshot_time", "channel", F.col("sample_idx").cast("int"), "value", *carried)


def write_ingest(waves: DataFrame, quarantine: DataFrame, folder: str) -> tuple[str, str]:
    wave_path, bad_path = f"{folder}/waveforms", f"{folder}/quarantine"
    waves.write.mode("overwrite").partitionBy("run_id").parquet(wave_path)
    quarantine.write.mode("overwrite").parquet(bad_path)
    return wave_path, bad_path


def ingest_snapshot_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all files, store waveforms by run and the quarantine, return the stored waveforms."""
    files = read_table(spark, tables_dir, "snapshot_files")
    runs = read_table(spark, tables_dir, "test_runs")
    ranked = rank_copies(validate_files(files, runs)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        waves = to_waveforms(ranked.where(F.col("reason").isNull()))
        quarantine = ranked.where(F.col("reason").isNotNull()).select("file_id", "run_id", "file_name", "reason")
        wave_path, _ = write_ingest(waves, quarantine, fresh_folder(spark, "ingest"))
    finally:
        ranked.unpersist()
    return spark.read.parquet(wave_path).select(*WAVEFORM_COLUMNS)


def snapshot_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_catalog(read_table(spark, tables_dir, "snapshot_files"))


def read_snapshots_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots_long(accepted_waveforms(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables.

CATALOG_SQL = f"""
WITH f AS (
    SELECT file_id, run_id, file_name,
           CASE WHEN regexp_full_match(file_name, '{NAME_PATTERN}')
                THEN try_strptime(file_name, '%Y.%m.%d.%H.%M.%S') END AS snapshot_time
    FROM snapshot_files
)
SELECT file_id, run_id, file_name, snapshot_time,
       CASE WHEN snapshot_time IS NOT NULL THEN
           (row_number() OVER (PARTITION BY run_id, snapshot_time IS NULL ORDER BY snapshot_time, file_id) - 1)::INTEGER
       END AS position
FROM f"""

ACCEPTED_CTE = f"""
checked AS (
    SELECT f.file_id, f.run_id, f.file_name, f.received_at, t.n_channels AS c, t.samples_per_snapshot AS s,
           CASE WHEN regexp_full_match(f.file_name, '{NAME_PATTERN}')
                THEN try_strptime(f.file_name, '%Y.%m.%d.%H.%M.%S') END AS snapshot_time,
           list_transform(
               CASE WHEN (string_split_regex(f.content, '\\r?\\n'))[-1] = ''
                    THEN (string_split_regex(f.content, '\\r?\\n'))[1:-2]
                    ELSE string_split_regex(f.content, '\\r?\\n') END,
               lambda l: string_split(l, chr(9))) AS cells
    FROM snapshot_files f LEFT JOIN test_runs t USING (run_id)
),
sound AS (
    SELECT * FROM checked
    WHERE c IS NOT NULL AND snapshot_time IS NOT NULL AND len(cells) = s
      AND list_bool_and(list_transform(cells, lambda r: len(r) = c))
      AND list_bool_and(list_transform(cells, lambda r: list_bool_and(list_transform(r,
              lambda x: regexp_full_match(x, '{CELL_PATTERN}')))))
      AND list_bool_and(list_transform(cells, lambda r: list_bool_and(list_transform(r,
              lambda x: isfinite(TRY_CAST(x AS DOUBLE))))))
),
accepted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, file_name ORDER BY received_at, file_id) AS copy_no
        FROM sound
    ) WHERE copy_no = 1
),
waves AS (
    SELECT run_id, snapshot_time,
           CASE WHEN c = 8 THEN {[*CHANNELS_8]!r}[j + 1] ELSE {[*CHANNELS_4]!r}[j + 1] END AS channel,
           file_id, list_transform(cells, lambda r: r[j + 1]::DOUBLE) AS samples
    FROM (SELECT *, unnest(range(c)) AS j FROM accepted)
)"""

INGEST_SNAPSHOT_FILES_SQL = "WITH" + ACCEPTED_CTE + "\nSELECT run_id, snapshot_time, channel, file_id, samples FROM waves"

LONG_CTE = ACCEPTED_CTE + """,
long AS (
    SELECT run_id, snapshot_time, channel, (unnest(range(len(samples))))::INTEGER AS sample_idx,
           unnest(samples) AS value
    FROM waves
)"""

READ_SNAPSHOTS_LONG_SQL = "WITH" + LONG_CTE + "\nSELECT * FROM long"
