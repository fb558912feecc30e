"""Save spectra and reconstruction flags as CSV, one folder per run, and check them by reading them back.

An export is named for the rows of the tables that it comes from.  Saving the same tables again finds the
finished export and writes nothing, so no row can appear twice.  Changed tables get an export of their own
beside it.  A save that broke off has no success mark; the next one starts afresh in another folder.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.residuals import percentile_flags_job
from rigsight.operators.signal import run_spectrum_job
from rigsight.session import path_exists, work_root
from rigsight.sources.tables import read_table

SPECTRUM = "run_id long, channel string, freq_idx long, freq_hz double, magnitude double"
FLAGS = "run_id long, model_version string, snapshot_time timestamp_ntz, loss double, threshold double, anomaly int"
#: Quotes are doubled and times keep their microseconds, so that reading gives back what was written.
CSV = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
#: Frequencies of a run that go to one file.
FILE_ROWS = 1 << 20


def fingerprint(tables: list[DataFrame]) -> str:
    """Tells tables apart by their rows, in whatever order they come."""
    found = [table.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")), F.lit(0))).first()
             for table in tables]
    return "-".join(f"{n:x}.{int(total) % (1 << 64):016x}" for n, total in found)


def save_once(rows: Callable[[], DataFrame], file_of: Column, order: list[str], folder: str, spark: SparkSession) -> str:
    """Save rows as CSV under ``folder`` unless a finished save is there; returns its path.

    There is a folder ``run=...`` for each run, whose files keep all columns, run_id too.  Rows with an equal
    ``file_of`` share a file, in ``order``.
    """
    for attempt in count():
        path = f"{folder}/{attempt}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
        if not path_exists(spark, path):
            break
    rows().withColumn("run", F.col("run_id")).repartition("run", file_of).sortWithinPartitions("run", *order).write.partitionBy(
        "run").options(**CSV).csv(path)
    return path


def read_saved(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, run long").options(**CSV).csv(path).drop("run")


def manifest(spectrum: DataFrame, flags: DataFrame) -> DataFrame:
    """Per run and kind: rows, the sum of magnitudes or losses, and the number of flagged rows."""
    return spectrum.groupBy("run_id").agg(
        F.lit("spectrum").alias("kind"), F.count("*").alias("n_rows"), F.sum("magnitude").alias("total"), F.lit(None).cast("long").alias("n_flags"),
    ).unionByName(flags.groupBy("run_id").agg(
        F.lit("reconstruction").alias("kind"), F.count("*").alias("n_rows"), F.sum("loss").alias("total"), F.count_if(F.col("anomaly") == 1).alias("n_flags")))


def export_results(spark: SparkSession, tables_dir: str, folder: str) -> tuple[str, str]:
    """Save every run's spectrum, and the losses and flags of all its model versions; returns both paths."""
    def named(kind: str, *tables: str) -> str:
        return f"{folder}/{kind}/{fingerprint([read_table(spark, tables_dir, name) for name in tables])}"

    return (
        save_once(lambda: run_spectrum_job(spark, tables_dir), F.floor(F.col("freq_idx") / FILE_ROWS), ["channel", "freq_idx"],
                  named("spectrum", "snapshot_files", "test_runs"), spark),
        save_once(lambda: percentile_flags_job(spark, tables_dir), F.to_date("snapshot_time"), ["model_version", "snapshot_time"],
                  named("reconstruction", "channel_readings", "model_predictions"), spark),
    )


def export_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save spectra and reconstruction flags under the work folder; the totals returned are those of the saved files."""
    spectrum, flags = export_results(spark, tables_dir, f"{work_root(spark)}/rigsight/exports")
    return manifest(read_saved(spark, spectrum, SPECTRUM), read_saved(spark, flags, FLAGS))
