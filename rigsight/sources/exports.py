"""Series that were saved as CSV text: reading them back and setting bad lines aside.

A saved file has a header line, an unnamed time column and one column per channel;
nothing is quoted.  Checks are SQL expressions on each line, so reading needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import norm_name
from rigsight.session import fresh_folder, stored
from rigsight.sources.readings import clean_readings
from rigsight.sources.snapshots import CELL_PATTERN, MAX_DOUBLE
from rigsight.sources.tables import read_table

# The time of a line: yyyy-MM-dd HH:mm:ss, nothing else.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _line_time(cell: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(cell, TIME_PATTERN, i).cast("int")

    time = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)"))
    return F.when(cell.rlike(TIME_PATTERN) & (part(6) <= 59), time)


def check_series_lines(exports: DataFrame) -> DataFrame:
    """Every line after the header, with its cells and a reason if it is rejected.

    A file whose header names no channel, or an empty or repeated one, gives a single row
    with its reason and no line number.  Empty lines are skipped but counted.
    """
    lines = F.split(F.coalesce("content", F.lit("")), r"\r?\n", -1)
    header = F.split(F.element_at("_lines", 1), ",", -1)
    files = exports.select("export_id", "run_id", "kind", "fit_run_id", lines.alias("_lines")).withColumn(
        "channels", F.transform(F.slice(header, F.lit(2), F.size(header)), norm_name)
    ).withColumn(
        "reason",
        F.when(F.size("channels") == 0, "no_channels")
        .when(F.array_contains("channels", ""), "empty_channel_name")
        .when(F.size(F.array_distinct("channels")) < F.size("channels"), "repeated_channel_name"),
    )
    keys = ["export_id", "run_id", "kind", "fit_run_id", "channels"]
    numbers = F.slice("cells", F.lit(2), F.size("cells"))
    sound = files.where(F.col("reason").isNull()).select(*keys, F.posexplode("_lines").alias("_at", "_line")).where(
        "_at > 0 AND _line <> ''"
    ).select(*keys, (F.col("_at") + 1).alias("line_no"), F.split("_line", ",", -1).alias("cells")).withColumn(
        "snapshot_time", _line_time(F.element_at("cells", 1))
    ).withColumn(
        "reason",
        F.when(F.size("cells") != F.size("channels") + 1, "wrong_cell_count")
        .when(F.col("snapshot_time").isNull(), "bad_time")
        .when(~F.forall(numbers, lambda c: (c == "") | c.rlike(CELL_PATTERN)), "non_numeric")
        .when(~F.forall(numbers, lambda c: (c == "") | (F.abs(c.try_cast("double")) <= F.lit(MAX_DOUBLE))), "non_finite"),
    )
    return sound.unionByName(files.where(F.col("reason").isNotNull()).select(*keys, "reason"), allowMissingColumns=True)


def read_series(checked: DataFrame) -> DataFrame:
    """One row per accepted line and channel; the value is null for an empty cell."""
    values = F.transform(
        F.slice("cells", F.lit(2), F.size("cells")), lambda c: F.when(c != "", c.try_cast("double")))
    return checked.where(F.col("reason").isNull()).select(
        "export_id", "run_id", "line_no", "snapshot_time", "fit_run_id",
        F.inline(F.arrays_zip(F.col("channels").alias("channel"), values.alias("value"))),
    )


def inverse_scale(series: DataFrame, clean: DataFrame) -> DataFrame:
    """Model output in sensor units, beside the clean reading of the same run, time and channel.

    ``series`` is in units of a min-max scaler fitted on all clean readings of ``fit_run_id``.
    """
    limits = clean.where(F.col("value").isNotNull()).groupBy(F.col("run_id").alias("fit_run_id"), "channel").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    actual = clean.select("run_id", "snapshot_time", "channel", F.col("value").alias("actual"))
    spread = F.when(F.col("_hi") == F.col("_lo"), 1.0).otherwise(F.col("_hi") - F.col("_lo"))
    return series.join(limits, ["fit_run_id", "channel"], "left").join(
        actual, ["run_id", "snapshot_time", "channel"], "left"
    ).select(
        "export_id", "run_id", "line_no", "snapshot_time", "channel",
        (F.col("value") * spread + F.col("_lo")).alias("restored"), "actual",
    )


def read_series_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every saved series; rejected lines and files are stored with their reason."""
    checked = stored(check_series_lines(read_table(spark, tables_dir, "series_exports")), "series_lines")
    checked.where(F.col("reason").isNotNull()).select("export_id", "line_no", "reason").write.parquet(
        fresh_folder(spark, "series_quarantine"))
    return read_series(checked).drop("fit_run_id")


def inverse_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved model reconstructions in sensor units, beside the readings they stand for."""
    exports = read_table(spark, tables_dir, "series_exports").where(F.col("kind") == "reconstruction")
    return inverse_scale(read_series(check_series_lines(exports)), clean_readings(spark, tables_dir))
