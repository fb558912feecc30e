from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rigsight.session import fresh_folder
from rigsight.sources.readings import write_curated


def test_days_of_a_run_share_files(spark):
    """The number of files follows the runs, not the days that they last."""
    start = datetime(2024, 1, 1)
    rows = [(run, start + timedelta(days=day), "b1", 1.0) for run in range(20) for day in range(40)]
    clean = spark.createDataFrame(rows, "run_id long, snapshot_time timestamp_ntz, channel string, value double")
    path = fresh_folder(spark, "curated")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_curated(clean, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(path)
    assert stored.count() == len(rows)
    assert stored.select(F.input_file_name()).distinct().count() <= 20 + 8
