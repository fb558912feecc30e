import os

from pyspark.sql import functions as F

from rigsight.operators.learned.custom_models import SlotMeans, alarm_boundaries, alarm_counts, custom_model_alarms_job, model_forecasts, with_density
from rigsight.operators.signal import split_windows_job
from rigsight.streaming import file_alarms as fa


def test_late_files_and_a_restart_leave_the_alarms_of_the_whole_table(spark, sf001, tmp_path):
    runs = spark.read.parquet(f"{sf001}/archive_runs.parquet")
    files = spark.read.parquet(f"{sf001}/archive_files.parquet")
    live, folder = str(tmp_path / "live"), str(tmp_path / "state")
    os.makedirs(live)
    fa.store_boundaries(files, runs, folder)

    def deliver(part):
        files.where(F.pmod(F.xxhash64("file_id"), F.lit(5)).isin(part)).coalesce(1).write.mode("append").parquet(live)
        fa.start_file_alarm_stream(spark, live, runs, folder, str(tmp_path / "checkpoint"), 1).awaitTermination()

    deliver([0, 1, 2])
    early = fa.read_file_alarms(spark, folder).count()
    deliver([3])
    # a batch that runs twice replaces its own rows
    fa.process_batch(files.where(F.pmod(F.xxhash64("file_id"), F.lit(5)) == 3), 1, runs, folder)
    deliver([4])
    got = {(r.run_id, r.bearing, r.snapshot_time): (r.n_alarms, r.density) for r in fa.read_file_alarms(spark, folder).collect()}
    forecasts = model_forecasts(split_windows_job(spark, sf001), SlotMeans())
    want = with_density(alarm_counts(forecasts, alarm_boundaries(forecasts))).collect()
    assert got == {(r.run_id, r.bearing, r.target_time): (r.n_alarms, r.density) for r in want}
    assert 0 < early < len(got) and any(n for n, _ in got.values())
    for r in custom_model_alarms_job(spark, sf001).collect():
        own = [value for key, value in got.items() if key[:2] == (r.run_id, r.bearing)]
        assert (sum(n for n, _ in own), max(d for _, d in own)) == (r.n_alarms, r.max_density)
