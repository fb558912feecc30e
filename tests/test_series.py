import pytest
from pyspark.sql import functions as F

from rigsight.operators import series
from rigsight.sources import readings
from tests.compare import assert_same

CASES = [
    ("curate_readings", readings.curate_readings_job, readings.CURATE_READINGS_SQL, ["run_id", "snapshot_time", "channel"]),
    ("chronological_split", series.chronological_split_job, series.CHRONOLOGICAL_SPLIT_SQL, ["run_id", "snapshot_time"]),
    ("minmax_scale", series.minmax_scale_job, series.MINMAX_SCALE_SQL, ["run_id", "snapshot_time", "channel"]),
    ("standard_scale", series.standard_scale_job, series.STANDARD_SCALE_SQL, ["run_id", "snapshot_time", "channel"]),
    ("cross_run_scale", series.cross_run_scale_job, series.CROSS_RUN_SCALE_SQL, ["run_id", "snapshot_time", "channel"]),
    ("sliding_sequences", series.sliding_sequences_job, series.SLIDING_SEQUENCES_SQL, ["run_id", "window_idx"]),
    ("forecast_windows", series.forecast_windows_job, series.FORECAST_WINDOWS_SQL, ["run_id", "position"]),
    ("padded_windows", series.padded_windows_job, series.PADDED_WINDOWS_SQL, ["run_id", "position"]),
    ("vae_training_windows", series.vae_training_windows_job, series.VAE_TRAINING_WINDOWS_SQL, ["run_id", "window_idx"]),
    ("detector_input", series.detector_input_job, series.DETECTOR_INPUT_SQL, ["run_id", "snapshot_time"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql, key):
    for folder in (sf001, odd):
        assert assert_same(job(spark, folder), folder, sql, key) > 0


def test_scaling_of_readings_without_run_time_or_value(spark):
    rows = [(1, 1, "a", 1.0), (1, 2, "a", 3.0), (1, 3, "a", 5.0), (1, 4, "a", None), (1, 3, "b", 7.0), (1, 1, None, 2.0),
            (2, 1, "a", 4.0), (None, 1, "a", 9.0), (1, None, "a", 9.0)]
    clean = spark.createDataFrame(rows, "run_id long, s long, channel string, value double").withColumn(
        "snapshot_time", F.timestamp_seconds("s").cast("timestamp_ntz"))
    got = {(r.run_id, r.snapshot_time.second, r.channel): r.scaled for r in series.standard_scale(clean, 0.5).collect()}
    # the first two of four snapshots set the scale of run 1; run 2 has too few to set one
    assert got == {(1, 1, "a"): -1.0, (1, 2, "a"): 1.0, (1, 3, "a"): 3.0, (1, 4, "a"): None, (1, 3, "b"): None, (1, 1, None): None, (2, 1, "a"): None}
    halves = {(r.run_id, r.snapshot_time.second, r.channel): r.scaled for r in series.minmax_scale(clean, 0.5).collect()}
    assert halves == {(1, 1, "a"): 0.0, (1, 2, "a"): 1.0, (1, 3, "a"): 2.0, (1, 4, "a"): None, (1, 3, "b"): None, (1, 1, None): None, (2, 1, "a"): None}


def test_gaps_take_the_mean_of_the_same_channel(spark):
    # made-up vectors: run 8 has eight channels, run 4 four; they share b1_ch1 alone
    rows = [(8, 0, 8, [1.0, 2.0, 3.0, 4.0, None, 6.0, 7.0, 8.0]), (8, 1, 8, [3.0, None, 5.0, 4.0, None, 6.0, 7.0, 8.0]),
            (4, 0, 4, [None, None, 30.0, None]), (5, 0, 4, [50.0, 51.0, None, 53.0])]
    vectors = spark.createDataFrame(rows, "run_id long, position int, width int, x array<double>").selectExpr(
        "*", "timestamp_ntz'2024-01-01' AS snapshot_time", "1 AS n")

    def filled(train_run):
        return {(r.run_id, r.position): r.x for r in series.detector_input(vectors, train_run).collect()}

    by_eight = filled(8)
    assert by_eight[4, 0] == [2.0, None, 30.0, None] and by_eight[5, 0] == [50.0, 51.0, None, 53.0]
    assert by_eight[8, 1] == [3.0, 2.0, 5.0, 4.0, None, 6.0, 7.0, 8.0]
    by_four = filled(5)
    assert by_four[4, 0] == [50.0, 51.0, 30.0, 53.0] and by_four[8, 1] == [3.0, None, 5.0, 4.0, None, 6.0, 7.0, 8.0]
    assert filled(None)[4, 0] == [None, None, 30.0, None]
    assert filled(99)[4, 0] == [None, None, 30.0, None]
