"""Saved series, range-limited densities and reports, against values worked out by hand."""

import datetime as dt

import pytest

from rigsight.operators import signal
from rigsight.operators.residuals import alarm_density, slice_series
from rigsight.sources import exports

START = dt.datetime(2024, 5, 1)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_saved_series_are_read_and_bad_lines_set_aside(spark):
    # made-up files: one sound apart from bad lines, three with a bad header, one empty
    good = ("t, B1_CH1 ,b2\r\n2024-05-01 00:00:00,1.5,\r\n\n2024-05-01,1,2\n2024-05-01 00:10:00,x,2\n"
            "2024-05-01 00:10:00,1\n2024-05-01 00:10:60,1,2\n2024-05-01 00:20:00,-1e1,1e999\n2024-05-01 00:20:00,-1e1,.5")
    rows = [(1, 7, "series", None, good), (2, 7, "series", None, "t\n2024-05-01 00:00:00"),
            (3, 7, "series", None, "t,a,\n"), (4, 7, "series", None, "t,a,A\n"), (5, 7, "series", None, "")]
    checked = exports.check_series_lines(spark.createDataFrame(
        rows, "export_id long, run_id long, kind string, fit_run_id long, content string"))
    got = sorted((r.line_no, r.channel, r.snapshot_time, r.value) for r in exports.read_series(checked).collect())
    assert got == [(2, "b1_ch1", at(0), 1.5), (2, "b2", at(0), None), (9, "b1_ch1", at(20), -10.0), (9, "b2", at(20), 0.5)]
    bad = {(r.export_id, r.line_no): r.reason for r in checked.where("reason IS NOT NULL").collect()}
    assert bad == {(1, 4): "bad_time", (1, 5): "non_numeric", (1, 6): "wrong_cell_count", (1, 7): "bad_time",
                   (1, 8): "non_finite", (2, None): "no_channels", (3, None): "empty_channel_name",
                   (4, None): "repeated_channel_name", (5, None): "no_channels"}


def test_model_output_returns_to_sensor_units(spark):
    series = spark.createDataFrame(
        [(1, 9, line, at(line), 5, channel, value) for line, channel, value in
         [(2, "a", 0.5), (3, "a", -1.0), (4, "a", None), (2, "flat", 0.25), (2, "unknown", 1.0)]],
        "export_id long, run_id long, line_no int, snapshot_time timestamp_ntz, fit_run_id long, channel string, value double")
    clean = spark.createDataFrame(
        [(5, at(0), "a", 2.0), (5, at(1), "a", 6.0), (5, at(2), "a", None), (5, at(0), "flat", 3.0), (9, at(2), "a", 8.0)],
        "run_id long, snapshot_time timestamp_ntz, channel string, value double")
    got = {(r.line_no, r.channel): (r.restored, r.actual) for r in exports.inverse_scale(series, clean).collect()}
    assert got == {(2, "a"): (4.0, 8.0), (3, "a"): (-2.0, None), (4, "a"): (None, None),
                   (2, "flat"): (3.25, None), (2, "unknown"): (None, None)}


def test_density_of_a_range_ignores_alarms_before_it(spark):
    alarms = spark.createDataFrame(
        [(1, "m", at(p), p, f"b{b}_ch{b}", True) for p in range(60) for b in (1, 2)],
        "run_id long, model_version string, snapshot_time timestamp_ntz, position int, channel string, alarm boolean")
    got = slice_series(alarms, start=-40, stop=-5, bearings=[2], block=16).collect()
    assert {r.bearing for r in got} == {2}
    assert sorted((r.slice_position, r.snapshot_time, round(r.density * 30)) for r in got) == [
        (p, at(20 + p), min(p, 30)) for p in range(35)]
    whole = {tuple(r) for r in slice_series(alarms).drop("slice_position").collect()}
    assert whole == {tuple(r) for r in alarm_density(alarms).collect()}


def test_archived_windows_are_split_in_time_order(spark, sf0001):
    rows = signal.split_windows_job(spark, sf0001).select("run_id", "position", "split").collect()
    for run in {r.run_id for r in rows}:
        parts = [r.split for r in sorted((r for r in rows if r.run_id == run), key=lambda r: r.position)]
        n_test = int(len(parts) * 0.6)
        assert parts == ["train"] * (len(parts) - n_test) + ["test"] * n_test
    assert rows
