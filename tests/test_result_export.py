import glob
import os

import pytest
from pyspark.sql import functions as F

from rigsight.operators.residuals import percentile_flags_job
from rigsight.operators.signal import run_spectrum_job
from rigsight.plans.result_export import FLAGS, SPECTRUM, export_results, export_results_job, manifest, read_saved, save_once


def files(folder):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/**/*.csv", recursive=True)}


def test_saved_rows_are_those_of_the_queries(spark, sf0001, tmp_path):
    paths = export_results(spark, sf0001, str(tmp_path))
    spectrum, flags = read_saved(spark, paths[0], SPECTRUM), read_saved(spark, paths[1], FLAGS)
    want = percentile_flags_job(spark, sf0001)
    assert flags.columns == want.columns
    assert sorted(map(tuple, flags.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    both = spectrum.join(run_spectrum_job(spark, sf0001).withColumnRenamed("magnitude", "want"), ["run_id", "channel", "freq_idx", "freq_hz"])
    worst = both.agg(F.max(F.abs(F.col("magnitude") - F.col("want")) / (1 + F.col("want"))), F.count("*")).first()
    assert worst[0] < 1e-9 and worst[1] == spectrum.count() == run_spectrum_job(spark, sf0001).count()

    before = files(tmp_path)
    assert export_results(spark, sf0001, str(tmp_path)) == paths
    assert files(tmp_path) == before and before
    with open(next(path for path in before if "/reconstruction/" in path), encoding="utf-8") as file:
        assert file.readline().strip() == ",".join(want.columns)

    totals = {(r.run_id, r.kind): r for r in manifest(spectrum, flags).collect()}
    for r in want.groupBy("run_id").agg(F.count("*").alias("n"), F.sum("loss").alias("total"), F.sum("anomaly").alias("flags")).collect():
        got = totals[r.run_id, "reconstruction"]
        assert (got.n_rows, got.n_flags) == (r.n, r.flags) and got.total == pytest.approx(r.total)
    assert all(r.n_flags is None for (_, kind), r in totals.items() if kind == "spectrum")
    assert export_results_job(spark, sf0001).count() == len(totals)


def test_a_save_that_broke_off_is_started_afresh(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "quoted", name', None), (1, "b", 2.5), (2, None, float("nan"))], "run_id long, name string, value double")
    (tmp_path / "0").mkdir()
    (tmp_path / "0" / "part-0.csv").write_text("run_id,name,value\n1,half,\n")
    path = save_once(lambda: rows, F.lit(0), ["value"], str(tmp_path), spark)
    assert path == f"{tmp_path}/1"
    saved = read_saved(spark, path, "run_id long, name string, value double")
    assert sorted(map(str, saved.collect())) == sorted(map(str, rows.collect()))
