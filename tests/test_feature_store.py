import tempfile

from pyspark.sql import functions as F

from rigsight.operators.signal import SNAPSHOT_FEATURES_SQL
from rigsight.plans import feature_store
from tests.compare import assert_same

KEY = ["run_id", "snapshot_time", "bearing", "feature"]


def test_refresh_skips_stored_runs_and_fills_missing(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/features"
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    runs = spark.read.parquet(f"{sf001}/test_runs.parquet")
    # a store holding half of one run's files, as if an earlier load saw only those
    first_run = files.agg(F.min("run_id")).first()[0]
    half = files.where((F.col("run_id") == first_run) & (F.col("file_id") % 2 == 0))
    feature_store.refresh_features(spark, half, runs, store)
    partial = feature_store.refresh_features(spark, files, runs, store)
    # the stored run was skipped, so it still holds only the half it had
    n_half = half.count()
    assert partial.select("snapshot_time").distinct().count() <= n_half
    # forcing rebuilds everything; running again changes nothing
    full = feature_store.refresh_features(spark, files, runs, store, force=True)
    assert assert_same(full, sf001, SNAPSHOT_FEATURES_SQL, KEY, rel=1e-7, abs_tol=1e-9) > 0
    again = feature_store.refresh_features(spark, files, runs, store)
    assert assert_same(again, sf001, SNAPSHOT_FEATURES_SQL, KEY, rel=1e-7, abs_tol=1e-9) > 0


def test_refresh_from_empty_equals_features(spark, odd):
    df = feature_store.incremental_feature_refresh_job(spark, odd)
    assert assert_same(df, odd, SNAPSHOT_FEATURES_SQL, KEY, rel=1e-7, abs_tol=1e-9) > 0
