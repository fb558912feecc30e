import os
import tempfile

from pyspark.sql import functions as F

from rigsight.sources.readings import CURATE_READINGS_SQL
from rigsight.streaming import readings as sr
from rigsight.streaming import votes as sv
from tests.compare import assert_same


def _split_source(spark, folder, name, parts, scratch):
    src = os.path.join(scratch, f"{name}_files")
    # shuffle rows so batches arrive in no particular order
    spark.read.parquet(f"{folder}/{name}.parquet").orderBy(F.rand(11)).repartition(parts).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    # a file stream takes files in modification-time order; make that the name order
    base = os.path.getmtime(os.path.join(src, files[0]))
    for i, f in enumerate(files):
        os.utime(os.path.join(src, f), (base + i, base + i))
    return src, files


def test_curated_stream_survives_restart(spark, odd):
    scratch = tempfile.mkdtemp(prefix="stream-")
    src, files = _split_source(spark, odd, "channel_readings", 6, scratch)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # first run sees only two files, then stops
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    sr.start_curated_readings_stream(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # a replayed batch replaces its own delta instead of adding to it
    first = spark.read.parquet(os.path.join(src, files[0]))
    sr.upsert_batch(first, 0, table)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    sr.start_curated_readings_stream(spark, live, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sr.read_curated_table(spark, table)
    assert assert_same(got, odd, CURATE_READINGS_SQL, ["run_id", "snapshot_time", "channel"]) > 0


def test_vote_alarm_stream(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="votes-")
    src, files = _split_source(spark, sf001, "detector_scores", 4, scratch)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    for f in files[:1]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    sv.start_vote_alarm_stream(spark, live, state, ckpt, max_files_per_trigger=1).awaitTermination()
    for f in files[1:]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    sv.start_vote_alarm_stream(spark, live, state, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sv.read_vote_alarms(spark, state)
    assert assert_same(got, sf001, sv.STREAMING_VOTE_ALARMS_SQL, ["run_id"]) > 0


def test_small_files_share_a_batch(spark, odd, tmp_path, monkeypatch):
    """The number of batches follows the size of the backlog, not the number of its files."""
    src, files = _split_source(spark, odd, "channel_readings", 6, str(tmp_path))
    os.rename(src, tmp_path / "channel_readings.parquet")
    monkeypatch.setattr(sr, "fresh_folder", lambda spark, name: str(tmp_path / name))
    got = sr.streaming_curated_readings_job(spark, str(tmp_path))
    assert len(files) > 1 and [f for f in os.listdir(tmp_path / "curated_stream/table") if f.startswith("batch_id")] == ["batch_id=0"]
    assert assert_same(got, odd, CURATE_READINGS_SQL, ["run_id", "snapshot_time", "channel"]) > 0
