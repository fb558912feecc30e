import pytest

from rigsight.operators import alarms, stats
from tests.compare import assert_same

CASES = [
    ("vote_counts", alarms.vote_counts_job, alarms.VOTE_COUNTS_SQL, ["run_id", "snapshot_time"]),
    ("anomaly_counts", alarms.anomaly_counts_job, alarms.ANOMALY_COUNTS_SQL, ["run_id", "detector"]),
    ("detector_gate", alarms.detector_gate_job, alarms.DETECTOR_GATE_SQL, ["run_id", "detector"]),
    ("unanimous_alarms", alarms.unanimous_alarms_job, alarms.UNANIMOUS_ALARMS_SQL, ["run_id", "snapshot_time"]),
    ("earliest_detection", alarms.earliest_detection_job, alarms.EARLIEST_DETECTION_SQL, ["run_id", "quorum"]),
    ("lead_time", alarms.lead_time_job, alarms.LEAD_TIME_SQL, ["run_id", "quorum"]),
    ("first_alarms", alarms.first_alarms_job, alarms.FIRST_ALARMS_SQL, ["run_id", "rank"]),
    ("top_by_detector", alarms.top_by_detector_job, alarms.TOP_BY_DETECTOR_SQL, ["run_id", "detector", "rank"]),
    ("detector_matrix", alarms.detector_matrix_job, alarms.DETECTOR_MATRIX_SQL, ["run_id", "snapshot_time"]),
    ("scores_at_flags", alarms.scores_at_flags_job, alarms.SCORES_AT_FLAGS_SQL, ["run_id", "snapshot_time", "detector"]),
    ("readings_at_alarms", alarms.readings_at_alarms_job, alarms.READINGS_AT_ALARMS_SQL, ["run_id", "snapshot_time", "channel"]),
    ("score_percentiles", stats.score_percentiles_job, stats.SCORE_PERCENTILES_SQL, ["run_id", "detector", "p"]),
    ("pooled_quantiles", stats.pooled_quantiles_job, stats.POOLED_QUANTILES_SQL, ["run_id", "q"]),
    ("series_profile", stats.series_profile_job, stats.SERIES_PROFILE_SQL, ["run_id", "channel"]),
    ("value_histogram", stats.value_histogram_job, stats.VALUE_HISTOGRAM_SQL, ["run_id", "channel", "bin"]),
    ("score_density", stats.score_density_job, stats.SCORE_DENSITY_SQL, ["run_id", "detector", "grid_idx"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql, key):
    for folder in (sf001, odd):
        assert assert_same(job(spark, folder), folder, sql, key) > 0


def test_approx_percentiles_within_rank_bound(spark, sf001):
    exact = {
        (r.run_id, r.detector): r
        for r in stats.score_percentiles_job(spark, sf001).groupBy("run_id", "detector").count().collect()
    }
    from rigsight.sources.scores import load_current_scores

    cur = load_current_scores(spark, sf001)
    groups = {}
    for r in cur.select("run_id", "detector", "score").collect():
        groups.setdefault((r.run_id, r.detector), []).append(r.score)
    rows = stats.approx_score_percentiles_job(spark, sf001).collect()
    assert len(rows) == 4 * len(exact)
    for r in rows:
        xs = sorted(groups[(r.run_id, r.detector)])
        n = len(xs)
        assert r.value in xs
        target = r.p / 100 * (n - 1)
        ranks = [i for i, v in enumerate(xs) if v == r.value]
        nearest = min(abs(i - target) for i in range(n))  # a small group may have no closer rank
        assert min(abs(i - target) for i in ranks) <= max(n / 1000, nearest + 1e-9)
