import pytest

from rigsight.operators import residuals as r
from tests.compare import assert_same

MK = ["run_id", "model_version"]
CASES = [
    ("residuals", r.residuals_job, r.RESIDUALS_SQL, MK + ["snapshot_time", "channel"]),
    ("row_mae", r.row_mae_job, r.ROW_MAE_SQL, MK + ["snapshot_time"]),
    ("row_huber", r.row_huber_job, r.ROW_HUBER_SQL, MK + ["snapshot_time"]),
    ("percentile_flags", r.percentile_flags_job, r.PERCENTILE_FLAGS_SQL, MK + ["snapshot_time"]),
    ("residual_alarms", r.residual_alarms_job, r.RESIDUAL_ALARMS_SQL, MK + ["snapshot_time", "channel"]),
    ("alarm_density", r.alarm_density_job, r.ALARM_DENSITY_SQL, MK + ["bearing", "snapshot_time"]),
    ("first_sustained_alarms", r.first_sustained_alarms_job, r.FIRST_SUSTAINED_ALARMS_SQL, MK + ["bearing", "rank"]),
    ("failure_lead_time", r.failure_lead_time_job, r.FAILURE_LEAD_TIME_SQL, MK + ["bearing"]),
    ("failure_labels", r.failure_labels_job, r.FAILURE_LABELS_SQL, ["run_id", "channel"]),
    ("zscore_first_alarm", r.zscore_first_alarm_job, r.ZSCORE_FIRST_ALARM_SQL, ["run_id", "channel"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, job, sql, key):
    for folder in (sf001, odd):
        n = assert_same(job(spark, folder), folder, sql, key)
        assert n >= 0


def test_readings_of_runs_without_predictions_are_not_cleaned(spark, sf001):
    plan = r.residuals_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan


def test_readings_are_not_shuffled_to_join_scales_and_thresholds(spark, sf001):
    plan = r.zscore_first_alarm_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
