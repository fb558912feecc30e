import tracemalloc
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up snapshot vectors: one healthy cloud and five far-off faulty rows per run."""
    rng = np.random.default_rng(5)
    rows = []
    for run in (1, 2):
        x = rng.normal(scale=0.1, size=(200, 4))
        x[-5:] += 3.0
        rows += [(run, i, 200, 4, [float(v) for v in x[i]]) for i in range(200)]
    return spark.createDataFrame(rows, "run_id long, position int, n long, width int, x array<double>").withColumn(
        "snapshot_time", F.timestamp_seconds(F.col("position") * 600).cast("timestamp_ntz"))


def test_approx_knn_is_the_same_for_long_and_short_runs(spark, planted):
    """A run cut into blocks gets the scores that it gets in one piece."""
    from rigsight.operators.detectors import approx_knn

    whole, cut = ({(r.run_id, r.snapshot_time): r.score for r in approx_knn.approx_knn_scores(planted, **size).collect()}
                  for size in ({}, {"block": 50}))
    assert whole and whole.keys() == cut.keys()
    assert all(whole[key] == cut[key] or abs(whole[key] - cut[key]) < 1e-9 for key in whole)
