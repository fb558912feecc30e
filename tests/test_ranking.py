import numpy as np
from pyspark.sql import functions as F

from rigsight.functions.columns import norm_name
from rigsight.functions.ranking import dense_positions, exact_percentiles, rank_within
from rigsight.operators.alarms import distinct_labels, unpivot_scores
from rigsight.operators.residuals import alarm_density, constant_flags
from rigsight.sources.snapshots import snapshot_time_from_name


def test_ranks_of_large_groups_with_further_columns(spark):
    rows = spark.range(400_000).select(
        (F.col("id") % 3).alias("run_id"), F.rand(7).alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_within(rows, ["run_id"], ["value"], rank_col="rank", num_partitions=24)
        found = ranked.groupBy("run_id").agg(
            F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.min("rank").alias("low"), F.max("rank").alias("high")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(found) == 3
    assert all((r.d, r.low, r.high) == (r.n, 0, r.n - 1) for r in found)


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        1: rng.normal(size=5000), 2: np.full(300, 0.1), 3: np.array([7.5]), 4: np.r_[np.zeros(50), -np.ones(50), 1e300, 5e-324, -1e-300],
        5: 1 + rng.integers(0, 40, 2000) * 1e-12, 6: np.r_[rng.random(99) * 1e-3, 1e17], 7: np.array([-np.inf, 1.0, 2.0, np.inf]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (8, None)]
    fractions = [(0, 0.0), (1, 0.01), (25, 0.25), (50, 0.5), (95, 0.95), (99, 0.99), (100, 1.0)]
    got = {(r.g, r.p): r.value for r in exact_percentiles(
        spark.createDataFrame(rows, "g int, v double").repartition(7), ["g"], "v", fractions).collect()}
    assert len(got) == 7 * len(groups)
    for g, values in groups.items():
        ordered = np.sort(values)
        for label, fraction in fractions:
            place = fraction * (len(values) - 1)
            low, high = ordered[int(np.floor(place))], ordered[int(np.ceil(place))]
            want = low + (place - np.floor(place)) * (high - low)
            assert got[g, label] == want or np.isnan(want) and np.isnan(got[g, label]), (g, label)


def test_positions_across_days(spark):
    rows = spark.range(3000).selectExpr("id % 2 AS run_id", "timestamp_seconds(id * 1234)::timestamp_ntz AS t", "id").where("id % 7 > 0")
    twice = rows.unionByName(rows).unionByName(rows.limit(5).withColumn("t", F.lit(None).cast("timestamp_ntz")))
    for run, own in dense_positions(twice, ["run_id"], "t").toPandas().sort_values("t").groupby("run_id"):
        assert own.position.tolist() == list(range(len(own))) and set(own.n) == {len(own)} == {rows.where(f"run_id = {run}").count()}


def test_names_end_where_the_time_ends(spark):
    rows = spark.createDataFrame([("2024.01.02.03.04.05",), ("2024.01.02.03.04.05\n",)], "name string")
    assert [r.t is None for r in rows.select(snapshot_time_from_name(F.col("name")).alias("t")).collect()] == [False, True]
    tab = spark.createDataFrame([("\t B1_CH1\r\n",)], "name string").select(norm_name(F.col("name")).alias("n")).first()
    assert tab.n == "b1_ch1"


def test_density_covers_bearings_without_readings(spark):
    rows = [(1, "a", f"b{b}_ch{b}", p, True) for p in range(4) for b in (1, 2) if (b, p) != (2, 3)]
    alarms = spark.createDataFrame(rows, "run_id long, model_version string, channel string, position int, alarm boolean").withColumn(
        "snapshot_time", F.timestamp_seconds(F.col("position") * 60).cast("timestamp_ntz"))
    got = {(r.bearing, r.snapshot_time.minute): r.density for r in alarm_density(alarms).collect()}
    assert got == {(b, p): p / 30 for b in (1, 2) for p in range(4)}


def test_constant_labels_and_long_scores(spark):
    losses = spark.createDataFrame([(0.01,), (0.011,), (None,)], "loss double")
    assert [r.anomaly for r in constant_flags(losses).collect()] == [0, 1, 0]
    scores = spark.createDataFrame([(1, "knn", 0), (1, "knn", 0), (1, "knn", None), (1, "svm", 2)], "run_id long, detector string, is_outlier int")
    assert sorted(map(str, distinct_labels(scores).collect())) == sorted(
        f"Row(run_id=1, detector='{d}', label={label})" for d, label in (("knn", 0), ("knn", None), ("svm", 2)))
    wide = spark.createDataFrame([(1, None, 0.5, None)], "run_id long, snapshot_time timestamp_ntz, knn_score double, svm_score double")
    assert [(r.model, r.score) for r in unpivot_scores(wide, ["knn", "svm"]).collect()] == [("knn", 0.5), ("svm", None)]
