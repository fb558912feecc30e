from rigsight.sources.file_quality import FILE_QUALITY_SQL, file_quality_report, file_quality_report_job
from tests.compare import assert_same


def test_report_equals_its_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same(file_quality_report_job(spark, folder), folder, FILE_QUALITY_SQL, ["run_id"]) > 0


def test_each_fault_counts_once(spark):
    runs = spark.createDataFrame([(1, 4, 2, 600), (2, 4, 2, 0), (3, 4, 2, None)], "run_id long, n_channels int, samples_per_snapshot int, interval_s int")
    good, flat = "1\t2\t3\t4\n1\t3\t3\t5\n", "1\t1\t1\t1\r\n1\t1\t1\t1"
    # made-up files: (run, name, minute of arrival, content)
    rows = [
        (1, "2024.01.01.23.50.00", 2, good), (1, "2024.01.02.00.00.00", 1, flat), (1, "2024.01.02.00.30.00", 1, good), (1, "2024.01.02.00.45.00", 1, good),
        (1, "2024.01.01.23.50.00", 3, good), (1, "2024.01.01.23.50.00", 2, "x"), (1, "notes.txt", 1, good), (1, "2024.13.01.00.00.00", 1, good), (1, None, 1, good), (1, None, 1, good),
        (1, "2024.01.02.01.00.00", 1, good + good), (1, "2024.01.02.01.10.00", 1, None), (1, "2024.01.02.01.20.00", 1, "1\t2\t3\n1\t2\t3\t4"),
        (1, "2024.01.02.01.30.00", 1, good.replace("5", "NaN")), (2, "2024.01.02.00.00.00", 1, good), (9, "2024.01.02.00.00.00", 1, good),
    ]
    files = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "file_id long, run_id long, file_name string, minute long, content string")
    files = files.selectExpr("file_id", "run_id", "file_name", "timestamp_seconds(60 * minute) AS received_at", "content")
    got = {row[0]: tuple(row)[1:] for row in file_quality_report(files, runs).collect()}
    # constant: 1 and 3 in each good file, all four in the flat one; missing: two of 30 minutes, one of 15
    assert got == {1: (2, 4, 2, 2, 4, 10, 3), 2: (0, 0, 0, 0, 1, 2, None), 3: (0, 0, 0, 0, 0, 0, None)}
    assert file_quality_report(files.limit(0), runs).count() == 3
