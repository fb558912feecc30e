"""Session-level helpers: where jobs may write, and scratch folders for one run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session may
    fall back to a private temporary folder; on a cluster an unset setting is an
    error, because a machine-local folder would not survive losing an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="rigsight-")
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/rigsight/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """Write ``df`` once under the work root and read it back.

    Used where a job reads the same intermediate result many times: the
    lineage above it runs once, and a lost executor re-reads the files
    instead of recomputing from the raw tables.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the rigsight package importable in executor Python workers.

    Jobs with pandas UDFs send functions that live in this package; the
    package is zipped once per Spark context and added with ``addPyFile``,
    as ``spark-submit --py-files`` would do.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="rigsight-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
