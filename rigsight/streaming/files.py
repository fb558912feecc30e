"""File stream sources for tables stored either as a folder or as one Parquet file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of a micro-batch without a limit on its files: many small files make one, and a large backlog several.
BATCH_BYTES = 1024**3


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``.

    A file stream source watches a folder.  A folder table is streamed as it
    is; a table kept as a single file is streamed from its folder, filtered to
    that file's name, so new files with other names there are not mixed in.
    Unless a number of files is given, a micro-batch takes files up to ``BATCH_BYTES``.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
