"""Deal out large groups so that every pair of rows still meets in some task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, size: str, block: int, by: str) -> DataFrame:
    """Send each row to every pair of blocks of its group that includes its own block.

    ``size`` names the column with the number of rows in the row's group; it is dropped.  Rows fall
    in blocks of about ``block`` rows by a hash of ``by``.  The new columns low and high name the
    pair; grouped by them besides the group's key, a task holds two blocks at most.
    """
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    return (
        rows.withColumn("_own", F.pmod(F.xxhash64(by), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
        # a block on its own is part of every pair, so it is needed only where it is the whole group
        .where((F.col("low") < F.col("high")) | (blocks == 1)).drop("_own", "_other", size)
    )
