"""Row frames over very long ordered series, without one task per series.

A window partitioned only by run puts the whole run in one task.  Instead the
positions are cut into fixed blocks; each row is also copied into the
neighbouring blocks whose frames reach it (the halo), the window is evaluated
per (run, block), and only each row's home block is kept.  Work and memory per
task are then bounded by the block size plus the frame length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


def with_halo_blocks(
    df: DataFrame,
    pos_col: str,
    before: int,
    after: int,
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """Copy each row into every block whose frames [p - before, p + after] it falls in.

    Adds ``_blk`` (the block the copy serves) and ``_home`` (the row's own block).
    """
    if before < 0 or after < 0:
        raise ValueError("frame extents must be non-negative")
    block = max(block, before, after, 1)
    p = F.col(pos_col).cast("long")
    first = F.greatest(F.floor((p - F.lit(after)) / F.lit(block)), F.lit(0)).cast("long")
    last = F.floor((p + F.lit(before)) / F.lit(block)).cast("long")
    return df.withColumn("_home", F.floor(p / F.lit(block)).cast("long")).withColumn(
        "_blk", F.explode(F.sequence(first, last))
    )


def block_window(group_cols: Sequence[str], pos_col: str) -> WindowSpec:
    return Window.partitionBy(*group_cols, "_blk").orderBy(pos_col)


def home_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("_blk") == F.col("_home")).drop("_blk", "_home")
