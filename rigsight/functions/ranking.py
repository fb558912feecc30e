"""Exact order statistics without putting a whole group in one task.

``rank_within`` numbers the rows of each group in sort order.  A range shuffle
splits even a very large group across many partitions and is stored; each partition's rows
are numbered locally and shifted by the row counts of the earlier partitions
of the same group.  Those counts form a table of at most (partitions + groups)
rows, so the only extra work is one small aggregate and one join.

``dense_positions`` and ``exact_percentiles`` need no such order of all rows: they count
per day or per range of values, and look closely only where it matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.session import stored

#: Ranges of values that a doubling is cut into when values are counted.
RANGES = 4096
MAX_DOUBLE = 1.7976931348623157e308


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``rank_col`` numbering each group's rows in ``order_cols`` order.

    Rows that tie on every order column get distinct consecutive ranks in an
    unspecified order, like ``row_number``.  With ``size_col`` the group's row
    count is added too.
    """
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    ordered = (
        df.repartitionByRange(_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_row", F.monotonically_increasing_id())
    )
    # the counts and the rows must see one and the same split, so it is written once
    ordered = stored(ordered, "ranked-rows")
    per_part = ordered.groupBy("_rk_part", *group_cols).agg(
        F.min("_rk_row").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_count")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_rk_part")
    offsets = per_part.withColumn(
        "_rk_offset", F.sum("_rk_count").over(earlier) - F.col("_rk_count")
    )
    if size_col:
        offsets = offsets.withColumn(
            size_col, F.sum("_rk_count").over(Window.partitionBy(*group_cols))
        )
    keep = ["_rk_part", *group_cols, "_rk_first", "_rk_offset"] + ([size_col] if size_col else [])
    joined = ordered.join(offsets.select(*keep), ["_rk_part", *group_cols], "inner")
    return joined.withColumn(
        rank_col, F.col("_rk_offset") + F.col("_rk_row") - F.col("_rk_first")
    ).drop("_rk_part", "_rk_row", "_rk_first", "_rk_offset")


def _value_range(value: Column) -> Column:
    """Number of the narrow range that a value falls in; ranges are in the order of their values.

    A doubling has ``RANGES`` of them, on either side of zero. NaN comes last, as in sorting.
    """
    size = F.floor((F.log2(F.least(F.abs(value), F.lit(MAX_DOUBLE))) + 1080) * RANGES) + 1
    return F.when(F.isnan(value), F.lit(1 << 62)).when(value == 0, F.lit(0)).when(value > 0, size).otherwise(-size)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[tuple[object, float]],
    label_col: str = "p",
    label_type: str = "int",
    out_col: str = "value",
) -> DataFrame:
    """Linear-interpolation percentiles of ``value_col`` per group.

    ``probs`` holds (label, fraction) pairs.  With the group's non-null values
    sorted as x_0 <= ... <= x_(n-1) and r = fraction * (n - 1):
    value = x_floor(r) + (r - floor(r)) * (x_ceil(r) - x_floor(r)).
    Groups without a non-null value give no rows.

    Nothing is sorted as a whole.  Values are counted per narrow range, and only the ranges
    that hold a wanted rank are looked at again, as distinct values with their counts.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, "_range"]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_pv")).where(F.col("_pv").isNotNull()).withColumn(
        "_range", _value_range(F.col("_pv")))
    in_group = Window.partitionBy(*group_cols)
    ranges = values.groupBy(*keys).agg(F.count("*").alias("_in_range")).withColumns({
        "_pn": F.sum("_in_range").over(in_group),
        "_before": F.sum("_in_range").over(in_group.orderBy("_range")) - F.col("_in_range")})

    def place(fraction: float) -> Column:
        return F.lit(float(fraction)) * (F.col("_pn") - 1).cast("double")

    def between(rank: Column, first: Column, count: Column) -> Column:
        return (rank >= first) & (rank < first + count)

    wanted = F.array_distinct(F.array(*[end(place(fraction)).cast("long") for _, fraction in probs for end in (F.floor, F.ceil)]))
    chosen = ranges.withColumn("_ranks", F.filter(wanted, lambda rank: between(rank, F.col("_before"), F.col("_in_range")))).where(
        F.size("_ranks") > 0).drop("_in_range")
    counted = values.join(chosen, keys).groupBy(*keys, "_pv").agg(
        F.count("*").alias("_equal"), *[F.first(name).alias(name) for name in ("_pn", "_before", "_ranks")])
    first = F.col("_before") + F.sum("_equal").over(Window.partitionBy(*keys).orderBy("_pv")) - F.col("_equal")
    found = counted.withColumn("_first", first).select(
        *group_cols, "_pn", "_pv", F.explode(F.filter("_ranks", lambda rank: between(rank, F.col("_first"), F.col("_equal")))).alias("_rank")
    ).groupBy(*group_cols, "_pn").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_pv"))).alias("_at"))  # two for each percentile

    def percentile(label: object, fraction: float) -> Column:
        low, high = (F.element_at("_at", end(place(fraction)).cast("long")) for end in (F.floor, F.ceil))
        return F.struct(F.lit(label).cast(label_type).alias(label_col),
                        (low + (place(fraction) - F.floor(place(fraction))) * (high - low)).alias(out_col))

    return found.select(*group_cols, F.inline(F.array(*[percentile(label, fraction) for label, fraction in probs])))


def dense_positions(
    df: DataFrame, group_cols: Sequence[str], time_col: str, pos_col: str = "position",
    size_col: str = "n",
) -> DataFrame:
    """Number each group's distinct ``time_col`` values from 0 in time order.

    Returns one row per group and distinct time with the position (int) and
    the group's number of distinct times.  Times are numbered within their day and moved on by the
    number of times on earlier days, so no task has to see more of a group than a day.
    """
    days = [*group_cols, "_day"]
    times = df.select(*group_cols, time_col).where(F.col(time_col).isNotNull()).distinct().withColumn("_day", F.to_date(time_col))
    in_group = Window.partitionBy(*group_cols)
    per_day = times.groupBy(*days).agg(F.count("*").alias("_on_day")).select(
        *days, F.sum("_on_day").over(in_group).alias(size_col),
        (F.sum("_on_day").over(in_group.orderBy("_day")) - F.col("_on_day")).alias("_before"))
    numbered = times.withColumn("_in_day", F.row_number().over(Window.partitionBy(*days).orderBy(time_col)))
    return numbered.join(per_day, days).select(
        *group_cols, time_col, (F.col("_before") + F.col("_in_day") - 1).cast("int").alias(pos_col), size_col)
