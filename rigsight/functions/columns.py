"""Column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Channel names by column position for the two rig layouts: eight channels
# (two per bearing) or four channels (one per bearing).
CHANNELS_8 = ["b1_ch1", "b1_ch2", "b2_ch3", "b2_ch4", "b3_ch5", "b3_ch6", "b4_ch7", "b4_ch8"]
CHANNELS_4 = ["b1_ch1", "b2_ch2", "b3_ch3", "b4_ch4"]

# The first channel of each bearing, used for spectral features.
PRIMARY_CHANNELS = {8: ["b1_ch1", "b2_ch3", "b3_ch5", "b4_ch7"], 4: CHANNELS_4}

DETECTORS = ["cluster", "histogram", "iforest", "knn", "mcd", "svm"]


def channel_names(n_channels: int) -> list[str]:
    if n_channels == 8:
        return CHANNELS_8
    if n_channels == 4:
        return CHANNELS_4
    raise ValueError(f"unsupported channel count {n_channels}")


def layout_table(spark: SparkSession) -> DataFrame:
    """(n_channels, channel, slot, bearing, primary) for both layouts; twelve rows."""
    rows = []
    for n in (8, 4):
        for slot, name in enumerate(channel_names(n)):
            rows.append((n, name, slot, int(name[1]), name in PRIMARY_CHANNELS[n]))
    return spark.createDataFrame(
        rows, "n_channels int, channel string, slot int, bearing int, primary boolean"
    )


def norm_name(c: Column) -> Column:
    """Trim surrounding white space and lower-case: ' B1_CH1\\t' and 'b1_ch1' are one channel."""
    return F.lower(F.btrim(c, F.lit(" \t\n\v\f\r")))


def bearing_of(channel: Column) -> Column:
    """The 1-based bearing number: the digits after the leading 'b'."""
    return F.regexp_extract(channel, r"^b(\d+)", 1).cast("int")


def clean_value(c: Column) -> Column:
    """Null for missing, NaN and negative readings (-1 is a sensor error code)."""
    return F.when(c.isNull() | F.isnan(c) | (c < 0), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: Column, digits: int = 4) -> Column:
    """Round to ``digits`` places, ties to even, on the scaled double: rint(x*10^d)/10^d."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def floor_fraction(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in double arithmetic, as a long."""
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("long")
