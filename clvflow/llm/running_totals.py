"""Running totals over groups of any size, computed range by range.

A window over a whole group would put the group into one task. Here each group
is cut into ranges; totals run within the ranges in parallel and are shifted by
the sums of the ranges before, of which there is one small row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES = 1024


def random_range(key: str, ranges: int = RANGES) -> Column:
    """Range number of an evenly distributed 64-bit ``key``, ascending with the key."""
    return F.shiftright(F.col(key), 64 - (ranges.bit_length() - 1)).cast("int")


def add_running_total(df: DataFrame, group: list[str], part: str, order: list[str], value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the rows of the same group that come before.

    ``part`` holds the row's range: rows of a lower range come first, and
    ``order`` decides within a range. ``group`` and ``part`` must be filled.
    """
    keys = [*group, part]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(offsets, keys).withColumn(out, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside")
