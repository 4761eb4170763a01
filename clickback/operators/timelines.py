"""Running values along the timeline of each key, computed in stretches of time.

A window over all rows of a key would put a busy account into one task. Here a
window covers one stretch (an hour) of a key, and a second one runs over a
single summary row per stretch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _running(rows: DataFrame, keys: list[str], order: list[str], value: Column, fold: Callable[[Column], Column]) -> DataFrame:
    """Add `_within`, `value` folded from the start of the row's stretch up to the row, and `_before`, over all earlier stretches.

    The first column of `order` is a time; rows with a null time or key are left out.
    """
    rows = rows.withColumn("_stretch", F.floor(F.unix_micros(order[0]) / HOUR_MICROS)).withColumn("_value", value)
    stretch = [*keys, "_stretch"]
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = rows.groupBy(*stretch).agg(fold(F.col("_value")).alias("_all")).select(*stretch, fold(F.col("_all")).over(earlier).alias("_before"))
    return rows.withColumn("_within", fold(F.col("_value")).over(so_far)).join(before, stretch).drop("_stretch", "_value")


def running_sum(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over the rows of a key up to the current one in the given order."""
    found = _running(rows, keys, order, value, F.sum)
    return found.withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_within")).drop("_before", "_within")


def running_max(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add `name`, the greatest `value` over the rows of a key up to the current one; nulls don't count."""
    found = _running(rows, keys, order, value, F.max)
    return found.withColumn(name, F.greatest("_before", "_within")).drop("_before", "_within")
