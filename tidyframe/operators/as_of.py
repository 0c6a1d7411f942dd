"""What was last known of a key at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(points: DataFrame, events: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Each different ``(key, at)`` of ``points`` with the ``value`` of the key's last event until then.

    An event at the very time counts; of events at one time, that of the greatest value does.
    Points before the key's first event, and those without a key or time, are left out. Both
    sides are sorted together once. Equal points collapse before they are shuffled, so a key
    with very many rows costs no more than its different times.
    """
    asked = points.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()
    told = events.select(key, at, value).where(F.col(key).isNotNull() & F.col(at).isNotNull() & F.col(value).isNotNull()).distinct()
    both = told.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    until_then = Window.partitionBy(key).orderBy(at, "asked", value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn(value, F.last(value, ignorenulls=True).over(until_then))
    return known.where(F.col("asked") & F.col(value).isNotNull()).drop("asked")
