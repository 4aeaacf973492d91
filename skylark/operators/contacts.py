"""Contacts: runs of frames from one station and spacecraft without a long pause.

Frames are first summed up by short stretches of time, which Spark does before
it moves any data. So a station that sends most of all frames costs no more
rows than one that sends a few a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400 * 10**6
SPAN = ("start_time", "end_time", "frames")


def short_spans(frames: DataFrame, keys: list[str], time: str, gap_seconds: float) -> DataFrame:
    """(keys…, day, start_time, end_time, frames): frames close enough to belong together, never across midnight UTC.

    A span is at most as long as the pause that ends a contact, so all its
    frames are of one contact. Frames without a time or a key are left out.
    """
    at = F.unix_micros(time)
    cell = F.floor(F.pmod(at, F.lit(DAY)) / int(gap_seconds * 10**6))
    return (frames.dropna(subset=[*keys, time]).groupBy(*keys, F.floor(at / DAY).cast("int").alias("day"), cell.alias("cell"))
            .agg(F.min(time).alias("start_time"), F.max(time).alias("end_time"), F.count(F.lit(1)).alias("frames")).drop("cell"))


def joined(spans: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """``spans`` of one key joined wherever the pause between them is ``gap_seconds`` or less; they may overlap."""
    order = Window.partitionBy(*keys).orderBy(*SPAN)
    pause = F.unix_micros("start_time") - F.unix_micros(F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return (spans.withColumn("_new", F.coalesce(pause > int(gap_seconds * 10**6), F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                                        F.sum("frames").alias("frames")).drop("_run"))
