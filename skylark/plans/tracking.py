"""Batch jobs over archived tracking frames.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. Projections and filters come before
the ``seq`` de-duplication so the shuffle carries only what the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import tracking as TR
from skylark.sources.tables import one_per_seq, read_table


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tracking_frames")


def _distinct(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = _frames(spark, base_dir)
    if cols:
        df = df.select(*cols)
    return one_per_seq(df)


def payload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split frames by payload type: ``reject_reason`` is ``payload_type`` for
    anything but raw data."""
    return TR.payload_check(_distinct(spark, base_dir, "seq", "payload_type")).select("seq", "reject_reason")


def decode_range(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(TR.decode_range(frames))


def decode_range_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(TR.decode_range_rate(frames))


def decode_angle(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(TR.decode_angle(frames))


def sample_time(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).filter(TR.decodable())
    return one_per_seq(TR.with_sample_time(frames).select("seq", "sample_time"))


def decode_status_bits(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(TR.status_bits(frames))


def dispatch_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant chosen for each record: ``range``, ``range_rate``, ``angle`` or ``raw``."""
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(frames.select("seq", TR.variant().alias("variant")))


def error_events(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return one_per_seq(TR.error_events(frames))


def error_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head", "payload_type", "payload")
    return TR.error_statistics(TR.error_events(frames))


def frame_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head")
    return one_per_seq(frames.select("seq", TR.record_key().alias("record_key")))


def route_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = _frames(spark, base_dir).select("seq", "head")
    return one_per_seq(frames.select("seq", TR.out_topic().alias("out_topic")))


def producer_repeat_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames the producer sent more than once: the same header and payload
    under different records. Grouping compares nulls as equal.

    Both aggregations combine map-side first, so a frame repeated very many
    times never gathers its copies in one task.
    """
    frames = one_per_seq(_frames(spark, base_dir).select("seq", "head", "payload"))
    groups = (frames.groupBy("head", "payload")
              .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")))
    return groups.filter(F.col("copies") > 1).select("first_seq", "copies")


def station_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of bad tracking frames per station and UTC day of frame time:
    ``frames``, ``errors`` (wrong payload type or too short for a known type)
    and ``error_rate``. Both counts combine map-side before the shuffle."""
    frames = one_per_seq(_frames(spark, base_dir).select("seq", "head", "payload_type", "payload"))
    t = F.col("head.time")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
    rows = frames.filter(t.isNotNull()).select(
        day.alias("day"), F.col("head.source").alias("source"),
        TR.reject_reason().isNotNull().cast("int").alias("bad"))
    return (rows.groupBy("day", "source")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("bad").cast("bigint").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("frames")))
