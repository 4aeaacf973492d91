"""Scheduled passes: when a station is to track a spacecraft, what came of it, and what is in the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.operators.joins import covering, overlaps


def notice_time(text: Column) -> Column:
    """A notice's time, ``yyyy-MM-dd HH:mm:ss`` in UTC; null if it is no such time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def scheduled_passes(requests: DataFrame) -> DataFrame:
    """Prediction requests with ``start_time`` and ``end_time`` as times."""
    return requests.select("seq", "received_at", "spatial_encoding", "device_name",
                           notice_time(F.col("begin_time")).alias("start_time"), notice_time(F.col("end_time")).alias("end_time"))


def conflicts(passes: DataFrame) -> DataFrame:
    """Pairs of passes that have two stations track one spacecraft at the same time, each pair once.

    Passes without a spacecraft, station or time, or that do not end after
    they start, stay out.
    """
    known = passes.select("seq", "spatial_encoding", "device_name", "start_time", "end_time").dropna()
    pairs = overlaps(known, ["spatial_encoding"], "seq", "start_time", "end_time")
    a, b = F.col("a"), F.col("b")
    return pairs.where(a["device_name"] != b["device_name"]).select(
        F.least(a["seq"], b["seq"]).alias("seq_a"), F.greatest(a["seq"], b["seq"]).alias("seq_b"),
        F.greatest(a["start_time"], b["start_time"]).alias("overlap_start"), F.least(a["end_time"], b["end_time"]).alias("overlap_end"))


def report(passes: DataFrame, frames: DataFrame, versions: DataFrame) -> DataFrame:
    """What became of each pass: ``predicted``, ``frames`` and ``errors``.

    ``passes``: seq, spacecraft, source, start_time, end_time; nulls stay and
    match nothing. ``frames``: spacecraft, source, time, error, one row per
    frame; a frame counts in each pass that holds it. ``versions``: prediction
    series; one that was received by the end of a pass and has a point within
    it predicts the pass.
    """
    keys = ["spacecraft", "source"]
    # Passes that end before they start hold nothing.
    spans = passes.dropna().where("start_time <= end_time")
    counts = (covering(frames, spans, keys, "time", "start_time", "end_time").groupBy("seq")
              .agg(F.count(F.lit(1)).alias("frames"), F.count_if("error").alias("errors")))
    points = versions.select(*keys, F.col("received_at").alias("known_at"), F.explode("points.epoch").alias("epoch"))
    predicted = (covering(points, spans, keys, "epoch", "start_time", "end_time").where("known_at <= end_time")
                 .select("seq", F.lit(True).alias("predicted")).distinct())
    none = lambda c, default: F.coalesce(c, F.lit(default)).alias(c)
    return passes.join(counts, "seq", "left").join(predicted, "seq", "left").select(
        "seq", *keys, "start_time", "end_time", none("predicted", False), none("frames", 0), none("errors", 0))


def fit_line(samples: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Per key the line that fits ``y`` over ``x`` best: ``samples``, ``offset``, ``slope`` and ``rms``.

    All sums are taken around means that combine across tasks, so large
    offsets cost no precision. Where all ``x`` are equal there is no such line.
    """
    n, slope = F.count(F.lit(1)), F.regr_slope(y, x)
    fits = F.min(x) < F.max(x)
    # What the line leaves of the spread of y; rounding may take it below zero.
    left = F.greatest(F.regr_syy(y, x) - slope * F.regr_sxy(y, x), F.lit(0.0))
    return samples.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys).agg(
        n.alias("samples"), F.when(fits, F.regr_intercept(y, x)).alias("offset"), F.when(fits, slope).alias("slope"),
        F.when(fits, F.sqrt(left / n)).alias("rms"))
