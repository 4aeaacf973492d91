"""Predicted passes: parsing replies, keeping series current, and residuals.

A prediction reply is one XML document: a satellite and station, then points
every few seconds over a pass. A valid reply replaces the whole stored series
of its (spacecraft, source) key; points of two replies never mix.

Work on points stays inside the reply row wherever possible (sorting,
de-duplicating epochs, numbering), using array functions: a reply is one
record, so this needs no shuffle. Only choosing the current reply per key, and
matching measurements to predictions, move data between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.operators.joins import interval_join
from skylark.sources import config as C

POINT = T.StructType([
    T.StructField("time", T.StringType()),
    # Read as text: a value that is no number makes that value null, not the document unreadable.
    T.StructField("range", T.StringType()),
    T.StructField("rangeRate", T.StringType()),
    T.StructField("azimuth", T.StringType()),
    T.StructField("elevation", T.StringType()),
])
PREDICTION_XML = T.StructType([
    T.StructField("satellite", T.StructType([
        T.StructField("satID", T.StringType()),
        T.StructField("stationName", T.StringType()),
    ])),
    T.StructField("data", T.StructType([T.StructField("point", T.ArrayType(POINT))])),
    T.StructField("_corrupt_record", T.StringType()),
])

# Neighbouring points further apart than this are not interpolated between.
MAX_GAP_SECONDS = 30
# Width of the time buckets used to match samples to prediction segments.
SEGMENT_BUCKET_SECONDS = 60


def strip(c: Column) -> Column:
    """Trim white space of any kind (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per reply with ``valid``, trimmed ids and its points as an array.

    A reply is valid when its XML parses and it has at least one point, every
    point time being a parseable ISO 8601 time. It is ``usable`` as a series when
    its XML parses and any point has such a time. ``points`` keeps document order,
    each point with its position ``pos`` and ``epoch``.
    """
    doc = F.from_xml("data_str", PREDICTION_XML, {"rowTag": "prediction", "mode": "PERMISSIVE"})
    parsed = replies.select("seq", "received_at", doc.alias("x"))
    raw_points = F.col("x.data.point")
    points = F.transform(raw_points, lambda p, i: F.struct(
        i.alias("pos"),
        F.try_to_timestamp(p["time"]).alias("epoch"),
        p["range"].try_cast("double").alias("range"),
        p["rangeRate"].try_cast("double").alias("range_rate"),
        p["azimuth"].try_cast("double").alias("azimuth"),
        p["elevation"].try_cast("double").alias("elevation"),
        p["time"].alias("time_text"),
    ))
    parsed = parsed.select(
        "seq", "received_at",
        strip(F.col("x.satellite.satID")).alias("sat_id"),
        strip(F.col("x.satellite.stationName")).alias("station_name"),
        (F.col("x").isNotNull() & F.col("x._corrupt_record").isNull()).alias("parses"),
        points.alias("points"))
    all_times = F.forall("points", lambda p: p["epoch"].isNotNull())
    some_time = F.exists("points", lambda p: p["epoch"].isNotNull())
    parsed = parsed.withColumn("usable", F.col("parses") & F.coalesce(some_time, F.lit(False)))
    return parsed.withColumn(
        "valid",
        F.col("parses") & F.coalesce(F.size("points") > 0, F.lit(False))
        & F.coalesce(all_times, F.lit(False)))


def points_rows(parsed: DataFrame) -> DataFrame:
    """One row per point of every valid reply, in document order.

    Validity is applied inside the explode rather than as a filter, so the
    optimizer cannot push it below (and repeat) the document parsing."""
    return (parsed.select("seq", "sat_id", "station_name",
                          F.explode(F.when(F.col("valid"), F.col("points"))).alias("p"))
            .select("seq", F.col("p.pos").alias("pos"), "sat_id", "station_name",
                    F.col("p.epoch").alias("epoch"), F.col("p.range").alias("range"),
                    F.col("p.range_rate").alias("range_rate"),
                    F.col("p.azimuth").alias("azimuth"), F.col("p.elevation").alias("elevation")))


def with_series_points(df: DataFrame, points: str = "points", out: str = "points") -> DataFrame:
    """Adds ``out``: the points of each reply sorted by epoch, a repeated epoch
    keeping the later point in the document.

    The sort runs once per reply in its own projection; the de-duplicating
    filter then reads the sorted array as a column, so a reply of n points
    costs O(n log n), not a sort per element.
    """
    def order(a: Column, b: Column) -> Column:
        return (F.when(a["epoch"] < b["epoch"], -1).when(a["epoch"] > b["epoch"], 1)
                .when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))

    df = df.withColumn("_by_epoch", F.array_sort(F.col(points), order))
    n = F.size("_by_epoch")
    last_of_epoch = F.filter("_by_epoch", lambda p, i: (i == n - 1)
                             | (F.col("_by_epoch")[i + 1]["epoch"] != p["epoch"]))
    return df.withColumn(out, last_of_epoch).drop("_by_epoch")


def dedupe_epochs(parsed: DataFrame) -> DataFrame:
    """One point per (reply, epoch), the later one in the document."""
    return (with_series_points(parsed)
            .select("seq", F.explode(F.when(F.col("valid"), F.col("points"))).alias("p"))
            .select("seq", F.col("p.epoch").alias("epoch"), F.col("p.range").alias("range"),
                    F.col("p.range_rate").alias("range_rate"),
                    F.col("p.azimuth").alias("azimuth"), F.col("p.elevation").alias("elevation")))


def resolve_ids(parsed: DataFrame, config_docs: DataFrame) -> DataFrame:
    """Adds ``spacecraft`` and ``source`` from the catalogue and device maps of
    the configuration version in effect when the reply was received."""
    with_v = C.with_config_version(parsed, config_docs, "received_at", "_v")
    cat = (C.satellite_catalog_dim(config_docs)
                          .withColumnRenamed("version", "_v").withColumnRenamed("name", "sat_id"))
    dev = (C.device_dim(config_docs)
                          .withColumnRenamed("version", "_v").withColumnRenamed("name", "station_name"))
    return (with_v.join(cat, ["_v", "sat_id"], "left")
            .join(dev, ["_v", "station_name"], "left")
            .drop("_v"))


def series_versions(resolved: DataFrame, materialize=None) -> DataFrame:
    """Every usable reply that names a known key, as a series version.

    ``version`` is the reply ``seq``; ``points`` the reply's points that have a
    time, sorted by epoch with repeated epochs removed. When ``materialize`` is given, it is
    applied before invalid replies are dropped, so the validity filter reads
    the stored rows instead of being pushed down into the document parsing.
    """
    timed = resolved.withColumn("points", F.filter("points", lambda p: p["epoch"].isNotNull()))
    rows = (with_series_points(timed)
            .select("spacecraft", "source", F.col("seq").alias("version"), "received_at", "points", "usable"))
    if materialize is not None:
        rows = materialize(rows)
    return (rows.filter(F.col("usable") & F.col("spacecraft").isNotNull() & F.col("source").isNotNull())
            .drop("usable"))


def latest_series(versions: DataFrame) -> DataFrame:
    """The stored prediction table: per key, only the points of its latest
    reply (greatest ``received_at``, then ``seq``).

    The choice is a keyed ``max_by`` with a map-side partial aggregate, so only
    one candidate reply per key and task crosses the shuffle, even for a key
    that receives a large share of all replies.
    """
    best = (versions.groupBy("spacecraft", "source")
            .agg(F.max_by(F.struct("version", "points"),
                          F.struct("received_at", "version")).alias("s")))
    return (best.select("spacecraft", "source", F.col("s.version").alias("version"),
                        F.posexplode("s.points").alias("i", "p"))
            .select("spacecraft", "source", F.col("p.epoch").alias("epoch"), "version",
                    F.col("p.range").alias("range"), F.col("p.range_rate").alias("range_rate"),
                    F.col("p.azimuth").alias("azimuth"), F.col("p.elevation").alias("elevation")))


def ordered_series(versions: DataFrame) -> DataFrame:
    """The stored series numbered in time order, each point with its successor."""
    best = (versions.groupBy("spacecraft", "source")
            .agg(F.max_by("points", F.struct("received_at", "version")).alias("points")))
    return (best.select("spacecraft", "source", F.posexplode("points").alias("i", "p"),
                        F.col("points"))
            .select("spacecraft", "source", F.col("p.epoch").alias("epoch"),
                    (F.col("i") + 1).cast("int").alias("position"),
                    F.try_element_at(F.col("points"), F.col("i") + 2)["epoch"].alias("next_epoch")))


def version_intervals(versions: DataFrame) -> DataFrame:
    """When each series version is current for its key: ``[valid_from, valid_to)``.

    A version is current from its receipt until a later reply for the same key
    arrives; of two replies received at the same instant the greater ``seq``
    wins. Successors are found per (key, day) in parallel; the last reply of a
    day takes the first reply of the key's next day with replies, found over a
    per-day summary. No task ever sorts a key's whole history, however many
    replies one key receives.
    """
    day = F.floor(F.unix_seconds("received_at") / 86400)
    heads = (versions.select("spacecraft", "source", "version", "received_at")
             .withColumn("_day", day))
    in_day = Window.partitionBy("spacecraft", "source", "_day").orderBy("received_at", "version")
    heads = heads.withColumn("_next", F.lead("received_at").over(in_day))
    firsts = (heads.groupBy("spacecraft", "source", "_day")
              .agg(F.min("received_at").alias("_first")))
    by_day = Window.partitionBy("spacecraft", "source").orderBy("_day")
    following = (firsts.withColumn("_next_day_first", F.lead("_first").over(by_day))
                 .select("spacecraft", "source", "_day", "_next_day_first"))
    return (heads.join(following, ["spacecraft", "source", "_day"], "left")
            .select("spacecraft", "source", "version",
                    F.col("received_at").alias("valid_from"),
                    F.coalesce("_next", "_next_day_first").alias("valid_to"))
            .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def attach_series(frames: DataFrame, versions: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """Adds ``series_version``: the series current for the frame's key when it arrived.

    ``frames`` needs ``spacecraft``, ``source`` and ``ts_col`` columns.
    """
    iv = version_intervals(versions).withColumnRenamed("version", "series_version")
    return interval_join(frames, iv, ["spacecraft", "source"], ts_col,
                         "valid_from", "valid_to").drop("valid_from", "valid_to")


def segments(versions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS,
             method: str = "linear") -> DataFrame:
    """One row per point of every series version with its successor, the range
    of times it can predict, and the time buckets that range touches.

    A point always predicts its own epoch. With ``linear`` it also predicts the
    open interval up to its successor when the two are at most ``max_gap``
    apart; with ``previous`` it predicts, with its own values, the times
    before its successor that are at most ``max_gap`` after it. Each range
    spans at most a few buckets, so a sample meets only a handful of rows.
    """
    if method not in ("linear", "previous"):
        raise ValueError(f"method must be 'linear' or 'previous', got {method!r}")
    step = SEGMENT_BUCKET_SECONDS * 1_000_000
    gap = max_gap_seconds * 1_000_000
    seg = (versions.select("version", F.col("points"),
                           F.posexplode("points").alias("i", "p"))
           .select("version", "p",
                   F.try_element_at(F.col("points"), F.col("i") + 2).alias("q")))
    t0 = F.unix_micros(F.col("p.epoch"))
    t1 = F.unix_micros(F.col("q.epoch"))
    if method == "linear":
        reach = F.coalesce((t1 - t0) <= gap, F.lit(False))
        last = F.when(reach, t1 - 1).otherwise(t0)
    else:
        reach = F.lit(True)
        last = F.least(F.coalesce(t1 - 1, t0 + gap), t0 + gap)
    seg = seg.select(
        F.col("version").alias("series_version"), F.col("p.epoch").alias("t0"),
        F.col("q.epoch").alias("t1"), F.col("p").alias("p"), F.col("q").alias("q"),
        reach.alias("interpolate"), F.timestamp_micros(last).alias("t_last"),
        t0.alias("_s"), last.alias("_e"))
    return (seg.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_s") / step),
                                                           F.floor(F.col("_e") / step))))
            .drop("_s", "_e"))


def predict_at(samples: DataFrame, versions: DataFrame, ts_col: str = "sample_time",
               method: str = "linear", max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Adds predicted ``pred_range``, ``pred_range_rate``, ``pred_azimuth``,
    ``pred_elevation`` at ``ts_col`` from the sample's ``series_version``.

    An exact epoch always matches. ``linear`` interpolates between neighbouring
    points at most ``max_gap_seconds`` apart, azimuth along the shorter arc;
    ``previous`` takes the last point at most ``max_gap_seconds`` old. No
    extrapolation; no match gives nulls. Implemented as an equi-join on
    (version, time bucket) plus a range predicate.
    """
    step = SEGMENT_BUCKET_SECONDS * 1_000_000
    seg = segments(versions, max_gap_seconds, method)
    s = samples.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts_col)) / step))
    t = F.col(ts_col)
    cond = ((s["series_version"] == seg["series_version"]) & (s["_bucket"] == seg["_bucket"])
            & ((t == seg["t0"]) | (seg["interpolate"] & (t > seg["t0"]) & (t <= seg["t_last"]))))
    joined = s.join(seg, cond, "left")
    exact = t == F.col("t0")
    if method == "previous":
        return (joined.select(s["*"], F.col("p.range").alias("pred_range"),
                              F.col("p.range_rate").alias("pred_range_rate"),
                              F.col("p.azimuth").alias("pred_azimuth"),
                              F.col("p.elevation").alias("pred_elevation"))
                .drop("_bucket"))
    frac = ((F.unix_micros(t) - F.unix_micros(F.col("t0")))
            / (F.unix_micros(F.col("t1")) - F.unix_micros(F.col("t0"))))

    def lin(field: str) -> Column:
        p, q = F.col("p")[field], F.col("q")[field]
        return F.when(exact, p).otherwise(p + (q - p) * frac)

    az_p, az_q = F.col("p.azimuth"), F.col("q.azimuth")
    arc = F.pmod(az_q - az_p + 180.0, F.lit(360.0)) - 180.0
    az = F.when(exact, az_p).otherwise(az_p + arc * frac)
    return (joined.select(s["*"], lin("range").alias("pred_range"),
                          lin("range_rate").alias("pred_range_rate"),
                          az.alias("pred_azimuth"), lin("elevation").alias("pred_elevation"))
            .drop("_bucket"))


def wrap_degrees(x: Column) -> Column:
    """An angle difference in [-180, 180)."""
    return F.pmod(x + 180.0, F.lit(360.0)) - 180.0
