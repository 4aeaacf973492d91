"""Structured Streaming jobs.

Every job reads its broker table as a file stream (a new file in the source
folder is a new slice of the topic), takes every record once however late or
often it arrives, and writes through ``foreachBatch`` into idempotent sinks
(see :mod:`skylark.streaming.sinks`). Configuration tables
are read again inside every micro-batch, so a new snapshot applies to later
records and never revises output already written.

Each ``run_*`` function starts its query with the checkpoint under
``out_dir/_checkpoints``, processes what is available and returns; calling it
again with the same ``out_dir`` resumes from the checkpoint. ``read_*``
functions read what a job published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylark.operators import gateway as G
from skylark.operators import predictions as P
from skylark.operators import telemetry as TM
from skylark.operators import tracking as TR
from skylark.sources import config as C
from skylark.sources import envelope as E
from skylark.sources.tables import read_table, stream_table
from skylark.streaming import sinks as S


def _checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir}/_checkpoints/{name}"


def start_query(stream: DataFrame, handler: Callable[[DataFrame, int], None], out_dir: str, name: str,
                once: list[str] | None = None, **trigger) -> StreamingQuery:
    """Start processing through ``handler``; ``trigger`` says when, as in ``DataStreamWriter.trigger``.

    ``once``: the columns that identify a record; the handler then gets only
    records that no earlier batch had.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not once:
            return handler(batch, batch_id)
        fresh = S.first_copies(batch, f"{out_dir}/_taken/{name}", batch_id, once)
        try:
            handler(fresh.drop("_day"), batch_id)
        finally:
            fresh.unpersist()

    return (stream.writeStream.queryName(f"{name}_{abs(hash(out_dir)) % 10**8}")
            .foreachBatch(handle)
            .option("checkpointLocation", _checkpoint(out_dir, name))
            .trigger(**trigger)
            .start())


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], out_dir: str,
                  name: str, once: list[str] | None = None) -> None:
    """Process everything available now through ``handler`` and stop."""
    start_query(stream, handler, out_dir, name, once, availableNow=True).awaitTermination()


def config_of_batch(spark: SparkSession, config_dir: str, out_dir: str, name: str, batch_id: int) -> DataFrame:
    """The configuration replies known when this batch first ran.

    The newest version is logged before any output is written, so a replay
    after a new snapshot decides as the first attempt did.
    """
    config, path = read_table(spark, config_dir, "config_docs"), f"{out_dir}/_config/{name}"
    logged = None
    if S.exists(spark, path):
        logged = spark.read.parquet(path).where(F.col(S.BATCH_COL) == batch_id).agg(F.max("newest")).first()[0]
    if logged is None:
        newest = config.agg(F.max("version").alias("newest"))
        S.write_batch(newest, path, batch_id)
        logged = newest.first()[0]
    return config.where(F.col("version") <= F.lit(logged))


def _persisted(batch: DataFrame) -> DataFrame:
    return batch.persist()


# ------------------------------------------------------------ predictions

def run_prediction_table(spark: SparkSession, source_dir: str, out_dir: str,
                         config_dir: str | None = None, max_files_per_trigger: int | None = None,
                         landing: bool = False, run: Callable = run_available) -> StreamingQuery | None:
    """Maintain the prediction table: every valid, resolvable reply is stored
    as a new version of its key's series; invalid replies go to quarantine
    and never touch stored series.

    ``run`` processes the stream, by default what is there now; this goes for
    all jobs that take it."""
    config_dir = config_dir or source_dir

    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, config_dir, out_dir, "prediction_table", batch_id)
        parsed = _persisted(P.parse_replies(batch))
        resolved = P.resolve_ids(parsed, config)
        versions = P.series_versions(resolved).withColumn("day", _day(F.col("received_at")))
        S.write_batch(versions, f"{out_dir}/prediction_versions", batch_id, ["day"])
        _write_day_starts(spark, out_dir, batch_id)
        invalid = parsed.filter(~F.col("usable")).select(
            "seq", "received_at", F.lit("invalid_reply").alias("reason"))
        S.write_batch(invalid, f"{out_dir}/quarantine/prediction_replies", batch_id)
        parsed.unpersist()

    stream = stream_table(spark, source_dir, "prediction_replies", max_files_per_trigger, landing)
    return run(stream, handle, out_dir, "prediction_table", once=["seq"])


_VERSIONS_SCHEMA = T.StructType([
    T.StructField("spacecraft", T.LongType()), T.StructField("source", T.LongType()),
    T.StructField("version", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("points", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()), T.StructField("epoch", T.TimestampType()),
        T.StructField("range", T.DoubleType()), T.StructField("range_rate", T.DoubleType()),
        T.StructField("azimuth", T.DoubleType()), T.StructField("elevation", T.DoubleType()),
        T.StructField("time_text", T.StringType())]))),
    T.StructField("day", T.IntegerType()),
])
_HEAD = ["spacecraft", "source", "version", "received_at", "day"]


def _day(ts: Column) -> Column:
    """The UTC day as a number."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def _write_day_starts(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Keep, for every day with replies, which version of each key was current when the day began.

    Frames of some day then need no replies of earlier days. A day that is new
    takes up from the last one known; a late reply is added to the days after
    it, and readers take the latest version per key.
    """
    heads = _version_log(spark, out_dir).where(F.col(S.BATCH_COL) <= batch_id)
    new = heads.where(F.col(S.BATCH_COL) == batch_id).select(*_HEAD)
    path = f"{out_dir}/prediction_starts"
    starts = spark.read.parquet(path).where(F.col(S.BATCH_COL).between(0, batch_id - 1)) if S.exists(spark, path) else None
    known = sorted(r["start_day"] for r in starts.select("start_day").distinct().collect()) if starts else []
    days = sorted(r["day"] for r in new.select("day").distinct().collect())
    last = known[-1] if known else None
    fresh = [d for d in days if last is None or d > last]

    def on_days(rows: DataFrame, among: list[int], holds: Callable[[Column], Column]) -> DataFrame:
        return rows.withColumn("start_day", F.explode(F.filter(F.array(*map(F.lit, among)).cast("array<int>"), holds)))

    since = heads.select(*_HEAD) if last is None else heads.where(F.col("day") >= last).select(*_HEAD).unionByName(
        starts.where(F.col("start_day") == last).select(*_HEAD)).unionByName(new)
    current = P.version_intervals(since.distinct()).withColumn("day", _day(F.col("valid_from")))
    rows = on_days(current, fresh, lambda d: (F.col("day") < d) & (F.col("valid_to").isNull() | (_day(F.col("valid_to")) >= d)))
    rows = rows.withColumnRenamed("valid_from", "received_at").select(*_HEAD, "start_day")
    late = on_days(new, known, lambda d: F.col("day") < d).select(*_HEAD, "start_day")
    S.write_batch(rows.unionByName(late), path, batch_id, ["start_day"])


def versions_between(spark: SparkSession, out_dir: str, start, end) -> DataFrame:
    """The series versions that can be current for records received in ``[start, end]``.

    Reads what was current when the first day began and the replies since, so
    the cost doesn't grow with the history before.
    """
    log = _version_log(spark, out_dir).drop(S.BATCH_COL)
    if not S.exists(spark, f"{out_dir}/prediction_starts"):
        return log.drop("day")
    first, last = (_day(F.lit(t)) for t in (start, end))
    starts = spark.read.parquet(f"{out_dir}/prediction_starts").where("start_day >= 0")
    base = starts.where(F.col("start_day") <= first).agg(F.max("start_day")).first()[0]
    heads = log.where(F.col("day") <= last).select(*_HEAD)
    if base is not None:
        current = starts.where(F.col("start_day") == base).groupBy("spacecraft", "source").agg(
            F.max_by(F.struct("version", "received_at", "day"), F.struct("received_at", "version")).alias("v"))
        heads = heads.where(F.col("day") >= base).unionByName(current.select("spacecraft", "source", "v.*"))
    needed = P.version_intervals(heads).where((F.col("valid_from") <= F.lit(end)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(start))))
    needed = needed.select("version", _day(F.col("valid_from")).alias("day"))
    days = [r["day"] for r in needed.select("day").distinct().collect()]
    return log.where(F.col("day").isin(days)).join(needed.select("version"), "version", "left_semi").drop("day")


def _version_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored series versions with the batch that wrote them: the newest
    compacted snapshot, if any, plus every batch written after it."""
    empty = spark.createDataFrame([], _VERSIONS_SCHEMA)
    log = S.read_batches(spark, f"{out_dir}/prediction_versions", empty)
    if not S.exists(spark, f"{out_dir}/prediction_snapshots"):
        return log
    snapshots = spark.read.parquet(f"{out_dir}/prediction_snapshots")
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return log
    snap = snapshots.filter(F.col("upto") == upto).drop("upto")
    return snap.unionByName(log.filter(F.col(S.BATCH_COL) > upto))


def read_prediction_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored series versions that can still matter (the restartable state
    of the table)."""
    return _version_log(spark, out_dir).drop(S.BATCH_COL, "day")


def compact_prediction_versions(spark: SparkSession, out_dir: str, keep_after) -> None:
    """Fold the version log into a snapshot that keeps, per key, only the
    versions still current at or after ``keep_after`` (every later record
    finds its series in it). Readers switch to the snapshot; nothing is
    deleted, and compacting again for the same batches rewrites the same
    snapshot folder."""
    log = _version_log(spark, out_dir)
    upto = log.agg(F.max(S.BATCH_COL)).first()[0]
    if upto is None:
        return
    heads = P.version_intervals(log.drop(S.BATCH_COL, "day")).filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(keep_after)))
    keep = log.join(heads.select("version"), "version", "left_semi")
    (keep.write.mode("overwrite").parquet(f"{out_dir}/prediction_snapshots/upto={upto}"))


def read_prediction_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return P.latest_series(read_prediction_versions(spark, out_dir))


# ------------------------------------------------------------ tracking

def tracking_records(frames: DataFrame, versions: DataFrame) -> DataFrame:
    """Decode, key, route and compare every frame with its predictions."""
    checked = frames.withColumn("reject_reason", TR.reject_reason())
    rows = TR.dispatch(checked).select(
        "*", TR.out_topic().alias("out_topic"), TR.record_key().alias("record_key"),
        (F.col("variant") != "raw").alias("decoded"),
        F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"),
        F.coalesce(F.col("range.sample_time"), F.col("range_rate.sample_time"),
                   F.col("angle.sample_time")).alias("sample_time"))
    rows = P.predict_at(P.attach_series(rows, versions), versions)
    return rows.select(
        "seq", "received_at", "out_topic", "record_key", "reject_reason", "decoded", "variant",
        "head", "payload_type", "payload", "range", "range_rate", "angle", "series_version",
        (F.col("range.distance") * 1e-6 - F.col("pred_range")).alias("range_residual_km"),
        (F.col("range_rate.speed") * 1e-6 - F.col("pred_range_rate")).alias("range_rate_residual"),
        P.wrap_degrees(F.col("angle.a") * 1e-4 - F.col("pred_azimuth")).alias("az_residual"),
        (F.col("angle.e") * 1e-4 - F.col("pred_elevation")).alias("el_residual"))


def error_json(errors: DataFrame) -> DataFrame:
    """Error records as published: ``{spacecraftWord, source, bid, errorCount}``."""
    return errors.select("seq", F.to_json(F.struct(
        F.col("spacecraft").alias("spacecraftWord"), F.col("source").alias("source"),
        F.col("bid").alias("bid"), F.col("error_count").alias("errorCount"))).alias("value"))


def run_tracking(spark: SparkSession, source_dir: str, out_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Tracking job: maintain the prediction table from the reply stream, then
    decode every frame, attach residuals, write records to one folder per
    output topic keyed by ``record_key``, and publish one error record per
    rejected frame."""
    run_prediction_table(spark, source_dir, out_dir, max_files_per_trigger=max_files_per_trigger)
    run_frames(spark, source_dir, out_dir, max_files_per_trigger)


def run_frames(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
               run: Callable = run_available, first: Callable[[], None] | None = None) -> StreamingQuery | None:
    """The frames' part of :func:`run_tracking`; ``first`` is called at the start of every batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if first:
            first()
        batch = batch.persist()
        lo, hi = batch.agg(F.min("received_at"), F.max("received_at")).first()
        versions = read_prediction_versions(spark, out_dir) if lo is None else versions_between(spark, out_dir, lo, hi)
        records = _persisted(tracking_records(batch, versions))
        S.write_batch(records, f"{out_dir}/records", batch_id, ["out_topic"])
        errors = records.filter(F.col("reject_reason").isNotNull()).select(
            "seq", F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"),
            F.col("head.type").alias("bid"), F.lit(1).cast("bigint").alias("error_count"))
        S.write_batch(error_json(errors), f"{out_dir}/error_topic", batch_id)
        records.unpersist()
        batch.unpersist()

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger)
    return run(stream, handle, out_dir, "tracking", once=["seq"])


def read_tracking_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records")


# ------------------------------------------------------------ errors

def run_error_feed(spark: SparkSession, source_dir: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Publish a JSON error record per bad frame and keep running totals.

    Totals are an additive keyed log: each batch appends its per-key counts,
    readers sum them. The log and the checkpoint survive restarts, and a
    replayed batch overwrites its own counts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        errors = _persisted(TR.error_events(batch))
        S.write_batch(error_json(errors), f"{out_dir}/error_topic", batch_id)
        counts = errors.groupBy("spacecraft", "source", "bid").agg(F.count(F.lit(1)).alias("error_count"))
        S.write_batch(counts, f"{out_dir}/error_totals", batch_id)
        errors.unpersist()

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "error_feed", once=["seq"])


def read_error_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/error_totals")
            .groupBy("spacecraft", "source", "bid")
            .agg(F.sum("error_count").cast("bigint").alias("error_count")))


def run_hourly_errors(spark: SparkSession, source_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Errors per hour of frame time.

    Each batch appends its counts per window and readers add them up, so a
    frame counts in its own hour however late it arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        errors = batch.where(TR.reject_reason().isNotNull()).select(
            F.window("head.time", "1 hour").start.alias("window_start"), F.col("head.spacecraft").alias("spacecraft"),
            F.col("head.source").alias("source"), F.col("head.type").alias("bid"))
        counts = errors.groupBy("window_start", "spacecraft", "source", "bid").agg(F.count(F.lit(1)).alias("error_count"))
        S.write_batch(counts, f"{out_dir}/hourly_errors", batch_id)

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "hourly_errors", once=["seq"])


def read_hourly_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/hourly_errors").groupBy("window_start", "spacecraft", "source", "bid")
            .agg(F.sum("error_count").cast("bigint").alias("error_count")))


def run_station_traffic(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Frames per station, output topic and hour of arrival, counted like :func:`run_hourly_errors`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.window("received_at", "1 hour").start.alias("window_start"),
                               F.col("head.source").alias("source"), TR.out_topic().alias("out_topic"))
                  .groupBy("window_start", "source", "out_topic").agg(F.count(F.lit(1)).alias("frames")))
        S.write_batch(counts, f"{out_dir}/station_traffic", batch_id)

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "station_traffic", once=["seq"])


def read_station_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/station_traffic").groupBy("window_start", "source", "out_topic")
            .agg(F.sum("frames").cast("bigint").alias("frames")))


# ------------------------------------------------------------ topics

def run_topic_sink(spark: SparkSession, source_dir: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Write routed, keyed tracking records to one folder per output topic."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.select("seq", TR.out_topic().alias("out_topic"),
                               TR.record_key().alias("record_key"), "payload")
        S.write_batch(records, f"{out_dir}/topics", batch_id, ["out_topic"])

    stream = stream_table(spark, source_dir, "tracking_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "topic_sink", once=["seq"])


def parse_topics(topics) -> list[str]:
    """A list of topics, or one comma-separated string, blanks trimmed."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t and t.strip()]


def run_topic_scan(spark: SparkSession, source_dir: str, out_dir: str, topics,
                   table: str = "tracking_frames") -> None:
    """Read the given topics of a table as one stream (no de-duplication across
    topics; archive copies of one record are still one record)."""
    wanted = parse_topics(topics)
    stream = stream_table(spark, source_dir, table).filter(F.col("topic").isin(wanted))

    def handle(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(batch.select("seq", "topic"), f"{out_dir}/scanned", batch_id)

    run_available(stream, handle, out_dir, "topic_scan", once=["seq"])


# ------------------------------------------------------------ telemetry

def run_telemetry(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Telemetry job: calibrate, check and rebuild frames of configured
    spacecraft, forward the others unchanged, route results by transfer type,
    and quarantine rejected and dropped frames with their reason.

    Configuration and formulas are read again for every micro-batch; the
    versions each batch used are logged so a replay can be checked.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "telemetry", batch_id)
        formulas = read_table(spark, source_dir, "formulas")
        # The packages are doubled after the frames are joined, so that they are shuffled once.
        frames = TM.with_configuration(batch, config, formulas).withColumn("original_packages", F.col("packages"))
        # Only what the outputs need is kept: not the formula and limit maps that every frame was joined with.
        done = _persisted(TM.process_frames(frames).select(
            "seq", "received_at", "outcome", "out_topic", "n_params", "config_version", "head", "payload_type",
            "packages", "original_packages"))
        results = done.filter(F.col("outcome").isin("processed", "forwarded")).select(
            "seq", "received_at", "outcome", "out_topic", "n_params", "config_version", "head",
            "payload_type",
            F.when(F.col("outcome") == "processed", F.col("packages")).alias("packages"),
            F.when(F.col("outcome") == "forwarded", F.col("original_packages")).alias("forwarded_packages"))
        S.write_batch(results, f"{out_dir}/results", batch_id, ["out_topic"])
        rejects = done.filter(F.col("outcome").isin("rejected", "dropped")).select(
            "seq", "received_at", "outcome", "n_params", "config_version", "head", "payload_type",
            F.col("original_packages").alias("packages"))
        S.write_batch(rejects, f"{out_dir}/quarantine/telemetry", batch_id)
        used = done.groupBy("config_version").agg(F.count(F.lit(1)).alias("frames"))
        S.write_batch(used, f"{out_dir}/config_log", batch_id)
        done.unpersist()

    stream = stream_table(spark, source_dir, "telemetry_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "telemetry", once=["seq"])


def read_telemetry_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["seq", "outcome", "out_topic", "n_params", "config_version", "received_at", "head"]
    results = spark.read.parquet(f"{out_dir}/results").select(*cols)
    rejects = (spark.read.parquet(f"{out_dir}/quarantine/telemetry")
               .withColumn("out_topic", F.lit(None).cast("string")).select(*cols))
    return results.unionByName(rejects)


def run_config_pairing(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Pair each telemetry frame with the configuration in effect when it
    arrived, logging the versions each micro-batch used."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "config_pairing", batch_id)
        with_v = C.with_config_version(batch.select("seq", "received_at", "head"), config)
        sc = C.spacecraft_dim(config).select(F.col("version").alias("config_version"),
                                             F.col("spacecraft").alias("_sc"), F.lit(True).alias("configured"))
        paired = _persisted(with_v.withColumn("_sc", F.col("head.spacecraft"))
                            .join(sc, ["config_version", "_sc"], "left")
                            .select("seq", "config_version",
                                    F.coalesce("configured", F.lit(False)).alias("configured")))
        S.write_batch(paired, f"{out_dir}/paired", batch_id)
        S.write_batch(paired.groupBy("config_version").count(), f"{out_dir}/config_log", batch_id)
        paired.unpersist()

    stream = stream_table(spark, source_dir, "telemetry_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "config_pairing", once=["seq"])


def run_parameter_latest(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Upsert the latest calibrated value and health per spacecraft and code."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "parameter_latest", batch_id)
        formulas = read_table(spark, source_dir, "formulas")
        done = TM.process_frames(TM.with_configuration(batch, config, formulas))
        params = TM.flatten(done.withColumn("spacecraft", F.col("head.spacecraft"))
                            .withColumn("time", F.col("head.time")), "spacecraft", "time",
                            where=F.col("outcome") == "processed")
        order = F.struct("time", "seq", "pkg", "pos")
        latest = (params.groupBy("spacecraft", "code")
                  .agg(F.max_by(F.struct("time", "seq", "pkg", "pos", "value_number",
                                         "value_label", "health"), order).alias("r"))
                  .select("spacecraft", "code", "r.*"))
        S.upsert(latest, f"{out_dir}/parameter_latest", batch_id)

    stream = stream_table(spark, source_dir, "telemetry_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "parameter_latest", once=["seq"])


def read_parameter_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/parameter_latest")
    return S.latest_per_key(log, ["spacecraft", "code"], ["time", "seq", "pkg", "pos"]).select(
        "spacecraft", "code", "time", "value_number", "value_label", "health")


def run_parameter_trend(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Hourly statistics of every calibrated parameter, added up like :func:`run_hourly_errors`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "parameter_trend", batch_id)
        done = TM.process_frames(TM.with_configuration(batch, config, read_table(spark, source_dir, "formulas")))
        readings = TM.flatten(done.withColumn("spacecraft", F.col("head.spacecraft"))
                              .withColumn("hour", F.timestamp_seconds(F.floor(F.unix_seconds("head.time") / 3600) * 3600)),
                              "spacecraft", "hour", where=F.col("outcome") == "processed")
        value = F.col("value_number")
        hours = readings.where(value.isNotNull()).groupBy("spacecraft", "code", "hour").agg(
            F.count(F.lit(1)).alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
            F.sum(value).alias("total"), F.count_if(F.col("health").isin(TM.HEALTH_HIGH, TM.HEALTH_LOW)).alias("out_of_limits"))
        S.write_batch(hours, f"{out_dir}/parameter_trend", batch_id)

    stream = stream_table(spark, source_dir, "telemetry_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "parameter_trend", once=["seq"])


def read_parameter_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/parameter_trend").groupBy("spacecraft", "code", "hour")
            .agg(F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"), (F.sum("total") / F.sum("readings")).alias("mean_value"),
                 F.sum("out_of_limits").alias("out_of_limits")))


def run_last_seen(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Upsert, per spacecraft, the latest frame time and station seen in the
    tracking and telemetry streams, and the number of frames."""
    def tagged(table: str, rank: int) -> DataFrame:
        return (stream_table(spark, source_dir, table, max_files_per_trigger)
                .select("seq", "received_at", F.col("head.spacecraft").alias("spacecraft"),
                        F.col("head.time").alias("time"), F.col("head.source").alias("source"),
                        F.lit(rank).alias("rank")))

    stream = tagged("tracking_frames", 1).unionByName(tagged("telemetry_frames", 0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.filter(F.col("spacecraft").isNotNull() & F.col("time").isNotNull())
        per = (seen.groupBy("spacecraft")
               .agg(F.max_by(F.struct("time", "seq", "rank", "source"),
                             F.struct("time", "seq", "rank")).alias("r"),
                    F.count(F.lit(1)).alias("frames"))
               .select("spacecraft", "r.time", "r.seq", "r.rank", "r.source", "frames"))
        S.upsert(per, f"{out_dir}/last_seen", batch_id)

    run_available(stream, handle, out_dir, "last_seen", once=["rank", "seq"])


def read_last_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/last_seen")
    return (log.groupBy("spacecraft")
            .agg(F.max_by(F.struct("time", "source"), F.struct("time", "seq", "rank")).alias("r"),
                 F.sum("frames").cast("bigint").alias("frames"))
            .select("spacecraft", F.col("r.time").alias("last_time"),
                    F.col("r.source").alias("last_source"), "frames"))


# ------------------------------------------------------------ gateway

def run_inbound_gateway(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Convert station packets to frames; accepted frames go to the frame
    topic, rejected packets to quarantine with their reason."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "inbound_gateway", batch_id)
        frames = _persisted(G.inbound_frames(batch, config, keep_rejects=True))
        S.write_batch(frames.filter(F.col("reject_reason").isNull()).drop("packet"), f"{out_dir}/frame_topic", batch_id)
        rejected = frames.filter(F.col("reject_reason").isNotNull()).select("packet.*", "reject_reason")
        S.write_batch(rejected, f"{out_dir}/quarantine/inbound_packets", batch_id)
        frames.unpersist()

    stream = stream_table(spark, source_dir, "inbound_packets", max_files_per_trigger)
    run_available(stream, handle, out_dir, "inbound_gateway", once=["seq"])


def read_inbound_gateway(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["seq", "reject_reason", "mission", "head_spacecraft", "head_source", "head_destination",
            "head_type", "head_flag", "head_transfer_type", "head_time", "body"]
    accepted = spark.read.parquet(f"{out_dir}/frame_topic").select(*cols)
    rejected = spark.read.parquet(f"{out_dir}/quarantine/inbound_packets").select("seq", "reject_reason")
    for c in cols[2:]:
        rejected = rejected.withColumn(c, F.lit(None).cast(accepted.schema[c].dataType))
    return accepted.unionByName(rejected)


def run_protocol_relay(spark: SparkSession, source_dir: str, out_dir: str, target: int,
                       topics: list[str] | str | None = None, out_topic: str = "relayed_packets",
                       max_files_per_trigger: int | None = None) -> None:
    """Relay station packets in the protocol ``target``.

    ``topics`` are the input topics (all if None), ``out_topic`` the folder for
    relayed packets; rejected ones go to quarantine. Header layouts are read in
    every batch, so a new protocol needs no restart.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        relayed = _persisted(G.relay_packets(batch, read_table(spark, source_dir, "protocol_layouts"), target))
        S.write_batch(relayed.where("reject_reason is null").select("seq", "received_at", "packet"),
                      f"{out_dir}/{out_topic}", batch_id)
        S.write_batch(relayed.where("reject_reason is not null").drop("packet"), f"{out_dir}/quarantine/{out_topic}", batch_id)
        relayed.unpersist()

    stream = stream_table(spark, source_dir, "inbound_packets", max_files_per_trigger)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(parse_topics(topics)))
    run_available(stream, handle, out_dir, "protocol_relay", once=["seq"])


def read_protocol_relay(spark: SparkSession, out_dir: str, out_topic: str = "relayed_packets") -> DataFrame:
    relayed = spark.read.parquet(f"{out_dir}/{out_topic}").select("seq", F.lit(None).cast("string").alias("reject_reason"), "packet")
    rejected = spark.read.parquet(f"{out_dir}/quarantine/{out_topic}").select(
        "seq", "reject_reason", F.lit(None).cast("binary").alias("packet"))
    return relayed.unionByName(rejected)


def run_outbound_gateway(spark: SparkSession, source_dir: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Turn uplink frames into station packets; packets go to the station
    topic, rejected frames to quarantine with their reason."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        config = config_of_batch(spark, source_dir, out_dir, "outbound_gateway", batch_id)
        packets = _persisted(G.outbound_packets(batch, config))
        S.write_batch(packets.filter(F.col("reject_reason").isNull())
                      .select("seq", "received_at", "data_protocol", "packet"),
                      f"{out_dir}/packet_topic", batch_id)
        S.write_batch(packets.filter(F.col("reject_reason").isNotNull())
                      .select("seq", "received_at", "reject_reason", "head", "payload"),
                      f"{out_dir}/quarantine/uplink_frames", batch_id)
        packets.unpersist()

    stream = stream_table(spark, source_dir, "uplink_frames", max_files_per_trigger)
    run_available(stream, handle, out_dir, "outbound_gateway", once=["seq"])


def read_outbound_gateway(spark: SparkSession, out_dir: str) -> DataFrame:
    accepted = (spark.read.parquet(f"{out_dir}/packet_topic")
                .select("seq", F.lit(None).cast("string").alias("reject_reason"),
                        F.col("data_protocol").cast("int"), "packet"))
    rejected = (spark.read.parquet(f"{out_dir}/quarantine/uplink_frames")
                .select("seq", "reject_reason", F.lit(None).cast("int").alias("data_protocol"),
                        F.lit(None).cast("binary").alias("packet")))
    return accepted.unionByName(rejected)


# ------------------------------------------------------------ broker records

def run_broker_load(spark: SparkSession, source_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Load archived broker records into tables under ``loaded/``.

    Frames, notices and replies get the columns that the other jobs read;
    records that can't be read go to quarantine with their reason.
    """
    broker = ["seq", "topic", "kafka_partition", "kafka_offset", "received_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = _persisted(E.typed_records(batch))
        good = typed.where("reject_reason is null")
        tables = {
            "tracking_frames": good.where("payload is not null").select(*broker, "head", "payload_type", "payload"),
            "telemetry_frames": good.where("packages is not null").select(*broker, "head", "payload_type", "packages"),
            "change_notices": good.where("notice_type is not null").select("seq", "received_at", "notice_type"),
            "prediction_replies": good.where("data_str is not null").select("seq", "received_at", "data_str")}
        for name, rows in tables.items():
            S.write_batch(rows, f"{out_dir}/loaded/{name}", batch_id)
        S.write_batch(typed.where("reject_reason is not null").select("seq", "received_at", "topic", "reject_reason"),
                      f"{out_dir}/quarantine/broker_records", batch_id)
        typed.unpersist()

    stream = stream_table(spark, source_dir, "broker_records", max_files_per_trigger)
    run_available(stream, handle, out_dir, "broker_load", once=["seq"])


def read_broker_load(spark: SparkSession, out_dir: str) -> DataFrame:
    """All loaded and rejected records in one table; columns that a record lacks are null."""
    parts = [spark.read.parquet(f"{out_dir}/{p}") for p in (
        "loaded/tracking_frames", "loaded/telemetry_frames", "loaded/change_notices", "loaded/prediction_replies",
        "quarantine/broker_records")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def run_frame_replay(spark: SparkSession, source_dir: str, out_dir: str, payloads: dict[str, str],
                     max_files_per_trigger: int | None = None) -> None:
    """Put archived frames back on their topics as messages.

    ``payloads`` names the tables and the payload type that each one holds.
    Frames of another type go to quarantine.
    """
    for table, payload in payloads.items():
        def handle(batch: DataFrame, batch_id: int, table: str = table, payload: str = payload) -> None:
            records = _persisted(E.frame_records(batch, payload))
            S.write_batch(records.where("reject_reason is null").drop("reject_reason"),
                          f"{out_dir}/topics/{table}", batch_id, ["topic"])
            S.write_batch(records.where("reject_reason is not null").select("seq", "topic", "reject_reason"),
                          f"{out_dir}/quarantine/{table}", batch_id)
            records.unpersist()

        stream = stream_table(spark, source_dir, table, max_files_per_trigger)
        run_available(stream, handle, out_dir, f"replay_{table}", once=["seq"])


def read_frame_replay(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    columns = {"seq": "bigint", "topic": "string", "record_key": "string", "value": "binary", "reject_reason": "string"}
    out = None
    for table in tables:
        for part in ("topics", "quarantine"):
            rows = spark.read.schema(", ".join(f"{c} {t}" for c, t in columns.items())).parquet(f"{out_dir}/{part}/{table}")
            rows = rows.select(F.lit(table).alias("source_table"), *columns)
            out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------ notices

NOTICE_PARAMS = T.StructType([
    T.StructField("noradId", T.StringType()), T.StructField("startTime", T.StringType()),
    T.StructField("endTime", T.StringType()), T.StructField("devCd", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])
PREPARE_MISSION = "PrepareMission"


def prediction_requests(notices: DataFrame) -> DataFrame:
    """``PrepareMission`` notices as prediction requests, with ``valid`` false
    for notices whose parameters are not a JSON object."""
    parsed = F.from_json("param_json", NOTICE_PARAMS, {"mode": "PERMISSIVE",
                                                       "columnNameOfCorruptRecord": "_corrupt_record"})
    df = (notices.filter(F.col("mission_type") == PREPARE_MISSION)
          .withColumn("p", parsed))
    valid = (F.col("p").isNotNull() & F.col("p._corrupt_record").isNull()
             & F.coalesce(F.col("param_json").rlike(r"^\s*\{"), F.lit(False)))
    return df.select("seq", "received_at", valid.alias("valid"),
                     F.col("p.noradId").alias("spatial_encoding"),
                     F.col("p.startTime").alias("begin_time"),
                     F.col("p.endTime").alias("end_time"),
                     F.col("p.devCd").alias("device_name"),
                     F.lit("").alias("data_str"), "param_json")


def run_prediction_requests(spark: SparkSession, source_dir: str, out_dir: str,
                            run: Callable = run_available) -> StreamingQuery | None:
    """Publish prediction requests for the orbit program; notices with
    malformed parameters go to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        req = _persisted(prediction_requests(batch))
        good = req.filter("valid").drop("valid", "param_json")
        S.write_batch(good.withColumn("value", F.to_json(F.struct(
            F.col("spatial_encoding").alias("spatialEncoding"), F.col("begin_time").alias("beginTime"),
            F.col("end_time").alias("endTime"), F.col("device_name").alias("deviceName"),
            F.col("data_str").alias("dataStr")))), f"{out_dir}/request_topic", batch_id)
        S.write_batch(req.filter(~F.col("valid")).select("seq", "received_at", "param_json",
                                                          F.lit("malformed_json").alias("reason")),
                      f"{out_dir}/quarantine/scheduling_notices", batch_id)
        req.unpersist()

    stream = stream_table(spark, source_dir, "scheduling_notices")
    return run(stream, handle, out_dir, "prediction_requests", once=["seq"])


REFRESH_BY_NOTICE = {1: "devices", 2: "devices", 3: "spacecraft", 4: "spacecraft"}


def classify_changes(notices: DataFrame) -> DataFrame:
    """Tag each change notice with the dimension it reloads; others are dropped."""
    refresh = F.lit(None).cast("string")
    for code, name in REFRESH_BY_NOTICE.items():
        refresh = F.when(F.col("notice_type") == code, F.lit(name)).otherwise(refresh)
    return notices.withColumn("refresh", refresh).filter(F.col("refresh").isNotNull())


def run_dimension_refresh(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Log which dimension each change notice asks to reload; see :mod:`skylark.streaming.refresh` for the reload itself."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(classify_changes(batch).select("seq", "received_at", "refresh"), f"{out_dir}/refresh_log", batch_id)

    stream = stream_table(spark, source_dir, "change_notices")
    run_available(stream, handle, out_dir, "dimension_refresh")
