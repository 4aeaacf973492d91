"""Batch jobs over configuration replies and prediction replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.functions.rows import rows_where
from skylark.operators import outliers, passes
from skylark.operators import predictions as P
from skylark.operators import tracking as TR
from skylark.session import materialize, run_dir
from skylark.sources import config as C
from skylark.sources.tables import one_per_seq, read_table
from skylark.streaming.jobs import prediction_requests, tracking_records


def _config(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "config_docs")


def spacecraft_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.spacecraft_dim(_config(spark, base_dir))


def parameter_limits_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.parameter_limits_dim(_config(spark, base_dir))


def parameter_limit_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.parameter_limit_errors(_config(spark, base_dir))


def mission_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.mission_dim(_config(spark, base_dir))


def station_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.station_dim(_config(spark, base_dir))


def satellite_catalog_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.satellite_catalog_dim(_config(spark, base_dir))


def device_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.device_dim(_config(spark, base_dir))


def config_limit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    config = _config(spark, base_dir)
    return C.limit_changes(C.parameter_limits_dim(config), C.config_versions(config))


def parsed_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parse_replies(one_per_seq(read_table(spark, base_dir, "prediction_replies")))


def series_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid, resolvable reply as a version of its key's series.

    One row per reply document, so the result is far smaller than the frame
    tables; it is checkpointed because the residual jobs read it from several
    branches and XML parsing should run once.
    """
    config = _config(spark, base_dir)
    return P.series_versions(P.resolve_ids(parsed_replies(spark, base_dir), config),
                             materialize=materialize)


def prediction_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.points_rows(parsed_replies(spark, base_dir))


def dedupe_epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.dedupe_epochs(parsed_replies(spark, base_dir))


def resolve_prediction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = rows_where(parsed_replies(spark, base_dir), F.col("parses"))
    return (P.resolve_ids(parsed, _config(spark, base_dir))
            .select("seq", "sat_id", "station_name", "spacecraft", "source"))


def latest_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_series(series_versions(spark, base_dir))


def ordered_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.ordered_series(series_versions(spark, base_dir))


# ------------------------------------------------------------ frames × series

def attach_series(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = one_per_seq(read_table(spark, base_dir, "tracking_frames")
                         .select("seq", "received_at", F.col("head.spacecraft").alias("spacecraft"),
                                 F.col("head.source").alias("source")))
    return P.attach_series(frames, series_versions(spark, base_dir)).select("seq", "series_version")


def _residual_input(spark, base_dir, decoder, observed: dict) -> DataFrame:
    frames = read_table(spark, base_dir, "tracking_frames")
    decoded = decoder(frames, keep=["seq", "received_at", "head"])
    decoded = one_per_seq(decoded.select(
        "seq", "received_at", "sample_time",
        F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"),
        *[c.alias(n) for n, c in observed.items()]))
    versions = series_versions(spark, base_dir)
    with_series = P.attach_series(decoded, versions)
    return P.predict_at(with_series, versions)


def range_residual_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded range samples with their series, prediction and residual (km)."""
    df = _residual_input(spark, base_dir, TR.decode_range, {"observed_km": F.col("distance") * 1e-6})
    return df.select("seq", "spacecraft", "source", "series_version", "sample_time",
                     F.col("pred_range").alias("predicted"),
                     (F.col("observed_km") - F.col("pred_range")).alias("residual_km"))


def range_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return range_residual_rows(spark, base_dir).select("seq", "predicted", "residual_km")


def range_rate_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _residual_input(spark, base_dir, TR.decode_range_rate,
                         {"observed": F.col("speed") * 1e-6})
    return df.select("seq", F.col("pred_range_rate").alias("predicted"),
                     (F.col("observed") - F.col("pred_range_rate")).alias("residual"))


def angle_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _residual_input(spark, base_dir, TR.decode_angle,
                         {"az": F.col("a") * 1e-4, "el": F.col("e") * 1e-4})
    return df.select("seq", P.wrap_degrees(F.col("az") - F.col("pred_azimuth")).alias("az_residual"),
                     (F.col("el") - F.col("pred_elevation")).alias("el_residual"))


def pass_residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range residual quality per series: matched samples, mean and RMS (km)."""
    rows = range_residual_rows(spark, base_dir).filter(F.col("residual_km").isNotNull())
    return (rows.groupBy("spacecraft", "source", "series_version")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg("residual_km").alias("mean_km"),
                 F.sqrt(F.avg(F.col("residual_km") * F.col("residual_km"))).alias("rms_km")))


def residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute range residual per station."""
    rows = range_residual_rows(spark, base_dir).filter(F.col("residual_km").isNotNull())
    q = (rows.groupBy("source")
         .agg(F.percentile_approx(F.abs("residual_km"), [0.5, 0.95], 10000).alias("v")))
    return q.select("source", F.posexplode("v").alias("i", "abs_residual_km")).select(
        "source", F.element_at(F.array(F.lit(0.5), F.lit(0.95)), F.col("i") + 1).alias("q"),
        "abs_residual_km")


def pass_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each stored series' span has samples of each measurement type.

    Samples are matched to the series' span with the same bucketed interval
    join as the residuals (keys plus day buckets), never a key-only join.
    """
    from skylark.operators.joins import interval_join
    versions = series_versions(spark, base_dir)
    table = P.latest_series(versions)
    spans = (table.groupBy("spacecraft", "source")
             .agg(F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch")))
    frames = read_table(spark, base_dir, "tracking_frames")
    samples = one_per_seq(TR.with_sample_time(frames).select(
        "seq", "sample_time", F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"),
        TR.variant().alias("variant")).where("variant != 'raw'"))
    # Spans are closed intervals; the join treats its end as open, so extend it by 1 µs.
    iv = spans.withColumn("span_end", F.col("last_epoch") + F.expr("INTERVAL 1 MICROSECOND"))
    inside = interval_join(samples, iv, ["spacecraft", "source"], "sample_time",
                           "first_epoch", "span_end", bucket_seconds=3600, how="inner")
    counts = (inside.groupBy("spacecraft", "source", "variant")
              .agg(F.count(F.lit(1)).alias("samples"),
                   F.count_distinct(F.floor(F.unix_micros("sample_time") / 1_000_000)).alias("covered_seconds")))
    grid = spans.select("spacecraft", "source").crossJoin(
        F.broadcast(spark.createDataFrame([("range",), ("range_rate",), ("angle",)], ["variant"])))
    return (grid.join(counts, ["spacecraft", "source", "variant"], "left")
            .select("spacecraft", "source", "variant",
                    F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
                    F.coalesce("covered_seconds", F.lit(0)).cast("bigint").alias("covered_seconds")))


def residual_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals of all measures in one table, from one pass over the frames: (seq, spacecraft, source, series_version, measure, residual)."""
    frames = one_per_seq(read_table(spark, base_dir, "tracking_frames"))
    columns = {"range": "range_residual_km", "range_rate": "range_rate_residual", "azimuth": "az_residual", "elevation": "el_residual"}
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).alias("residual")) for m, c in columns.items()))
    known = F.filter(measures, lambda m: m["residual"].isNotNull())
    return tracking_records(frames, series_versions(spark, base_dir)).select(
        "seq", F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"), "series_version", F.inline(known))


def measurement_outliers_job(spark: SparkSession, base_dir: str, deviations: float = 3.0) -> DataFrame:
    """Every residual with the round that removed it as an outlier of its pass, if any.

    Those that stay are written to ``measurements`` in the job's folder, for orbit determination.
    """
    samples = residual_samples(spark, base_dir)
    judged = materialize(outliers.removal_rounds(samples, ["measure", "spacecraft", "source", "series_version"], "residual", deviations))
    judged.where("removed_in_round is null").drop("removed_in_round").write.parquet(f"{run_dir(spark, 'measurement_outliers')}/measurements")
    return judged.select("seq", "measure", "removed_in_round")


def residual_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean range residual of every pass and its change since the pass before, to spot predictions that drift."""
    rows = range_residual_rows(spark, base_dir).where("residual_km is not null")
    means = rows.groupBy("spacecraft", "source", "series_version").agg(
        F.min("sample_time").alias("pass_start"), F.count(F.lit(1)).alias("samples"), F.avg("residual_km").alias("mean_km"))
    order = Window.partitionBy("spacecraft", "source").orderBy("pass_start", "series_version")
    return means.select("spacecraft", "source", "series_version", F.row_number().over(order).cast("bigint").alias("pass_no"), "pass_start",
                        "samples", "mean_km", (F.col("mean_km") - F.lag("mean_km").over(order)).alias("change_km"))


# ------------------------------------------------------------ scheduled passes

def _scheduled(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = rows_where(prediction_requests(read_table(spark, base_dir, "scheduling_notices")), F.col("valid"))
    return passes.scheduled_passes(requests)


def tracking_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of scheduled passes in which two stations would track one spacecraft at the same time."""
    return passes.conflicts(_scheduled(spark, base_dir))


def pass_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every scheduled pass: whether it was predicted in time, and the frames and errors in it."""
    named = _scheduled(spark, base_dir).withColumn("sat_id", F.trim("spatial_encoding")).withColumn("station_name", F.trim("device_name"))
    known = P.resolve_ids(named, _config(spark, base_dir)).select("seq", "spacecraft", "source", "start_time", "end_time")
    frames = one_per_seq(read_table(spark, base_dir, "tracking_frames").select(
        "seq", F.col("head.spacecraft").alias("spacecraft"), F.col("head.source").alias("source"),
        F.col("head.time").alias("time"), TR.reject_reason().isNotNull().alias("error")))
    return passes.report(materialize(known), frames.drop("seq"), series_versions(spark, base_dir))


def station_bias_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range bias and clock offset of every station: the line that fits its residuals over the predicted range rate."""
    df = _residual_input(spark, base_dir, TR.decode_range, {"observed_km": F.col("distance") * 1e-6})
    samples = df.select("source", (F.col("observed_km") - F.col("pred_range")).alias("residual_km"), F.col("pred_range_rate").alias("rate"))
    return passes.fit_line(samples, ["source"], "residual_km", "rate").select(
        "source", "samples", F.col("offset").alias("bias_km"), F.col("slope").alias("clock_offset_s"), F.col("rms").alias("rms_km"))
