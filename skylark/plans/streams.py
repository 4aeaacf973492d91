"""Streaming jobs run over an archive folder, with their published output read back.

Each function starts the job on a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``), lets it process everything
available, and returns what the job published as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.session import run_dir
from skylark.sources.tables import read_table
from skylark.streaming import jobs as J
from skylark.streaming import contacts, refresh, replay
from skylark.streaming.service import TrackingService, published


def tracking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "tracking")
    J.run_tracking(spark, base_dir, out)
    return J.read_tracking_records(spark, out).select(
        "seq", "out_topic", "record_key", "reject_reason", "decoded")


def tracking_service_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the tracking service until it has taken up all there is, stops it and counts what it published."""
    out = run_dir(spark, "tracking_service")
    service = TrackingService(spark, base_dir, out, interval="1 second").start()
    try:
        service.catch_up()
    finally:
        service.stop()
    return published(spark, out)


def prediction_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "prediction_table")
    J.run_prediction_table(spark, base_dir, out)
    return J.read_prediction_table(spark, out)


def prediction_restart_resume(spark: SparkSession, base_dir: str, stop_at=None) -> DataFrame:
    """Stop the prediction table job at ``stop_at`` (default: the median receive
    time), restart it from its checkpoint, and return the final table. The
    table read right after the restart is kept in ``restored`` under the run folder."""
    out = run_dir(spark, "prediction_restart")
    replies = read_table(spark, base_dir, "prediction_replies")
    if stop_at is None:
        stop_at = replies.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing = f"{out}/landing"
    replay.land(replies.filter(F.col("received_at") < F.lit(stop_at)), landing, "prediction_replies")
    J.run_prediction_table(spark, landing, out, config_dir=base_dir, landing=True)
    J.read_prediction_table(spark, out).write.mode("overwrite").parquet(f"{out}/restored")
    replay.land(replies.filter(F.col("received_at") >= F.lit(stop_at)), landing, "prediction_replies")
    J.run_prediction_table(spark, landing, out, config_dir=base_dir, landing=True)
    return J.read_prediction_table(spark, out)


def telemetry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "telemetry")
    J.run_telemetry(spark, base_dir, out)
    return J.read_telemetry_outcomes(spark, out).select("seq", "outcome", "out_topic", "n_params")


def telemetry_config_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "config_pairing")
    J.run_config_pairing(spark, base_dir, out)
    return spark.read.parquet(f"{out}/paired").select("seq", "config_version", "configured")


def inbound_gateway_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "inbound_gateway")
    J.run_inbound_gateway(spark, base_dir, out)
    return J.read_inbound_gateway(spark, out)


def outbound_gateway_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "outbound_gateway")
    J.run_outbound_gateway(spark, base_dir, out)
    return J.read_outbound_gateway(spark, out)


def protocol_relay_job(spark: SparkSession, base_dir: str, target: int = 3) -> DataFrame:
    out = run_dir(spark, "protocol_relay")
    J.run_protocol_relay(spark, base_dir, out, target)
    return J.read_protocol_relay(spark, out)


def prediction_request_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "prediction_requests")
    J.run_prediction_requests(spark, base_dir, out)
    return spark.read.parquet(f"{out}/request_topic").select(
        "seq", "spatial_encoding", "begin_time", "end_time", "device_name", "data_str")


def tracking_dimension_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "dimension_refresh")
    J.run_dimension_refresh(spark, base_dir, out)
    return spark.read.parquet(f"{out}/refresh_log").select("seq", "received_at", "refresh")


def prediction_id_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of every prediction reply, from maps that change notices reloaded while the job ran."""
    out = run_dir(spark, "prediction_ids")
    refresh.run_prediction_ids(spark, base_dir, out)
    return refresh.read_prediction_ids(spark, out)


def error_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "error_feed")
    J.run_error_feed(spark, base_dir, out)
    return J.read_error_totals(spark, out)


def error_statistics_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "hourly_errors")
    J.run_hourly_errors(spark, base_dir, out)
    return J.read_hourly_errors(spark, out)


def station_hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "station_traffic")
    J.run_station_traffic(spark, base_dir, out)
    return J.read_station_traffic(spark, out)


def topic_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "topic_sink")
    J.run_topic_sink(spark, base_dir, out)
    return spark.read.parquet(f"{out}/topics").select("seq", "out_topic", "record_key", "payload")


DEFAULT_TRACKING_TOPICS = ["tt_raw_actual", "tt_raw_delay", "tt_raw_simulate"]


def scan_tracking_topics(spark: SparkSession, base_dir: str, topics=None) -> DataFrame:
    out = run_dir(spark, "topic_scan")
    J.run_topic_scan(spark, base_dir, out, topics or DEFAULT_TRACKING_TOPICS)
    return spark.read.parquet(f"{out}/scanned").select("seq", "topic")


def contact_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact between a station and a spacecraft, with the number of its frames."""
    out = run_dir(spark, "contact_log")
    contacts.run_contact_log(spark, base_dir, out)
    return contacts.read_contact_log(spark, out)


def spacecraft_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "last_seen")
    J.run_last_seen(spark, base_dir, out)
    return J.read_last_seen(spark, out)


def parameter_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "parameter_latest")
    J.run_parameter_latest(spark, base_dir, out)
    return J.read_parameter_latest(spark, out)


def parameter_hourly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "parameter_trend")
    J.run_parameter_trend(spark, base_dir, out)
    return J.read_parameter_trend(spark, out)
