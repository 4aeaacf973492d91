"""Jobs between the broker's own records and the tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import telemetry as TM
from skylark.operators import tracking as TR
from skylark.session import run_dir
from skylark.sources import envelope as E
from skylark.sources.tables import one_per_seq, read_table
from skylark.streaming import jobs as J

FRAME_TABLES = {"tracking_frames": (E.RAW, "payload"), "telemetry_frames": (E.TELEMETRY, "packages")}


def broker_archive_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is missing, unreadable or wrongly keyed in each topic partition of the archive."""
    return E.audit(read_table(spark, base_dir, "broker_records"))


def _flat(typed: DataFrame) -> DataFrame:
    head = ["spacecraft", "source", "destination", "type", "flag", "transfer_type", "time"]
    return typed.select("seq", "reject_reason", *(F.col("head")[c].alias(c) for c in head), "payload_type", "payload",
                        "packages", "notice_type", "data_str")


def envelope_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archived record as typed columns, or with the reason why it can't be read."""
    return _flat(one_per_seq(E.typed_records(read_table(spark, base_dir, "broker_records"))))


def broker_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the archived records into tables that the jobs can read, and returns all that was loaded or rejected."""
    out = run_dir(spark, "broker_load")
    J.run_broker_load(spark, base_dir, out)
    return _flat(J.read_broker_load(spark, out))


def frame_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes archived frames back to their topics as messages; those of a wrong payload type go to quarantine."""
    out = run_dir(spark, "frame_replay")
    J.run_frame_replay(spark, base_dir, out, {t: kind for t, (kind, _) in FRAME_TABLES.items()})
    return J.read_frame_replay(spark, out, list(FRAME_TABLES))


def envelope_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tracking and telemetry frame as the broker record that is published for it: result topic, key and message."""
    parts = []
    for (table, (payload, column)), topic in zip(FRAME_TABLES.items(), (TR.out_topic(), TM.result_topic())):
        frames = one_per_seq(read_table(spark, base_dir, table).select("seq", "head", column))
        parts.append(frames.select(F.lit(table).alias("source_table"), "seq", topic.alias("topic"),
                                   F.encode(E.frame_key(F.col("head")), "UTF-8").alias("key"), E.frame_value(payload).alias("value")))
    return parts[0].unionByName(parts[1])
