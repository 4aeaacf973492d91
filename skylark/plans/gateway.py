"""Batch jobs of the ground-station gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import gateway as G
from skylark.sources import config as C
from skylark.sources.tables import one_per_seq, read_table


def decode_inbound_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    packets = read_table(spark, base_dir, "inbound_packets").select("seq", "data_protocol", "value")
    valid = packets.filter(F.col("data_protocol").isin(1, 2) & (F.length("value") >= G.HEADER_SIZE))
    return one_per_seq(G.decode_header(valid).select(
        "seq", "mission", "spacecraft", "source", "destination", "type", "flag",
        "transfer_type", "time_ms", F.col("body_length").cast("int").alias("body_length")))


def inbound_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    packets = one_per_seq(read_table(spark, base_dir, "inbound_packets")
                          .select("seq", "received_at", "data_protocol", "value"))
    return G.inbound_frames(packets, read_table(spark, base_dir, "config_docs")).drop("received_at")


def mission_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    config = read_table(spark, base_dir, "config_docs")
    packets = read_table(spark, base_dir, "inbound_packets").select("seq", "received_at", "data_protocol", "value")
    valid = packets.filter(F.col("data_protocol").isin(1, 2) & (F.length("value") >= G.HEADER_SIZE))
    dec = one_per_seq(G.decode_header(valid).select("seq", "received_at", "mission", "spacecraft"))
    dec = C.with_config_version(dec, config)
    members = (C.mission_dim(config).select(
        F.col("version").alias("config_version"), "mission", "spacecraft", F.lit(True).alias("member")))
    return (dec.join(members, ["config_version", "mission", "spacecraft"], "left")
            .select("seq", F.coalesce("member", F.lit(False)).alias("member")))


def select_uplink(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = one_per_seq(read_table(spark, base_dir, "uplink_frames").select("seq", "head"))
    return G.select_uplink(frames).select("seq", "kind", "fixed_protocol")


def resolve_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    config = read_table(spark, base_dir, "config_docs")
    frames = one_per_seq(read_table(spark, base_dir, "uplink_frames")
                         .filter(F.col("head.type") == G.COMMAND)
                         .select("seq", "received_at", F.col("head.destination").alias("destination")))
    df = C.with_config_version(frames, config)
    stations = (G.station_protocols(config))
    df = df.join(stations, ["config_version", "destination"], "left")
    usable = F.col("station_protocol").isNotNull()
    return df.select("seq", F.when(usable, F.col("station_protocol")).cast("int").alias("data_protocol"),
                     F.when(~usable, F.lit("station")).alias("reject_reason"))


def outbound_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = one_per_seq(read_table(spark, base_dir, "uplink_frames")
                         .select("seq", "received_at", "head", "payload_type", "payload"))
    return G.outbound_packets(frames, read_table(spark, base_dir, "config_docs"))


def encode_outbound_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    return (outbound_packets(spark, base_dir).filter(F.col("reject_reason").isNull())
            .select("seq", "data_protocol", "packet"))


def gateway_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = outbound_packets(spark, base_dir).filter(F.col("reject_reason").isNull())
    return G.roundtrip_matches(accepted)
