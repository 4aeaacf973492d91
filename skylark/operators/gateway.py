"""Ground-station gateway: station packets to frames, frames to station packets.

A station packet is a fixed 26-byte header followed by the frame body. The
protocol id picks the header's byte order: protocol 1 is little-endian,
protocol 2 big-endian. Both directions are projections plus broadcast lookups
into small configuration dimensions, so frames are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions import binary as B
from skylark.sources import config as C

# Packet header fields in byte order.
HEADER_LAYOUT = ("IIHHIBBq", ["mission", "spacecraft", "source", "destination", "type",
                              "flag", "transfer_type", "time_ms"])
HEADER_SIZE = 26
PROTOCOL_ENDIAN = {1: "little", 2: "big"}

# Uplink frame types and the fixed protocol used without a station lookup.
COMMAND, HEARTBEAT, LINK_DELAY = 1, 2, 3
UPLINK_KINDS = {COMMAND: "command", HEARTBEAT: "heartbeat", LINK_DELAY: "link_delay"}
FIXED_PROTOCOL = 1
RAW_PAYLOAD = "ttc.RawData"


def _header_fields(value: Column, endian: str) -> dict[str, Column]:
    fmt, names = HEADER_LAYOUT
    f = B.unpack(value, fmt, names, endian, hex_col=F.col("_hex"))
    # Unsigned 1-byte fields come back as smallint; the header uses int.
    f["flag"] = f["flag"].cast("int")
    f["transfer_type"] = f["transfer_type"].cast("int")
    f["source"] = f["source"].cast("bigint")
    f["destination"] = f["destination"].cast("bigint")
    return f


def decode_header(packets: DataFrame, value_col: str = "value", protocol_col: str = "data_protocol") -> DataFrame:
    """Adds the decoded header fields and ``body_length`` for protocols 1 and 2
    (nulls for any other protocol or a packet shorter than the header)."""
    value = F.col(value_col)
    ok = F.col(protocol_col).isin(list(PROTOCOL_ENDIAN)) & (F.length(value) >= HEADER_SIZE)
    little = _header_fields(value, "little")
    big = _header_fields(value, "big")
    cols = [F.when(ok, F.when(F.col(protocol_col) == 1, little[n]).otherwise(big[n])).alias(n)
            for n in HEADER_LAYOUT[1]]
    body_length = F.when(ok, F.length(value) - HEADER_SIZE).alias("body_length")
    return (packets.withColumn("_hex", F.hex(value))
            .select("*", *cols, body_length).drop("_hex"))


def inbound_frames(packets: DataFrame, config_docs: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Convert station packets to frames, one row per packet.

    ``reject_reason`` is ``protocol`` for a protocol other than 1 or 2,
    ``short`` for a packet shorter than the header, ``mission`` when the
    header's spacecraft is not listed under its mission in the configuration
    in effect at ``received_at``; all other columns are null for a reject.
    ``keep_rejects`` adds ``packet``, the columns of each rejected packet.
    """
    rejected = [F.struct(*packets.columns).alias("packet")] if keep_rejects else []
    df = decode_header(packets.select("seq", "received_at", "data_protocol", "value", *rejected))
    df = C.with_config_version(df, config_docs)
    members = (C.mission_dim(config_docs).select(
        F.col("version").alias("config_version"), "mission", "spacecraft", F.lit(True).alias("_member")))
    df = df.join(members, ["config_version", "mission", "spacecraft"], "left")
    reason = (F.when(~F.coalesce(F.col("data_protocol").isin(list(PROTOCOL_ENDIAN)), F.lit(False)),
                     F.lit("protocol"))
              .when(F.coalesce(F.length("value"), F.lit(0)) < HEADER_SIZE, F.lit("short"))
              .when(F.col("_member").isNull(), F.lit("mission")))
    df = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return df.select(
        "seq", "received_at", "reject_reason",
        keep(F.col("mission")).alias("mission"),
        keep(F.col("spacecraft")).alias("head_spacecraft"),
        keep(F.col("source")).alias("head_source"),
        keep(F.col("destination")).alias("head_destination"),
        keep(F.col("type")).alias("head_type"),
        keep(F.col("flag")).alias("head_flag"),
        keep(F.col("transfer_type")).alias("head_transfer_type"),
        # A time beyond the year 9999 or before the year 1 is no time.
        keep(F.when(F.col("time_ms").between(-62135596800000, 253402300799999),
                    F.timestamp_millis("time_ms"))).alias("head_time"),
        keep(F.substring(F.col("value"), HEADER_SIZE + 1, F.length("value") - HEADER_SIZE)).alias("body"),
        *([F.when(~ok, F.col("packet")).alias("packet")] if keep_rejects else []))


def uplink_kind() -> Column:
    kind = F.lit(None).cast("string")
    for code, name in reversed(list(UPLINK_KINDS.items())):
        kind = F.when(F.col("head.type") == code, F.lit(name)).otherwise(kind)
    return kind


def select_uplink(frames: DataFrame) -> DataFrame:
    """Commands, heartbeats and link delays; other types are dropped."""
    return (frames.withColumn("kind", uplink_kind()).filter(F.col("kind").isNotNull())
            .withColumn("fixed_protocol",
                        F.when(F.col("kind") != "command", F.lit(FIXED_PROTOCOL)).cast("int")))


def station_protocols(config_docs: DataFrame) -> DataFrame:
    """``config_version, destination, station_protocol``: the integer data
    protocol of every station, null when missing or not an integer."""
    return C.station_dim(config_docs).select(
        F.col("version").alias("config_version"), F.col("address").alias("destination"),
        F.trim(F.col("data_protocol")).try_cast("int").alias("station_protocol"))


def outbound_packets(frames: DataFrame, config_docs: DataFrame) -> DataFrame:
    """Turn uplink frames into station packets, one row per frame.

    ``reject_reason``: ``type`` for a type other than command, heartbeat or
    link delay; then ``payload_type`` for a payload that is not raw data; then
    ``station`` for a command whose destination is unknown or has no usable
    protocol (1 or 2). Heartbeats and link delays use protocol 1 with no lookup.
    The packet is the 26-byte header (mission: the smallest mission listing the
    spacecraft, else 0; time in epoch milliseconds) followed by the payload.
    """
    df = C.with_config_version(frames, config_docs).withColumn("destination", F.col("head.destination"))
    stations = (station_protocols(config_docs))
    missions = (C.mission_dim(config_docs)
                               .groupBy("version", "spacecraft").agg(F.min("mission").alias("_mission"))
                               .select(F.col("version").alias("config_version"),
                                       F.col("spacecraft").alias("_sc"), "_mission"))
    df = (df.join(stations, ["config_version", "destination"], "left")
          .withColumn("_sc", F.col("head.spacecraft"))
          .join(missions, ["config_version", "_sc"], "left"))
    kind = uplink_kind()
    protocol = F.when(F.col("head.type") == COMMAND, F.col("station_protocol")).otherwise(F.lit(FIXED_PROTOCOL))
    reason = (F.when(kind.isNull(), F.lit("type"))
              .when(~F.coalesce(F.col("payload_type") == RAW_PAYLOAD, F.lit(False)), F.lit("payload_type"))
              .when(~F.coalesce(protocol.isin(list(PROTOCOL_ENDIAN)), F.lit(False)), F.lit("station")))
    df = df.withColumn("reject_reason", reason).withColumn("_protocol", protocol)
    h = F.col("head")
    values = [F.coalesce(F.col("_mission"), F.lit(0)), h["spacecraft"], h["source"], h["destination"],
              h["type"], h["flag"], h["transfer_type"], F.unix_millis(h["time"])]
    fmt = HEADER_LAYOUT[0]
    header = F.when(F.col("_protocol") == 1, B.pack(values, fmt, "little")).otherwise(B.pack(values, fmt, "big"))
    packet = F.concat(header, F.coalesce(F.col("payload"), F.lit(b"")))
    ok = F.col("reject_reason").isNull()
    return df.select("seq", "received_at", "reject_reason",
                     F.when(ok, F.col("_protocol")).cast("int").alias("data_protocol"),
                     F.when(ok, packet).alias("packet"),
                     "head", "payload")


def roundtrip_matches(packets: DataFrame) -> DataFrame:
    """Decode outbound packets with the inbound header rules and compare them
    with the uplink frame they came from."""
    dec = decode_header(packets, "packet", "data_protocol")
    h = F.col("head")
    body = F.substring(F.col("packet"), HEADER_SIZE + 1, F.length("packet") - HEADER_SIZE)
    same = (F.col("spacecraft").eqNullSafe(h["spacecraft"]) & F.col("source").eqNullSafe(h["source"])
            & F.col("destination").eqNullSafe(h["destination"]) & F.col("type").eqNullSafe(h["type"])
            & F.col("flag").eqNullSafe(h["flag"])
            & F.col("transfer_type").eqNullSafe(h["transfer_type"])
            & F.col("time_ms").eqNullSafe(F.unix_millis(h["time"]))
            & body.eqNullSafe(F.coalesce(F.col("payload"), F.lit(b""))))
    return dec.select("seq", F.coalesce(same, F.lit(False)).alias("matches"))


# ------------------------------------------------------------ other protocols

def _reversed_bytes(digits: Column) -> Column:
    return F.array_join(F.reverse(F.regexp_extract_all(digits, F.lit(".."), 0)), "")


def relay_packets(packets: DataFrame, layouts: DataFrame, target: int) -> DataFrame:
    """Adds ``reject_reason`` and ``packet``: each packet with the header of protocol ``target``.

    ``layouts`` describes the headers, one row per (protocol, field): offset,
    width in bytes and byte order of an unsigned number. Fields are carried over
    by name; one that the incoming header lacks is 0, and a value too wide for
    its field keeps its low bytes. Packets of unknown protocols and packets
    shorter than their header are rejected. The target's few fields become
    column expressions, so a packet is rewritten where it lies.
    """
    fields = layouts.dropDuplicates(["protocol", "field"])
    known = fields.groupBy(F.col("protocol").alias("_protocol")).agg(
        F.max(F.col("offset") + F.col("bytes")).alias("_size"),
        F.map_from_entries(F.collect_list(F.struct("field", F.struct("offset", "bytes", "byte_order")))).alias("_fields"))
    wanted = fields.where(F.col("protocol") == target).orderBy("offset").collect()
    if not wanted:
        raise ValueError(f"protocol {target} has no layout")

    parts, end = [], 0
    for field in wanted:
        if field["offset"] < end:
            raise ValueError(f"protocol {target}: field {field['field']} overlaps the one before it")
        source = F.try_element_at("_fields", F.lit(field["field"]))
        digits = F.substring(F.col("_header"), 2 * source["offset"] + 1, 2 * source["bytes"])
        number = F.when(source["byte_order"] == "big", digits).otherwise(_reversed_bytes(digits))
        width = 2 * field["bytes"]
        low = F.substring(F.concat(F.lit("0" * width), F.coalesce(number, F.lit(""))), -width, width)
        parts += [F.lit("00" * (field["offset"] - end)), low if field["byte_order"] == "big" else _reversed_bytes(low)]
        end = field["offset"] + field["bytes"]

    value = F.col("value")
    reason = (F.when(F.col("_size").isNull(), F.lit("protocol"))
              .when(value.isNull() | (F.length(value) < F.col("_size")), F.lit("short")))
    body = F.substring(value, F.col("_size") + 1, F.length(value))
    return (packets.join(known, packets["data_protocol"] == known["_protocol"], "left")
            .withColumn("reject_reason", reason)
            .withColumn("_header", F.hex(F.substring(value, F.lit(1), F.col("_size"))))
            .withColumn("packet", F.when(F.col("reject_reason").isNull(), F.concat(F.unhex(F.concat(*parts)), body)))
            .drop("_protocol", "_size", "_fields", "_header"))
