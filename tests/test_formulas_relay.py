"""User-written formulas, handler rules by table, and packets relayed in another protocol."""

import datetime as dt
import struct

import pytest
from pyspark.sql import functions as F

from skylark.operators import gateway as G
from skylark.plans import streams, telemetry

READINGS = "seq bigint, pkg int, pos int, spacecraft bigint, id bigint, value_origin string"


def test_handler_rules_count_every_reading(spark, small_dir):
    found = telemetry.handler_rules(spark, small_dir).collect()
    assert len({(r.spacecraft, r.code) for r in found}) == len(found)
    assert sum(r.readings for r in found) == telemetry.calibrate(spark, small_dir).count()
    rules = {(r.spacecraft, r.code): (r.action, r.argument) for r in spark.read.parquet(f"{small_dir}/param_handlers.parquet").collect()}
    assert {(r.spacecraft, r.code): (r.action, r.argument) for r in found if r.action != "identity"} == rules


def test_relayed_headers(spark):
    # Made-up layouts: protocol 9 has a gap at byte 2, a narrower ``a``, and a field that protocol 1 lacks.
    layouts = spark.createDataFrame(
        [(1, "little", "a", 0, 4), (1, "little", "b", 4, 2), (1, "little", "c", 6, 1),
         (9, "big", "b", 0, 2), (9, "big", "a", 3, 2), (9, "big", "d", 5, 1), (9, "big", "b", 0, 2)],
        "protocol bigint, byte_order string, field string, offset int, bytes int")
    packet = struct.pack("<IHB", 0x01020304, 0x0506, 7)
    rows = [(1, 1, packet + b"body"), (2, 1, packet), (3, 1, packet[:-1]), (4, 5, packet), (5, None, packet), (6, 1, None)]
    df = spark.createDataFrame([(s, p, None if v is None else bytearray(v)) for s, p, v in rows],
                               "seq bigint, data_protocol int, value binary")
    got = {r.seq: (r.reject_reason, r.packet and bytes(r.packet)) for r in G.relay_packets(df, layouts, 9).collect()}
    header = bytes([5, 6, 0, 3, 4, 0])
    assert got == {1: (None, header + b"body"), 2: (None, header), 3: ("short", None), 4: ("protocol", None),
                   5: ("protocol", None), 6: ("short", None)}
    back = {r.seq: bytes(r.packet) for r in G.relay_packets(df.where("seq = 1"), layouts, 1).collect()}
    assert back == {1: packet + b"body"}
    with pytest.raises(ValueError):
        G.relay_packets(df, layouts, 4)


def test_relay_job_takes_every_packet_once(spark, small_dir):
    found = streams.protocol_relay_job(spark, small_dir).collect()
    packets = spark.read.parquet(f"{small_dir}/inbound_packets.parquet")
    assert sorted(r.seq for r in found) == sorted(r.seq for r in packets.select("seq").distinct().collect())


def test_hourly_trend_adds_up_to_all_readings(spark, small_dir):
    readings = telemetry.calibrate(spark, small_dir).where("value_number is not null")
    found = streams.parameter_hourly_trend(spark, small_dir)
    total = found.agg(F.sum("readings"), F.sum(F.col("readings") * F.col("mean_value")), F.min("min_value"), F.max("max_value")).first()
    want = readings.agg(F.count("*"), F.sum("value_number"), F.min("value_number"), F.max("value_number")).first()
    assert tuple(total) == pytest.approx(tuple(want))
    hours = [r.hour for r in found.select("hour").distinct().collect() if r.hour]
    assert all(h == h.replace(minute=0, second=0, microsecond=0) for h in hours) and isinstance(hours[0], dt.datetime)
