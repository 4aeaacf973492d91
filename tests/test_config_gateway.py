"""Configuration dimensions and the gateway on small, made-up replies and packets."""

import datetime as dt
import json
import struct

from pyspark.sql import functions as F

from skylark.operators import gateway as G
from skylark.sources import config as C
from skylark.sources.tables import SCHEMAS

T1 = dt.datetime(2026, 3, 1, 23, 0, 0)
T2 = dt.datetime(2026, 3, 4, 12, 0, 0)


def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["config_docs"])


def send(p, dp, lp, rp):
    return {"send": {"protocol": p, "dataProtocol": dp, "localPort": lp, "remotePort": rp}}


# Made-up configuration replies, including a broken one and blank fields.
CONFIG = [
    (1, 1, T1, "spacecraft_list", None, json.dumps({"data": {"list": [
        {"spacecraftId": "SC-1", "spaceIdentificationWord": "1000a"},
        {"spacecraftId": "SC-2", "spaceIdentificationWord": " 1000B "},
        {"spacecraftId": "SC-3", "spaceIdentificationWord": "zz"}]}})),
    (2, 1, T1, "parameter_list", "SC-1", json.dumps({"data": {"list": [
        {"paramCode": "A", "paramLowerLimit": 1.0, "paramUpperLimit": 2.0},
        {"paramCode": "B ", "paramLowerLimit": None, "paramUpperLimit": 5.0},
        {"paramCode": "D", "paramLowerLimit": 0.0, "paramUpperLimit": 1.0},
        {"paramCode": "D", "paramLowerLimit": 0.0, "paramUpperLimit": 2.0}]}})),
    (3, 1, T1, "parameter_list", "SC-2", "{broken"),
    (4, 1, T1, "stations", None, json.dumps({"data": [
        {"addressCode": "100", "nodeName": "N1", "addressIps": [send("TCP", "1", "1", "2"), send("UDP", "2", "3", "4"),
                                                                 send("UDP", "1", " ", "5")]},
        {"addressCode": "101", "nodeName": "N2", "addressIps": [send("TCP", "", "1", "2")]},
        {"addressCode": "100", "nodeName": "N1b", "addressIps": [send("TCP", "x", "1", "2")]}]})),
    (5, 1, T1, "missions", None, json.dumps({"data": {"a00": [{"spaceIdentificationWord": "1000A"},
                                                              {"spaceIdentificationWord": "1000a"}],
                                                      "A01": [{"spaceIdentificationWord": "1000B"}], "zz": []}})),
    (6, 2, T2, "spacecraft_list", None, json.dumps({"data": {"list": [
        {"spacecraftId": "SC-2", "spaceIdentificationWord": "1000B"}]}})),
    (7, 2, T2, "parameter_list", "SC-2", json.dumps({"data": {"list": [
        {"paramCode": "A", "paramLowerLimit": 1.0, "paramUpperLimit": 3.0}]}})),
]


def test_spacecraft_and_limits(spark):
    cfg = docs(spark, CONFIG)
    sc = {(r.version, r.spacecraft): (r.spacecraft_id, r.has_parameters) for r in C.spacecraft_dim(cfg).collect()}
    assert sc == {(1, 0x1000A): ("SC-1", True), (1, 0x1000B): ("SC-2", False), (2, 0x1000B): ("SC-2", True)}
    lim = {(r.version, r.spacecraft, r.code): (r.lower_limit, r.upper_limit)
           for r in C.parameter_limits_dim(cfg).collect()}
    assert lim == {(1, 0x1000A, "A"): (1.0, 2.0), (1, 0x1000A, "B "): (None, 5.0), (2, 0x1000B, "A"): (1.0, 3.0)}
    errors = C.parameter_limit_errors(cfg).collect()
    assert [(e.code, e.copies) for e in errors] == [("D", 2)]
    changes = {(r.version, r.spacecraft, r.code): r.change
               for r in C.limit_changes(C.parameter_limits_dim(cfg), C.config_versions(cfg)).collect()}
    assert changes == {(2, 0x1000A, "A"): "removed", (2, 0x1000A, "B "): "removed", (2, 0x1000B, "A"): "added"}


def test_stations_and_missions(spark):
    cfg = docs(spark, CONFIG)
    st = {r.address: (r.name, r.data_protocol) for r in C.station_dim(cfg).collect()}
    assert st == {0x100: ("N1b", "x"), 0x101: ("N2", None)}
    pairs = sorted((r.mission, r.spacecraft) for r in C.mission_dim(cfg).collect())
    assert pairs == [(0xA00, 0x1000A), (0xA01, 0x1000B)]


def test_config_version_in_effect(spark):
    cfg = docs(spark, CONFIG)
    probe = spark.createDataFrame([(1, T1 - dt.timedelta(days=1)), (2, T1), (3, T2 - dt.timedelta(seconds=1)),
                                   (4, T2 + dt.timedelta(days=9))], "seq bigint, received_at timestamp")
    got = {r.seq: r.config_version for r in C.with_config_version(probe, cfg).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 2}


def packet(proto, mission, sc, t_ms, body=b"xyz"):
    fmt = ("<" if proto == 1 else ">") + "IIHHIBBq"
    return struct.pack(fmt, mission, sc, 0x101, 0x300, 0x00100601, 1, 0, t_ms) + body


def test_inbound_reasons(spark):
    cfg = docs(spark, CONFIG)
    ms = int(dt.datetime(2026, 3, 2).timestamp() * 1000)
    rows = [(1, 1, packet(1, 0xA00, 0x1000A, ms)), (2, 2, packet(2, 0xA01, 0x1000B, ms)),
            (3, 5, packet(1, 0xA00, 0x1000A, ms)), (4, 1, b"\x01" * 10), (5, 1, packet(1, 0xA01, 0x1000A, ms)),
            (6, None, None)]
    pk = spark.createDataFrame([(s, T1 + dt.timedelta(hours=1), p, None if v is None else bytearray(v))
                                for s, p, v in rows], "seq bigint, received_at timestamp, data_protocol int, value binary")
    out = {r.seq: r for r in G.inbound_frames(pk, cfg).collect()}
    assert {s: r.reject_reason for s, r in out.items()} == {1: None, 2: None, 3: "protocol", 4: "short",
                                                          5: "mission", 6: "protocol"}
    assert out[2].head_spacecraft == 0x1000B and bytes(out[2].body) == b"xyz"
    assert out[1].head_time == dt.datetime(2026, 3, 2) and out[5].head_spacecraft is None


def test_outbound_and_round_trip(spark):
    cfg = docs(spark, CONFIG)
    def head(t, dest):
        return (0x1000A, 0x101, dest, t, 1, 0, dt.datetime(2026, 3, 2, 1, 2, 3, 456000))

    rows = [(1, head(1, 0x100), "ttc.RawData", b"cmd"), (2, head(1, 0x101), "ttc.RawData", b"cmd"),
            (3, head(2, 0x1FF), "ttc.RawData", b""), (4, head(4, 0x100), "ttc.RawData", b""),
            (5, head(3, 0x100), "ttc.TelemeterFrame", b"")]
    frames = spark.createDataFrame([(s, T1 + dt.timedelta(hours=1), h, pt, bytearray(p)) for s, h, pt, p in rows],
                                   "seq bigint, received_at timestamp, head " + SCHEMAS["uplink_frames"]["head"].dataType.simpleString()
                                   + ", payload_type string, payload binary")
    out = G.outbound_packets(frames, cfg)
    got = {r.seq: (r.reject_reason, r.data_protocol) for r in out.collect()}
    # Station 0x100's last complete entry names protocol "x": not usable.
    assert got == {1: ("station", None), 2: ("station", None), 3: (None, 1), 4: ("type", None),
                   5: ("payload_type", None)}
    pkt = out.filter("seq = 3").first().packet
    assert struct.unpack("<IIHHIBBq", bytes(pkt)[:26])[0] == 0xA00
    assert all(r.matches for r in G.roundtrip_matches(out.filter(F.col("reject_reason").isNull())).collect())
