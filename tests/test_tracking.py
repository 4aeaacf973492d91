"""Tracking frames: validity branches, routing, keys and decoded values."""

import datetime as dt
import struct


from skylark.operators import tracking as TR
from skylark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 5, 6, 7)


def frame(seq, type_, payload, payload_type="ttc.RawData", transfer=0, flag=0, spacecraft=12, source=257):
    head = (spacecraft, source, 768, type_, flag, transfer, T0)
    return (seq, "tt_raw_actual", 0, seq, T0, head, payload_type, bytearray(payload) if payload is not None else None)


def frames(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["tracking_frames"])


RANGE_OK = struct.pack("<HIqqH", 0x8005, 36000000, 123456789, -5, 450)


def test_outcome_branches(spark):
    rows = [
        frame(1, TR.RANGE, RANGE_OK),                              # known, good
        frame(2, TR.RANGE, RANGE_OK[:20]),                          # known, too short
        frame(3, TR.RANGE_RATE, b"\0" * 18),                        # range rate 17..19 fails
        frame(4, TR.RANGE, RANGE_OK, "ttc.TelemeterFrame"),         # wrong payload type
        frame(5, 0x00200011, b"\0" * 30),                            # unknown, good
        frame(6, 0x00200011, b"\0" * 30, "ttc.TelemeterFrame"),      # unknown, wrong type
        frame(7, TR.ANGLE, b"\0" * 23, transfer=2),                 # simulated angle
        frame(8, None, None, None),                                 # odd row: nulls
    ]
    df = frames(spark, rows).select("seq", TR.reject_reason().alias("r"), TR.variant().alias("v"),
                                   TR.out_topic().alias("t"))
    got = {r.seq: (r.r, r.v, r.t) for r in df.collect()}
    assert got[1] == (None, "range", "WCDistance")
    assert got[2] == ("too_short", "raw", "WCDistance")
    assert got[3] == ("too_short", "raw", "WCSpeed")
    assert got[4] == ("payload_type", "raw", "WCDistance")
    assert got[5] == (None, "raw", "WCError")
    assert got[6] == ("payload_type", "raw", "WCError")
    assert got[7] == (None, "angle", "simulate_WCAngle")
    assert got[8] == ("payload_type", "raw", "WCError")
    errors = {r.seq for r in TR.error_events(frames(spark, rows)).collect()}
    assert errors == {2, 3, 4, 6, 8}


def test_record_key_collides_by_design(spark):
    rows = [frame(1, TR.RANGE, RANGE_OK, spacecraft=12, flag=3), frame(2, TR.RANGE, RANGE_OK, spacecraft=1, flag=23)]
    keys = [r[0] for r in frames(spark, rows).select(TR.record_key()).orderBy("seq").collect()]
    assert keys == ["257_123", "257_123"]


def test_decode_range_values(spark):
    out = TR.decode_range(frames(spark, [frame(1, TR.RANGE, RANGE_OK + b"\x01\x02")])).first()
    # 36,000,000 ticks of 0.1 ms after midnight is 01:00:00.
    assert out.sample_time == dt.datetime(2026, 3, 2, 1, 0, 0)
    assert (out.distance, out.delta_t, out.snr, out.fm) == (123456789, -5, 450, 2)
    no_fm = struct.pack("<HIqqH", 0x0005, 10, 1, -5, 1)
    assert TR.decode_range(frames(spark, [frame(1, TR.RANGE, no_fm)])).first().delta_t == 0


def test_decode_range_rate_layouts(spark):
    short = struct.pack("<HIiih", 0x8005, 25, -7000, 42, -3)
    long_ = struct.pack("<HIiiih", 0x8005, 25, -7000, 99, 42, -3)
    df = TR.decode_range_rate(frames(spark, [frame(1, TR.RANGE_RATE, short), frame(2, TR.RANGE_RATE, long_)]))
    got = {r.seq: (r.speed, r.frequency_diff, r.snr) for r in df.collect()}
    assert got == {1: (-7000, 42, -3), 2: (-7000, 42, -3)}
    assert df.filter("seq = 1").first().sample_time == dt.datetime(2026, 3, 2, 0, 0, 0, 2000)


def test_decode_angle(spark):
    payload = bytes.fromhex("A500512502905F01003850FFFF0100FFFF0200FEFF2C01")
    r = TR.decode_angle(frames(spark, [frame(1, TR.ANGLE, payload)])).first()
    assert (r.a, r.e, r.delt_a1, r.delt_e1, r.delt_a2, r.delt_e2, r.snr) == (90000, -45000, 1, -1, 2, -2, 300)


def test_error_statistics_counts_distinct_records(spark):
    rows = [frame(1, TR.RANGE, b"\0"), frame(1, TR.RANGE, b"\0"), frame(2, TR.RANGE, b"\0")]
    stats = TR.error_statistics(TR.error_events(frames(spark, rows))).collect()
    assert [(r.spacecraft, r.source, r.bid, r.error_count) for r in stats] == [(12, 257, TR.RANGE, 2)]


def test_decoding_plan_stays_in_the_jvm(spark):
    plan = TR.decode_range(frames(spark, [frame(1, TR.RANGE, RANGE_OK)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
