"""Prediction series, their ids and residuals against plain Python, on the smaller tables."""

import datetime as dt
import json
import struct
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from skylark.plans import gateway, predictions

ANGLE, RANGE_RATE = 0x00100605, 0x00100603


def rows(base_dir, name):
    return {r["seq"]: r for r in pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()}


def configuration(base_dir):
    docs = pq.read_table(f"{base_dir}/config_docs.parquet").to_pylist()
    fetched = {}
    for d in docs:
        fetched[d["version"]] = min(d["fetched_at"], fetched.get(d["version"], d["fetched_at"]))
    return docs, lambda t: max((v for v, f in fetched.items() if f <= t), default=min(fetched))


@pytest.fixture(scope="module")
def replies(mid_dir):
    """seq -> (received_at, satellite, station, spacecraft, source, points) for replies whose XML parses."""
    docs, version = configuration(mid_dir)
    ids = {(d["version"], d["endpoint"]): {e["name"]: int(e["id"], 16) for e in json.loads(d["body"])["data"] if e}
           for d in docs if d["endpoint"] in ("satellite_ids", "device_ids")}
    out = {}
    for seq, r in rows(mid_dir, "prediction_replies").items():
        try:
            doc = ET.fromstring(r["data_str"])
        except ET.ParseError:
            continue
        names = [doc.find("satellite").findtext(t).strip() for t in ("satID", "stationName")]
        v = version(r["received_at"])
        points = [(dt.datetime.fromisoformat(p.findtext("time")).replace(tzinfo=None), *(float(p.findtext(t)) for t in ("range", "rangeRate", "azimuth", "elevation")))
                  for p in doc.iter("point")]
        out[seq] = (r["received_at"].replace(tzinfo=None), *names, ids[v, "satellite_ids"].get(names[0]), ids[v, "device_ids"].get(names[1]), points)
    return out


@pytest.fixture(scope="module")
def series(replies):
    """(spacecraft, source) -> [(received_at, seq, {epoch: point})] in order."""
    out = {}
    for seq, (at, _, _, spacecraft, source, points) in replies.items():
        if spacecraft is not None and source is not None and points:
            out.setdefault((spacecraft, source), []).append((at, seq, {p[0]: p for p in points}))
    return {k: sorted(v, key=lambda x: x[:2]) for k, v in out.items()}


def test_points_and_ids(spark, mid_dir, replies):
    got = {tuple(r) for r in predictions.resolve_prediction_ids(spark, mid_dir).collect()}
    assert got == {(s, *r[1:5]) for s, r in replies.items()}
    points = sorted((r["seq"], r["pos"], r["epoch"], r["range"]) for r in predictions.prediction_points(spark, mid_dir).collect())
    assert points == sorted((s, i, p[0], p[1]) for s, r in replies.items() for i, p in enumerate(r[5]))


def test_stored_series_in_order(spark, mid_dir, series):
    got = sorted(tuple(r) for r in predictions.ordered_series(spark, mid_dir).select("spacecraft", "source", "position", "epoch", "next_epoch").collect())
    want = []
    for key, versions in series.items():
        epochs = sorted(versions[-1][2])
        want += [(*key, i + 1, e, n) for i, (e, n) in enumerate(zip(epochs, [*epochs[1:], None]))]
    assert got == sorted(want)


def current(series, frame):
    head = frame["head"]
    known = [v for v in series.get((head["spacecraft"], head["source"]), []) if v[0] <= frame["received_at"].replace(tzinfo=None)]
    return known[-1] if known else None


def test_every_frame_gets_the_series_current_on_arrival(spark, mid_dir, series):
    got = {r["seq"]: r["series_version"] for r in predictions.attach_series(spark, mid_dir).collect()}
    frames = rows(mid_dir, "tracking_frames")
    assert got == {s: (current(series, f) or (None, None))[1] for s, f in frames.items()}


def predicted(points, at, field):
    """The value at a time: a point's own, or between neighbours at most 30 s apart, angles along the shorter arc."""
    if at in points:
        return points[at][field]
    before, after = max((t for t in points if t < at), default=None), min((t for t in points if t > at), default=None)
    if before is None or after is None or after - before > dt.timedelta(seconds=30):
        return None
    a, b = points[before][field], points[after][field]
    step = (b - a + 180) % 360 - 180 if field == 3 else b - a
    return a + step * ((at - before) / (after - before))


@pytest.mark.parametrize("kind", [RANGE_RATE, ANGLE])
def test_residuals(spark, mid_dir, series, kind):
    query = predictions.range_rate_residuals if kind == RANGE_RATE else predictions.angle_residuals
    got = {r["seq"]: tuple(r)[1:] for r in query(spark, mid_dir).collect()}
    want = {}
    for seq, f in rows(mid_dir, "tracking_frames").items():
        payload, head = f["payload"] or b"", f["head"]
        whole = len(payload) >= 23 if kind == ANGLE else len(payload) == 16 or len(payload) >= 20
        if head["type"] != kind or f["payload_type"] != "ttc.RawData" or not whole:
            continue
        # Ticks of 0.1 ms, of which only whole milliseconds count, then azimuth and elevation or the speed.
        ticks, first, second = struct.unpack_from("<Iii", payload, 1 if kind == ANGLE else 2)
        at = head["time"].replace(tzinfo=None, hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(milliseconds=ticks // 10)
        version = current(series, f)
        values = [predicted(version[2], at, i) if version else None for i in ((2,) if kind == RANGE_RATE else (3, 4))]
        if kind == RANGE_RATE:
            want[seq] = (values[0], None if values[0] is None else first * 1e-6 - values[0])
        else:
            want[seq] = (None if values[0] is None else (first * 1e-4 - values[0] + 180) % 360 - 180, None if values[1] is None else second * 1e-4 - values[1])
    assert set(got) == set(want)
    for seq, values in want.items():
        assert got[seq] == pytest.approx(values, abs=1e-6), seq
    assert sum(v[0] is not None for v in want.values()) > 10


def test_destinations(spark, mid_dir):
    docs, version = configuration(mid_dir)
    stations = {}
    for d in docs:
        if d["endpoint"] == "stations":
            for s in json.loads(d["body"])["data"]:
                if s:
                    sends = [a["send"] for a in s.get("addressIps") or [] if a and a.get("send")]
                    whole = [x for x in sends if all(str(x.get(k) or "").strip() for k in ("protocol", "dataProtocol", "localPort", "remotePort"))]
                    stations[d["version"], int(s["addressCode"].strip(), 16)] = whole[-1]["dataProtocol"] if whole else None
    got = {r["seq"]: r for r in gateway.resolve_destination(spark, mid_dir).collect()}
    frames = rows(mid_dir, "uplink_frames")
    commands = {s: f for s, f in frames.items() if f["head"]["type"] == 1}
    assert set(got) <= set(commands) and len(got) > 10
    for seq, row in got.items():
        text = stations.get((version(frames[seq]["received_at"]), frames[seq]["head"]["destination"]))
        usable = text is not None and str(text).strip().lstrip("+-").isdigit()
        assert (row["data_protocol"] is not None) == (usable and row["reject_reason"] is None)
        if row["data_protocol"] is not None:
            assert row["data_protocol"] == int(text)
