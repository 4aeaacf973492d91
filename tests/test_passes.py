"""Scheduled passes against plain comparisons of all pairs, and fitted lines against numpy."""

import datetime as dt
import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skylark.operators import joins, passes
from skylark.plans import predictions, tracking

START = dt.datetime(2026, 3, 2)


def spans(n, seed=1):
    """Made-up intervals of one key or another, from instants to decades."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        start = START + dt.timedelta(seconds=rng.randrange(200_000))
        out.append((i, rng.choice("aab"), start, start + dt.timedelta(seconds=rng.choice([0, 1, 600, 5000, 90_000, 10**9, -5]))))
    return out


def test_overlaps_match_all_pairs(spark):
    rows = spans(150)
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[0] < b[0] and a[1] == b[1] and a[3] > a[2] and b[3] > b[2] and max(a[2], b[2]) < min(a[3], b[3])}
    found = joins.overlaps(spark.createDataFrame(rows, "id int, k string, s timestamp, e timestamp"), ["k"], "id", "s", "e").collect()
    got = [tuple(sorted((r["a"]["id"], r["b"]["id"]))) for r in found]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_points_count_in_every_interval_that_holds_them(spark):
    rows = [r for r in spans(80) if r[3] >= r[2]]
    points = [(k, r[1 + j]) for r in rows for k in "ab" for j in (1, 2)] + [(None, START)]
    want = sorted((p[1], r[0]) for p in points for r in rows if p[0] == r[1] and r[2] <= p[1] <= r[3])
    found = joins.covering(spark.createDataFrame(points, "k string, t timestamp"),
                           spark.createDataFrame(rows, "id int, k string, s timestamp, e timestamp"), ["k"], "t", "s", "e")
    assert sorted((r["t"], r["id"]) for r in found.collect()) == want
    none = joins.covering(spark.createDataFrame(points, "k string, t timestamp"),
                          spark.createDataFrame([], "id int, k string, s timestamp, e timestamp"), ["k"], "t", "s", "e")
    assert none.collect() == []


def scheduled(base_dir):
    """seq -> (received_at, noradId, devCd, start, end) of every pass, read one notice at a time."""
    def time(text):
        try:
            return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    out = {}
    for row in pq.read_table(f"{base_dir}/scheduling_notices.parquet").to_pylist():
        try:
            params = json.loads(row["param_json"] or "") if row["mission_type"] == "PrepareMission" else None
        except ValueError:
            continue
        if isinstance(params, dict):
            out[row["seq"]] = (row["received_at"], params.get("noradId"), params.get("devCd"), time(params.get("startTime")), time(params.get("endTime")))
    return out


def test_conflicts_match_all_pairs(spark, mid_dir):
    known = {s: p for s, p in scheduled(mid_dir).items() if None not in p and p[4] > p[3]}
    want = {(a, b, max(p[3], q[3]), min(p[4], q[4])) for a, p in known.items() for b, q in known.items()
            if a < b and p[1] == q[1] and p[2] != q[2] and max(p[3], q[3]) < min(p[4], q[4])}
    assert {tuple(r) for r in predictions.tracking_conflicts(spark, mid_dir).collect()} == want


def test_report_matches_single_passes(spark, mid_dir):
    got = {r["seq"]: r for r in predictions.pass_report_job(spark, mid_dir).collect()}
    notices = scheduled(mid_dir)
    assert set(got) == set(notices)
    errors = {r["seq"] for r in tracking.error_events(spark, mid_dir).collect()}
    frames = {r["seq"]: r["head"] for r in pq.read_table(f"{mid_dir}/tracking_frames.parquet", columns=["seq", "head"]).to_pylist()}
    series = predictions.series_versions(spark, mid_dir).select("spacecraft", "source", "received_at", F.col("points.epoch").alias("epochs")).collect()
    for seq, row in got.items():
        *_, start, end = notices[seq]
        assert (row["start_time"], row["end_time"]) == (start, end)
        key, inside = (row["spacecraft"], row["source"]), []
        if None not in (*key, start, end):
            inside = [s for s, h in frames.items() if h and h["time"] and (h["spacecraft"], h["source"]) == key and start <= h["time"].replace(tzinfo=None) <= end]
            assert row["predicted"] == any((v["spacecraft"], v["source"]) == key and v["received_at"] <= end
                                           and any(start <= e <= end for e in v["epochs"]) for v in series)
        else:
            assert row["predicted"] is False
        assert (row["frames"], row["errors"]) == (len(inside), len(errors & set(inside)))
    assert sum(r["frames"] for r in got.values()) > 0 and any(r["predicted"] for r in got.values())


@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_fitted_lines_match_numpy(spark, offset):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 3, 500) + offset
    y = 0.25 * (x - offset) + 5e3 + rng.normal(0, 0.01, 500)
    rows = [("a", float(p), float(q)) for p, q in zip(x, y)] + [("b", 1.5, 2.0), ("b", 1.5, 3.0), ("a", None, 1.0), ("c", 1.0, None)]
    got = {r["k"]: r for r in passes.fit_line(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], "y", "x").collect()}
    slope = np.polyfit(x - offset, y, 1)
    left = y - np.polyval(slope, x - offset)
    assert got["a"]["samples"] == 500 and got["a"]["slope"] == pytest.approx(slope[0], rel=1e-7)
    assert got["a"]["offset"] == pytest.approx(slope[1] - slope[0] * offset, rel=1e-7)
    assert got["a"]["rms"] == pytest.approx(np.sqrt((left ** 2).mean()), rel=1e-5)
    assert tuple(got["b"]) == ("b", 2, None, None, None) and "c" not in got


def test_station_fits_use_all_residuals(spark, mid_dir):
    got = {r["source"]: r for r in predictions.station_bias_fit(spark, mid_dir).collect()}
    want = {}
    for r in predictions.range_residual_rows(spark, mid_dir).where("residual_km is not null").collect():
        want[r["source"]] = want.get(r["source"], 0) + 1
    assert {s: r["samples"] for s, r in got.items()} == want
